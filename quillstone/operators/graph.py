"""Connected components by iterated minimum-label propagation with pointer jumping.

The graph is bipartite: members on one side, groups (for example projects) on
the other, given as an edge DataFrame (member, group).  Every round sends each
member's label to its groups (minimum per group) and back to the members
(minimum per member).  Both steps are hash aggregates over distinct edges, so
a group holding a third of all members is reduced map-side rather than
gathered in one task, and no pairs of members are ever emitted.  Labels are
checkpointed into the shared folder each round to keep the lineage short and
the job restartable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.session import checkpointed


def member_components(edges: DataFrame, member: str, group_cols: list[str],
                      max_rounds: int = 10_000) -> DataFrame:
    """(member, component, component_size) for every member in ``edges``.

    ``component`` is the smallest member (code point order) connected to it
    through shared groups.  Iterates until no label changes.
    """
    links = checkpointed(
        edges.select(F.col(member).alias("member"), *group_cols).dropna().distinct())
    labels = checkpointed(links.select("member").distinct().withColumn("label", F.col("member")))
    for _ in range(max_rounds):
        group_label = (links.join(labels, "member")
                       .groupBy(*group_cols).agg(F.min("label").alias("group_label")))
        offered = (links.join(group_label, group_cols)
                   .groupBy("member").agg(F.min("group_label").alias("offered")))
        proposed = (labels.join(offered, "member", "left")
                    .select("member", F.col("label").alias("old"),
                            F.least("label", "offered").alias("label")))
        # Pointer jumping: adopt the label of one's label, which is in the same
        # component; chains of labels then shrink geometrically.
        jumped = (proposed.join(proposed.select(F.col("member").alias("label"),
                                                F.col("label").alias("label_of_label")),
                                "label", "left")
                  .select("member", "old", F.least("label", "label_of_label").alias("label")))
        updated = checkpointed(jumped.select("member", "label",
                                             (F.col("label") < F.col("old")).alias("_moved")))
        if updated.where(F.col("_moved")).limit(1).count() == 0:
            labels = updated.drop("_moved")
            break
        labels = updated.drop("_moved")
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("member").alias(member), F.col("label").alias("component"),
                    "component_size"))


def team_project_components(time_entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """People linked when they worked or were planned on the same (client, project)."""
    keys = ["name", "client", "project"]
    edges = time_entries.select(*keys).unionByName(allocations.select(*keys))
    return member_components(edges, "name", ["client", "project"])


TEAM_PROJECT_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT name, client, project FROM (
    SELECT name, client, project FROM time_entries UNION ALL
    SELECT name, client, project FROM allocations)),
pairs AS (SELECT DISTINCT a.name AS x, b.name AS y FROM e a JOIN e b
            ON a.client = b.client AND a.project = b.project),
reach(x, y) AS (SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x),
comp AS (SELECT x AS name, min(y) AS component FROM reach GROUP BY x)
SELECT name, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
