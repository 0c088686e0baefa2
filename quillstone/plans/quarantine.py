"""The warehouse refresh that loads what it can and quarantines the rest.

Every table is built from rows that were themselves loaded.  Rows that break a
rule go to a table of the same name in the ``quarantine`` namespace, with the
reasons.  The seven warehouse tables and the five quarantine tables are replaced
as one version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstone.functions.columns import trimmed_length
from quillstone.operators import warehouse
from quillstone.operators.checks import REQUIRED_COLUMNS, TEXT_LIMITS
from quillstone.plans.refresh import WAREHOUSE_TABLES, load
from quillstone.session import checkpointed
from quillstone.sources.exports import parse_route
from quillstone.sources.tables import ALLOCATION_COLUMNS, TIME_ENTRY_COLUMNS


def with_reasons(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``reasons``, the names of the rules that a row breaks."""
    return rows.withColumn("reasons", F.array_compact(F.array(
        *(F.when(broken, F.lit(name)) for name, broken in rules.items()))))


def checked_records(files: DataFrame, route: str, columns: list[str]) -> DataFrame:
    """All records of a route's exports with the reasons that keep them out of the raw table."""
    rules = {"invalid_value": ~F.col("valid")}
    rules |= {f"missing_{c}": F.col(c).isNull() for c in REQUIRED_COLUMNS[route]}
    rules |= {f"long_{c}": trimmed_length(c) > n for c, n in TEXT_LIMITS[route].items()}
    return with_reasons(parse_route(files, route), rules).select(*columns, "reasons")


def checked_dimension(rows: DataFrame, key: str) -> DataFrame:
    """Dimension rows of which all but the first of each key, in order of their values, stay out."""
    others = [c for c in rows.columns if c != key]
    first = F.row_number().over(Window.partitionBy(key).orderBy(*others)) == 1
    return with_reasons(rows.withColumn("first", first), {"repeated_key": ~F.col("first")}).drop("first")


def checked_fact(fact: DataFrame, projects: DataFrame, team: DataFrame) -> DataFrame:
    """Task facts with the reasons that keep them out."""
    known_projects = projects.select("project_id", F.lit(True).alias("has_project"))
    known_members = team.select("member_id", F.lit(True).alias("has_member"))
    rows = fact.join(known_projects, "project_id", "left").join(known_members, "member_id", "left")
    return with_reasons(rows, {
        "missing_date": F.col("task_date").isNull(), "missing_hours": F.col("task_hours").isNull(),
        "unknown_project": F.col("has_project").isNull(), "unknown_member": F.col("has_member").isNull(),
    }).select(*warehouse.FACT_COLUMNS, "reasons")


def loaded(rows: DataFrame) -> DataFrame:
    return rows.where(F.size("reasons") == 0).drop("reasons")


def refresh_with_quarantine(files: DataFrame, buckets: int | None = None) -> DataFrame:
    """Load every row that the warehouse rules allow, and store the others with their reasons.

    Returns a row per warehouse table: table_name, built_rows, loaded_rows,
    quarantined_rows.
    """
    spark = files.sparkSession
    checked = {"raw.time_entries": checkpointed(checked_records(files, "time_entries", TIME_ENTRY_COLUMNS)),
               "raw.allocations": checkpointed(checked_records(files, "allocations", ALLOCATION_COLUMNS))}
    entries, plans = (loaded(checked[name]) for name in ("raw.time_entries", "raw.allocations"))
    checked["dim.dim_projects"] = checkpointed(checked_dimension(warehouse.dim_projects(plans), "project_id"))
    checked["dim.dim_team"] = checkpointed(checked_dimension(warehouse.dim_team(plans), "member_id"))
    checked["fact.fct_tasks"] = checkpointed(checked_fact(
        warehouse.fct_tasks(entries, plans), loaded(checked["dim.dim_projects"]), loaded(checked["dim.dim_team"])))

    quarantined = {"quarantine." + name.split(".")[1]: rows.where(F.size("reasons") > 0) for name, rows in checked.items()}
    load({name: loaded(rows) for name, rows in checked.items()} | quarantined, buckets)

    counts = {}
    for name, rows in checked.items():
        row = rows.agg(F.count(F.lit(1)), F.count_if(F.size("reasons") == 0)).first()
        counts[name] = (row[0], row[1], row[0] - row[1])
    return spark.createDataFrame([(name, *counts[name.removesuffix("_opt")]) for name in WAREHOUSE_TABLES],
                                 "table_name string, built_rows long, loaded_rows long, quarantined_rows long")
