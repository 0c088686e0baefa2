"""Families of log messages that go beyond number masking.

Messages are first reduced to number-masked templates.  Two templates with the
same number of words that differ in exactly one word position belong to one
family, and families are closed transitively: the variants of a template (the
template with one word replaced by a wildcard) are the groups of a bipartite
graph, and the families are its connected components, found by iterated
minimum-label propagation until no label changes.

Only templates of at least ``min_words`` words take part in linking, so short
texts such as single words are not all merged through their wildcard.  Every
step is a join or a hash aggregate over distinct templates and their words; no
pairs of templates are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.operators.graph import member_components
from quillstone.operators.logs import message_template
from quillstone.session import checkpointed

WILDCARD = "<*>"


def message_families(logs: DataFrame, min_words: int = 2) -> DataFrame:
    """One row per template: its family, the family's pattern and row counts.

    Columns: template, words, row_count, family (smallest template of the
    family), family_templates, family_rows, pattern (the family's common
    words with differing positions shown as ``<*>``).

    Templates are referred to by a 64-bit hash id in the per-word and
    per-variant rows, so those rows stay small however long a template is.
    """
    # A template with position i wildcarded is identified by the XOR of the
    # position-salted hashes of all its other words: the XOR over all words,
    # with word i's hash XOR-ed out again.  Every variant key costs O(1), so
    # long multi-line templates stay linear in their length.  The distinct
    # templates are checkpointed once, since every later step reads them.
    tokens = F.split(F.col("template"), r"\s+")
    word_hashes = F.transform("tokens", lambda t, i: F.xxhash64(t, i))
    templates = checkpointed(
        logs.where(F.col("message").isNotNull())
        .groupBy("message").agg(F.count(F.lit(1)).alias("rows"))
        .groupBy(message_template("message").alias("template"))
        .agg(F.sum("rows").alias("row_count"))
        .select("template", "row_count", tokens.alias("tokens"),
                F.xxhash64("template").alias("tid"))
        .select("*", F.size("tokens").alias("words"), word_hashes.alias("hashes"))
        .withColumn("total", F.aggregate("hashes", F.lit(0).cast("long"),
                                         lambda acc, h: acc.bitwiseXOR(h))))
    variants = (templates.where(F.col("words") >= min_words)
                .select("tid", "words", F.posexplode(
                    F.transform("hashes", lambda h: F.col("total").bitwiseXOR(h)))
                    .alias("pos", "rest")))
    alone = templates.select("tid", F.lit(-1).alias("words"), F.lit(-1).alias("pos"),
                             F.col("tid").alias("rest"))
    links = variants.unionByName(alone)
    families = member_components(links, "tid", ["words", "pos", "rest"]).drop("component_size")
    members = (templates.select("tid", "template", "words", "row_count")
               .join(families, "tid"))
    names = members.groupBy("component").agg(F.min("template").alias("family"),
                                             F.count(F.lit(1)).alias("family_templates"),
                                             F.sum("row_count").alias("family_rows"))
    positions = templates.select("tid", F.posexplode("tokens").alias("pos", "token"))
    shape = (positions.join(members.select("tid", "component"), "tid")
             .groupBy("component", "pos")
             .agg(F.min("token").alias("token"), F.count_distinct("token").alias("kinds")))
    word = F.when(F.col("kinds") == 1, F.col("token")).otherwise(F.lit(WILDCARD))
    pattern = (shape.groupBy("component")
               .agg(F.array_join(F.transform(
                   F.array_sort(F.collect_list(F.struct("pos", word.alias("t")))),
                   lambda x: x["t"]), " ").alias("pattern")))
    return (members.join(names, "component").join(pattern, "component")
            .select("template", "words", "row_count", "family", "family_templates",
                    "family_rows", "pattern"))
