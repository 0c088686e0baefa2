"""Exact duplicates by deterministic block naming.

Texts are compared without white space (``[\\x20\\x09-\\x0D]``).  Blocks of equal
size are sorted, and each distinct block gets an integer name; then neighbouring
names are paired and the pairs are named in the same way, until one name is left
for each document.  Equal names mean equal texts: names are given by comparing
blocks, so nothing can collide.

The first block and the size of a text are named first.  A document that shares
them with no other has no duplicate; only the others are named to the end.

Null texts count as empty; all empty texts are equal.  Of rows that repeat both
id and text every one is returned, as kept if that id stays.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstone.llm.text import stored

SPACES = " \t\n\x0b\f\r"

#: Size of a block in bytes.
BLOCK = 4096

#: Bytes of the first block that are named before all else.
HEAD = 48


def without_spaces(text: str) -> Column:
    """The text's bytes without white space."""
    bare = F.coalesce(F.col(text), F.lit(""))
    for space in SPACES:
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return bare.cast("binary")


def with_names(rows: DataFrame, values: list[str], name: str) -> DataFrame:
    """Replace ``values`` by an integer, the place of their combination among all in order."""
    distinct = rows.select(*values).distinct()
    names = stored(distinct.repartitionByRange(*values).sortWithinPartitions(*values)
                   .select(*values, F.monotonically_increasing_id().alias(name)), "block-names")
    return rows.join(names, values).drop(*values)


def name_documents(docs: DataFrame) -> DataFrame:
    """(row, identity) for ``docs`` (row, bytes): equal identities mean equal bytes."""
    size = F.octet_length("bytes")
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(size / BLOCK).cast("int") - 1))
    blocks = (docs.select("row", "bytes", F.explode(starts).alias("place"))
              .select("row", "place", F.substring("bytes", F.col("place") * BLOCK + 1, F.lit(BLOCK)).alias("block")))
    names = stored(with_names(stored(blocks, "text-blocks"), ["block"], "name"), "named-blocks")
    longest = names.agg(F.max("place")).first()[0] or 0
    for _ in range(math.ceil(math.log2(longest + 1))):
        odd = F.col("place") % 2 == 1
        pairs = (names.groupBy("row", F.floor(F.col("place") / 2).alias("place"))
                 .agg(F.max(F.when(~odd, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("right")))
        names = stored(with_names(pairs, ["left", "right"], "name"), "named-pairs")
    return names.select("row", F.col("name").alias("identity"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (doc_id, text).

    The row with the most code points before white space was removed stays, of
    several the one with the smallest doc_id.  Returns doc_id, keep_id,
    group_size, kept and text_sha256 (of the text without white space).
    """
    source = docs.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text")).alias("row"))
    bare = without_spaces("text")
    rows = stored(source.select(
        "doc_id", "row", F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"),
        F.octet_length(bare).alias("size"), F.substring(bare, F.lit(1), F.lit(HEAD)).alias("head"),
        F.sha2(bare, 256).alias("text_sha256")), "document-heads")

    heads = rows.groupBy("size", "head").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    heads = stored(heads.select("size", "head"), "repeated-heads")
    open_rows = stored(rows.join(heads, ["size", "head"], "left_semi")
                       .select("row", "doc_id", "chars"), "open-documents")
    texts = (source.join(open_rows.select("row").distinct().hint("merge"), "row", "left_semi")
             .dropDuplicates(["row"]).select("row", without_spaces("text").alias("bytes")))
    named = open_rows.join(name_documents(texts), "row")
    named = stored(named, "document-names")
    groups = stored(named.groupBy("identity").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("chars")).alias("chars"), "doc_id")).alias("first"))
        .where("group_size > 1").select("identity", "group_size", F.col("first.doc_id").alias("keep_id")),
        "document-groups")
    members = named.join(groups, "identity").select("row", "group_size", "keep_id").distinct()
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (rows.join(members, "row", "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))
