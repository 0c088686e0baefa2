"""From raw documents to packed training sequences, one filtering step after the other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.llm import decontamination, exact_duplicates, language_id, near_duplicates, packing
from quillstone.llm.jobs import tokenizer
from quillstone.llm.text import hand_over_in_small_batches, settled, stored
from quillstone.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows with a key of their own, ``row``: the number of their file and their place in it.

    A file's rows never change places, so keys stay the same however often rows are read.
    """
    hand_over_in_small_batches(spark)
    if not docs.inputFiles():
        docs = stored(docs.select(*COLUMNS), "keyed-documents")
    file = F.col("_metadata.file_path").alias("file")
    # One row for each file.
    files = sorted(r.file for r in docs.select(file).distinct().collect())
    numbers = spark.createDataFrame([(name, k << 40) for k, name in enumerate(files)], "file string, first long")
    return (docs.select(*COLUMNS, file, F.col("_metadata.row_index").alias("place")).join(F.broadcast(numbers), "file")
            .select(*COLUMNS, (F.col("first") + F.col("place")).alias("row")))


def texts(rows: DataFrame) -> DataFrame:
    """Keys and texts of keyed rows, for operators that tell documents apart by doc_id."""
    return rows.select(F.col("row").alias("doc_id"), "text")


def without(rows: DataFrame, find: Callable[[], DataFrame]) -> DataFrame:
    """The keyed rows whose key isn't among the doc_id that ``find`` returns."""
    found = settled(rows.sparkSession, lambda: find().select(F.col("doc_id").alias("row")).distinct(), "dropped-rows")
    return rows.join(found.hint("merge"), "row", "left_anti").select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and texts in none of the languages that the labels name.

    Languages are learned from four fifths of the labelled texts.  The others show
    how well texts of each length fit their language.
    """
    hand_over_in_small_batches(spark)
    docs = docs.select(*COLUMNS)
    unseen = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    languages = language_id.language_vectors(docs.where(~unseen))
    usual = language_id.usual_matches(docs.where(unseen), languages)
    rejected = (F.col("lang_pred") == language_id.UNKNOWN) | language_id.unlike_known_languages(usual)
    return language_id.identify(docs, languages).where(~rejected).select(*COLUMNS)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = keyed(spark, docs)
    return without(rows, lambda: exact_duplicates.exact_duplicates(texts(rows)).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    rows = keyed(spark, docs)
    return without(rows, lambda: near_duplicates.near_duplicates(texts(rows)).where("NOT kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with passages of benchmark items."""
    rows, items = keyed(spark, docs), read_table(spark, root, "benchmark")
    return without(rows, lambda: decontamination.find_items(texts(rows), items))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    hand_over_in_small_batches(spark)
    return packing.pack(docs, tokenizer("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a data root; each stage's rows are stored before the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace('_', '-')}")
    return docs
