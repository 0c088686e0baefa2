"""Runnable jobs over the text tables of a data root, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.llm import (
    backoff_model,
    best_fit,
    chat_format,
    decontamination,
    exact_duplicates,
    language_id,
    near_duplicates,
    packing,
    source_divergence,
    token_files,
    toxicity,
    web_archive,
)
from quillstone.llm.text import id_remainder
from quillstone.sources.tables import read_table


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and describe what reading them back gives."""
    folder = token_files.write_token_files(
        read_table(spark, root, "documents"), tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens with an even mixture of sources."""
    pieces = packing.pack(read_table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, root, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    languages = language_id.language_vectors(docs.where(~held_out))
    return (language_id.identify(docs, languages, "doc_id")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_duplicates.exact_duplicates(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, look each one's URL up in the index and read the records back."""
    pages = read_table(spark, root, "pages")
    folder = web_archive.write_archive(pages)
    return (web_archive.read_archive(pages, folder, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations as a prefix tree and describe what reading them back gives."""
    path = tokenizer("byte_bpe_50k.json")
    return chat_format.conversation_digests(chat_format.format_conversations(conversations, path), path)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with that item."""
    return decontamination.find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = id_remainder("doc_id", 3) == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "toxic_for_language")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share four fifths of their pairs of neighbouring words."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), size=2, percent=80)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, root, "documents")
    held_out = id_remainder("doc_id", 10) == 0
    blocks = backoff_model.numbered(docs, learned=~held_out)
    model = backoff_model.fit(blocks)
    return backoff_model.score(blocks, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ in their words, and in which ones most."""
    return source_divergence.source_divergence(read_table(spark, root, "documents"))


def densely_packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as possible, cutting only longer ones."""
    pieces = best_fit.pack_best_fit(read_table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
