"""Word shares by source against DuckDB, and the counting of terms of every length."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pytest

from conftest import assert_same_rows, data_dir, spark_rows
from quillstone.llm import jobs
from quillstone.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence, term_counts

SCHEMA = "text string, lang string, source string, term string, n long, value long, rank int"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_sources_match_duckdb(spark, scale):
    root = data_dir(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
    assert_same_rows(spark_rows(jobs.divergent_sources(spark, root)), con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def test_terms_of_every_length_are_counted(spark):
    # Made-up terms on both sides of each bucket's bounds, some alike but for their last letter.
    words = [letter * size + end for size in (1, 6, 7, 8, 14, 15, 16, 17, 40) for letter in "aZé語" for end in ("", "b")]
    texts = [" ".join(words), "-".join(words[::3]), "x" * 70_000, None, "", "12 [\\]^_`{|}~@", words[5] + "\x00" + words[5]]
    rows = [(text, "l" if k % 2 else "m", "s") for k, text in enumerate(texts)]
    counts, docs = Counter(), Counter()
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts.update((lang, source, term) for term in found)
        docs.update((lang, source, term) for term in set(found))
    got = term_counts(spark.createDataFrame(rows, "text string, lang string, source string").coalesce(1)).collect()
    assert {tuple(r)[:3]: (r.n, r.docs) for r in got} == {k: (n, docs[k]) for k, n in counts.items()}


def test_neighbouring_texts_are_not_joined(spark):
    rows = spark.createDataFrame([("ab", "", ""), ("cd", "", ""), ("", "", ""), ("ef", "", "")], "text string, lang string, source string")
    assert {r.term for r in term_counts(rows.coalesce(1)).collect()} == {"ab", "cd", "ef"}


def test_rare_terms_nulls_and_empty_tables(spark):
    # The further columns are named like results, which they must not disturb.
    rows = [("one two", None, "a", "t", 1, 2, 3), (None, None, "b", "t", 1, 2, 3), ("x", "de", None, None, None, None, None)]
    got = {tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("", "a", "pair", "b", 0, 1), ("", "b", "pair", "a", 0, 1)}
    got = {tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA), least_docs=1).collect()}
    # Two terms: each has a share of (1 + 5) / (2 + 10) in source a, and of 5 / 10 in source b.
    assert got == {("", "a", "pair", "b", 0, 1), ("", "b", "pair", "a", 0, 1)}
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
