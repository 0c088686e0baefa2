"""Column helpers against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib

from quillstone.functions import columns as C

# Made-up texts with padding, accents, Japanese, an emoji and missing-value tokens.
TEXTS = ["Ana X", "Ana X ", " ana x", "Zoë", "ユーザー", "ok ✅", "", "N/A", "null", "  ",
         "a\tb\n", "x" * 260 + "   "]


def test_md5_matches_hashlib(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS] + [(None,)], "t string")
    got = {r.t: r.k for r in df.select("t", C.md5_key("t").alias("k")).collect()}
    for t in TEXTS:
        assert got[t] == hashlib.md5(t.encode("utf-8")).hexdigest()
    assert got[None] is None


def test_text_cleaning(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    rows = df.select("t", C.null_missing_tokens("t").alias("n"), C.trimmed_length("t").alias("l"),
                     C.strip_ws("t").alias("s"), C.level_key("t").alias("k")).collect()
    for r in rows:
        assert r.n == (None if r.t == "" or r.t in C.MISSING_TOKENS else r.t)
        assert r.l == len(r.t.rstrip(" "))
        assert r.s == r.t.strip(C.WHITESPACE)
        assert r.k == r.t.strip(C.WHITESPACE).upper()


def test_numbers_and_calendar(spark):
    values = [1.5, float("nan"), None, -2.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(C.nan_to_null("v")).collect()]
    assert got[0] == 1.5 and got[1] is None and got[2] is None and got[3] == -2.0
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(0, 400, 7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for r in df.select("d", C.week_start("d").alias("w"), C.month_of("d").alias("m")).collect():
        assert r.w == r.d - dt.timedelta(days=r.d.weekday())
        assert r.m == r.d.replace(day=1)
