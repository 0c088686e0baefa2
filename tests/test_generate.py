"""The synthetic log generator: size, span, level shares and partition independence."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from quillstone.plans.log_report import log_report
from quillstone.sources.generate import LEVELS, generate_logs


def test_rows_span_and_levels(spark):
    logs = generate_logs(spark, 30_000, seed=5)
    rows = logs.collect()
    assert len(rows) == 30_000
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    assert all(start <= r.timestamp.astimezone(dt.timezone.utc) < end for r in rows)
    shares = Counter(r.level for r in rows)
    assert set(shares) == set(LEVELS)
    assert all(abs(n / 30_000 - 1 / 3) < 0.02 for n in shares.values())
    assert all(r.message.endswith(".") and 4 <= len(r.message[:-1].split()) <= 10 for r in rows)


def test_independent_of_partitioning(spark):
    one = generate_logs(spark, 5_000, seed=9, partitions=1)
    many = generate_logs(spark, 5_000, seed=9, partitions=7)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    other = generate_logs(spark, 5_000, seed=10)
    assert other.exceptAll(one).count() > 0


def test_report_runs_on_generated_rows(spark):
    results = {r.result for r in log_report(generate_logs(spark, 20_000, seed=1)).collect()}
    assert results == {"log_count", "error_count", "count_by_level", "count_by_day",
                       "errors_by_month_day", "level_month"}
