"""Log jobs against DuckDB statements of the same results, plus hand-checked edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from quillstone.jobs import logs as jobs
from quillstone.operators import logs as ops
from quillstone.session import fresh_dir
from quillstone.sources.tables import LOG_SCHEMA

PAIRS = [
    (jobs.log_count_since, ops.LOG_COUNT_SINCE_SQL),
    (jobs.log_error_count_since, ops.LOG_ERROR_COUNT_SINCE_SQL),
    (jobs.log_error_count_after, ops.LOG_ERROR_COUNT_AFTER_SQL),
    (jobs.log_count_by_level, ops.LOG_COUNT_BY_LEVEL_SQL),
    (jobs.log_count_by_day, ops.LOG_COUNT_BY_DAY_SQL),
    (jobs.log_errors_by_month_day, ops.LOG_ERRORS_BY_MONTH_DAY_SQL),
    (jobs.log_counts_by_level_normalized, ops.LOG_COUNTS_BY_LEVEL_NORMALIZED_SQL),
    (jobs.log_hourly_level_counts, ops.LOG_HOURLY_LEVEL_COUNTS_SQL),
    (jobs.log_daily_error_rate, ops.LOG_DAILY_ERROR_RATE_SQL),
    (jobs.log_error_running_total, ops.LOG_ERROR_RUNNING_TOTAL_SQL),
    (jobs.log_level_month_rollup, ops.LOG_LEVEL_MONTH_ROLLUP_SQL),
    (jobs.log_silent_gaps, ops.LOG_SILENT_GAPS_SQL),
    (jobs.log_top_messages, ops.LOG_TOP_MESSAGES_SQL),
    (jobs.log_message_templates, ops.LOG_MESSAGE_TEMPLATES_SQL),
    (jobs.log_duplicate_lines, ops.LOG_DUPLICATE_LINES_SQL),
    (jobs.log_null_profile, ops.LOG_NULL_PROFILE_SQL),
    (jobs.log_day_over_day_change, ops.LOG_DAY_OVER_DAY_CHANGE_SQL),
    (jobs.log_error_burst_days, ops.LOG_ERROR_BURST_DAYS_SQL),
    (jobs.log_anomaly_days, ops.LOG_ANOMALY_DAYS_SQL),
    (jobs.log_message_length_by_level, ops.LOG_MESSAGE_LENGTH_BY_LEVEL_SQL),
    (jobs.log_out_of_span_rows, ops.LOG_OUT_OF_SPAN_ROWS_SQL),
    (jobs.log_weekday_hour_heatmap, ops.LOG_WEEKDAY_HOUR_HEATMAP_SQL),
    (jobs.log_distinct_messages_by_level, ops.LOG_DISTINCT_MESSAGES_BY_LEVEL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_duckdb(spark, job, sql, scale):
    root = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck(root), sql))


def test_ordered_results(spark, mid_root):
    by_level = [r.message_count for r in jobs.log_count_by_level(spark, mid_root).collect()]
    assert by_level == sorted(by_level, reverse=True)
    rows = jobs.log_errors_by_month_day(spark, mid_root).collect()
    keys = [(r.month, -r.error_count) for r in rows]
    assert keys == sorted(keys)


def _edge_logs(spark):
    # Made-up rows pinning the cutoffs, level case and NULL handling.
    rows = [
        ("2024-06-30 23:59:59", "INFO", "a"),
        ("2024-07-01 00:00:00", "INFO", "b"),
        ("2024-07-01 08:00:00", "WARNING", None),
        ("2024-08-31 00:00:00", "ERROR", "c"),
        ("2024-08-31 12:00:00", "ERROR", "d"),
        ("2024-09-01 00:00:00", "ERROR", "e"),
        ("2024-09-02 01:00:00", "ERROR", "f"),
        ("2024-09-02 02:00:00", "ERROR", "g"),
        ("2024-10-01 00:00:00", "ERROR", None),
        ("2024-10-01 05:00:00", "error", "h"),
        (None, "INFO", "i"),
    ]
    parsed = [
        (dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc) if t else None, lv, m)
        for t, lv, m in rows
    ]
    return spark.createDataFrame(parsed, LOG_SCHEMA)


def test_edge_counts(spark):
    logs = _edge_logs(spark)
    assert ops.count_since(logs).first()[0] == 5
    assert ops.error_count_since(logs).first()[0] == 4
    assert ops.error_count_after(logs).first()[0] == 5
    by_level = {r.level: r.message_count for r in ops.count_by_level(logs).collect()}
    assert by_level == {"ERROR": 5, "INFO": 1, "error": 1, "WARNING": 0}
    by_day = {str(r.date): r.message_count for r in ops.count_by_day(logs).collect()}
    assert by_day == {"2024-07-01": 1, "2024-08-31": 2, "2024-09-01": 1,
                      "2024-09-02": 2, "2024-10-01": 1}
    errors = [(str(r.date), r.error_count) for r in ops.errors_by_month_day(logs).collect()]
    assert errors == [("2024-09-02", 2), ("2024-09-01", 1), ("2024-10-01", 0)]


def test_edge_pivot(spark):
    logs = _edge_logs(spark)
    months = ["2024-06", "2024-07", "2024-08", "2024-09", "2024-10"]
    got = {r["level"]: [r[m] for m in months]
           for r in ops.level_month_pivot(logs.where(F.col("timestamp").isNotNull()),
                                          months).collect()}
    assert got == {
        "ERROR": [None, None, 2, 3, 0],
        "INFO": [1, 1, None, None, None],
        "WARNING": [None, 0, None, None, None],
        "error": [None, None, None, None, 1],
    }


def test_late_arrivals_block_boundaries(spark):
    # Made-up rows: the third and fifth rows arrive after newer ones.
    stamps = ["2024-01-01 00:00:00", "2024-01-01 01:00:00", "2024-01-01 00:30:00",
              "2024-01-01 02:00:00", "2024-01-01 01:59:00", "2024-01-01 03:00:00"]
    rows = [(dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc), "INFO", f"m{i}")
            for i, s in enumerate(stamps)]
    path = fresh_dir(spark, "late-arrivals-test")
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(path)
    logs = spark.read.parquet(path)
    for block in (1, 2, 4, 100):
        got = sorted((r.message, r.late_seconds)
                     for r in ops.late_arrivals(logs, block_rows=block).collect())
        assert got == [("m2", 1800.0), ("m4", 60.0)]


@pytest.mark.parametrize("span", [None, ("2024-01-01", "2025-01-01")])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_arrivals_match_running_maximum(spark, scale, span):
    root = data_dir(scale)
    logs = spark.read.parquet(f"{root}/app_logs.parquet")
    ordered = (logs.select("timestamp", "level", "message",
                           F.col("_metadata.row_index").alias("i"))
               .orderBy("i").collect())
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    newest, expected = None, []
    for r in ordered:
        ts = r.timestamp
        if ts is None:
            continue
        if newest is not None and newest > ts:
            expected.append((r.i, (newest - ts).total_seconds()))
        if span is None or start <= ts.astimezone(dt.timezone.utc) < end:
            newest = ts if newest is None or ts > newest else newest
    got = sorted((r.row_index, round(r.late_seconds, 6))
                 for r in ops.late_arrivals(logs, block_rows=997, span=span).collect())
    assert got == sorted((i, round(s, 6)) for i, s in expected)
