"""Streaming jobs and keyed merges: final state, restarts and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from quillstone.jobs import streams as jobs
from quillstone.plans import merges
from quillstone.session import fresh_dir
from quillstone.streaming import log_streams


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_aggregates_match_duckdb(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    assert_same_rows(spark_rows(jobs.stream_log_level_counts(spark, root)),
                     duck_rows(con, log_streams.STREAM_LOG_LEVEL_COUNTS_SQL))
    assert_same_rows(spark_rows(jobs.stream_error_counts_by_window(spark, root)),
                     duck_rows(con, log_streams.STREAM_ERROR_COUNTS_BY_WINDOW_SQL))
    assert_same_rows(spark_rows(jobs.upsert_daily_log_counts(spark, root)),
                     duck_rows(con, merges.UPSERT_DAILY_LOG_COUNTS_SQL))


def _split_logs(spark, root, parts):
    folder = fresh_dir(spark, "log-parts")
    logs = spark.read.parquet(f"{root}/app_logs.parquet")
    pieces = logs.randomSplit([1.0] * parts, seed=3)
    return folder, pieces


def test_restart_counts_every_row_once(spark, mid_root):
    folder, pieces = _split_logs(spark, mid_root, 4)
    checkpoint = fresh_dir(spark, "level-counts-restart")
    table = "stream.level_counts_restart"
    for i, piece in enumerate(pieces):
        piece.write.parquet(f"{folder}/part{i}")
        if i in (1, 3):
            stream = log_streams.read_log_stream(spark, f"{folder}/*", files_per_batch=1)
            log_streams.publish_complete(log_streams.level_counts(stream), table,
                                         checkpoint).awaitTermination()
    expected = duck_rows(duck(mid_root), log_streams.STREAM_LOG_LEVEL_COUNTS_SQL)
    spark.catalog.refreshTable(table)
    assert_same_rows(spark_rows(spark.table(table)), expected)


def test_watermark_keeps_only_closed_windows(spark, mid_root):
    final = {(r.window_start, r.error_count)
             for r in jobs.stream_errors_with_watermark(spark, mid_root).collect()}
    every = {(r.window_start, r.error_count)
             for r in jobs.stream_error_counts_by_window(spark, mid_root).collect()}
    assert final and final <= every


def test_rerunning_a_day_replaces_it(spark, mid_root):
    logs = spark.read.parquet(f"{mid_root}/app_logs.parquet")
    table = "stream.daily_counts_rerun"
    merges.merge_daily_counts(logs, table)
    before = sorted(spark_rows(spark.table(table)), key=str)
    one_day = logs.where(F.to_date("timestamp") == F.lit(dt.date(2024, 3, 5)))
    merges.merge_daily_counts(one_day, table)
    merges.merge_daily_counts(one_day, table)
    assert sorted(spark_rows(spark.table(table)), key=str) == before


def test_watermark_drops_rows_later_than_the_limit(spark):
    folder = fresh_dir(spark, "watermark-input")
    utc = dt.timezone.utc
    # Made-up batches: the second holds a row older than the one-hour lateness limit.
    first = [(dt.datetime(2024, 3, 1, 10, 1, tzinfo=utc), "ERROR", "a"),
             (dt.datetime(2024, 3, 1, 12, 0, tzinfo=utc), "ERROR", "b")]
    second = [(dt.datetime(2024, 3, 1, 10, 5, tzinfo=utc), "ERROR", "too late"),
              (dt.datetime(2024, 3, 1, 11, 30, tzinfo=utc), "ERROR", "in time"),
              (dt.datetime(2024, 3, 1, 15, 0, tzinfo=utc), "ERROR", "c")]
    table = "stream.watermark_test"
    checkpoint = fresh_dir(spark, "watermark-cp")
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, "timestamp timestamp, level string, message string") \
            .coalesce(1).write.parquet(f"{folder}/b{i}")
        stream = log_streams.read_log_stream(spark, f"{folder}/*", files_per_batch=1)
        query = log_streams.publish_final_windows(
            log_streams.error_windows(stream, lateness="1 hour"), table, checkpoint)
        query.awaitTermination()
    spark.catalog.refreshTable(table)
    got = sorted((r.window_start.astimezone(utc).strftime("%H:%M"), r.error_count)
                 for r in spark.table(table).collect())
    assert got == [("10:00", 1), ("11:30", 1), ("12:00", 1)]
