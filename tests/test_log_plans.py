"""The combined log report (plain and tuned), month-partitioned storage and CSV round trip."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from quillstone.jobs import logs as jobs
from quillstone.plans import log_report, log_storage
from quillstone.session import fresh_dir
from quillstone.sources import csv_files
from quillstone.sources.csv_files import read_log_csv
from quillstone.sources.tables import LOG_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_duckdb_and_tuned_run(spark, scale):
    root = data_dir(scale)
    plain = spark_rows(jobs.log_report(spark, root))
    assert_same_rows(plain, duck_rows(duck(root), log_report.LOG_REPORT_SQL))
    assert_same_rows(spark_rows(jobs.log_report_tuned(spark, root)), plain)


def test_report_scans_once(spark, mid_root):
    plan = jobs.log_report(spark, mid_root)._jdf.queryExecution().executedPlan().toString()
    assert "app_logs.parquet" not in plan


def test_tuned_releases_cache(spark, mid_root):
    jobs.log_report_tuned(spark, mid_root).collect()
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_month_table_counts_and_pruning(spark, scale):
    root = data_dir(scale)
    got = spark_rows(jobs.write_logs_by_month(spark, root))
    assert_same_rows(got, duck_rows(duck(root), log_storage.WRITE_LOGS_BY_MONTH_SQL))
    one_month = spark.table("logs.app_logs_by_month").where("month = '2024-03'")
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_round_trip_is_exact(spark, scale):
    root = data_dir(scale)
    original = spark.read.parquet(f"{root}/app_logs.parquet")
    back = jobs.export_logs_csv(spark, root)
    assert back.count() == original.count()
    assert original.exceptAll(back).count() == 0
    assert back.exceptAll(original).count() == 0


def test_large_partitions_become_several_csv_files(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "FILE_BYTES", 20_000)
    # Made-up log lines, some with line breaks, all in one partition.
    logs = spark.range(0, 3000, 1, 1).selectExpr(
        "timestamp_seconds(1725000000 + id) AS timestamp", "if(id % 7 = 0, NULL, 'INFO') AS level",
        "concat('line ', id, if(id % 5 = 0, '\\nmore \"text\"', '')) AS message")
    folder = fresh_dir(spark, "csv-sizes")
    csv_files.write_csv_folder(logs, folder)
    sizes = [os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(sizes) > 3 and max(sizes) < 30_000
    assert_same_rows(spark_rows(csv_files.read_csv_folder(spark, folder, LOG_SCHEMA)), spark_rows(logs))


def test_csv_files_stay_small_where_long_messages_stand_together(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "FILE_BYTES", 1_000_000)
    # Made-up log lines: many short ones, then the long traces of one outage, all in one partition.
    logs = spark.range(0, 210_000, 1, 1).selectExpr(
        "timestamp_seconds(1725000000 + id) AS timestamp", "'ERROR' AS level",
        "if(id < 200000, concat('line ', id), rpad(concat('trace ', id, '\\n'), 2000, 'at main ')) AS message")
    folder = fresh_dir(spark, "csv-traces")
    csv_files.write_csv_folder(logs, folder)
    sizes = [os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".csv")]
    assert max(sizes) < 5_000_000
    back = csv_files.read_csv_folder(spark, folder, LOG_SCHEMA)
    assert back.count() == 210_000 and logs.exceptAll(back).count() == 0


def test_log_csv_keeps_rows_with_bad_stamps(spark):
    folder = fresh_dir(spark, "log-csv-in")
    os.makedirs(folder)
    # Made-up log lines: one unparsable stamp, one quoted multi-line message.
    with open(os.path.join(folder, "logs.csv"), "w", encoding="utf-8") as out:
        out.write('timestamp,level,message\n'
                  '2024-09-01 10:00:00,ERROR,"disk full, retry ""now""\nsecond line"\n'
                  'not-a-date,INFO,hello\n')
    rows = read_log_csv(spark, folder, LOG_SCHEMA).orderBy("level").collect()
    assert [r.level for r in rows] == ["ERROR", "INFO"]
    assert rows[0].message == 'disk full, retry "now"\nsecond line'
    assert rows[1].timestamp is None and rows[1].message == "hello"
