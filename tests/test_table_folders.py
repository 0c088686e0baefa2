"""Jobs over tables stored as folders of part files, run twice, and over shifted years."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from quillstone.functions.columns import trimmed_length
from quillstone.jobs import streams
from quillstone.operators.logs import late_arrivals


@pytest.fixture(scope="module")
def part_root(spark, small_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("part-files"))
    for name in ("app_logs", "export_files"):
        spark.read.parquet(f"{small_root}/{name}.parquet").repartition(4).write.parquet(
            f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", ["stream_log_level_counts", "stream_error_counts_by_window",
                                  "stream_export_ingest", "upsert_daily_log_counts"])
def test_part_files_give_what_one_file_gives_and_reruns_agree(spark, small_root, part_root, name):
    job = getattr(streams, name)
    expected = spark_rows(job(spark, small_root))
    assert expected
    assert_same_rows(spark_rows(job(spark, part_root)), expected)
    databases = [d.name for d in spark.catalog.listDatabases()]
    tables = {t.name for d in databases for t in spark.catalog.listTables(d)}
    assert_same_rows(spark_rows(job(spark, part_root)), expected)
    assert tables == {t.name for d in databases for t in spark.catalog.listTables(d)}


def test_watermark_counts_rows_of_every_part_file(spark, part_root):
    assert streams.stream_errors_with_watermark(spark, part_root).count() > 0


def test_late_rows_do_not_depend_on_the_year(spark, small_root, tmp_path):
    logs = spark.read.parquet(f"{small_root}/app_logs.parquet")
    moved = str(tmp_path / "moved.parquet")
    (logs.coalesce(1).withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 366 DAYS"))
     .write.parquet(moved))
    count = late_arrivals(logs).count()
    assert 0 < count == late_arrivals(spark.read.parquet(moved)).count()


def test_only_trailing_spaces_are_left_out_of_a_length(spark):
    texts = spark.createDataFrame([("ab   ",), ("ab   \n",), ("  ab",)], "t string")
    assert [r[0] for r in texts.select(trimmed_length("t")).collect()] == [2, 6, 4]
