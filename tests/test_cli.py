"""The command-line runner finds jobs by name and writes their results."""

from __future__ import annotations

from quillstone.__main__ import find_job, main
from quillstone.jobs import warehouse
from quillstone.session import fresh_dir


def test_find_job():
    assert find_job("hours_report") is warehouse.hours_report
    assert find_job("no_such_job") is None
    assert find_job("_inputs") is None


def test_main_writes_parquet(spark, small_root):
    out = fresh_dir(spark, "cli-output")
    assert main(["log_count_by_level", small_root, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["level", "message_count"]
    assert written.count() > 0
