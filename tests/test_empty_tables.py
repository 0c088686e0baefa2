"""Every job runs, and returns its usual columns, when the raw tables are empty."""

from __future__ import annotations

import inspect

import pytest

from conftest import data_dir
from quillstone.jobs import logs, streams, timesheets, warehouse
from quillstone.session import fresh_dir
from quillstone.sources.csv_files import write_csv_folder

JOBS = [(name, fn) for module in (warehouse, timesheets, logs, streams)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_")
        and "root" in inspect.signature(fn).parameters]


@pytest.fixture(scope="module")
def roots(spark):
    empty = fresh_dir(spark, "empty-tables")
    for name in ("app_logs", "time_entries", "allocations", "export_files"):
        source = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        source.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return empty, data_dir("sf0.001")


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_on_empty_tables(spark, roots, name, job):
    empty, small = roots
    result = job(spark, empty)
    result.write.format("noop").mode("overwrite").save()
    if name != "log_level_month_pivot":
        assert result.columns == job(spark, small).columns


def test_log_report_on_empty_csv(spark, roots):
    reports = []
    for root in roots:
        path = fresh_dir(spark, "log-csv")
        write_csv_folder(spark.read.parquet(f"{root}/app_logs.parquet"), path)
        reports.append(logs.log_report_from_csv(spark, path))
    empty, small = reports
    empty.write.format("noop").mode("overwrite").save()
    assert empty.columns == small.columns
