"""Stored layouts of the log table: a month-partitioned table and a lossless CSV folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.plans.storage import month_partitioned_table
from quillstone.session import fresh_dir
from quillstone.sources.csv_files import read_csv_folder, write_csv_folder
from quillstone.sources.tables import LOG_SCHEMA


def with_month_key(logs: DataFrame) -> DataFrame:
    """The log rows plus ``month`` = 'yyyy-MM' of the UTC timestamp (NULL for NULL stamps)."""
    return logs.withColumn("month", F.date_format("timestamp", "yyyy-MM"))


def write_logs_by_month(logs: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` with the log rows partitioned by month; return rows per stored month.

    A filter on ``month`` over the stored table reads only the matching
    partition folders (partition pruning), so a monthly report never lists or
    opens the other months' files.
    """
    stored = month_partitioned_table(with_month_key(logs), table)
    return stored.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))


def export_logs_csv(logs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the logs as a header CSV folder and return the rows read back from it.

    Without a path, a new folder below the shared checkpoint folder is used.
    """
    target = path or fresh_dir(logs.sparkSession, "logs-csv")
    write_csv_folder(logs.select("timestamp", "level", "message"), target)
    return read_csv_folder(logs.sparkSession, target, LOG_SCHEMA)


WRITE_LOGS_BY_MONTH_SQL = """
SELECT strftime(timezone('UTC', "timestamp"), '%Y-%m') AS month, count(*) AS row_count
FROM app_logs GROUP BY 1
"""

EXPORT_LOGS_CSV_SQL = """
SELECT "timestamp", level, message FROM app_logs
"""
