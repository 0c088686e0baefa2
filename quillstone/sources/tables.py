"""Reading the four raw tables, and their declared schemas.

A data root is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``).  Reads are lazy, so Catalyst pushes filters and
column pruning into the Parquet scan of every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("level", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)

TIME_ENTRY_COLUMNS = ["client", "project", "name", "task", "date", "hours", "note", "billable"]
TIME_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("client", T.StringType(), True),
        T.StructField("project", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("task", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("hours", T.DoubleType(), True),
        T.StructField("note", T.StringType(), True),
        T.StructField("billable", T.StringType(), True),
    ]
)

ALLOCATION_COLUMNS = [
    "client", "project", "role", "name", "task", "start_date", "end_date", "estimated_hours",
]
ALLOCATION_SCHEMA = T.StructType(
    [
        T.StructField("client", T.StringType(), True),
        T.StructField("project", T.StringType(), True),
        T.StructField("role", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("task", T.StringType(), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("estimated_hours", T.DoubleType(), True),
    ]
)

EXPORT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)


def table_path(root: str, name: str) -> str:
    """Path of one table under a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A pattern for one table's path that a file stream accepts for a file and for a folder."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one Parquet table from a data root."""
    return spark.read.parquet(table_path(root, name))


def read_logs(spark: SparkSession, root: str) -> DataFrame:
    """The application log table (timestamp, level, message)."""
    return read_table(spark, root, "app_logs")


def read_time_entries(spark: SparkSession, root: str) -> DataFrame:
    """The raw time-entry table."""
    return read_table(spark, root, "time_entries")


def read_allocations(spark: SparkSession, root: str) -> DataFrame:
    """The raw staffing-allocation table."""
    return read_table(spark, root, "allocations")


def read_export_files(spark: SparkSession, root: str) -> DataFrame:
    """The drop-folder table (file_name, modified_at, body)."""
    return read_table(spark, root, "export_files")
