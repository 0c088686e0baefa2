"""Keyed merges into stored tables: daily log counts and the latest allocation per key.

Parquet tables have no MERGE statement, so each merge is written as Spark
operations whose rerun is harmless:

* daily log counts live in a table partitioned by month; a batch of whole days
  overwrites its months' partitions (dynamic partition overwrite), so
  reprocessing a day replaces its counts and leaves other days as they were;
* the latest allocation per (client, project, name, task) is the record with
  the greatest arrival order (file modification time, file name, line), chosen
  with ``max_by`` over the stored rows plus the new records.  ``max_by`` is a
  partial aggregate, so a key with many records is reduced before the
  shuffle.  Applying the same file twice yields the same winners.  The merged
  rows are written as a new version of the table before the table is pointed
  at it, so a failed merge leaves the previous state intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.functions.columns import day_of, month_of
from quillstone.plans.storage import publish_version, replace_partitions
from quillstone.session import checkpointed

ALLOCATION_KEY = ["client", "project", "name", "task"]
ALLOCATION_VALUES = ["role", "start_date", "end_date", "estimated_hours"]
LATEST_COLUMNS = ALLOCATION_KEY + ALLOCATION_VALUES + ["source_file", "source_line"]


def daily_level_counts(logs: DataFrame) -> DataFrame:
    """(date, level, row_count) for rows with a timestamp."""
    return (logs.where(F.col("timestamp").isNotNull())
            .groupBy(day_of("timestamp").alias("date"), "level")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("level", "row_count", "date"))


def replace_days(days: DataFrame, table: str) -> DataFrame:
    """Put rows of whole days (``date``) in place of those that ``table`` has for these days.

    The table is partitioned by month.  Only the months of the given days are
    written, their other days again beside the new ones.
    """
    spark = days.sparkSession
    days = checkpointed(days.withColumn("month", month_of("date")))
    if spark.catalog.tableExists(table):
        stored = spark.table(table).select(*days.columns)
        days = checkpointed(days.unionByName(
            stored.join(days.select("month").distinct(), "month", "left_semi")
            .join(days.select("date").distinct(), "date", "left_anti").select(*days.columns)))
    return replace_partitions(days.repartition("month"), table, ["month"])


def merge_daily_counts(day_batch: DataFrame, table: str) -> DataFrame:
    """Merge a batch of whole days of log rows into the per-day, per-level count table."""
    return replace_days(daily_level_counts(day_batch), table)


def allocation_records(parsed: DataFrame) -> DataFrame:
    """Parsed allocation export rows as merge records with their arrival order."""
    return parsed.select(*ALLOCATION_KEY, *ALLOCATION_VALUES,
                         F.col("file_name").alias("source_file"),
                         F.col("line_no").alias("source_line"),
                         F.col("modified_at").alias("source_modified_at"))


def merge_latest_allocations(records: DataFrame, table: str) -> DataFrame:
    """Upsert allocation records into ``table``: per key, the last record to arrive wins."""
    spark = records.sparkSession
    incoming = records
    if spark.catalog.tableExists(table):
        incoming = spark.table(table).select(*records.columns).unionByName(records)
    order = F.struct("source_modified_at", "source_file", "source_line")
    row = F.struct(*[c for c in records.columns if c not in ALLOCATION_KEY])
    latest = (incoming.groupBy(*ALLOCATION_KEY).agg(F.max_by(row, order).alias("r"))
              .select(*ALLOCATION_KEY, "r.*"))
    return publish_version(latest, table)


UPSERT_DAILY_LOG_COUNTS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, level, count(*) AS row_count
FROM app_logs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""
