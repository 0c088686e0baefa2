"""Runnable streaming and merge jobs.

Each job has one table for a data root, and keeps its progress beside it.  A
second run reads only what is new, and merges into what is stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.plans import allocation_history, daily_sketches, merges, operational
from quillstone.plans.incremental import IncrementalWarehouse
from quillstone.session import ensure_database, pin_utc
from quillstone.sources.exports import parse_route
from quillstone.sources.tables import read_allocations, read_export_files, read_logs, read_time_entries, stream_path
from quillstone.streaming import export_stream, incident_stream, log_streams, plan_stream


def _state(spark: SparkSession, table: str, root: str) -> tuple[str, str]:
    """The job's table for a data root, and the folder that keeps its progress.

    Both live in the folder of the table's database, so that progress can't
    outlive the catalog that knows the table.
    """
    database = table.split(".")[0]
    ensure_database(spark, database)
    name = f"{table}_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:10]}"
    return name, f"{spark.catalog.getDatabase(database).locationUri}/_progress/{name}"


def _finish(spark: SparkSession, query, table: str) -> DataFrame:
    """Wait for the stream to process all available input, then read its table afresh.

    The micro-batches write the table from the stream's own session, so this
    session's cached file listing of the table is refreshed first.
    """
    query.awaitTermination()
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _log_stream(spark: SparkSession, root: str) -> DataFrame:
    return log_streams.read_log_stream(pin_utc(spark), stream_path(root, "app_logs"))


def stream_log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running rows and messages per level, published after every micro-batch."""
    table, progress = _state(spark, "stream.log_level_counts", root)
    query = log_streams.publish_complete(log_streams.level_counts(_log_stream(spark, root)),
                                         table, progress)
    return _finish(spark, query, table)


def stream_error_counts_by_window(spark: SparkSession, root: str) -> DataFrame:
    """ERROR rows per ten-minute window, late rows included."""
    table, progress = _state(spark, "stream.error_windows", root)
    query = log_streams.publish_complete(log_streams.error_windows(_log_stream(spark, root)),
                                         table, progress)
    return _finish(spark, query, table)


def stream_errors_with_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Final ERROR counts per ten-minute window once an hour of lateness has passed."""
    table, progress = _state(spark, "stream.final_error_windows", root)
    stream = log_streams.error_windows(_log_stream(spark, root), lateness="1 hour")
    query = log_streams.publish_final_windows(stream, table, progress)
    return _finish(spark, query, table).drop("batch_id")


def stream_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Time-entry exports ingested file by file, each routed file exactly once."""
    table, progress = _state(spark, "raw.time_entries_stream", root)
    ledger, _ = _state(spark, "raw.ingested_files", root)
    files = export_stream.read_export_listing_stream(pin_utc(spark), stream_path(root, "export_files"))
    query = export_stream.ingest_time_entry_stream(files, table, ledger, progress)
    return _finish(spark, query, table).drop("batch_id")


def upsert_daily_log_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-day, per-level row counts merged into a month-partitioned table."""
    table, _ = _state(spark, "stream.daily_log_counts", root)
    merged = merges.merge_daily_counts(read_logs(pin_utc(spark), root), table)
    return merged.select("date", "level", "row_count")


def upsert_allocations_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest planned allocation per key after merging every allocation export."""
    table, _ = _state(spark, "raw.allocations_latest", root)
    parsed = parse_route(read_export_files(pin_utc(spark), root), "allocations")
    merged = merges.merge_latest_allocations(merges.allocation_records(parsed), table)
    return merged.select(*merges.LATEST_COLUMNS)


def allocation_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each planned allocation after merging every allocation export."""
    table, _ = _state(spark, "raw.allocation_history", root)
    return allocation_history.merge_allocation_history(
        parse_route(read_export_files(pin_utc(spark), root), "allocations"), table)


def update_warehouse_incrementally(spark: SparkSession, root: str) -> DataFrame:
    """The task fact after applying the export files that are new since the last run.

    Files of the latest day get a run of their own, after all earlier ones.
    """
    prefix, _ = _state(spark, "warehouse.current", root)
    files = read_export_files(pin_utc(spark), root)
    latest = files.agg(F.to_date(F.max("modified_at"))).first()[0]
    stored = IncrementalWarehouse(spark, prefix)
    stored.update(files.where(F.col("modified_at") < F.lit(latest)))
    stored.update(files)
    return stored.tasks()


def load_operational_store(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each of the seven normalised tables after loading entries and allocations."""
    names = {name: _state(spark, f"operational.{name}", root)[0]
             for name in (*operational.TEXT_TABLES, "projects", "allocations", "time_entries")}
    pin_utc(spark)
    return operational.load_operational_store(read_time_entries(spark, root), read_allocations(spark, root), names)


def distinct_messages_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct messages over the last day, week and four weeks, for every day."""
    table, _ = _state(spark, "stream.daily_messages", root)
    return daily_sketches.distinct_by_span(
        daily_sketches.store_daily_messages(read_logs(pin_utc(spark), root), table))


def stream_error_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Error incidents kept current while log lines stream in, late ones included."""
    table, progress = _state(spark, "stream.error_incidents", root)
    slots, _ = _state(spark, "stream.error_slots", root)
    return _finish(spark, incident_stream.publish_incidents(_log_stream(spark, root), slots, table, progress),
                   table).drop("shard")


def stream_tasks_with_plan(spark: SparkSession, root: str) -> DataFrame:
    """Exported time entries with the plan known at their export, while both kinds of files stream in."""
    table, progress = _state(spark, "stream.tasks_with_plan", root)
    files = export_stream.read_export_listing_stream(pin_utc(spark), stream_path(root, "export_files"))
    return _finish(spark, plan_stream.publish_tasks_with_plan(files, table, progress), table).drop("batch_id")
