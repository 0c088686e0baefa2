"""Streaming log aggregates: running level counts and ten-minute ERROR windows.

Each job reads log rows as a Structured Streaming source, keeps its
aggregation state in the state store under a checkpoint location, and
publishes the current result to a catalog table after every micro-batch.
Restarting from the same checkpoint location resumes at the saved source
offsets with the saved state, so no row is counted twice or missed.

The published table is replaced as a whole in each batch (complete output),
which is idempotent: a batch replayed after a failure writes the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from quillstone.operators.logs import ERROR_LEVEL
from quillstone.plans.storage import create_empty_table, publish_version, replace_partitions
from quillstone.sources.tables import LOG_SCHEMA

WINDOW = "10 minutes"


def read_log_stream(spark: SparkSession, folder: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Log rows of the Parquet files in ``folder`` as a stream."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def level_counts(stream: DataFrame) -> DataFrame:
    """Rows and non-NULL messages per exact level, as a streaming aggregate."""
    return stream.groupBy("level").agg(F.count(F.lit(1)).alias("row_count"),
                                       F.count("message").alias("message_count"))


def error_windows(stream: DataFrame, level: str = ERROR_LEVEL, length: str = WINDOW,
                  lateness: str | None = None) -> DataFrame:
    """ERROR rows per fixed window (start inclusive, end exclusive, aligned to midnight UTC).

    Without ``lateness`` every window stays open, so a row arriving after
    newer ones still counts.  With ``lateness`` a watermark trails the newest
    stamp by that much; windows ending before it are final and rows older
    than it are dropped.
    """
    rows = stream.where(F.col("timestamp").isNotNull() & (F.col("level") == level))
    if lateness:
        rows = rows.withWatermark("timestamp", lateness)
    return (rows.groupBy(F.window("timestamp", length).alias("w"))
            .agg(F.count(F.lit(1)).alias("error_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "error_count"))


def _ensure_table(spark: SparkSession, schema: StructType, table: str,
                  partition_by: list[str] | None = None) -> None:
    """Create ``table`` empty with ``schema`` if it is missing, so it exists before any batch."""
    if not spark.catalog.tableExists(table):
        create_empty_table(spark, schema, table, partition_by)


def publish_complete(aggregate: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Run ``aggregate`` over all available input, replacing ``table`` after each batch.

    Batches write from the stream's own session; a reader in another session
    refreshes the table (``spark.catalog.refreshTable``) before reading it.
    """
    _ensure_table(aggregate.sparkSession, aggregate.schema, table)

    def write(batch: DataFrame, _batch_id: int) -> None:
        publish_version(batch, table)

    return (aggregate.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def publish_final_windows(aggregate: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append each window to ``table`` once the watermark has closed it.

    The table is partitioned by micro-batch id and each batch overwrites only
    its own partition, so a batch replayed after a failure replaces its rows
    instead of adding them again.
    """
    schema = StructType(aggregate.schema.fields + [StructField("batch_id", LongType())])
    _ensure_table(aggregate.sparkSession, schema, table, ["batch_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")),
                           table, ["batch_id"])

    return (aggregate.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


STREAM_LOG_LEVEL_COUNTS_SQL = """
SELECT level, count(*) AS row_count, count(message) AS message_count FROM app_logs GROUP BY level
"""

STREAM_ERROR_COUNTS_BY_WINDOW_SQL = """
SELECT timezone('UTC', time_bucket(INTERVAL 10 MINUTE, timezone('UTC', "timestamp"))) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 10 MINUTE, timezone('UTC', "timestamp"))
                       + INTERVAL 10 MINUTE) AS window_end,
       count(*) AS error_count
FROM app_logs WHERE "timestamp" IS NOT NULL AND level = 'ERROR' GROUP BY 1, 2
"""
