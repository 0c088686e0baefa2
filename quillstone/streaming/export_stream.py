"""Streaming ingest of time-entry exports as they land in the drop folder.

The source yields files (file_name, modified_at, body).  For a real folder,
``read_drop_folder_stream`` uses Spark's file source, which lists new files
oldest first and records every file it has handed out in its checkpoint.  Each
micro-batch is routed and parsed exactly like the batch ingest, then written
under its batch id:

* parsed rows go to the raw time-entry table, partitioned by batch id;
* the names of the files they came from go to a ledger table, also by batch id.

A batch replayed after a crash overwrites its own partitions, and files the
ledger already holds from earlier batches are skipped, so every routed file is
ingested exactly once across stops and restarts.  A re-export under a new name
is a new file and is ingested again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstone.plans.storage import create_empty_table, replace_partitions
from quillstone.session import checkpointed
from quillstone.sources.exports import ingest_time_entry_exports, route_of, source_file_name
from quillstone.sources.tables import EXPORT_FILE_SCHEMA

# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = ("path string, modificationTime timestamp, length long, content binary")


def read_export_listing_stream(spark: SparkSession, folder: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """A stream of drop-folder rows stored as Parquet listings (file_name, modified_at, body)."""
    reader = spark.readStream.schema(EXPORT_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_drop_folder_stream(spark: SparkSession, folder: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """A stream of the files landing in ``folder``, oldest modification time first."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(folder)
    text = F.col("content").cast("string")
    return raw.select(source_file_name().alias("file_name"),
                      F.col("modificationTime").alias("modified_at"),
                      F.when(F.is_valid_utf8(text), text).alias("body"))


def new_files(batch: DataFrame, batch_id: int, ledger: str) -> DataFrame:
    """The files of a micro-batch that no earlier one has ingested by the ledger."""
    spark = batch.sparkSession
    if spark.catalog.tableExists(ledger):
        done = spark.table(ledger).where(F.col("batch_id") != batch_id).select("file_name")
        batch = batch.join(done, "file_name", "left_anti")
    # Cut the lineage to the ledger before the ledger's partition is overwritten.
    return checkpointed(batch)


def batch_tag(batch_id: int) -> Column:
    return F.lit(batch_id).cast("long").alias("batch_id")


def ensure_batch_tables(tables: dict[str, DataFrame]) -> None:
    """Create missing tables with the columns given, partitioned by micro-batch."""
    for table, rows in tables.items():
        if not rows.sparkSession.catalog.tableExists(table):
            create_empty_table(rows.sparkSession, rows.select("*", batch_tag(0)).schema, table, ["batch_id"])


def ingest_time_entry_stream(files: DataFrame, table: str, ledger: str,
                             checkpoint: str) -> StreamingQuery:
    """Parse each newly arrived routed time-entry export once into ``table``."""
    empty_files = files.sparkSession.createDataFrame([], EXPORT_FILE_SCHEMA)
    ensure_batch_tables({table: ingest_time_entry_exports(empty_files),
                         ledger: empty_files.select("file_name", "modified_at")})

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = new_files(batch.where(route_of(F.col("file_name")) == "time_entries"), batch_id, ledger)
        tag = batch_tag(batch_id)
        replace_partitions(ingest_time_entry_exports(routed).select("*", tag), table, ["batch_id"])
        replace_partitions(routed.select("file_name", "modified_at", tag), ledger, ["batch_id"])

    return (files.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
