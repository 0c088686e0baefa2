"""Time entries with the plan known at their export, while both kinds of exports stream in.

Each micro-batch stores the records of its new files under its batch id.  Then
the entries of the batch get their plans, and so do those of earlier batches that
hold an assignment with a new plan, since an export that arrives late can be
older than theirs.  A ledger of files keeps each one from being counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstone.operators.plan_lookup import ASSIGNMENT, tasks_with_plan
from quillstone.plans.storage import replace_partitions
from quillstone.sources.exports import ROUTES, parse_route, route_of
from quillstone.sources.tables import EXPORT_FILE_SCHEMA
from quillstone.streaming.export_stream import batch_tag, ensure_batch_tables, new_files


def publish_tasks_with_plan(files: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Run over all available files; ``table`` has the current answer after each micro-batch.

    The records and the ledger are kept in tables beside it, whose names begin
    with that of ``table``.
    """
    spark, ledger = files.sparkSession, f"{table}_files"
    records = {route: f"{table}_{route}" for route in ROUTES}
    empty_files = spark.createDataFrame([], EXPORT_FILE_SCHEMA)
    empty = {route: parse_route(empty_files, route) for route in ROUTES}
    ensure_batch_tables({records[route]: rows for route, rows in empty.items()} | {
        ledger: empty_files.select("file_name", "modified_at"),
        table: tasks_with_plan(empty["time_entries"], empty["allocations"])})

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, tag = batch.sparkSession, batch_tag(batch_id)
        arrived = new_files(batch.where(route_of(F.col("file_name")).isNotNull()), batch_id, ledger)
        for route in ROUTES:
            replace_partitions(parse_route(arrived, route).select("*", tag), records[route], ["batch_id"])
        entries, plans = spark.table(records["time_entries"]), spark.table(records["allocations"])
        planned = plans.where(F.col("batch_id") == batch_id).select(*ASSIGNMENT).distinct()
        touched = (entries.join(planned, ASSIGNMENT, "left_semi").select("batch_id")
                   .unionByName(spark.range(1).select(tag)).distinct())
        current = tasks_with_plan(entries.join(touched, "batch_id", "left_semi"), plans, keep=("batch_id",))
        replace_partitions(current, table, ["batch_id"])
        replace_partitions(arrived.select("file_name", "modified_at", tag), ledger, ["batch_id"])

    return (files.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
