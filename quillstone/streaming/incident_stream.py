"""Error incidents kept current while log lines stream in.

Each micro-batch adds its counts per message and slot of time to a stored table,
under its batch id.  Incidents are then formed anew for the groups of templates
that the batch touched, so a late line joins its incident, and two incidents
merge when a line closes the gap between them.  A batch replayed after a stop
overwrites its own counts and gives the same incidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstone.operators.incidents import incidents_of, message_slots
from quillstone.operators.logs import message_template
from quillstone.plans.storage import create_empty_table, replace_partitions
from quillstone.sources.tables import LOG_SCHEMA
from quillstone.streaming.export_stream import batch_tag, ensure_batch_tables

#: Groups that templates are dealt to.  A batch with errors of few templates touches few groups.
SHARDS = 64


def shard(template: Column) -> Column:
    return F.pmod(F.xxhash64(template), F.lit(SHARDS)).cast("int").alias("shard")


def publish_incidents(logs: DataFrame, slots: str, table: str, checkpoint: str) -> StreamingQuery:
    """Run over all available lines; ``table`` has the current incidents after each micro-batch.

    ``slots`` is the stored table of counts that the incidents are formed from.
    """
    spark = logs.sparkSession
    empty = message_slots(spark.createDataFrame([], LOG_SCHEMA)).select("*", shard(message_template("message")))
    ensure_batch_tables({slots: empty})
    if not spark.catalog.tableExists(table):
        create_empty_table(spark, incidents_of(empty).select("*", shard(F.col("template"))).schema, table, ["shard"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = message_slots(batch).select("*", shard(message_template("message")), batch_tag(batch_id))
        replace_partitions(counts, slots, ["batch_id"])
        stored = spark.table(slots)
        # At most one row per group.
        touched = [r.shard for r in stored.where(F.col("batch_id") == batch_id).select("shard").distinct().collect()]
        current = incidents_of(stored.where(F.col("shard").isin(touched)))
        replace_partitions(current.select("*", shard(F.col("template"))), table, ["shard"])

    return (logs.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
