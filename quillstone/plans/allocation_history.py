"""All versions of each planned allocation, with the time in which each held.

An allocation (client, project, name, task) gets a new version when an export
gives it another role, date or number of hours.  The history is a stored table.
New exports are merged by putting their records among the starts of the stored
versions, in order of export, and keeping those that differ from the one before.
A record that is already there, or changes nothing, falls out in that step, so
exports can be applied again without harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstone.plans.merges import ALLOCATION_KEY, ALLOCATION_VALUES
from quillstone.plans.storage import publish_version

HISTORY_COLUMNS = [*ALLOCATION_KEY, "version", *ALLOCATION_VALUES, "source_file", "valid_from", "valid_to"]


def merge_allocation_history(parsed: DataFrame, table: str) -> DataFrame:
    """Apply parsed allocation exports to the history in ``table``.

    Exports count in order of modification time and name; of several records of
    an allocation in one file, the last one does.  NULLs equal each other.  An
    export older than one already applied is put in its place, but changes that
    had been undone by then, and so left no version, stay unknown.
    """
    spark = parsed.sparkSession
    states = (parsed.groupBy(*ALLOCATION_KEY, F.col("modified_at").alias("valid_from"),
                             F.col("file_name").alias("source_file"))
              .agg(F.max_by(F.struct(*ALLOCATION_VALUES), "line_no").alias("values")))
    if spark.catalog.tableExists(table):
        stored = spark.table(table).withColumn("values", F.struct(*ALLOCATION_VALUES))
        # A stored start and the record it came from are the same.
        states = states.unionByName(stored.select(*states.columns)).dropDuplicates(
            [*ALLOCATION_KEY, "valid_from", "source_file"])
    by_export = Window.partitionBy(*ALLOCATION_KEY).orderBy("valid_from", "source_file")
    changed = states.withColumn("before", F.lag("values").over(by_export)).where("NOT (values <=> before)")
    history = (changed.withColumn("version", F.row_number().over(by_export))
               .withColumn("valid_to", F.lead("valid_from").over(by_export))
               .select(*ALLOCATION_KEY, "version", "values.*", "source_file", "valid_from", "valid_to"))
    return publish_version(history.select(*HISTORY_COLUMNS), table)
