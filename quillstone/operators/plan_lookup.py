"""The plan that was known when a time entry was exported.

Plans and entries of one assignment (client, project, name, task) are put in one
order by the time of their export, and the latest plan is carried forward to the
entries.  All entries of one file share an answer, so each assignment has one row
per export in that order, however many entries it has; the entries then look
their answer up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASSIGNMENT = ["client", "project", "name", "task"]
PLAN_COLUMNS = ["role", "start_date", "end_date", "estimated_hours"]
ENTRY_COLUMNS = ["file_name", "line_no", *ASSIGNMENT, "date", "hours"]


def tasks_with_plan(entries: DataFrame, plans: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each entry record with the latest plan record exported no later than itself.

    Takes the parsed records of both kinds of exports, with file_name, line_no and
    modified_at.  Of plans exported at the same time, the one with the greatest
    file name and line counts.  NULL matches nothing.  Returns the entry's file,
    line and main values, the plan's values, plan_file and plan_line, and the
    entry columns named by ``keep``.
    """
    values = F.struct(*PLAN_COLUMNS, F.col("file_name").alias("plan_file"), F.col("line_no").alias("plan_line"))
    exported = (plans.dropna(subset=ASSIGNMENT).groupBy(*ASSIGNMENT, "modified_at")
                .agg(F.max_by(values, F.struct("file_name", "line_no")).alias("plan")))
    asked = entries.dropna(subset=ASSIGNMENT).select(*ASSIGNMENT, "modified_at", F.lit(True).alias("asked")).distinct()
    so_far = Window.partitionBy(*ASSIGNMENT).orderBy("modified_at").rowsBetween(Window.unboundedPreceding, 0)
    known = (exported.join(asked, [*ASSIGNMENT, "modified_at"], "full")
             .withColumn("plan", F.last("plan", ignorenulls=True).over(so_far))
             .where("asked").drop("asked"))
    return (entries.select(*ENTRY_COLUMNS, "modified_at", *keep).join(known, [*ASSIGNMENT, "modified_at"], "left")
            .select(*ENTRY_COLUMNS, "plan.*", *keep))
