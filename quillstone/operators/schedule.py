"""Planned days per person: double bookings and days without a time entry.

An assignment is a distinct (client, project, task) of a person.  Its planned
intervals are merged first, so that repeated and overlapping allocations count
once.  A sweep over the days on which intervals start or end then gives the
number of assignments for every stretch of days.

Allocations are reduced to one row per assignment and start day before anything
is sorted, so a person or an assignment with very many rows is no burden: every
window holds at most a row for each calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASSIGNMENT = ["name", "client", "project", "task"]


def planned_stretches(allocations: DataFrame) -> DataFrame:
    """Stretches of days with the same number of assignments of a person.

    Columns: name, first_day, last_day, assignments (at least 1).  A person's
    stretches don't overlap; allocations without both dates, or with the end
    before the start, plan nothing.
    """
    ends = (allocations.where(F.col("end_date") >= F.col("start_date"))
            .groupBy(*ASSIGNMENT, "start_date").agg(F.max("end_date").alias("end_date")))
    own = Window.partitionBy(*ASSIGNMENT).orderBy("start_date")
    # An interval adds only the days after all earlier ones of its assignment.
    planned_until = F.max("end_date").over(own.rowsBetween(Window.unboundedPreceding, -1))
    added = ends.select("name", F.greatest("start_date", F.date_add(planned_until, 1)).alias("first_day"),
                        F.date_add("end_date", 1).alias("day_after")).where("first_day < day_after")
    steps = added.select("name", F.explode(F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("step")),
        F.struct(F.col("day_after").alias("day"), F.lit(-1).alias("step")))).alias("s"))
    days = steps.groupBy("name", "s.day").agg(F.sum("s.step").alias("step"))
    by_day = Window.partitionBy("name").orderBy("day")
    return (days.select("name", F.col("day").alias("first_day"),
                        F.date_sub(F.lead("day").over(by_day), 1).alias("last_day"),
                        F.sum("step").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("assignments"))
            .where(F.col("assignments") > 0))


def double_booked_periods(allocations: DataFrame, least: int = 2) -> DataFrame:
    """Maximal runs of days on which a person has at least ``least`` assignments planned.

    Columns: name, period_start, period_end, days, peak_assignments.
    """
    booked = planned_stretches(allocations).where(F.col("assignments") >= least)
    by_day = Window.partitionBy("name").orderBy("first_day")
    apart = F.date_add(F.lag("last_day").over(by_day), 1) != F.col("first_day")
    period = F.sum(F.when(apart, 1).otherwise(0)).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return (booked.withColumn("period", period).groupBy("name", "period")
            .agg(F.min("first_day").alias("period_start"), F.max("last_day").alias("period_end"),
                 F.max("assignments").alias("peak_assignments"))
            .select("name", "period_start", "period_end",
                    (F.date_diff("period_end", "period_start") + 1).alias("days"), "peak_assignments"))


def missing_timesheet_days(time_entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """Mondays to Fridays on which a person had work planned but has no time entry.

    Columns: name, date, assignments.
    """
    planned = planned_stretches(allocations).select(
        "name", F.explode(F.sequence("first_day", "last_day")).alias("date"), "assignments")
    worked = time_entries.select("name", "date").distinct()
    return planned.where(F.weekday("date") < 5).join(worked, ["name", "date"], "left_anti")


DOUBLE_BOOKED_PERIODS_SQL = """
WITH planned AS (SELECT DISTINCT name, client, project, task,
                        CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
                 FROM allocations WHERE end_date >= start_date),
     booked AS (SELECT name, day, count(*) AS n FROM planned GROUP BY ALL HAVING count(*) >= 2),
     runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY name ORDER BY day) AS INTEGER) AS run FROM booked)
SELECT name, min(day) AS period_start, max(day) AS period_end, CAST(count(*) AS INTEGER) AS days,
       max(n) AS peak_assignments
FROM runs GROUP BY name, run
"""

MISSING_TIMESHEET_DAYS_SQL = """
WITH planned AS (SELECT DISTINCT name, client, project, task,
                        CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date
                 FROM allocations WHERE end_date >= start_date)
SELECT name, date, count(*) AS assignments FROM planned p
WHERE isodow(date) < 6 AND NOT EXISTS (SELECT 1 FROM time_entries e WHERE e.name = p.name AND e.date = p.date)
GROUP BY ALL
"""
