"""Tracked against allocated hours per person and role.

The report joins entries and allocations on the person's name alone, so for a
person with n entries and m allocations in a role, every entry counts m times
and every allocation n times.  That inflated answer is the default, because it
is what the report has always shown.  It is computed without materialising the
n x m pairs: each side is first summed (and counted) per key, and the sums are
multiplied by the other side's row count.  ``fan_out=False`` gives the true
totals instead.

Pre-aggregating both sides first also removes skew: a person owning a third
of all entries becomes one row before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.functions.columns import nan_to_null

DEFAULT_THRESHOLD = 100.0


def hours_report(time_entries: DataFrame, allocations: DataFrame,
                 threshold: float = DEFAULT_THRESHOLD, fan_out: bool = True) -> DataFrame:
    """(name, role, total_tracked_hours, total_allocated_hours) above the tracked threshold.

    Ordered by allocated hours descending with NULL first, then name and role.
    NULL and NaN hours are skipped; a group with nothing to sum gives NULL.
    """
    tracked = (time_entries.groupBy("name")
               .agg(F.sum(nan_to_null("hours")).alias("tracked"),
                    F.count(F.lit(1)).alias("entries")))
    planned = (allocations.groupBy("name", "role")
               .agg(F.sum(nan_to_null("estimated_hours")).alias("planned"),
                    F.count(F.lit(1)).alias("plans")))
    paired = planned.join(tracked, "name", "inner")
    if fan_out:
        total_tracked = F.col("tracked") * F.col("plans")
        total_planned = F.col("planned") * F.col("entries")
    else:
        total_tracked = F.col("tracked")
        total_planned = F.col("planned")
    return (paired.select("name", "role",
                          total_tracked.cast("double").alias("total_tracked_hours"),
                          total_planned.cast("double").alias("total_allocated_hours"))
            .where(F.col("total_tracked_hours") > F.lit(threshold))
            .orderBy(F.desc_nulls_first("total_allocated_hours"), F.asc("name"), F.asc("role")))


def hours_report_true_totals(time_entries: DataFrame, allocations: DataFrame,
                             threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The same report without the join's multiplication."""
    return hours_report(time_entries, allocations, threshold, fan_out=False)


def hours_report_in_window(time_entries: DataFrame, allocations: DataFrame,
                           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Tracked hours inside each allocation's planned dates against its planned hours.

    Per (name, role): total_tracked_hours sums, over the person's allocations
    in that role, the hours of the person's entries dated from the planned
    start to the planned end (an entry inside two windows counts for both);
    total_allocated_hours sums each allocation's planned hours once.
    Allocations without both dates track nothing.  Groups above the tracked
    threshold, ordered like the hours report.

    Entries are first summed per person and day, and each allocation is
    expanded into its planned days; the two meet in an equi-join on
    (name, day), so the work grows with planned days, never with pairs of
    entries and allocations.
    """
    daily = (time_entries.where(F.col("date").isNotNull())
             .groupBy("name", "date").agg(F.sum(nan_to_null("hours")).alias("day_hours")))
    windows = allocations.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                                & (F.col("end_date") >= F.col("start_date")))
    plan_days = windows.select("name", "role",
                               F.explode(F.sequence("start_date", "end_date")).alias("date"))
    tracked = (plan_days.join(daily, ["name", "date"])
               .groupBy("name", "role").agg(F.sum("day_hours").alias("total_tracked_hours")))
    planned = (allocations.groupBy("name", "role")
               .agg(F.sum(nan_to_null("estimated_hours")).alias("total_allocated_hours")))
    return (planned.join(tracked, ["name", "role"], "inner")
            .select("name", "role", "total_tracked_hours", "total_allocated_hours")
            .where(F.col("total_tracked_hours") > F.lit(threshold))
            .orderBy(F.desc_nulls_first("total_allocated_hours"), F.asc("name"), F.asc("role")))


HOURS_REPORT_SQL = """
SELECT a.name, a.role,
       sum(CASE WHEN isnan(e.hours) THEN NULL ELSE e.hours END) AS total_tracked_hours,
       sum(CASE WHEN isnan(a.estimated_hours) THEN NULL ELSE a.estimated_hours END)
         AS total_allocated_hours
FROM time_entries e JOIN allocations a ON e.name = a.name
GROUP BY a.name, a.role
HAVING sum(CASE WHEN isnan(e.hours) THEN NULL ELSE e.hours END) > 100
ORDER BY total_allocated_hours DESC NULLS FIRST, a.name, a.role
"""

HOURS_REPORT_TRUE_TOTALS_SQL = """
WITH e AS (SELECT name, sum(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS t
           FROM time_entries GROUP BY name),
     a AS (SELECT name, role,
                  sum(CASE WHEN isnan(estimated_hours) THEN NULL ELSE estimated_hours END) AS p
           FROM allocations GROUP BY name, role)
SELECT a.name, a.role, e.t AS total_tracked_hours, a.p AS total_allocated_hours
FROM a JOIN e ON a.name = e.name
WHERE e.t > 100
ORDER BY total_allocated_hours DESC NULLS FIRST, a.name, a.role
"""

HOURS_REPORT_IN_WINDOW_SQL = """
WITH tracked AS (
  SELECT a.name, a.role, sum(CASE WHEN isnan(e.hours) THEN NULL ELSE e.hours END) AS t
  FROM allocations a JOIN time_entries e
    ON e.name = a.name AND e.date BETWEEN a.start_date AND a.end_date
  WHERE a.start_date IS NOT NULL AND a.end_date IS NOT NULL AND a.end_date >= a.start_date
  GROUP BY a.name, a.role),
planned AS (
  SELECT name, role,
         sum(CASE WHEN isnan(estimated_hours) THEN NULL ELSE estimated_hours END) AS p
  FROM allocations GROUP BY name, role)
SELECT planned.name, planned.role, tracked.t AS total_tracked_hours,
       planned.p AS total_allocated_hours
FROM planned JOIN tracked ON planned.name = tracked.name AND planned.role = tracked.role
WHERE tracked.t > 100
ORDER BY total_allocated_hours DESC NULLS FIRST, planned.name, planned.role
"""
