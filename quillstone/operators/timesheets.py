"""Time-entry analytics: matching entries to plans, hours by period, people and projects.

Sums skip NULL and NaN hours (NaN is turned into NULL first).  Every grouping
is a hash aggregate with a map-side partial step, so a person or project with
a large share of the entries is collapsed before the shuffle; windows only run
over per-day or per-month aggregates partitioned by person or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstone.functions.columns import month_of, nan_to_null, strip_ws, week_start

MATCH_KEYS = ["client", "project", "name", "task"]


def _hours() -> F.Column:
    return nan_to_null("hours")


def entries_without_allocation(time_entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """Entries with no allocation equal on client, project, name and task (exact text)."""
    planned = allocations.select(*MATCH_KEYS).distinct()
    return time_entries.join(planned, MATCH_KEYS, "left_anti")


def entries_outside_allocation_window(time_entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """(entry, matching allocation) pairs where the entry's date falls outside the plan."""
    plans = (allocations.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
             .select(*MATCH_KEYS, "start_date", "end_date"))
    entries = time_entries.where(F.col("date").isNotNull())
    return (entries.join(plans, MATCH_KEYS, "inner")
            .where((F.col("date") < F.col("start_date")) | (F.col("date") > F.col("end_date")))
            .select(*time_entries.columns, "start_date", "end_date"))


def tracked_hours_by_project_month(time_entries: DataFrame) -> DataFrame:
    """Entries and hours per (client, project, month)."""
    return (time_entries.where(F.col("date").isNotNull())
            .groupBy("client", "project", month_of("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("entry_count"), F.sum(_hours()).alias("total_hours")))


def billable_class() -> F.Column:
    """'billable', 'non_billable' or 'unclassified' from the exported billable text."""
    flag = F.lower(strip_ws("billable"))
    return (F.when(flag.isin("yes", "true"), F.lit("billable"))
            .when(flag.isin("no", "false"), F.lit("non_billable"))
            .otherwise(F.lit("unclassified")))


def billable_hours_by_client_month(time_entries: DataFrame) -> DataFrame:
    """Billable, non-billable and unclassified hours per (client, month)."""
    cls = billable_class()

    def hours_of(name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(cls == name, _hours())), F.lit(0.0)).alias(f"{name}_hours")

    return (time_entries.where(F.col("date").isNotNull())
            .groupBy("client", month_of("date").alias("month"))
            .agg(hours_of("billable"), hours_of("non_billable"), hours_of("unclassified")))


def allocation_overrun(time_entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """Allocation keys whose tracked hours exceed the summed planned hours."""
    planned = (allocations.groupBy(*MATCH_KEYS)
               .agg(F.sum(nan_to_null("estimated_hours")).alias("allocated_hours"))
               .where(F.col("allocated_hours").isNotNull()))
    tracked = time_entries.groupBy(*MATCH_KEYS).agg(F.sum(_hours()).alias("tracked_hours"))
    joined = planned.join(tracked, MATCH_KEYS, "left").withColumn(
        "tracked_hours", F.coalesce("tracked_hours", F.lit(0.0)))
    return (joined.where(F.col("tracked_hours") > F.col("allocated_hours"))
            .select(*MATCH_KEYS, "allocated_hours", "tracked_hours",
                    (F.col("tracked_hours") - F.col("allocated_hours")).alias("overrun_hours")))


def distinct_members_per_project(time_entries: DataFrame) -> DataFrame:
    """Distinct exact names and entries per (client, project)."""
    return (time_entries.groupBy("client", "project")
            .agg(F.count_distinct("name").alias("members"),
                 F.count(F.lit(1)).alias("entry_count")))


def top_trackers_by_month(time_entries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` names with the most tracked hours per month, ties by name.

    The rank filter is pushed below the window (a per-partition group limit),
    so each month's ranking sees at most ``k`` candidates per partition.
    """
    totals = (time_entries.where(F.col("date").isNotNull())
              .groupBy(month_of("date").alias("month"), "name")
              .agg(F.sum(_hours()).alias("total_hours"))
              .where(F.col("total_hours").isNotNull()))
    order = Window.partitionBy("month").orderBy(F.desc("total_hours"), F.asc("name"))
    return (totals.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "name", "total_hours"))


def weekly_hours_per_person(time_entries: DataFrame) -> DataFrame:
    """Entries and hours per (name, ISO week starting Monday)."""
    return (time_entries.where(F.col("date").isNotNull())
            .groupBy("name", week_start("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("entry_count"), F.sum(_hours()).alias("total_hours")))


def dedupe_time_entries(time_entries: DataFrame) -> DataFrame:
    """One row per distinct entry with its number of copies (NULLs and NaNs match)."""
    return (time_entries.groupBy(*time_entries.columns)
            .agg(F.count(F.lit(1)).alias("copies")))


def tracked_hours_running_total(time_entries: DataFrame) -> DataFrame:
    """Each person's daily hours with a year-to-date running total."""
    daily = (time_entries.where(F.col("date").isNotNull())
             .groupBy("name", "date")
             .agg(F.coalesce(F.sum(_hours()), F.lit(0.0)).alias("day_hours")))
    to_date = (Window.partitionBy("name", F.year("date")).orderBy("date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("year_to_date", F.sum("day_hours").over(to_date))


def project_staffing_summary(time_entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """Planned people and hours next to tracking people and hours, per (client, project)."""
    planned = (allocations.groupBy("client", "project")
               .agg(F.count_distinct("name").alias("planned_members"),
                    F.sum(nan_to_null("estimated_hours")).alias("allocated_hours")))
    tracked = (time_entries.groupBy("client", "project")
               .agg(F.count_distinct("name").alias("tracking_members"),
                    F.sum(_hours()).alias("tracked_hours"),
                    F.count(F.lit(1)).alias("entry_count")))
    both = planned.join(tracked, ["client", "project"], "full")
    return both.select(
        "client", "project",
        F.coalesce("planned_members", F.lit(0)).alias("planned_members"),
        "allocated_hours",
        F.coalesce("tracking_members", F.lit(0)).alias("tracking_members"),
        "tracked_hours",
        F.coalesce("entry_count", F.lit(0)).alias("entry_count"),
    )


def person_role_conflicts(allocations: DataFrame) -> DataFrame:
    """People planned under two or more roles, with the sorted projects of each role."""
    per_role = (allocations.groupBy("name", "role")
                .agg(F.sort_array(F.collect_set("project")).alias("projects"),
                     F.count(F.lit(1)).alias("allocation_rows")))
    conflicted = (per_role.where(F.col("role").isNotNull()).groupBy("name")
                  .agg(F.count(F.lit(1)).alias("_roles"))
                  .where(F.col("_roles") > 1).select("name"))
    return per_role.join(conflicted, "name", "left_semi").where(F.col("role").isNotNull())



def planned_hours_by_month(allocations: DataFrame) -> DataFrame:
    """(name, month, planned_hours): each allocation's hours spread evenly over its days.

    Allocations need a start, an end not before it, and summable planned
    hours.  Each one is split into the calendar months it overlaps (a few
    rows per allocation, not one per day) and each month gets the share of
    hours of the days it covers.
    """
    plans = allocations.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                              & (F.col("end_date") >= F.col("start_date"))
                              & nan_to_null("estimated_hours").isNotNull())
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"),
                        F.expr("INTERVAL 1 MONTH"))
    spread = plans.select("name", "start_date", "end_date", "estimated_hours",
                          F.explode(months).alias("month"))
    covered = (F.datediff(F.least("end_date", F.last_day("month")),
                          F.greatest("start_date", "month")) + 1)
    length = F.datediff("end_date", "start_date") + 1
    return (spread.groupBy("name", "month")
            .agg(F.sum(F.col("estimated_hours") * covered / length).alias("planned_hours")))


def planned_vs_tracked_by_person_month(time_entries: DataFrame,
                                       allocations: DataFrame) -> DataFrame:
    """Planned hours (pro rata over planned days) next to tracked hours per person and month.

    utilization = tracked_hours / planned_hours, NULL when nothing was planned.
    """
    tracked = (time_entries.where(F.col("date").isNotNull())
               .groupBy("name", month_of("date").alias("month"))
               .agg(F.coalesce(F.sum(_hours()), F.lit(0.0)).alias("tracked_hours"),
                    F.count(F.lit(1)).alias("entry_count")))
    both = planned_hours_by_month(allocations).join(tracked, ["name", "month"], "full")
    planned = F.coalesce("planned_hours", F.lit(0.0))
    worked = F.coalesce("tracked_hours", F.lit(0.0))
    return both.select(
        "name", "month", planned.alias("planned_hours"), worked.alias("tracked_hours"),
        F.coalesce("entry_count", F.lit(0)).cast("long").alias("entry_count"),
        F.when(planned > 0, worked / planned).alias("utilization"))


ENTRIES_WITHOUT_ALLOCATION_SQL = """
SELECT * FROM time_entries e WHERE NOT EXISTS (
  SELECT 1 FROM allocations a WHERE e.client = a.client AND e.project = a.project
    AND e.name = a.name AND e.task = a.task)
"""

ENTRIES_OUTSIDE_ALLOCATION_WINDOW_SQL = """
SELECT e.*, a.start_date, a.end_date FROM time_entries e JOIN allocations a
  ON e.client = a.client AND e.project = a.project AND e.name = a.name AND e.task = a.task
WHERE e.date IS NOT NULL AND a.start_date IS NOT NULL AND a.end_date IS NOT NULL
  AND (e.date < a.start_date OR e.date > a.end_date)
"""

TRACKED_HOURS_BY_PROJECT_MONTH_SQL = """
SELECT client, project, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS entry_count,
       sum(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS total_hours
FROM time_entries WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""

BILLABLE_HOURS_BY_CLIENT_MONTH_SQL = r"""
WITH t AS (SELECT client, CAST(date_trunc('month', date) AS DATE) AS month,
                  CASE WHEN isnan(hours) THEN NULL ELSE hours END AS h,
                  lower(regexp_replace(billable, '^\s+|\s+$', '', 'g')) AS b
           FROM time_entries WHERE date IS NOT NULL)
SELECT client, month,
       coalesce(sum(h) FILTER (WHERE b IN ('yes', 'true')), 0) AS billable_hours,
       coalesce(sum(h) FILTER (WHERE b IN ('no', 'false')), 0) AS non_billable_hours,
       coalesce(sum(h) FILTER (WHERE b IS NULL OR b NOT IN ('yes', 'true', 'no', 'false')), 0)
         AS unclassified_hours
FROM t GROUP BY 1, 2
"""

ALLOCATION_OVERRUN_SQL = """
WITH a AS (SELECT client, project, name, task,
                  sum(CASE WHEN isnan(estimated_hours) THEN NULL ELSE estimated_hours END) AS p
           FROM allocations GROUP BY ALL),
     e AS (SELECT client, project, name, task,
                  sum(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS t
           FROM time_entries GROUP BY ALL)
SELECT a.client, a.project, a.name, a.task, a.p AS allocated_hours,
       coalesce(e.t, 0) AS tracked_hours, coalesce(e.t, 0) - a.p AS overrun_hours
FROM a LEFT JOIN e ON a.client = e.client AND a.project = e.project AND a.name = e.name
  AND a.task = e.task
WHERE a.p IS NOT NULL AND coalesce(e.t, 0) > a.p
"""

DISTINCT_MEMBERS_PER_PROJECT_SQL = """
SELECT client, project, count(DISTINCT name) AS members, count(*) AS entry_count
FROM time_entries GROUP BY 1, 2
"""

TOP_TRACKERS_BY_MONTH_SQL = """
WITH t AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, name,
                  sum(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS total_hours
           FROM time_entries WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT month, CAST(rank AS INTEGER) AS rank, name, total_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_hours DESC, name) AS rank
  FROM t WHERE total_hours IS NOT NULL)
WHERE rank <= 5
"""

WEEKLY_HOURS_PER_PERSON_SQL = """
SELECT name, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS entry_count,
       sum(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS total_hours
FROM time_entries WHERE date IS NOT NULL GROUP BY 1, 2
"""

DEDUPE_TIME_ENTRIES_SQL = """
SELECT client, project, name, task, date, hours, note, billable, count(*) AS copies
FROM time_entries GROUP BY ALL
"""

TRACKED_HOURS_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT name, date,
                  coalesce(sum(CASE WHEN isnan(hours) THEN NULL ELSE hours END), 0) AS day_hours
           FROM time_entries WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT name, date, day_hours,
       sum(day_hours) OVER (PARTITION BY name, year(date) ORDER BY date) AS year_to_date
FROM d
"""

PROJECT_STAFFING_SUMMARY_SQL = """
WITH a AS (SELECT client, project, count(DISTINCT name) AS planned_members,
                  sum(CASE WHEN isnan(estimated_hours) THEN NULL ELSE estimated_hours END)
                    AS allocated_hours
           FROM allocations GROUP BY 1, 2),
     e AS (SELECT client, project, count(DISTINCT name) AS tracking_members,
                  sum(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS tracked_hours,
                  count(*) AS entry_count
           FROM time_entries GROUP BY 1, 2)
SELECT coalesce(a.client, e.client) AS client, coalesce(a.project, e.project) AS project,
       coalesce(planned_members, 0) AS planned_members, allocated_hours,
       coalesce(tracking_members, 0) AS tracking_members, tracked_hours,
       coalesce(entry_count, 0) AS entry_count
FROM a FULL JOIN e ON a.client = e.client AND a.project = e.project
"""

PERSON_ROLE_CONFLICTS_SQL = """
WITH r AS (SELECT name, role, list_sort(list_distinct(list(project))) AS projects,
                  count(*) AS allocation_rows
           FROM allocations WHERE role IS NOT NULL GROUP BY 1, 2)
SELECT * FROM r WHERE name IN (SELECT name FROM r GROUP BY name HAVING count(*) > 1)
"""

PLANNED_VS_TRACKED_BY_PERSON_MONTH_SQL = """
WITH p AS (
  SELECT name, start_date, end_date, estimated_hours,
         CAST(unnest(generate_series(date_trunc('month', start_date), date_trunc('month', end_date),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM allocations
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
    AND estimated_hours IS NOT NULL AND NOT isnan(estimated_hours)),
pm AS (
  SELECT name, month,
         sum(estimated_hours * (least(end_date, last_day(month)) - greatest(start_date, month) + 1)
             / (end_date - start_date + 1)) AS planned_hours
  FROM p GROUP BY name, month),
t AS (
  SELECT name, CAST(date_trunc('month', date) AS DATE) AS month,
         coalesce(sum(CASE WHEN isnan(hours) THEN NULL ELSE hours END), 0) AS tracked_hours,
         count(*) AS entry_count
  FROM time_entries WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(pm.name, t.name) AS name, coalesce(pm.month, t.month) AS month,
       coalesce(planned_hours, 0) AS planned_hours, coalesce(tracked_hours, 0) AS tracked_hours,
       coalesce(entry_count, 0) AS entry_count,
       CASE WHEN coalesce(planned_hours, 0) > 0
            THEN coalesce(tracked_hours, 0) / planned_hours END AS utilization
FROM pm FULL JOIN t ON pm.name = t.name AND pm.month = t.month
"""
