"""Integrity checks that stand in for database constraints.

Parquet tables accept NOT NULL without enforcing it and reject primary keys,
so each check computes its violations as a DataFrame.  Counting checks run as
one aggregate per table (a single scan with map-side partial counts), and key
checks are a grouped count or an anti join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.functions.columns import md5_key, nan_to_null, strip_ws, trimmed_length

# Required (NOT NULL) columns of each table.
REQUIRED_COLUMNS = {
    "time_entries": ["client", "project", "name", "task"],
    "allocations": ["client", "project", "role", "name", "task"],
    "fct_tasks": ["task", "task_date", "task_hours"],
}

# Character limits of the warehouse text columns.
TEXT_LIMITS = {
    "time_entries": {"client": 200, "project": 200, "name": 200, "task": 200,
                     "note": 250, "billable": 5},
    "allocations": {"client": 200, "project": 200, "role": 200, "name": 200, "task": 200},
}


def _unpivot_counts(wide: DataFrame, table: str, columns: list[str], value: str) -> DataFrame:
    long = wide.unpivot([], columns, "column_name", value)
    return long.select(F.lit(table).alias("table_name"), "column_name", value)


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, null_count) for each listed column, zeros included."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot_counts(wide, table, columns, "null_count")


def not_null_violations(tables: dict[str, DataFrame],
                        required: dict[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """NULL counts of every required column of every table given."""
    parts = [null_counts(tables[name], name, cols) for name, cols in required.items()
             if name in tables]
    return reduce(DataFrame.unionByName, parts)


def key_violations(dim: DataFrame, table: str, key: str, natural: str) -> DataFrame:
    """Keys that are NULL or occur on more than one dimension row."""
    return (dim.groupBy(key)
            .agg(F.min(natural).alias("natural_value"), F.count(F.lit(1)).alias("row_count"))
            .where(F.col(key).isNull() | (F.col("row_count") > 1))
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                    "natural_value", "row_count"))


def primary_key_violations(dim_projects: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Key violations of both dimensions, labelled by table."""
    return key_violations(dim_projects, "dim_projects", "project_id", "project").unionByName(
        key_violations(dim_team, "dim_team", "member_id", "name"))


def missing_parent(child: DataFrame, parent: DataFrame, key: str, natural: str) -> DataFrame:
    """Child rows whose ``natural`` text has no parent row with its ``key``, counted per key.

    Rows are counted per text first, so only one row per distinct text is hashed
    and compared.
    """
    counted = (child.where(F.col(natural).isNotNull())
               .groupBy(natural).agg(F.count(F.lit(1)).alias("texts"))
               .withColumn(key, md5_key(natural)))
    return (counted.join(parent.select(key), key, "left_anti")
            .groupBy(key)
            .agg(F.min(natural).alias("natural_value"), F.sum("texts").alias("row_count"))
            .select(F.lit(key).alias("column_name"), F.col(key).alias("key_value"),
                    "natural_value", "row_count"))


def foreign_key_violations(fact: DataFrame, dim_projects: DataFrame,
                           dim_team: DataFrame) -> DataFrame:
    """Fact rows whose project_id or member_id is missing from its dimension.

    ``fact`` must carry the natural ``project`` and ``name`` text that the keys
    are made from (see ``fact_with_natural_keys``).
    """
    return missing_parent(fact, dim_projects, "project_id", "project").unionByName(
        missing_parent(fact, dim_team, "member_id", "name"))


def length_violations(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """Per column: values longer than the limit after trimming trailing spaces, and the maximum."""
    aggs = []
    for c, limit in limits.items():
        n = trimmed_length(c)
        aggs += [F.count_if(n > limit).alias(f"{c}__count"), F.max(n).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("violation_count"),
                 F.col(f"{c}__max").cast("int").alias("max_length"))
        for c in limits
    ]
    return (wide.select(F.explode(F.array(*rows)).alias("r"))
            .select(F.lit(table).alias("table_name"), "r.*"))


def max_length_violations(tables: dict[str, DataFrame],
                          limits: dict[str, dict[str, int]] = TEXT_LIMITS) -> DataFrame:
    """Length violations of every listed table and column."""
    parts = [length_violations(tables[name], name, cols) for name, cols in limits.items()
             if name in tables]
    return reduce(DataFrame.unionByName, parts)


def quarantine_reasons(time_entries: DataFrame) -> DataFrame:
    """Each time entry with the ordered list of reasons it would break the fact table."""
    limits = TEXT_LIMITS["time_entries"]
    too_long = reduce(lambda a, b: a | b,
                      [trimmed_length(c) > limits[c] for c in ("client", "project", "name", "task")])
    checks = [
        ("missing_date", F.col("date").isNull()),
        ("missing_hours", nan_to_null("hours").isNull()),
        ("long_text", F.coalesce(too_long, F.lit(False))),
        ("long_note", F.coalesce(trimmed_length("note") > limits["note"], F.lit(False))),
        ("long_billable", F.coalesce(trimmed_length("billable") > limits["billable"], F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))
    return time_entries.withColumn("reasons", reasons)


def allocation_date_issues(allocations: DataFrame) -> DataFrame:
    """Allocations whose planned start or end is missing, or whose end precedes the start."""
    flagged = allocations.select(
        "*",
        F.col("start_date").isNull().alias("missing_start"),
        F.col("end_date").isNull().alias("missing_end"),
        F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False)).alias("end_before_start"),
    )
    return flagged.where(F.col("missing_start") | F.col("missing_end") | F.col("end_before_start"))


def name_variants(time_entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """Spellings of one person that differ only by case or surrounding white space.

    Both tables are first reduced to one row per exact spelling, so the
    comparison runs over distinct names, not over entries.
    """
    entries = time_entries.groupBy("name").agg(F.count(F.lit(1)).alias("entry_rows"))
    plans = allocations.groupBy("name").agg(F.count(F.lit(1)).alias("allocation_rows"))
    spellings = (entries.join(plans, "name", "full")
                 .where(F.col("name").isNotNull())
                 .select(F.lower(strip_ws("name")).alias("name_key"),
                         "name",
                         F.coalesce("entry_rows", F.lit(0)).alias("entry_rows"),
                         F.coalesce("allocation_rows", F.lit(0)).alias("allocation_rows")))
    multi = (spellings.groupBy("name_key").agg(F.count(F.lit(1)).alias("_spellings"))
             .where(F.col("_spellings") > 1).select("name_key"))
    return spellings.join(multi, "name_key", "left_semi")


NOT_NULL_VIOLATIONS_SQL = """
WITH fact AS (
  SELECT e.task, e.date AS task_date, CASE WHEN isnan(e.hours) THEN NULL ELSE e.hours END AS task_hours
  FROM time_entries e LEFT JOIN allocations a
    ON e.client = a.client AND e.project = a.project AND e.name = a.name AND e.task = a.task)
SELECT 'time_entries' AS table_name, c AS column_name, n AS null_count FROM (
  SELECT 'client' AS c, count(*) FILTER (WHERE client IS NULL) AS n FROM time_entries UNION ALL
  SELECT 'project', count(*) FILTER (WHERE project IS NULL) FROM time_entries UNION ALL
  SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM time_entries UNION ALL
  SELECT 'task', count(*) FILTER (WHERE task IS NULL) FROM time_entries)
UNION ALL
SELECT 'allocations', c, n FROM (
  SELECT 'client' AS c, count(*) FILTER (WHERE client IS NULL) AS n FROM allocations UNION ALL
  SELECT 'project', count(*) FILTER (WHERE project IS NULL) FROM allocations UNION ALL
  SELECT 'role', count(*) FILTER (WHERE role IS NULL) FROM allocations UNION ALL
  SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM allocations UNION ALL
  SELECT 'task', count(*) FILTER (WHERE task IS NULL) FROM allocations)
UNION ALL
SELECT 'fct_tasks', c, n FROM (
  SELECT 'task' AS c, count(*) FILTER (WHERE task IS NULL) AS n FROM fact UNION ALL
  SELECT 'task_date', count(*) FILTER (WHERE task_date IS NULL) FROM fact UNION ALL
  SELECT 'task_hours', count(*) FILTER (WHERE task_hours IS NULL) FROM fact)
"""

PRIMARY_KEY_VIOLATIONS_SQL = """
WITH p AS (SELECT DISTINCT md5(project) AS k, project AS v, client FROM allocations
           WHERE project IS NOT NULL AND client IS NOT NULL),
     t AS (SELECT DISTINCT md5(name) AS k, name AS v, role FROM allocations
           WHERE name IS NOT NULL AND role IS NOT NULL)
SELECT 'dim_projects' AS table_name, k AS key_value, min(v) AS natural_value, count(*) AS row_count
FROM p GROUP BY k HAVING count(*) > 1 OR k IS NULL
UNION ALL
SELECT 'dim_team', k, min(v), count(*) FROM t GROUP BY k HAVING count(*) > 1 OR k IS NULL
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
WITH fact AS (
  SELECT md5(e.project) AS project_id, md5(e.name) AS member_id, e.project, e.name
  FROM time_entries e LEFT JOIN allocations a
    ON e.client = a.client AND e.project = a.project AND e.name = a.name AND e.task = a.task)
SELECT 'project_id' AS column_name, project_id AS key_value, min(project) AS natural_value,
       count(*) AS row_count
FROM fact WHERE project_id IS NOT NULL
  AND project_id NOT IN (SELECT md5(project) FROM allocations
                         WHERE project IS NOT NULL AND client IS NOT NULL)
GROUP BY project_id
UNION ALL
SELECT 'member_id', member_id, min(name), count(*)
FROM fact WHERE member_id IS NOT NULL
  AND member_id NOT IN (SELECT md5(name) FROM allocations WHERE name IS NOT NULL AND role IS NOT NULL)
GROUP BY member_id
"""

MAX_LENGTH_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'time_entries' AS t, 'client' AS c, client AS s, 200 AS lim FROM time_entries UNION ALL
  SELECT 'time_entries', 'project', project, 200 FROM time_entries UNION ALL
  SELECT 'time_entries', 'name', name, 200 FROM time_entries UNION ALL
  SELECT 'time_entries', 'task', task, 200 FROM time_entries UNION ALL
  SELECT 'time_entries', 'note', note, 250 FROM time_entries UNION ALL
  SELECT 'time_entries', 'billable', billable, 5 FROM time_entries UNION ALL
  SELECT 'allocations', 'client', client, 200 FROM allocations UNION ALL
  SELECT 'allocations', 'project', project, 200 FROM allocations UNION ALL
  SELECT 'allocations', 'role', role, 200 FROM allocations UNION ALL
  SELECT 'allocations', 'name', name, 200 FROM allocations UNION ALL
  SELECT 'allocations', 'task', task, 200 FROM allocations)
SELECT t AS table_name, c AS column_name,
       count(*) FILTER (WHERE length(rtrim(s, ' ')) > lim) AS violation_count,
       CAST(max(length(rtrim(s, ' '))) AS INTEGER) AS max_length
FROM v GROUP BY t, c
"""

QUARANTINE_TIME_ENTRIES_SQL = """
SELECT client, project, name, task, date, hours, note, billable,
  list_filter([
    CASE WHEN date IS NULL THEN 'missing_date' END,
    CASE WHEN hours IS NULL OR isnan(hours) THEN 'missing_hours' END,
    CASE WHEN length(rtrim(client, ' ')) > 200 OR length(rtrim(project, ' ')) > 200
           OR length(rtrim(name, ' ')) > 200 OR length(rtrim(task, ' ')) > 200 THEN 'long_text' END,
    CASE WHEN length(rtrim(note, ' ')) > 250 THEN 'long_note' END,
    CASE WHEN length(rtrim(billable, ' ')) > 5 THEN 'long_billable' END], lambda x: x IS NOT NULL)
    AS reasons
FROM time_entries
"""

ALLOCATION_DATE_ISSUES_SQL = """
SELECT *, start_date IS NULL AS missing_start, end_date IS NULL AS missing_end,
       coalesce(end_date < start_date, false) AS end_before_start
FROM allocations
WHERE start_date IS NULL OR end_date IS NULL OR end_date < start_date
"""

NAME_VARIANTS_SQL = r"""
WITH e AS (SELECT name, count(*) AS n FROM time_entries GROUP BY name),
     a AS (SELECT name, count(*) AS n FROM allocations GROUP BY name),
     s AS (SELECT coalesce(e.name, a.name) AS name, coalesce(e.n, 0) AS entry_rows,
                  coalesce(a.n, 0) AS allocation_rows
           FROM e FULL JOIN a ON e.name = a.name),
     k AS (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_key, * FROM s
           WHERE name IS NOT NULL)
SELECT name_key, name, entry_rows, allocation_rows FROM k
WHERE name_key IN (SELECT name_key FROM k GROUP BY name_key HAVING count(*) > 1)
"""
