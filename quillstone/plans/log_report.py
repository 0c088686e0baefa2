"""The whole log analysis job as one labelled long-form result.

Six results over one log table: the two September counts, messages per level
and per day since July, September errors by day, and the level-by-month
message counts.  Output columns: result, level, month, date, value; columns a
result does not use are NULL.

Plain run (``log_report``): the table is scanned once into a small per-day
summary keyed by (date, level, slice flags) holding row and message counts,
with a map-side partial aggregation before its only shuffle.  The summary is
checkpointed (its size grows with days x levels, not with rows), and every
result is a re-aggregation of it.  Without the checkpoint Catalyst would push
each result's filter below the summary's aggregate and scan the table six
times.

Tuned run (``log_report_tuned``): the hand-tuned variant of the same job,
kept as an option: the input is spread round-robin over a fixed number of
partitions, the slice since July is cached, the slice since September is
derived from it and cached, and both are released once the result is
written to the checkpoint folder.  It returns exactly the plain run's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstone.functions.columns import day_of, month_of
from quillstone.operators.logs import ERROR_LEVEL, JULY_CUTOFF, SEPTEMBER_CUTOFF, instant
from quillstone.session import checkpointed

RESULT_COLUMNS = ["result", "level", "month", "date", "value"]


def _shape(df: DataFrame, result: str, **cols: Column) -> DataFrame:
    exprs = {"level": F.lit(None).cast("string"), "month": F.lit(None).cast("date"),
             "date": F.lit(None).cast("date")}
    exprs.update(cols)
    return df.select(F.lit(result).alias("result"),
                     *[exprs[c].alias(c) for c in ("level", "month", "date")],
                     F.col("value").cast("long").alias("value"))


def log_report(logs: DataFrame, july: str = JULY_CUTOFF, september: str = SEPTEMBER_CUTOFF,
               level: str = ERROR_LEVEL) -> DataFrame:
    """The six results from one scan, via a per-day summary."""
    ts = F.col("timestamp")
    summary = (logs.groupBy(day_of("timestamp").alias("date"), "level",
                            F.coalesce(ts >= instant(july), F.lit(False)).alias("since_july"),
                            F.coalesce(ts >= instant(september), F.lit(False)).alias("since_sept"))
               .agg(F.count(F.lit(1)).alias("rows"), F.count("message").alias("messages")))
    summary = checkpointed(summary)
    sept = summary.where("since_sept")
    july_rows = summary.where("since_july")
    errors = sept.where(F.col("level") == level)
    parts = [
        _shape(sept.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("value")), "log_count"),
        _shape(errors.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("value")), "error_count"),
        _shape(july_rows.groupBy("level").agg(F.sum("messages").alias("value")),
               "count_by_level", level=F.col("level")),
        _shape(july_rows.groupBy("date").agg(F.sum("messages").alias("value")),
               "count_by_day", date=F.col("date")),
        _shape(errors.groupBy(month_of("date").alias("month"), "date")
               .agg(F.sum("messages").alias("value")),
               "errors_by_month_day", month=F.col("month"), date=F.col("date")),
        _shape(summary.groupBy("level", month_of("date").alias("month"))
               .agg(F.sum("messages").alias("value")),
               "level_month", level=F.col("level"), month=F.col("month")),
    ]
    return reduce(DataFrame.unionByName, parts)


def log_report_tuned(logs: DataFrame, partitions: int = 100, july: str = JULY_CUTOFF,
                     september: str = SEPTEMBER_CUTOFF, level: str = ERROR_LEVEL,
                     after: str | None = None) -> DataFrame:
    """The same six results with round-robin partitioning and two cached slices.

    With ``after``, a time within the first slice, a seventh result
    ``error_count_after`` counts the ERROR rows stamped strictly after it.

    The result is checkpointed before the slices are released, so the
    returned DataFrame no longer depends on the cache.
    """
    spread = logs.repartition(partitions)
    since_july = spread.where(F.col("timestamp") >= instant(july)).cache()
    since_sept = since_july.where(F.col("timestamp") >= instant(september)).cache()
    try:
        errors = since_sept.where(F.col("level") == level)
        parts = [
            _shape(since_sept.agg(F.count(F.lit(1)).alias("value")), "log_count"),
            _shape(errors.agg(F.count(F.lit(1)).alias("value")), "error_count"),
            _shape(since_july.groupBy("level").agg(F.count("message").alias("value")),
                   "count_by_level", level=F.col("level")),
            _shape(since_july.groupBy(day_of("timestamp").alias("date"))
                   .agg(F.count("message").alias("value")), "count_by_day", date=F.col("date")),
            _shape(errors.withColumn("date", day_of("timestamp"))
                   .groupBy(month_of("date").alias("month"), "date")
                   .agg(F.count("message").alias("value")),
                   "errors_by_month_day", month=F.col("month"), date=F.col("date")),
            _shape(spread.groupBy("level", month_of("timestamp").alias("month"))
                   .agg(F.count("message").alias("value")),
                   "level_month", level=F.col("level"), month=F.col("month")),
        ]
        if after is not None:
            later = since_july.where((F.col("timestamp") > instant(after)) & (F.col("level") == level))
            parts.append(_shape(later.agg(F.count(F.lit(1)).alias("value")), "error_count_after"))
        return checkpointed(reduce(DataFrame.unionByName, parts))
    finally:
        since_sept.unpersist()
        since_july.unpersist()


LOG_REPORT_SQL = """
WITH l AS (SELECT "timestamp" AS ts, level, message,
                  CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM app_logs)
SELECT 'log_count' AS result, NULL::VARCHAR AS level, NULL::DATE AS month, NULL::DATE AS date,
       count(*) AS value
FROM l WHERE ts >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
UNION ALL
SELECT 'error_count', NULL, NULL, NULL, count(*) FROM l
WHERE ts >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND level = 'ERROR'
UNION ALL
SELECT 'count_by_level', level, NULL, NULL, count(message) FROM l
WHERE ts >= TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY level
UNION ALL
SELECT 'count_by_day', NULL, NULL, d, count(message) FROM l
WHERE ts >= TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY d
UNION ALL
SELECT 'errors_by_month_day', NULL, CAST(date_trunc('month', d) AS DATE), d, count(message) FROM l
WHERE ts >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND level = 'ERROR' GROUP BY d
UNION ALL
SELECT 'level_month', level, CAST(date_trunc('month', d) AS DATE), NULL, count(message) FROM l
GROUP BY level, CAST(date_trunc('month', d) AS DATE)
"""
