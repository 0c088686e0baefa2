"""Application-log analytics over a (timestamp, level, message) table.

Every function takes the log DataFrame and returns a lazy DataFrame.  Filters
on ``timestamp`` come first so that Parquet pushes them into the scan; every
grouping is a hash aggregate with a map-side partial step, so a hot key (one
message can be a tenth of all rows) is collapsed before the shuffle.  Window
functions only ever run over already-aggregated series (days, hours, blocks),
never over raw rows in one partition.

Level text is compared exactly unless a function says otherwise, and times
are UTC (jobs pin the session zone before building a plan).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstone.functions.columns import day_of, hour_of, level_key, month_of, strip_ws

# The cutoffs of the log report: counts since 1 September, breakdowns since 1 July,
# and a variant that counts errors strictly after midnight starting 31 August.
SEPTEMBER_CUTOFF = "2024-09-01 00:00:00"
JULY_CUTOFF = "2024-07-01 00:00:00"
AUGUST_31_CUTOFF = "2024-08-31 00:00:00"
ERROR_LEVEL = "ERROR"

# The calendar span the log table is expected to cover; stamps outside it are clock faults.
SPAN_START = "2024-01-01 00:00:00"
SPAN_END = "2025-01-01 00:00:00"


def instant(text: str) -> Column:
    """A UTC wall-clock text such as '2024-09-01 00:00:00' as a timestamp literal."""
    return F.lit(datetime.fromisoformat(text).replace(tzinfo=timezone.utc))


def since(logs: DataFrame, cutoff: str) -> DataFrame:
    """Rows stamped at or after the cutoff; NULL stamps drop out."""
    return logs.where(F.col("timestamp") >= instant(cutoff))


# ---------------------------------------------------------------- counts ------


def count_since(logs: DataFrame, cutoff: str = SEPTEMBER_CUTOFF) -> DataFrame:
    """Rows at or after the cutoff, whatever their level or message."""
    return since(logs, cutoff).agg(F.count(F.lit(1)).alias("log_count"))


def error_count_since(logs: DataFrame, cutoff: str = SEPTEMBER_CUTOFF,
                      level: str = ERROR_LEVEL) -> DataFrame:
    """Rows at or after the cutoff whose level is exactly ``level``."""
    return (since(logs, cutoff).where(F.col("level") == level)
            .agg(F.count(F.lit(1)).alias("error_count")))


def error_count_after(logs: DataFrame, cutoff: str = AUGUST_31_CUTOFF,
                      level: str = ERROR_LEVEL) -> DataFrame:
    """Rows strictly after the cutoff whose level is exactly ``level``."""
    return (logs.where((F.col("timestamp") > instant(cutoff)) & (F.col("level") == level))
            .agg(F.count(F.lit(1)).alias("error_count")))


def count_by_level(logs: DataFrame, cutoff: str = JULY_CUTOFF) -> DataFrame:
    """Non-NULL messages per exact level since the cutoff, most first."""
    return (since(logs, cutoff).groupBy("level")
            .agg(F.count("message").alias("message_count"))
            .orderBy(F.desc("message_count"), F.asc_nulls_first("level")))


def count_by_day(logs: DataFrame, cutoff: str = JULY_CUTOFF) -> DataFrame:
    """Non-NULL messages per UTC day since the cutoff; days without rows are absent."""
    return (since(logs, cutoff).groupBy(day_of("timestamp").alias("date"))
            .agg(F.count("message").alias("message_count")))


def errors_by_month_day(logs: DataFrame, cutoff: str = SEPTEMBER_CUTOFF,
                        level: str = ERROR_LEVEL) -> DataFrame:
    """Daily non-NULL ERROR messages since the cutoff, months ascending, worst day first."""
    return (since(logs, cutoff).where(F.col("level") == level)
            .withColumn("date", day_of("timestamp"))
            .groupBy(month_of("date").alias("month"), "date")
            .agg(F.count("message").alias("error_count"))
            .orderBy(F.asc("month"), F.desc("error_count"), F.asc("date")))


def level_month_pivot(logs: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Non-NULL messages per level (rows) and month (one ``yyyy-MM`` column each).

    A cell is NULL when the level has no rows that month and 0 when all its
    messages are NULL.  Passing ``months`` fixes the columns and saves the
    extra job Spark otherwise runs to discover them.
    """
    keyed = logs.select("level", "message",
                        F.date_format(month_of("timestamp"), "yyyy-MM").alias("month"))
    grouped = keyed.groupBy("level")
    pivoted = grouped.pivot("month", months) if months is not None else grouped.pivot("month")
    return pivoted.agg(F.count("message"))


def counts_by_level_normalized(logs: DataFrame) -> DataFrame:
    """Rows and messages per level after trimming white space and upper-casing it."""
    return (logs.groupBy(level_key("level").alias("level_key"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.count("message").alias("message_count")))


def hourly_level_counts(logs: DataFrame) -> DataFrame:
    """Rows per whole UTC hour and exact level."""
    return (logs.where(F.col("timestamp").isNotNull())
            .groupBy(hour_of("timestamp").alias("hour"), "level")
            .agg(F.count(F.lit(1)).alias("row_count")))


def _daily_totals(logs: DataFrame, level: str = ERROR_LEVEL) -> DataFrame:
    """(date, total_rows, error_rows) per UTC day, NULL stamps left out."""
    return (logs.where(F.col("timestamp").isNotNull())
            .groupBy(day_of("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(F.col("level") == level).alias("error_rows")))


def daily_error_rate(logs: DataFrame, level: str = ERROR_LEVEL) -> DataFrame:
    """Share of rows with the exact ERROR level, per UTC day."""
    return (_daily_totals(logs, level)
            .withColumn("error_rate", F.col("error_rows") / F.col("total_rows")))


def error_running_total(logs: DataFrame, level: str = ERROR_LEVEL) -> DataFrame:
    """Daily ERROR rows and their month-to-date running total.

    The window runs over the daily aggregate partitioned by month, so no
    partition holds more than 31 rows.
    """
    daily = (logs.where(F.col("timestamp").isNotNull() & (F.col("level") == level))
             .withColumn("date", day_of("timestamp"))
             .groupBy(month_of("date").alias("month"), "date")
             .agg(F.count(F.lit(1)).alias("error_rows")))
    to_date = (Window.partitionBy("month").orderBy("date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("month_to_date", F.sum("error_rows").over(to_date))


def level_month_rollup(logs: DataFrame) -> DataFrame:
    """Rows by (level, month), per-level subtotals and a grand total (ROLLUP)."""
    rolled = (logs.select("level", month_of("timestamp").alias("month"))
              .rollup("level", "month")
              .agg(F.count(F.lit(1)).alias("row_count"),
                   F.grouping_id().alias("_gid")))
    return rolled.select(
        "level", "month",
        (F.col("_gid") == 1).alias("level_total"),
        (F.col("_gid") == 3).alias("grand_total"),
        "row_count",
    )


def silent_gaps(logs: DataFrame, min_gap_seconds: int = 3600) -> DataFrame:
    """Consecutive distinct timestamps more than ``min_gap_seconds`` apart.

    Rows are first reduced to the earliest and latest stamp of each
    ``min_gap_seconds`` bucket.  Two stamps in one bucket are less than the
    gap apart, so a qualifying gap always runs from one non-empty bucket's
    latest stamp to the next non-empty bucket's earliest.  The ordered window
    then runs over buckets, whose number grows with the time span, not with
    the number of rows.
    """
    micros = F.unix_micros("timestamp")
    buckets = (logs.where(F.col("timestamp").isNotNull())
               .groupBy(F.floor(micros / F.lit(min_gap_seconds * 1_000_000)).alias("bucket"))
               .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))
    order = Window.orderBy("bucket")
    paired = buckets.select(
        F.col("last_ts").alias("gap_start"),
        F.lead("first_ts").over(order).alias("gap_end"),
    )
    gap = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1e6)
    return (paired.where(F.col("gap_end").isNotNull())
            .select("gap_start", "gap_end", gap.alias("gap_seconds"))
            .where(F.col("gap_seconds") > F.lit(float(min_gap_seconds))))


def top_messages(logs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent exact messages with their share of non-NULL messages.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition, so the ranking never gathers all distinct
    messages in one task.  The total is summed from the same per-message
    counts, whose shuffle Spark reuses, so the table is scanned once.
    """
    counted = (logs.where(F.col("message").isNotNull())
               .groupBy("message").agg(F.count(F.lit(1)).alias("row_count")))
    total = counted.select(F.sum("row_count")).scalar()
    top = counted.orderBy(F.desc("row_count"), F.asc("message")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("row_count"), F.asc("message")))
    return top.select(rank.cast("int").alias("rank"), "message", "row_count",
                      (F.col("row_count") / total).alias("share"))


def message_template(c: str | Column = "message") -> Column:
    """Trim surrounding white space and mask every run of ASCII digits as ``<n>``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(strip_ws(col), "[0-9]+", "<n>")


def message_templates(logs: DataFrame) -> DataFrame:
    """Messages grouped by number-masked template with counts and first/last sighting.

    Rows are first reduced to one per exact message (a map-side partial
    aggregate collapses repeated lines), so the template is computed once
    per distinct message and counting distinct messages needs no extra pass.
    """
    per_message = (logs.where(F.col("message").isNotNull())
                   .groupBy("message")
                   .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first"),
                        F.max("timestamp").alias("last")))
    return (per_message.groupBy(message_template("message").alias("template"))
            .agg(F.sum("rows").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_messages"),
                 F.min("first").alias("first_seen"),
                 F.max("last").alias("last_seen")))


def duplicate_lines(logs: DataFrame) -> DataFrame:
    """Distinct (timestamp, level, message) rows that occur more than once; NULLs match."""
    return (logs.groupBy("timestamp", "level", "message")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _outside_span(start: str = SPAN_START, end: str = SPAN_END) -> Column:
    ts = F.col("timestamp")
    return ts.isNotNull() & ((ts < instant(start)) | (ts >= instant(end)))


def null_profile(logs: DataFrame) -> DataFrame:
    """One row of missing and odd value counts.

    Rows are first grouped into distinct rows with their number of copies
    (NULLs compare equal in grouping), a map-side partial aggregate that
    collapses repeats.  Every figure is then a weighted count over the
    distinct rows, and duplicate_rows is the total minus the distinct count,
    all in one pass over the table.
    """
    copies = F.col("copies")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, copies)), F.lit(0)).cast("long")

    distinct_rows = (logs.groupBy("timestamp", "level", "message")
                     .agg(F.count(F.lit(1)).alias("copies")))
    return distinct_rows.agg(
        F.coalesce(F.sum(copies), F.lit(0)).cast("long").alias("total_rows"),
        rows_where(F.col("timestamp").isNull()).alias("null_timestamp"),
        rows_where(F.col("level").isNull()).alias("null_level"),
        rows_where(F.col("message").isNull()).alias("null_message"),
        rows_where(F.regexp_replace("message", r"\s", "") == "").alias("empty_message"),
        rows_where(_outside_span()).alias("outside_2024"),
        (F.coalesce(F.sum(copies), F.lit(0)) - F.count(F.lit(1))).cast("long")
        .alias("duplicate_rows"),
    )


def day_over_day_change(logs: DataFrame) -> DataFrame:
    """Rows per UTC day next to the calendar day before (0 when that day is empty)."""
    daily = (logs.where(F.col("timestamp").isNotNull())
             .groupBy(day_of("timestamp").alias("date"))
             .agg(F.count(F.lit(1)).alias("row_count")))
    before = daily.select(F.date_add("date", 1).alias("date"),
                          F.col("row_count").alias("previous_count"))
    return (daily.join(before, "date", "left")
            .select("date", "row_count",
                    F.coalesce("previous_count", F.lit(0)).cast("long").alias("previous_count"))
            .withColumn("change", F.col("row_count") - F.col("previous_count")))


def error_burst_days(logs: DataFrame, factor: float = 3.0,
                     level: str = ERROR_LEVEL) -> DataFrame:
    """Days whose ERROR share is at least ``factor`` times the share over all days."""
    daily = _daily_totals(logs, level)
    totals = daily.agg((F.sum("error_rows") / F.sum("total_rows")).alias("overall")).scalar()
    return (daily.withColumn("error_rate", F.col("error_rows") / F.col("total_rows"))
            .withColumn("overall_rate", totals)
            .where(F.col("error_rate") >= F.lit(factor) * F.col("overall_rate"))
            .select("date", "total_rows", "error_rows", "error_rate", "overall_rate"))


def anomaly_days(logs: DataFrame, first_day: str = "2024-01-01", last_day: str = "2024-12-31",
                 lookback: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Days whose volume is more than ``sigmas`` population deviations off the trailing mean.

    The calendar is generated from the two bounds, so empty days count 0; the
    trailing window runs over that per-day series.
    """
    first = F.to_date(F.lit(first_day))
    last = F.to_date(F.lit(last_day))
    start_ts = F.to_timestamp(F.lit(first_day))
    end_ts = F.to_timestamp(F.date_add(last, 1))
    spark = logs.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(first, last)).alias("date"))
    daily = (logs.where((F.col("timestamp") >= start_ts) & (F.col("timestamp") < end_ts))
             .groupBy(day_of("timestamp").alias("date"))
             .agg(F.count(F.lit(1)).alias("row_count")))
    series = (calendar.join(daily, "date", "left")
              .select("date", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))
    trailing = Window.orderBy("date").rowsBetween(-lookback, -1)
    scored = series.select(
        "date", "row_count",
        F.avg("row_count").over(trailing).alias("trailing_mean"),
        F.stddev_pop("row_count").over(trailing).alias("trailing_stddev"),
        F.count(F.lit(1)).over(trailing).alias("_days"),
    )
    deviation = F.abs(F.col("row_count") - F.col("trailing_mean"))
    return (scored.where((F.col("_days") == lookback)
                         & (deviation > F.lit(sigmas) * F.col("trailing_stddev")))
            .drop("_days"))


def message_length_by_level(logs: DataFrame) -> DataFrame:
    """Rows, messages and message length (code points) per exact level."""
    length = F.length("message")
    return logs.groupBy("level").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("message").alias("message_count"),
        F.avg(length).alias("avg_length"),
        F.max(length).alias("max_length"),
    )


def out_of_span_rows(logs: DataFrame, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Rows stamped before ``start`` or at/after ``end`` (clock resets, future times)."""
    return logs.where(_outside_span(start, end)).select("timestamp", "level", "message")


def weekday_hour_heatmap(logs: DataFrame, level: str = ERROR_LEVEL) -> DataFrame:
    """Rows and ERROR rows per (ISO weekday 1=Monday..7=Sunday, hour of day)."""
    return (logs.where(F.col("timestamp").isNotNull())
            .groupBy((F.weekday("timestamp") + 1).cast("int").alias("weekday"),
                     F.hour("timestamp").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("level") == level).alias("error_rows")))


def distinct_messages_by_level(logs: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL message texts per exact level."""
    return logs.groupBy("level").agg(F.count_distinct("message").alias("distinct_messages"))


def late_arrivals(logs: DataFrame, block_rows: int = 1 << 20,
                  span: tuple[str, str] | None = None) -> DataFrame:
    """Rows written after a row with a later timestamp, with how late they are.

    Write order is the storage order: file path, then row index inside the
    file (Parquet's ``_metadata.row_index``).  ``newest_before`` is the
    greatest timestamp of all earlier-written rows; a row is late when its own
    stamp is older.  The running maximum is computed in two levels so no task
    sees more than ``block_rows`` raw rows: a prefix maximum over per-block
    maxima, then a running maximum inside each block.

    Every row with a timestamp is judged.  With ``span``, only stamps inside it
    count as the newest row, so that a clock fault that jumps into the future
    doesn't make every later row look late.

    Only positions and stamps are shuffled; levels and messages are joined to
    the late rows at the end.
    """
    rows = logs.select(
        "timestamp",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.row_index").alias("row_index"),
    ).where(F.col("timestamp").isNotNull())
    reference = F.col("timestamp")
    if span is not None:
        inside_span = (reference >= instant(span[0])) & (reference < instant(span[1]))
        reference = F.when(inside_span, reference)
    rows = rows.withColumn("block", F.floor(F.col("row_index") / F.lit(block_rows))) \
               .withColumn("reference", reference)
    blocks = rows.groupBy("file_path", "block").agg(F.max("reference").alias("block_max"))
    earlier_blocks = (Window.orderBy("file_path", "block")
                      .rowsBetween(Window.unboundedPreceding, -1))
    prefix = blocks.select("file_path", "block",
                           F.max("block_max").over(earlier_blocks).alias("before_block"))
    inside = (Window.partitionBy("file_path", "block").orderBy("row_index")
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (rows.withColumn("before_row", F.max("reference").over(inside))
              .join(prefix, ["file_path", "block"], "left"))
    newest = F.greatest("before_row", "before_block")
    late_seconds = (F.unix_micros(newest) - F.unix_micros("timestamp")) / F.lit(1e6)
    late = (ranked.withColumn("newest_before", newest)
            .where(F.col("newest_before") > F.col("timestamp"))
            .select("timestamp", "file_path", "file_name", "row_index",
                    "newest_before", late_seconds.alias("late_seconds")))
    texts = logs.select("level", "message", F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.row_index").alias("row_index"))
    return late.join(texts, ["file_path", "row_index"]).select(
        "timestamp", "level", "message", "file_name", "row_index", "newest_before", "late_seconds")


# ------------------------------------------------------ DuckDB references ----
# Each statement reads the raw table registered as view ``app_logs`` and states
# what the function of the same name returns.

LOG_COUNT_SINCE_SQL = """
SELECT count(*) AS log_count FROM app_logs
WHERE "timestamp" >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
"""

LOG_ERROR_COUNT_SINCE_SQL = """
SELECT count(*) AS error_count FROM app_logs
WHERE "timestamp" >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND level = 'ERROR'
"""

LOG_ERROR_COUNT_AFTER_SQL = """
SELECT count(*) AS error_count FROM app_logs
WHERE "timestamp" > TIMESTAMPTZ '2024-08-31 00:00:00+00' AND level = 'ERROR'
"""

LOG_COUNT_BY_LEVEL_SQL = """
SELECT level, count(message) AS message_count FROM app_logs
WHERE "timestamp" >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
GROUP BY level ORDER BY message_count DESC
"""

LOG_COUNT_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(message) AS message_count
FROM app_logs WHERE "timestamp" >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
GROUP BY 1
"""

LOG_ERRORS_BY_MONTH_DAY_SQL = """
SELECT CAST(date_trunc('month', d) AS DATE) AS month, d AS date, count(message) AS error_count
FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS d, message FROM app_logs
      WHERE "timestamp" >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND level = 'ERROR')
GROUP BY 1, 2 ORDER BY month, error_count DESC
"""

LOG_COUNTS_BY_LEVEL_NORMALIZED_SQL = r"""
SELECT upper(regexp_replace(level, '^\s+|\s+$', '', 'g')) AS level_key,
       count(*) AS row_count, count(message) AS message_count
FROM app_logs GROUP BY 1
"""

LOG_HOURLY_LEVEL_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour, level,
       count(*) AS row_count
FROM app_logs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

LOG_DAILY_ERROR_RATE_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS total_rows,
       count(*) FILTER (WHERE level = 'ERROR') AS error_rows,
       count(*) FILTER (WHERE level = 'ERROR') / count(*) AS error_rate
FROM app_logs WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

LOG_ERROR_RUNNING_TOTAL_SQL = """
SELECT CAST(date_trunc('month', d) AS DATE) AS month, d AS date, n AS error_rows,
       sum(n) OVER (PARTITION BY date_trunc('month', d) ORDER BY d) AS month_to_date
FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS d, count(*) AS n FROM app_logs
      WHERE "timestamp" IS NOT NULL AND level = 'ERROR' GROUP BY 1)
"""

LOG_LEVEL_MONTH_ROLLUP_SQL = """
SELECT level, month, grouping(level, month) = 1 AS level_total,
       grouping(level, month) = 3 AS grand_total, count(*) AS row_count
FROM (SELECT level, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month
      FROM app_logs)
GROUP BY ROLLUP (level, month)
"""

LOG_SILENT_GAPS_SQL = """
SELECT gap_start, gap_end, gap_seconds FROM (
  SELECT ts AS gap_start, lead(ts) OVER (ORDER BY ts) AS gap_end,
         (epoch_us(lead(ts) OVER (ORDER BY ts)) - epoch_us(ts)) / 1e6 AS gap_seconds
  FROM (SELECT DISTINCT "timestamp" AS ts FROM app_logs WHERE "timestamp" IS NOT NULL))
WHERE gap_seconds > 3600
"""

LOG_TOP_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, message) AS INTEGER) AS rank, message,
       n AS row_count, n / sum(n) OVER () AS share
FROM (SELECT message, count(*) AS n FROM app_logs WHERE message IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 20
"""

LOG_MESSAGE_TEMPLATES_SQL = r"""
SELECT regexp_replace(regexp_replace(message, '^\s+|\s+$', '', 'g'), '[0-9]+', '<n>', 'g')
         AS template,
       count(*) AS row_count, count(DISTINCT message) AS distinct_messages,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM app_logs WHERE message IS NOT NULL GROUP BY 1
"""

LOG_DUPLICATE_LINES_SQL = """
SELECT "timestamp", level, message, count(*) AS copies FROM app_logs
GROUP BY ALL HAVING count(*) > 1
"""

LOG_NULL_PROFILE_SQL = r"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE level IS NULL) AS null_level,
       count(*) FILTER (WHERE message IS NULL) AS null_message,
       count(*) FILTER (WHERE regexp_replace(message, '\s', '', 'g') = '') AS empty_message,
       count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2024-01-01 00:00:00+00'
                           OR "timestamp" >= TIMESTAMPTZ '2025-01-01 00:00:00+00') AS outside_2024,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_logs)) AS duplicate_rows
FROM app_logs
"""

LOG_DAY_OVER_DAY_CHANGE_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS row_count
           FROM app_logs WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT d.date, d.row_count, coalesce(p.row_count, 0) AS previous_count,
       d.row_count - coalesce(p.row_count, 0) AS change
FROM d LEFT JOIN d AS p ON p.date = d.date - 1
"""

LOG_ERROR_BURST_DAYS_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS total_rows,
                  count(*) FILTER (WHERE level = 'ERROR') AS error_rows
           FROM app_logs WHERE "timestamp" IS NOT NULL GROUP BY 1),
     o AS (SELECT sum(error_rows) / sum(total_rows) AS overall_rate FROM d)
SELECT date, total_rows, error_rows, error_rows / total_rows AS error_rate, overall_rate
FROM d, o WHERE error_rows / total_rows >= 3 * overall_rate
"""

LOG_ANOMALY_DAYS_SQL = """
WITH cal AS (SELECT CAST(g AS DATE) AS date
             FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(g)),
     d AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS n FROM app_logs
           WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
             AND "timestamp" < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY 1),
     s AS (SELECT cal.date, coalesce(d.n, 0) AS row_count FROM cal LEFT JOIN d USING (date)),
     w AS (SELECT date, row_count,
                  avg(row_count) OVER t AS trailing_mean,
                  stddev_pop(row_count) OVER t AS trailing_stddev
           FROM s WINDOW t AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT date, row_count, trailing_mean, trailing_stddev FROM w
WHERE date >= DATE '2024-01-29' AND abs(row_count - trailing_mean) > 3 * trailing_stddev
"""

LOG_MESSAGE_LENGTH_BY_LEVEL_SQL = """
SELECT level, count(*) AS row_count, count(message) AS message_count,
       avg(length(message)) AS avg_length, CAST(max(length(message)) AS INTEGER) AS max_length
FROM app_logs GROUP BY level
"""

LOG_OUT_OF_SPAN_ROWS_SQL = """
SELECT "timestamp", level, message FROM app_logs
WHERE "timestamp" < TIMESTAMPTZ '2024-01-01 00:00:00+00'
   OR "timestamp" >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

LOG_WEEKDAY_HOUR_HEATMAP_SQL = """
SELECT CAST(isodow(timezone('UTC', "timestamp")) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
       count(*) AS row_count, count(*) FILTER (WHERE level = 'ERROR') AS error_rows
FROM app_logs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

LOG_DISTINCT_MESSAGES_BY_LEVEL_SQL = """
SELECT level, count(DISTINCT message) AS distinct_messages FROM app_logs GROUP BY level
"""
