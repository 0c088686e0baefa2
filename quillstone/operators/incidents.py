"""Error incidents: ERROR lines of one template that follow each other closely.

Lines are first counted per message and slot of as many seconds as may lie
between two lines of an incident.  Lines in one slot always belong together, so
only slots need to be put in order: even a template with a third of all lines
has no more rows than its time span has slots.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstone.operators.logs import ERROR_LEVEL, message_template
from quillstone.session import checkpointed

#: Lines further apart than this start a new incident.
GAP_SECONDS = 600


def time_slot(timestamp: Column, seconds: int) -> Column:
    """The number of the stretch of ``seconds`` that a timestamp lies in."""
    return F.floor(F.unix_micros(timestamp) / F.lit(seconds * 1_000_000)).cast("long")


def message_slots(logs: DataFrame, gap: int = GAP_SECONDS, level: str = ERROR_LEVEL) -> DataFrame:
    """Lines of ``level`` per message and slot (message, slot, row_count, first, last)."""
    rows = logs.where((F.col("level") == level) & F.col("timestamp").isNotNull() & F.col("message").isNotNull())
    return (rows.groupBy("message", time_slot(F.col("timestamp"), gap).alias("slot"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("timestamp").alias("first"),
                 F.max("timestamp").alias("last")))


def incidents_of(slots: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Incidents from message slots; several rows for one message and slot add up.

    Columns: template, started_at, ended_at, row_count, distinct_messages.
    """
    slots = slots.withColumn("template", message_template("message"))
    spans = slots.groupBy("template", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("template").orderBy("slot")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    # The first slot of a template has no line before it.
    opened = F.when(F.coalesce(quiet > gap * 1_000_000, F.lit(True)), F.col("first"))
    begun = F.last("opened", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    starts = spans.withColumn("opened", opened).select("template", "slot", begun.alias("started_at"))
    per_message = (slots.join(starts, ["template", "slot"]).groupBy("template", "started_at", "message")
                   .agg(F.sum("row_count").alias("row_count"), F.max("last").alias("last")))
    return per_message.groupBy("template", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("row_count").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_messages"))


def error_incidents(logs: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Incidents among the ERROR lines of ``logs``."""
    return incidents_of(message_slots(logs, gap), gap)


def lead_ups(logs: DataFrame, moments: DataFrame, length: int = 10, slot_seconds: int = 60) -> DataFrame:
    """The templates of the last ``length`` lines stamped before each moment (at, templates).

    Lines are in order of timestamp, then template, and repeats count.  Every
    line gets its number in that order, counted within a slot of time and carried
    on by the totals of the slots, so that no task orders more than one slot.
    Moments without an earlier line have no row.
    """
    lines = (logs.where(F.col("timestamp").isNotNull() & F.col("message").isNotNull())
             .groupBy("timestamp", message_template("message").alias("template"))
             .agg(F.count(F.lit(1)).alias("copies")))
    # A moment takes the place before the lines with its own stamp.
    marks = moments.select(F.col("at").alias("timestamp"), F.lit(None).cast("string").alias("template"),
                           F.lit(0).cast("long").alias("copies")).distinct()
    events = lines.unionByName(marks).withColumn("slot", time_slot(F.col("timestamp"), slot_seconds))
    # One row per slot of time.
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = events.groupBy("slot").agg(F.sum("copies").alias("n")).select(
        "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("slot").orderBy("timestamp", "template").rowsBetween(Window.unboundedPreceding, 0)
    placed = (events.withColumn("place", F.sum("copies").over(within)).join(bases, "slot")
              .withColumn("place", F.col("base") + F.col("place")))

    wanted = placed.where("template IS NULL").select(
        F.col("timestamp").alias("at"), F.explode(F.sequence(F.col("place") - (length - 1), F.col("place"))).alias("place"))
    # Of equal lines, only the last ones can be among the last lines before a moment.
    first = F.col("place") - F.least("copies", F.lit(length)) + 1
    numbered = placed.where("template IS NOT NULL").select(
        "template", F.explode(F.sequence(first, F.col("place"))).alias("place"))
    found = wanted.join(numbered, "place").groupBy("at").agg(
        F.sort_array(F.collect_list(F.struct("place", "template"))).alias("lines"))
    return found.select("at", F.col("lines.template").alias("templates"))


def sequences_before_incidents(logs: DataFrame, length: int = 10, least_percent: int = 1) -> DataFrame:
    """Sequences of templates that come before many incidents (pattern, support, share).

    A pattern's templates stand in this order, with or without others between
    them, among the last ``length`` lines before an incident begins.  Patterns
    before at least ``least_percent`` of all incidents are found with PrefixSpan.
    """
    starts = checkpointed(error_incidents(logs).select(F.col("started_at").alias("at")))
    total = starts.count()
    needed = -(-total * least_percent // 100)
    sequences = starts.join(lead_ups(logs, starts, length), "at", "left").select(
        F.coalesce(F.transform("templates", lambda t: F.array(t)), F.array().cast("array<array<string>>"))
        .alias("sequence"))
    # Half a row less keeps a share that isn't exact in binary from asking for one more row.
    mined = PrefixSpan(minSupport=(needed - 0.5) / total if total else 1.0, maxPatternLength=length)
    return mined.findFrequentSequentialPatterns(sequences).select(
        F.flatten("sequence").alias("pattern"), F.col("freq").alias("support"),
        (F.col("freq") / F.lit(max(total, 1))).alias("share"))


LOG_ERROR_INCIDENTS_SQL = r"""
WITH lines AS (SELECT regexp_replace(trim(message, E' \t\n\r\f\x0B'), '[0-9]+', '<n>', 'g') AS template, message,
                      "timestamp" AS t
               FROM app_logs WHERE level = 'ERROR' AND "timestamp" IS NOT NULL AND message IS NOT NULL),
     marked AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 600 SECOND THEN 0 ELSE 1 END AS opens
                FROM lines WINDOW w AS (PARTITION BY template ORDER BY t)),
     numbered AS (SELECT *, sum(opens) OVER (PARTITION BY template ORDER BY t) AS number FROM marked)
SELECT template, min(t) AS started_at, max(t) AS ended_at, count(*) AS row_count,
       count(DISTINCT message) AS distinct_messages
FROM numbered GROUP BY template, number
"""
