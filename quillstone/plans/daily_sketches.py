"""Distinct messages over any span of days, from one stored summary per day.

A day's summary is a HyperLogLog sketch of its messages.  Sketches of several
days unite into that of the whole span, in which a message counts once, so no
log line is read again.  Summarising a day again replaces its sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.functions.columns import day_of
from quillstone.plans.merges import replace_days

#: 2^14 registers: a standard error of about 0.8 percent, in up to 16 KB a day.
SKETCH_BITS = 14


def daily_messages(logs: DataFrame) -> DataFrame:
    """A sketch of the distinct messages of each day (date, messages)."""
    rows = logs.where(F.col("timestamp").isNotNull() & F.col("message").isNotNull())
    # Sketches skip empty text, so messages are hashed first.
    return rows.groupBy(day_of("timestamp").alias("date")).agg(
        F.hll_sketch_agg(F.xxhash64("message"), SKETCH_BITS).alias("messages"))


def store_daily_messages(logs: DataFrame, table: str) -> DataFrame:
    """Summarise whole days of log lines into ``table``, replacing what it has for these days."""
    return replace_days(daily_messages(logs), table)


def distinct_by_span(days: DataFrame, lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated distinct messages of the spans that end on each stored day (date, days, approx_distinct)."""
    spans = F.array(*map(F.lit, lengths))
    # A day belongs to the spans that end on it and on the days after it.
    ends = days.select(
        "date", "messages", F.explode(spans).alias("days")).select(
        "messages", "days", F.explode(F.sequence("date", F.date_add("date", F.col("days") - 1))).alias("date"))
    return (ends.join(days.select("date"), "date", "left_semi").groupBy("date", "days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("messages")).alias("approx_distinct")))
