"""Approximate and sampled log summaries that run in bounded memory per task.

* distinct messages per level: HyperLogLog++ (``approx_count_distinct``);
* heavy-hitter messages: a frequent-items sketch (``approx_top_k``) with a
  bounded number of counters, in the same pass as the message count;
* length quantiles per level: Greenwald-Khanna summaries (``percentile_approx``);
* a seeded per-row sample that does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of HyperLogLog++: the promised 5% bound is 5 sigma.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: 1 / 10,000 of the count.
QUANTILE_ACCURACY = 10_000
# Messages a frequent-items sketch keeps counters for, per task.
TOP_ITEMS_TRACKED = 10_000


def approx_distinct_messages_by_level(logs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL messages per exact level."""
    return logs.groupBy("level").agg(
        F.approx_count_distinct("message", rsd).alias("approx_distinct"))


def approx_top_messages(logs: DataFrame, share: float = 0.01,
                        tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """Messages making up at least ``share`` of non-NULL messages, with estimated counts.

    One aggregate pass computes the number of messages and a frequent-items
    sketch (``approx_top_k``) that tracks at most ``tracked`` messages per
    task, so memory stays bounded however many distinct messages exist.  The
    sketch's count error is at most 3.5 / ``tracked`` of all messages
    (0.035% at the default), so keeping estimates at or above 90% of the
    share returns every message at or above the share and none below half of
    it.
    """
    k = int(1 / (0.9 * share)) + 1
    sketch = (logs.where(F.col("message").isNotNull())
              .agg(F.count(F.lit(1)).alias("total"),
                   F.expr(f"approx_top_k(message, {k}, {tracked})").alias("top")))
    items = sketch.select("total", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= F.lit(0.9 * share) * F.col("total"))
            .select(F.col("t.item").alias("message"),
                    F.col("t.count").cast("long").alias("approx_count")))


def approx_message_length_quantiles(logs: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message length per level."""
    q = F.percentile_approx(F.length("message"), [0.5, 0.9, 0.99], accuracy)
    return (logs.where(F.col("message").isNotNull()).groupBy("level").agg(q.alias("q"))
            .select("level", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def sample_rows(df: DataFrame, fraction: float, seed: int,
                row_id: list[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash.

    The decision hashes the seed with the row's storage position (file name and
    row index), so it depends neither on the partitioning nor on the row's
    values: exact repeats are kept or dropped independently, and every level
    (or any other group) is sampled at the same rate.
    """
    ident = row_id or ["_metadata.file_name", "_metadata.row_index"]
    scale = 1 << 40
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in ident]), F.lit(scale))
    return df.where(draw < F.lit(int(fraction * scale)))


def sample_by_level(logs: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded ``fraction`` sample of log rows, the same rate within every level."""
    return sample_rows(logs, fraction, seed).select("timestamp", "level", "message")
