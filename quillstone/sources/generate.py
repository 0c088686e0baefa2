"""Synthetic log rows for load tests, generated in parallel by Spark.

Every value is a hash of (seed, row id, purpose), so the rows depend only on
the seed and the row count, never on how many partitions generate them, and
any number of rows can be produced without a driver-side list.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Levels of the generated lines, equally likely.
LEVELS = ["INFO", "ERROR", "WARNING"]

# Words the generated sentences are made of.
WORDS = [
    "request", "server", "client", "queue", "cache", "session", "worker", "token",
    "timeout", "retry", "update", "record", "file", "upload", "export", "report",
    "user", "account", "payment", "order", "service", "node", "disk", "memory",
    "network", "job", "task", "config", "release", "backup", "index", "lock",
]


def _micros(text: str) -> int:
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(moment.timestamp() * 1_000_000)


def _draw(seed: int, purpose: int, modulus: F.Column | int) -> F.Column:
    """A hash of (seed, row id, purpose) reduced to [0, modulus)."""
    m = modulus if isinstance(modulus, F.Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(purpose)), m)


def generate_logs(spark: SparkSession, rows: int, start: str = "2024-01-01 00:00:00",
                  end: str = "2025-01-01 00:00:00", seed: int = 0,
                  partitions: int | None = None) -> DataFrame:
    """``rows`` log lines (timestamp, level, message) with stamps uniform in [start, end).

    Messages are sentences of 4 to 10 words ending with a full stop.
    """
    first, last = _micros(start), _micros(end)
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    vocabulary = F.array(*[F.lit(w) for w in WORDS])
    levels = F.array(*[F.lit(v) for v in LEVELS])
    length = _draw(seed, 2, 7) + 4
    words = F.transform(
        F.sequence(F.lit(1), length.cast("int")),
        lambda i: F.element_at(vocabulary, (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), i + 100),
                                                   F.lit(len(WORDS))) + 1).cast("int")))
    text = F.array_join(words, " ")
    sentence = F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 20), F.lit("."))
    return ids.select(
        F.timestamp_micros(F.lit(first) + _draw(seed, 0, last - first)).alias("timestamp"),
        F.element_at(levels, (_draw(seed, 1, len(LEVELS)) + 1).cast("int")).alias("level"),
        sentence.alias("message"),
    )
