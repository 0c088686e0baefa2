"""Column expressions shared by the jobs; all are built-in Spark functions."""

from quillstone.functions.columns import (
    MISSING_TOKENS,
    day_of,
    hour_of,
    level_key,
    md5_key,
    month_of,
    nan_to_null,
    null_missing_tokens,
    strip_ws,
    trimmed_length,
    week_start,
)

__all__ = [
    "MISSING_TOKENS",
    "day_of",
    "hour_of",
    "level_key",
    "md5_key",
    "month_of",
    "nan_to_null",
    "null_missing_tokens",
    "strip_ws",
    "trimmed_length",
    "week_start",
]
