"""Runnable log jobs: each reads the ``app_logs`` table under a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstone.operators import clusters, incidents, learn, sketches
from quillstone.operators import logs as ops
from quillstone.plans import log_report as report_plans
from quillstone.plans import log_storage
from quillstone.session import pin_utc
from quillstone.sources.csv_files import LOG_TIME_FORMAT, read_csv_folder, read_log_csv
from quillstone.sources.tables import LOG_SCHEMA, read_logs


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_logs(pin_utc(spark), root)


def log_count_since(spark: SparkSession, root: str) -> DataFrame:
    """Log rows at or after 1 September 2024."""
    return ops.count_since(_logs(spark, root))


def log_error_count_since(spark: SparkSession, root: str) -> DataFrame:
    """ERROR rows at or after 1 September 2024."""
    return ops.error_count_since(_logs(spark, root))


def log_error_count_after(spark: SparkSession, root: str) -> DataFrame:
    """ERROR rows strictly after midnight starting 31 August 2024."""
    return ops.error_count_after(_logs(spark, root))


def log_count_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Messages per exact level since 1 July 2024, most first."""
    return ops.count_by_level(_logs(spark, root))


def log_count_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Messages per UTC day since 1 July 2024."""
    return ops.count_by_day(_logs(spark, root))


def log_errors_by_month_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily ERROR messages since 1 September 2024, worst day first within each month."""
    return ops.errors_by_month_day(_logs(spark, root))


def log_level_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Messages per level with one column per month found in the data."""
    return ops.level_month_pivot(_logs(spark, root))


def log_counts_by_level_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Rows and messages per level after trimming and upper-casing the level text."""
    return ops.counts_by_level_normalized(_logs(spark, root))


def log_hourly_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per whole UTC hour and exact level."""
    return ops.hourly_level_counts(_logs(spark, root))


def log_daily_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of ERROR rows per UTC day."""
    return ops.daily_error_rate(_logs(spark, root))


def log_error_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily ERROR rows with a running total that restarts each month."""
    return ops.error_running_total(_logs(spark, root))


def log_level_month_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rows by level and month with per-level subtotals and a grand total."""
    return ops.level_month_rollup(_logs(spark, root))


def log_silent_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of more than an hour without any log row."""
    return ops.silent_gaps(_logs(spark, root))


def log_top_messages(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent messages with their share of all messages."""
    return ops.top_messages(_logs(spark, root))


def log_message_templates(spark: SparkSession, root: str) -> DataFrame:
    """Messages grouped into number-masked templates with counts and first/last sighting."""
    return ops.message_templates(_logs(spark, root))


def log_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log lines written more than once, with their number of copies."""
    return ops.duplicate_lines(_logs(spark, root))


def log_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row of missing, empty, out-of-span and repeated value counts."""
    return ops.null_profile(_logs(spark, root))


def log_day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Rows per UTC day next to the calendar day before."""
    return ops.day_over_day_change(_logs(spark, root))


def log_error_burst_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose ERROR share is at least three times the overall share."""
    return ops.error_burst_days(_logs(spark, root))


def log_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of 2024 whose volume is over three deviations off the previous 28 days."""
    return ops.anomaly_days(_logs(spark, root))


def log_message_length_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Message length statistics per exact level."""
    return ops.message_length_by_level(_logs(spark, root))


def log_out_of_span_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows stamped outside 2024 (clock resets, future times)."""
    return ops.out_of_span_rows(_logs(spark, root))


def log_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows written after rows with later timestamps, and how late they are."""
    return ops.late_arrivals(_logs(spark, root))


def log_weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Rows and ERROR rows per ISO weekday and hour of day."""
    return ops.weekday_hour_heatmap(_logs(spark, root))


def log_distinct_messages_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct messages per level."""
    return ops.distinct_messages_by_level(_logs(spark, root))


def log_report(spark: SparkSession, root: str) -> DataFrame:
    """The six log results from one scan, as one labelled long-form table."""
    return report_plans.log_report(_logs(spark, root))


def log_report_tuned(spark: SparkSession, root: str) -> DataFrame:
    """The six log results with 100 round-robin partitions and cached July/September slices."""
    return report_plans.log_report_tuned(_logs(spark, root))


def log_error_count_after_tuned(spark: SparkSession, root: str) -> DataFrame:
    """The tuned report with the ERROR rows after midnight of 31 August as a seventh result."""
    return report_plans.log_report_tuned(_logs(spark, root), after=ops.AUGUST_31_CUTOFF)


def log_report_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The six log results over a folder of header CSV files (timestamp, level, message)."""
    return report_plans.log_report(read_csv_folder(pin_utc(spark), path, LOG_SCHEMA))


def log_report_from_log_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The six log results over log CSV files whose stamps read ``2024-09-03 12:00:00``.

    If no message holds a line break, ``multi_line=False`` lets many tasks share
    one large file.
    """
    return report_plans.log_report(read_log_csv(pin_utc(spark), path, LOG_SCHEMA, LOG_TIME_FORMAT, multi_line))


def log_error_incidents(spark: SparkSession, root: str) -> DataFrame:
    """ERROR lines of one template at most ten minutes apart, grouped into incidents."""
    return incidents.error_incidents(_logs(spark, root))


def log_sequences_before_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of message templates that come before at least one percent of the incidents."""
    return incidents.sequences_before_incidents(_logs(spark, root))


def write_logs_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Store the logs partitioned by month as table logs.app_logs_by_month."""
    return log_storage.write_logs_by_month(_logs(spark, root), "logs.app_logs_by_month")


def export_logs_csv(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of the log table through a header CSV folder."""
    return log_storage.export_logs_csv(_logs(spark, root))


def approx_distinct_messages_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct messages per level (HyperLogLog++)."""
    return sketches.approx_distinct_messages_by_level(_logs(spark, root))


def approx_top_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages making up at least one percent of all messages, found with a frequent-items sketch."""
    return sketches.approx_top_messages(_logs(spark, root))


def approx_message_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message length per level."""
    return sketches.approx_message_length_quantiles(_logs(spark, root))


def log_sample_by_level(spark: SparkSession, root: str) -> DataFrame:
    """A seeded one-percent sample of log rows within each level."""
    return sketches.sample_by_level(_logs(spark, root))


def log_level_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted level for every distinct message, learned from the labelled rows."""
    return learn.level_classifier(_logs(spark, root))


def log_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily row and ERROR row forecast for the four weeks after the data ends."""
    return learn.volume_forecast(_logs(spark, root))


def log_message_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Message templates grouped into families that differ in single words."""
    return clusters.message_families(_logs(spark, root))
