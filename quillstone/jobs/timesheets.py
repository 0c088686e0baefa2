"""Runnable time-entry analytics over the ``time_entries`` and ``allocations`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstone.operators import graph, learn, schedule
from quillstone.operators import timesheets as ops
from quillstone.session import pin_utc
from quillstone.sources.tables import read_allocations, read_time_entries


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return read_time_entries(pin_utc(spark), root)


def _plans(spark: SparkSession, root: str) -> DataFrame:
    return read_allocations(pin_utc(spark), root)


def entries_without_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Time entries that match no allocation on client, project, name and task."""
    return ops.entries_without_allocation(_entries(spark, root), _plans(spark, root))


def entries_outside_allocation_window(spark: SparkSession, root: str) -> DataFrame:
    """Time entries dated outside the planned dates of a matching allocation."""
    return ops.entries_outside_allocation_window(_entries(spark, root), _plans(spark, root))


def tracked_hours_by_project_month(spark: SparkSession, root: str) -> DataFrame:
    """Entries and tracked hours per client, project and month."""
    return ops.tracked_hours_by_project_month(_entries(spark, root))


def billable_hours_by_client_month(spark: SparkSession, root: str) -> DataFrame:
    """Billable, non-billable and unclassified hours per client and month."""
    return ops.billable_hours_by_client_month(_entries(spark, root))


def allocation_overrun(spark: SparkSession, root: str) -> DataFrame:
    """Allocations whose tracked hours exceed the planned hours."""
    return ops.allocation_overrun(_entries(spark, root), _plans(spark, root))


def distinct_members_per_project(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people and entries per client and project."""
    return ops.distinct_members_per_project(_entries(spark, root))


def top_trackers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The five people with the most tracked hours in each month."""
    return ops.top_trackers_by_month(_entries(spark, root))


def weekly_hours_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Entries and tracked hours per person and ISO week."""
    return ops.weekly_hours_per_person(_entries(spark, root))


def dedupe_time_entries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct time entries with their number of copies."""
    return ops.dedupe_time_entries(_entries(spark, root))


def tracked_hours_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Each person's daily hours with a running total over the year."""
    return ops.tracked_hours_running_total(_entries(spark, root))


def project_staffing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Planned people and hours next to tracking people and hours, per project."""
    return ops.project_staffing_summary(_entries(spark, root), _plans(spark, root))


def person_role_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """People planned under more than one role, with the projects of each role."""
    return ops.person_role_conflicts(_plans(spark, root))


def team_project_components(spark: SparkSession, root: str) -> DataFrame:
    """People grouped into teams connected through shared projects."""
    return graph.team_project_components(_entries(spark, root), _plans(spark, root))


def tracked_hours_model(spark: SparkSession, root: str) -> DataFrame:
    """Per allocation: tracked hours, the model's prediction and its train/test split."""
    return learn.tracked_hours_model(_entries(spark, root), _plans(spark, root))


def planned_vs_tracked_by_person_month(spark: SparkSession, root: str) -> DataFrame:
    """Per person and month: planned hours spread over planned days, tracked hours, utilization."""
    return ops.planned_vs_tracked_by_person_month(_entries(spark, root), _plans(spark, root))


def double_booked_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a person is planned on two or more assignments at once."""
    return schedule.double_booked_periods(_plans(spark, root))


def missing_timesheet_days(spark: SparkSession, root: str) -> DataFrame:
    """Working days on which a person was planned but tracked no time."""
    return schedule.missing_timesheet_days(_entries(spark, root), _plans(spark, root))
