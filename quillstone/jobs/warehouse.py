"""Runnable warehouse jobs: the star schema, integrity checks, hours reports and loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.operators import checks, plan_lookup, reports, warehouse
from quillstone.operators.files import duplicate_files
from quillstone.plans import quarantine, refresh
from quillstone.plans.storage import append_table, keyed_table, replace_table
from quillstone.session import checkpointed, pin_utc
from quillstone.sources import exports
from quillstone.sources.jdbc import embedded_database_url, load_tables_jdbc
from quillstone.sources.tables import read_allocations, read_export_files, read_time_entries


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    pin_utc(spark)
    return read_time_entries(spark, root), read_allocations(spark, root)


def dim_projects(spark: SparkSession, root: str) -> DataFrame:
    """Project dimension, stored as table dim.dim_projects."""
    _, plans = _inputs(spark, root)
    return replace_table(warehouse.dim_projects(plans), "dim.dim_projects")


def dim_team(spark: SparkSession, root: str) -> DataFrame:
    """Team dimension, stored as table dim.dim_team."""
    _, plans = _inputs(spark, root)
    return replace_table(warehouse.dim_team(plans), "dim.dim_team")


def fct_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Task fact, stored as table fact.fct_tasks."""
    entries, plans = _inputs(spark, root)
    return replace_table(warehouse.fct_tasks(entries, plans), "fact.fct_tasks")


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required columns of the raw tables and the task fact."""
    entries, plans = _inputs(spark, root)
    tables = {"time_entries": entries, "allocations": plans,
              "fct_tasks": warehouse.fct_tasks(entries, plans)}
    return checks.not_null_violations(tables)


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL keys of the project and team dimensions."""
    _, plans = _inputs(spark, root)
    return checks.primary_key_violations(warehouse.dim_projects(plans), warehouse.dim_team(plans))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Task-fact keys missing from their dimension."""
    entries, plans = _inputs(spark, root)
    fact = warehouse.fact_with_natural_keys(entries, plans)
    return checks.foreign_key_violations(fact, warehouse.dim_projects(plans),
                                         warehouse.dim_team(plans))


def max_length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than the warehouse column limits."""
    entries, plans = _inputs(spark, root)
    return checks.max_length_violations({"time_entries": entries, "allocations": plans})


def quarantine_time_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries with their quarantine reasons; loadable rows replace raw.time_entries,
    the others (with their reasons) go to raw.time_entries_quarantine."""
    entries, _ = _inputs(spark, root)
    flagged = checkpointed(checks.quarantine_reasons(entries))
    clean = F.size("reasons") == 0
    replace_table(flagged.where(clean).drop("reasons"), "raw.time_entries")
    replace_table(flagged.where(~clean), "raw.time_entries_quarantine")
    return spark.table("raw.time_entries").withColumn(
        "reasons", F.array().cast("array<string>")).unionByName(
        spark.table("raw.time_entries_quarantine"))


def allocation_date_issues(spark: SparkSession, root: str) -> DataFrame:
    """Allocations with missing or reversed planned dates."""
    _, plans = _inputs(spark, root)
    return checks.allocation_date_issues(plans)


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    """People whose name is spelled in more than one way."""
    entries, plans = _inputs(spark, root)
    return checks.name_variants(entries, plans)


def hours_report(spark: SparkSession, root: str) -> DataFrame:
    """Tracked against allocated hours as the join on name alone computes them."""
    entries, plans = _inputs(spark, root)
    return reports.hours_report(entries, plans)


def hours_report_true_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tracked against allocated hours without the name join's multiplication."""
    entries, plans = _inputs(spark, root)
    return reports.hours_report_true_totals(entries, plans)


def hours_report_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Tracked hours inside each allocation's planned dates against the planned hours."""
    entries, plans = _inputs(spark, root)
    return reports.hours_report_in_window(entries, plans)


def hours_report_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The hours report over copies of both tables bucketed by name.

    With equal bucket counts, the per-name aggregates and the join on name
    read co-located buckets and plan no shuffle.
    """
    entries, plans = _inputs(spark, root)
    keyed_entries = keyed_table(entries, "report.time_entries_by_name", "name")
    keyed_plans = keyed_table(plans, "report.allocations_by_name", "name", sort_by=["name", "role"])
    return reports.hours_report(keyed_entries, keyed_plans)


def append_raw_copies(spark: SparkSession, root: str) -> DataFrame:
    """Two daily loads of the raw time entries appended to a new history table."""
    entries, _ = _inputs(spark, root)
    history = f"raw.time_entries_history_{uuid.uuid4().hex[:8]}"
    append_table(entries, history)
    return append_table(entries, history)


def export_file_routes(spark: SparkSession, root: str) -> DataFrame:
    """Every file of the drop folder with the table it feeds."""
    return exports.export_file_routes(read_export_files(pin_utc(spark), root))


def ingest_time_entry_exports(spark: SparkSession, root: str) -> DataFrame:
    """Typed time-entry rows parsed from every routed export."""
    return exports.ingest_time_entry_exports(read_export_files(pin_utc(spark), root))


def ingest_allocation_exports(spark: SparkSession, root: str) -> DataFrame:
    """Typed allocation rows parsed from every routed export."""
    return exports.ingest_allocation_exports(read_export_files(pin_utc(spark), root))


def export_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per routed export file: header check, physical lines, parsed and faulty records."""
    return exports.ingest_summary(read_export_files(pin_utc(spark), root))


def export_duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of the drop folder whose content repeats another file."""
    return duplicate_files(read_export_files(pin_utc(spark), root))


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The daily full refresh from the drop folder, loading only when every check passes."""
    return refresh.refresh_warehouse(read_export_files(pin_utc(spark), root))


def refresh_warehouse_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The daily full refresh from a real drop folder of export files."""
    return refresh.refresh_warehouse(exports.read_drop_folder(pin_utc(spark), folder))


def refresh_warehouse_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The full refresh that loads every valid row and stores the others with their reasons."""
    return quarantine.refresh_with_quarantine(read_export_files(pin_utc(spark), root))


def tasks_with_plan_at_export(spark: SparkSession, root: str) -> DataFrame:
    """Every exported time entry with the plan that was known at its export."""
    files = read_export_files(pin_utc(spark), root)
    return plan_lookup.tasks_with_plan(checkpointed(exports.parse_route(files, "time_entries")),
                                       exports.parse_route(files, "allocations"))


def load_warehouse_relational(spark: SparkSession, root: str) -> DataFrame:
    """Model the drop folder and load all seven tables into a relational database over JDBC.

    Uses an embedded in-process database, which only this application sees;
    pass a real JDBC URL to ``load_tables_jdbc`` to load a shared database.
    """
    tables = refresh.model(read_export_files(pin_utc(spark), root))
    targets = {name: tables[name] for name in refresh.WAREHOUSE_TABLES
               if not name.endswith("_opt")}
    targets["raw.time_entries_opt"] = tables["raw.time_entries"]
    targets["raw.allocations_opt"] = tables["raw.allocations"]
    return load_tables_jdbc(targets, embedded_database_url(f"warehouse_{uuid.uuid4().hex[:8]}"))
