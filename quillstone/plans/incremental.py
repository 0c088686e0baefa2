"""Keeping the warehouse current from new export files alone.

Each run reads the files that no earlier run has applied, and only adds rows: raw
rows, dimension rows that are new, and the pairs of an entry and a plan in which
at least one side is new.  Entries that had no plan when they arrived are stored
apart.  They are in the task fact until a plan for them arrives, so nothing that
is stored has to be written again.

Every row carries the run that wrote it.  A run counts once its files are in the
list of applied files, which is written last.  What a broken-off run has left is
never read, and the next run applies its files anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.operators import warehouse
from quillstone.plans.storage import append_table, replace_partitions
from quillstone.session import checkpointed
from quillstone.sources.exports import parse_route, route_of
from quillstone.sources.tables import ALLOCATION_COLUMNS, ALLOCATION_SCHEMA, TIME_ENTRY_COLUMNS, TIME_ENTRY_SCHEMA


class IncrementalWarehouse:
    """A warehouse stored in catalog tables whose names begin with ``prefix``."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark, self.prefix = spark, prefix
        self.applied = f"{prefix}_applied_files"

    def finished_runs(self) -> list[str]:
        """The runs that count: one short name for each."""
        if not self.spark.catalog.tableExists(self.applied):
            return []
        return [row.run for row in self.spark.table(self.applied).select("run").distinct().collect()]

    def rows(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """What finished runs have stored in a table; before the first one, no rows with the columns of ``like``."""
        runs = self.finished_runs()
        if not runs:
            return like.limit(0)
        return self.spark.table(f"{self.prefix}_{name}").where(F.col("run").isin(runs)).drop("run")

    def new_files(self, files: DataFrame) -> DataFrame:
        """Name and time of the routed files that no finished run has applied."""
        listed = files.where(route_of(F.col("file_name")).isNotNull()).select("file_name", "modified_at")
        if self.finished_runs():
            listed = listed.join(self.spark.table(self.applied), ["file_name", "modified_at"], "left_anti")
        return listed

    def update(self, files: DataFrame) -> int:
        """Apply the files that are new, and return their number."""
        new = checkpointed(self.new_files(files))
        count = new.count()
        if not count:
            return 0
        bodies = files.join(new, ["file_name", "modified_at"], "left_semi")
        entries = checkpointed(parse_route(bodies, "time_entries").select(*TIME_ENTRY_COLUMNS))
        plans = checkpointed(parse_route(bodies, "allocations").select(*ALLOCATION_COLUMNS))
        old_entries, old_plans = self.rows("time_entries", entries), self.rows("allocations", plans)
        all_plans = old_plans.unionByName(plans)
        projects, team = warehouse.dim_projects(plans), warehouse.dim_team(plans)
        added = {
            "time_entries": entries,
            "allocations": plans,
            "dim_projects": projects.join(self.rows("dim_projects", projects), projects.columns, "left_anti"),
            "dim_team": team.join(self.rows("dim_team", team), team.columns, "left_anti"),
            "planned_tasks": warehouse.fct_tasks(entries, all_plans, "inner").unionByName(
                warehouse.fct_tasks(old_entries, plans, "inner")),
            "unplanned_entries": entries.join(all_plans, warehouse.FACT_KEYS, "left_anti"),
        }
        run = uuid.uuid4().hex
        for name, rows in added.items():
            replace_partitions(rows.withColumn("run", F.lit(run)), f"{self.prefix}_{name}", ["run"])
        append_table(new.withColumn("run", F.lit(run)).coalesce(1), self.applied)
        return count

    def tasks(self) -> DataFrame:
        """The task fact: a row for each entry and plan that match, and one for each entry without a plan."""
        plans = self.rows("allocations", self.spark.createDataFrame([], ALLOCATION_SCHEMA))
        entries = self.rows("unplanned_entries", self.spark.createDataFrame([], TIME_ENTRY_SCHEMA))
        waiting = warehouse.fct_tasks(entries.join(plans, warehouse.FACT_KEYS, "left_anti"), plans.limit(0))
        return self.rows("planned_tasks", waiting).unionByName(waiting)
