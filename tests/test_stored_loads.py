"""The warehouse kept current file by file, and the normalised operational store."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, spark_rows
from quillstone.plans import operational


def test_operational_store_gives_back_its_inputs_and_keeps_keys(spark):
    entries, plans = (spark.read.parquet(f"{data_dir('odd')}/{name}.parquet") for name in ("time_entries", "allocations"))
    # Made-up entries that lack a client, a project or both.
    entries = entries.unionByName(entries.limit(3).withColumn("client", F.lit(None).cast("string"))).unionByName(
        entries.limit(2).withColumn("project", F.lit(None).cast("string"))).unionByName(
        entries.limit(1).withColumns({c: F.lit(None).cast("string") for c in ("client", "project", "name")}))
    names = {n: f"operational.test_{n}" for n in (*operational.TEXT_TABLES, "projects", "allocations", "time_entries")}
    few = operational.load_operational_store(entries.where("name < 'M'"), plans.where("name < 'M'"), names)
    assert few.count() == 7
    before = {n: set(map(tuple, spark.table(names[n]).collect())) for n in (*operational.TEXT_TABLES, "projects")}
    counts = dict(map(tuple, operational.load_operational_store(entries, plans, names).collect()))
    tables = {n: spark.table(table) for n, table in names.items()}
    for name, rows in before.items():
        after = list(map(tuple, tables[name].collect()))
        assert rows <= set(after) and len({r[0] for r in after}) == len(after) == counts[name]
    for name, rows in (("time_entries", entries), ("allocations", plans)):
        joined = tables[name].join(tables["projects"], "project_id", "left")
        for table, (key, _) in operational.TEXT_TABLES.items():
            if key in joined.columns:
                joined = joined.join(tables[table], key, "left")
        assert counts[name] == rows.count()
        assert_same_rows(spark_rows(joined.select(*rows.columns)), spark_rows(rows))
    con = duckdb.connect()
    con.register("time_entries", entries.toArrow())
    con.register("allocations", plans.toArrow())
    assert dict(con.execute(operational.OPERATIONAL_STORE_SQL).fetchall()) == counts
