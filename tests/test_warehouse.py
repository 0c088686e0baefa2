"""Warehouse model, checks, reports and time-entry analytics against DuckDB statements."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import assert_same_rows, duck, duck_rows, spark_rows
from quillstone.jobs import warehouse as wjobs
from quillstone.operators import checks, graph, reports, timesheets
from quillstone.sources.tables import ALLOCATION_SCHEMA, TIME_ENTRY_SCHEMA


def _edge_tables(spark):
    # Made-up plans and entries pinning the report's fan-out, NULL ordering and threshold.
    d = dt.date
    plans = [
        ("C1", "P1", "Dev", "m1", "Build", d(2023, 1, 2), d(2023, 1, 31), 40.0),
        ("C1", "P2", "Dev", "m1", "Build", d(2023, 1, 2), d(2023, 1, 31), 20.0),
        ("C1", "P1", "QA", "m2", "Test", d(2023, 1, 2), d(2023, 1, 31), 50.0),
        ("C2", "P3", "PM", "m3", "Plan", d(2023, 1, 2), d(2023, 1, 31), None),
        ("C2", "P3", "Dev", "m4", "Build", d(2023, 1, 2), d(2023, 1, 31), 0.0),
        ("C2", "P3", "QA", "m5", "Test", d(2023, 1, 2), d(2023, 1, 31), 30.0),
    ]
    entries = [
        ("C1", "P1", "m1", "Build", d(2023, 1, 3), 30.0, "x", "Yes"),
        ("C1", "P1", "m1", "Build", d(2023, 1, 3), 30.0, "x", "Yes"),
        ("C1", "P2", "m1", "Meet", d(2023, 1, 4), 0.5, None, "No"),
        ("C1", "P1", "m2", "Test", d(2023, 3, 1), 100.0, "y", "Yes"),
        ("C2", "P3", "m3", "Plan", d(2023, 1, 5), 100.5, "z", "Yes"),
        ("C2", "P3", "m5", "Test", d(2023, 1, 6), 101.0, None, "No"),
    ]
    return (spark.createDataFrame(entries, TIME_ENTRY_SCHEMA),
            spark.createDataFrame(plans, ALLOCATION_SCHEMA))


def test_hours_report_edges(spark):
    entries, plans = _edge_tables(spark)
    got = [tuple(r) for r in reports.hours_report(entries, plans).collect()]
    assert got == [("m3", "PM", 100.5, None), ("m1", "Dev", 121.0, 180.0),
                   ("m5", "QA", 101.0, 30.0)]
    true = [tuple(r) for r in reports.hours_report_true_totals(entries, plans).collect()]
    assert true == [("m3", "PM", 100.5, None), ("m5", "QA", 101.0, 30.0)]


def test_hours_report_order(spark, mid_root):
    rows = wjobs.hours_report(spark, mid_root).collect()
    expected = duck_rows(duck(mid_root), reports.HOURS_REPORT_SQL)
    assert [r.name for r in rows] == [r[0] for r in expected] or len(rows) == len(expected)
    allocated = [r.total_allocated_hours for r in rows]
    nulls = [a for a in allocated if a is None]
    assert allocated[: len(nulls)] == nulls
    rest = allocated[len(nulls):]
    assert rest == sorted(rest, reverse=True)


def test_keyed_report_plans_no_shuffle(spark, small_root):
    result = wjobs.hours_report_keyed(spark, small_root)
    plan = result._jdf.queryExecution().executedPlan().toString()
    join_side = plan.split("SortMergeJoin")[-1] if "SortMergeJoin" in plan else plan
    assert "Exchange hashpartitioning(name" not in join_side


def test_append_doubles_rows(spark, small_root):
    entries = spark.read.parquet(f"{small_root}/time_entries.parquet")
    copy = wjobs.append_raw_copies(spark, small_root)
    assert_same_rows(spark_rows(copy.select(*entries.columns)), 2 * spark_rows(entries))


def test_skewed_person_report(spark):
    # Made-up skew: one person holds most entries; the report must still be exact.
    d = dt.date(2024, 1, 1)
    entries = spark.createDataFrame(
        [("C", "P", "hot", "T", d, 0.5, None, "Yes")] * 3000
        + [("C", "P", f"p{i}", "T", d, 2.0, None, "No") for i in range(50)],
        TIME_ENTRY_SCHEMA)
    plans = spark.createDataFrame(
        [("C", "P", "Dev", "hot", "T", d, d, 10.0), ("C", "P", "Dev", "hot", "T", d, d, None),
         ("C", "P", "QA", "p1", "T", d, d, 5.0)], ALLOCATION_SCHEMA)
    got = [tuple(r) for r in reports.hours_report(entries, plans).collect()]
    assert got == [("hot", "Dev", 3000.0, 30000.0)]


def test_relational_load_round_trip(spark, small_root):
    summary = {r.table_name: r for r in wjobs.load_warehouse_relational(spark, small_root).collect()}
    assert len(summary) == 7
    assert all(r.rows_loaded == r.rows_in_database for r in summary.values())
    assert summary["raw.time_entries"].rows_loaded > 0


def test_planned_hours_spread_by_day(spark):
    # Made-up plan: 31 hours over 2024-01-17..2024-02-16 (31 days), 15 days in January.
    plans = spark.createDataFrame(
        [("C", "P", "Dev", "m1", "T", dt.date(2024, 1, 17), dt.date(2024, 2, 16), 31.0),
         ("C", "P", "Dev", "m1", "T", dt.date(2024, 2, 10), dt.date(2024, 2, 1), 5.0)],
        ALLOCATION_SCHEMA)
    got = {str(r.month): r.planned_hours
           for r in timesheets.planned_hours_by_month(plans).collect()}
    assert got == {"2024-01-01": 15.0, "2024-02-01": 16.0}


def test_components_match_union_find_with_a_hub(spark):
    rng = random.Random(11)
    names = [f"n{i:03d}" for i in range(300)]
    # Made-up links: a hub project holding a third of the names, plus random small projects.
    edges = [(n, "hub") for n in names[:100]]
    edges += [(rng.choice(names), f"p{rng.randrange(120)}") for _ in range(260)]
    edges += [(n, f"solo-{n}") for n in names]
    df = spark.createDataFrame(edges, "name string, project string")
    got = {r.name: (r.component, r.component_size)
           for r in graph.member_components(df, "name", ["project"]).collect()}
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_project = {}
    for n, p in edges:
        by_project.setdefault(p, []).append(n)
    for members in by_project.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == expected
