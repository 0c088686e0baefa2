"""Plans known at export, versions of plans, quarantined loads and daily sketches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from quillstone.jobs import streams, warehouse
from quillstone.operators.plan_lookup import tasks_with_plan
from quillstone.plans import daily_sketches, quarantine, storage
from quillstone.sources.tables import EXPORT_FILE_SCHEMA, LOG_SCHEMA

ENTRY_HEADER = "Client,Project,Name,Task,Date,Hours,Note,Billable\n"
PLAN_HEADER = "Client,Project,Role,Name,Task,Start Date,End Date,Estimated Hours\n"
KEY = ("client", "project", "name", "task")


def day(n):
    return dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(n)


def made_up_exports(spark):
    """Made-up exports with plans that change, repeat, tie, arrive late and lack values."""
    entry = lambda *tasks: ENTRY_HEADER + "".join(f"C,P,Ann,{t},2024-05-01,2,,Yes\n" for t in tasks)
    plan = lambda *rows: PLAN_HEADER + "".join(f"C,P,{role},Ann,{task},2024-05-01,{end},{hours}\n" for task, role, end, hours in rows)
    files = [("ClickUp_a.csv", day(2), entry("t", "u", "t", "")),
             ("ClickUp_b.csv", day(5), entry("t", "v")),
             ("Float_a.csv", day(1), plan(("t", "dev", "2024-06-01", 8), ("t", "dev", "2024-06-02", 9), ("", "dev", "2024-06-01", 1))),
             ("Float_b.csv", day(2), plan(("t", "lead", "2024-06-02", 9), ("v", "dev", "not-a-date", ""))),
             ("Float_c.csv", day(2), plan(("t", "dev", "2024-06-02", 9),)),
             ("Float_d.csv", day(3), plan(("t", "dev", "2024-06-02", 9),)),
             ("Float_e.csv", day(9), plan(("t", "dev", "", 9), ("u", "dev", "", 9))),
             ("Report_x.csv", day(1), "a,b\n1,2\n"), ("Float_x.xlsx", day(1), None)]
    return spark.createDataFrame(files, EXPORT_FILE_SCHEMA)


def test_plan_jobs_agree(spark, mid_root):
    assert_same_rows(spark_rows(streams.stream_tasks_with_plan(spark, mid_root)),
                     spark_rows(warehouse.tasks_with_plan_at_export(spark, mid_root)))


def replayed_versions(parsed):
    """Versions by applying every file in order, one after the other."""
    versions = {}
    last = {}
    for r in sorted(parsed.collect(), key=lambda r: (r.modified_at, r.file_name, r.line_no)):
        last[(r.modified_at, r.file_name, *(r[c] for c in KEY))] = r
    for (at, name, *key), r in last.items():
        own, values = versions.setdefault(tuple(key), []), (r.role, r.start_date, r.end_date, r.estimated_hours)
        if not own or own[-1][0] != values:
            own.append((values, name, at))
    return [(*key, n, *values, name, at, own[n][2] if n < len(own) else None)
            for key, own in versions.items() for n, (values, name, at) in enumerate(own, 1)]


def test_quarantine_keeps_every_row_and_loads_only_sound_ones(spark):
    long = "x" * 201
    # Made-up exports: a person with two roles, long text, missing and unreadable values, entries without a plan.
    files = spark.createDataFrame([
        ("ClickUp_a.csv", day(1), ENTRY_HEADER + f"C,P,Ann,t,2024-05-01,2,,Yes\nC,P,Ann,t,,2,,Yes\nC,P,Ann,t,2024-05-01,x,,Yes\n"
         f"C,P,{long},t,2024-05-01,2,,Perhaps\nC,Q,Ann,t,2024-05-01,2,,No\nC,P,Bob,t,2024-05-01,,,No\n"),
        ("Float_a.csv", day(1), PLAN_HEADER + "C,P,dev,Ann,t,2024-05-01,2024-05-02,8\nC,P,lead,Ann,t,2024-05-01,2024-05-02,8\n"
         ",P,lead,Cem,t,2024-05-01,2024-05-02,8\n")], EXPORT_FILE_SCHEMA)
    for _ in range(2):
        rows = {r.table_name: tuple(r)[1:] for r in quarantine.refresh_with_quarantine(files).collect()}
        # Both of Ann's plans match her two sound entries for project P.
        assert rows == {"raw.time_entries": (6, 4, 2), "raw.time_entries_opt": (6, 4, 2), "raw.allocations": (3, 2, 1),
                        "raw.allocations_opt": (3, 2, 1), "dim.dim_projects": (1, 1, 0), "dim.dim_team": (2, 1, 1),
                        "fact.fct_tasks": (6, 2, 4)}
        for table, (_, loaded, quarantined) in rows.items():
            assert spark.table(table).count() == loaded
            if not table.endswith("_opt"):
                assert spark.table("quarantine." + table.split(".")[1]).count() == quarantined
    reasons = {tuple(r.reasons) for r in spark.table("quarantine.time_entries").collect()}
    assert reasons == {("invalid_value",), ("long_name", "long_billable")}
    assert {tuple(r.reasons) for r in spark.table("quarantine.fct_tasks").collect()} == {
        ("missing_date",), ("unknown_project",), ("missing_hours", "unknown_member")}


def test_a_load_that_breaks_off_leaves_all_tables(spark):
    names = ["pub.first", "pub.second"]
    storage.publish_together({n: spark.range(3) for n in names})
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        storage.publish_together({"pub.first": spark.range(9), "pub.second": broken})
    assert [spark.table(n).count() for n in names] == [3, 3]
    storage.publish_together({"pub.first": spark.table("pub.second").where("id > 0"), "pub.second": spark.range(1)})
    assert [spark.table(n).count() for n in names] == [2, 1]


def test_tables_can_be_replaced_before_and_after_they_are_published(spark):
    for rows in (3, 4):
        assert storage.replace_table(spark.range(rows), "pub.replaced").count() == rows
        storage.publish_together({"pub.replaced": spark.range(rows + 5)})
        assert spark.table("pub.replaced").count() == rows + 5


def test_distinct_messages_of_spans_from_stored_days(spark):
    stamp = lambda n: dt.datetime(2024, 2, 26, 23, 59, tzinfo=dt.timezone.utc) + dt.timedelta(n)
    rows = [(stamp(d), None, f"m{k}") for d, last in ((0, 3000), (1, 10), (6, 4000), (8, 20), (40, 1)) for k in range(last)]
    rows += [(stamp(1), None, ""), (stamp(1), None, None), (None, None, "x")]
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    table = "stream.daily_messages_test"
    daily_sketches.store_daily_messages(logs, table)
    again = logs.where(F.to_date("timestamp") == F.lit(stamp(1).date()))
    got = {((r.date - stamp(0).date()).days, r.days): r.approx_distinct for r in daily_sketches.distinct_by_span(
        daily_sketches.store_daily_messages(again, table)).collect()}
    expected = {}
    for d in (0, 1, 6, 8, 40):
        for length in (1, 7, 28):
            within = {m for t, _, m in rows if t and m is not None and stamp(d - length) < t <= stamp(d)}
            expected[d, length] = len(within)
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - n) <= max(2, 0.05 * n) for k, n in expected.items())
