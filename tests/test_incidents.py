"""Error incidents, what comes before them, and both as a stream."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from quillstone.jobs import logs as jobs
from quillstone.jobs import streams
from quillstone.operators import incidents
from quillstone.session import fresh_dir
from quillstone.sources.tables import LOG_SCHEMA
from quillstone.streaming import incident_stream, log_streams

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incidents_match_duckdb(spark, scale):
    root = data_dir(scale)
    expected = duck_rows(duck(root), incidents.LOG_ERROR_INCIDENTS_SQL)
    assert_same_rows(spark_rows(jobs.log_error_incidents(spark, root)), expected)
    assert_same_rows(spark_rows(streams.stream_error_incidents(spark, root)), expected)


def test_a_gap_of_exactly_ten_minutes_joins(spark):
    # Made-up lines: 600 seconds apart, then a microsecond more, and some that don't count.
    rows = [(at(0), "ERROR", "disk 1 full"), (at(600), "ERROR", " disk 22 full "), (at(1200.000001), "ERROR", "disk 1 full"),
            (at(1300), "ERROR", "disk 1 full"), (at(1000), "error", "disk 1 full"), (None, "ERROR", "disk 1 full"), (at(1), "ERROR", None),
            (at(-10**9), "ERROR", ""), (at(-10**9), "ERROR", "")]
    got = {(r.template, r.row_count, r.distinct_messages, (r.ended_at - r.started_at).total_seconds())
           for r in incidents.error_incidents(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert got == {("disk <n> full", 2, 2, 600.0), ("disk <n> full", 2, 1, 99.999999), ("", 2, 1, 0.0)}


def made_up_lines(count=400):
    rng = random.Random(6)
    rows = [(at(rng.randint(0, 30_000)), rng.choice(["ERROR", "INFO", None]), rng.choice(["a", "b 1", "b 2", "C", "é", None]))
            for _ in range(count)]
    return rows + rows[:30] + [rows[0]] * 25 + [(None, "ERROR", "a")]


def test_patterns_before_incidents(spark):
    rows = made_up_lines()
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    lines = sorted((t, re.sub("[0-9]+", "<n>", m)) for t, _, m in rows if t and m is not None)
    starts = [r.started_at.astimezone(dt.timezone.utc) for r in incidents.error_incidents(logs).collect()]
    support = Counter()
    for start in starts:
        lead_up = [m for t, m in lines if t < start][-4:]
        support.update({c for n in range(1, 5) for c in itertools.combinations(lead_up, n)})
    expected = {(p, n) for p, n in support.items() if 20 * n >= len(starts)}
    got = incidents.sequences_before_incidents(logs, length=4, least_percent=5).collect()
    assert {(tuple(r.pattern), r.support) for r in got} == expected and len(got) == len(expected)
    assert all(r.share == r.support / len(starts) for r in got)
    assert incidents.sequences_before_incidents(logs.limit(0)).count() == 0


def test_late_lines_join_and_merge_incidents_across_restarts(spark):
    folder, checkpoint = fresh_dir(spark, "incident-input"), fresh_dir(spark, "incident-progress")
    table, slots = "stream.incidents_test", "stream.incident_slots_test"
    # Made-up batches: the last one closes the gap between the incidents of the first.
    batches = [[(at(0), "ERROR", "a"), (at(1000), "ERROR", "a")], [(at(5), "ERROR", "b")], [(at(500), "ERROR", "a")]]
    counts = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{i}")
        stream = log_streams.read_log_stream(spark, f"{folder}/*", files_per_batch=1)
        incident_stream.publish_incidents(stream, slots, table, checkpoint).awaitTermination()
        spark.catalog.refreshTable(table)
        found = defaultdict(list)
        for r in spark.table(table).collect():
            found[r.template].append(r.row_count)
        counts.append(dict(found))
    assert counts == [{"a": [1, 1]}, {"a": [1, 1], "b": [1]}, {"a": [3], "b": [1]}]
