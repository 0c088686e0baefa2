"""Double bookings and missing days against DuckDB and a day-by-day count."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from quillstone.jobs import timesheets as jobs
from quillstone.operators import schedule
from quillstone.sources.tables import ALLOCATION_SCHEMA, TIME_ENTRY_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schedules_match_duckdb(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    assert_same_rows(spark_rows(jobs.double_booked_periods(spark, root)),
                     duck_rows(con, schedule.DOUBLE_BOOKED_PERIODS_SQL))
    assert_same_rows(spark_rows(jobs.missing_timesheet_days(spark, root)),
                     duck_rows(con, schedule.MISSING_TIMESHEET_DAYS_SQL))


def test_overlapping_repeated_and_touching_allocations(spark):
    rng, start = random.Random(1), dt.date(2024, 1, 1)
    day = lambda n: start + dt.timedelta(n)
    rows = []
    for _ in range(300):
        # Made-up plans: few people and tasks, so that intervals overlap, touch and repeat.
        a = rng.randint(0, 120)
        rows.append(("c", rng.choice("pq"), rng.choice(["r", None]), rng.choice("xyz"), rng.choice("st"), day(a),
                     rng.choice([None, day(a - 1), day(a), day(a + 1), day(a + rng.randint(0, 9))]), None))
    rows += rows[:50]
    planned = defaultdict(set)
    for client, project, _, name, task, first, last, _ in rows:
        for n in range((last - first).days + 1 if last else 0):
            planned[name, first + dt.timedelta(n)].add((client, project, task))
    plans = spark.createDataFrame(rows, ALLOCATION_SCHEMA)

    expected = []
    for (name, date), assignments in sorted(planned.items()):
        if len(assignments) < 2:
            continue
        if expected and expected[-1][0] == name and expected[-1][2] == date - dt.timedelta(1):
            _, begun, _, days, peak = expected.pop()
            expected.append((name, begun, date, days + 1, max(peak, len(assignments))))
        else:
            expected.append((name, date, date, 1, len(assignments)))
    assert sorted(map(tuple, schedule.double_booked_periods(plans).collect())) == expected

    entries = [(None, None, name, None, date, None, None, None) for name, date in list(planned)[::3]] + [
        (None, None, "x", None, None, 1.0, None, None)]
    worked = {(e[2], e[4]) for e in entries}
    missing = {(*k, len(v)) for k, v in planned.items() if k not in worked and k[1].weekday() < 5}
    got = schedule.missing_timesheet_days(spark.createDataFrame(entries * 2, TIME_ENTRY_SCHEMA), plans).collect()
    assert len(got) == len(missing) and set(map(tuple, got)) == missing
