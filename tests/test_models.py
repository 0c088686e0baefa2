"""Sketches, sampling, models and message families, checked against exact answers or laws."""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quillstone.jobs import logs as jobs
from quillstone.jobs import timesheets as tjobs
from quillstone.operators import clusters, learn, sketches
from quillstone.sources.tables import LOG_SCHEMA


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log_rows(request, spark):
    root = data_dir(request.param)
    rows = spark.read.parquet(f"{root}/app_logs.parquet").collect()
    return root, rows


def test_approx_distinct_within_bounds(spark, log_rows):
    root, rows = log_rows
    exact = {}
    for r in rows:
        exact.setdefault(r.level, set())
        if r.message is not None:
            exact[r.level].add(r.message)
    got = {r.level: r.approx_distinct
           for r in jobs.approx_distinct_messages_by_level(spark, root).collect()}
    assert set(got) == set(exact)
    for level, values in exact.items():
        n = len(values)
        bound = 2 if n < 40 else 0.05 * n
        assert abs(got[level] - n) <= bound, (level, got[level], n)


def test_approx_top_messages_meet_share(spark, log_rows):
    root, rows = log_rows
    counts = Counter(r.message for r in rows if r.message is not None)
    total = sum(counts.values())
    got = {r.message: r.approx_count for r in jobs.approx_top_messages(spark, root).collect()}
    for message, n in counts.items():
        if n >= 0.01 * total:
            assert message in got
    for message, approx in got.items():
        assert counts[message] >= 0.005 * total
        assert abs(approx - counts[message]) <= 0.001 * total


def test_length_quantiles_rank_error(spark, log_rows):
    root, rows = log_rows
    lengths = {}
    for r in rows:
        if r.message is not None:
            lengths.setdefault(r.level, []).append(len(r.message))
    got = {r.level: r for r in jobs.approx_message_length_quantiles(spark, root).collect()}
    assert set(got) == set(lengths)
    for level, values in lengths.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[level][name]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (level, name, v)


def test_sample_rate_per_level_and_seed(spark, log_rows):
    root, rows = log_rows
    logs = spark.read.parquet(f"{root}/app_logs.parquet")
    first = jobs.log_sample_by_level(spark, root).collect()
    again = jobs.log_sample_by_level(spark, root).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    sizes = Counter(r.level for r in rows)
    kept = Counter(r.level for r in first)
    for level, n in sizes.items():
        assert abs(kept[level] - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1, level
    source = Counter(map(tuple, rows))
    for row, k in Counter(map(tuple, first)).items():
        assert k <= source[row]
    other = sketches.sample_rows(logs, 0.01, seed=7).count()
    assert other != len(first) or sketches.sample_rows(logs, 0.01, seed=7).collect() != first


def test_classifier_beats_majority_and_is_deterministic(spark, log_rows):
    root, rows = log_rows
    got = {r.message: r.predicted_level for r in jobs.log_level_classifier(spark, root).collect()}
    again = {r.message: r.predicted_level
             for r in jobs.log_level_classifier(spark, root).collect()}
    assert got == again
    assert set(got) == {r.message for r in rows if r.message is not None}
    assert set(got.values()) <= set(learn.LEVEL_LABELS)
    training = [r for r in rows if r.message is not None and r.level in learn.LEVEL_LABELS]
    majority = Counter(r.level for r in training).most_common(1)[0][1]
    correct = sum(got[r.message] == r.level for r in training)
    assert correct >= majority


def test_forecast_covers_four_weeks(spark, mid_root):
    rows = jobs.log_volume_forecast(spark, mid_root).collect()
    assert len(rows) == 28
    dates = sorted(r.date for r in rows)
    assert dates == [dates[0] + dt.timedelta(days=i) for i in range(28)]
    assert all(r.forecast_rows >= 0 and r.rows_low <= r.forecast_rows <= r.rows_high
               for r in rows)


def test_hours_model_scores_every_allocation(spark, mid_root):
    scored = tjobs.tracked_hours_model(spark, mid_root)
    plans = spark.read.parquet(f"{mid_root}/allocations.parquet").count()
    assert scored.count() == plans
    error = learn.held_out_error(scored).first()
    assert error.test_rows > 0
    assert error.model_rmse <= 1.1 * error.baseline_rmse


def test_hours_model_learns_from_tasks(spark):
    # Made-up plans whose tracked hours depend on the task alone.
    keys = [("C", f"P{i}", f"m{i}", "Build" if i % 2 else "Test") for i in range(200)]
    day = dt.date(2024, 1, 1)
    entries = spark.createDataFrame(
        [(*k, 100.0 if k[3] == "Build" else 10.0) for k in keys],
        "client string, project string, name string, task string, hours double")
    plans = spark.createDataFrame(
        [(*k, "Dev" if i % 3 else None, day, day, 8.0) for i, k in enumerate(keys)],
        "client string, project string, name string, task string, role string, "
        "start_date date, end_date date, estimated_hours double")
    error = learn.held_out_error(learn.tracked_hours_model(entries, plans)).first()
    assert error.model_rmse < 0.1 * error.baseline_rmse


def test_families_link_one_word_differences(spark):
    # Made-up messages: three share all words but one, one is unrelated.
    texts = ["disk sda full on host alpha", "disk sdb full on host alpha",
             "disk sdb full on host beta", "user 12 logged out", "user 99 logged out", "ok"]
    logs = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "INFO", t) for t in texts], LOG_SCHEMA)
    fam = {r.template: (r.family, r.pattern) for r in clusters.message_families(logs).collect()}
    assert fam["disk sda full on host alpha"][0] == fam["disk sdb full on host beta"][0]
    assert fam["disk sda full on host alpha"][1] == "disk <*> full on host <*>"
    assert fam["user <n> logged out"][0] == "user <n> logged out"
    assert fam["ok"] == ("ok", "ok")


def test_families_partition_templates(spark, mid_root):
    result = jobs.log_message_clusters(spark, mid_root)
    rows = result.collect()
    assert len({r.template for r in rows}) == len(rows)
    sizes = Counter(r.family for r in rows)
    assert all(sizes[r.family] == r.family_templates for r in rows)
    assert all(len(r.pattern.split()) == r.words or r.words == 0 or r.pattern == ""
               for r in rows if r.template.strip())
    messages = spark.read.parquet(f"{mid_root}/app_logs.parquet").where(F.col("message").isNotNull())
    assert sum(r.row_count for r in rows) == messages.count()


def test_forecast_beats_flat_mean_on_held_out_weeks(spark):
    logs = spark.read.parquet(f"{data_dir('sf0.1')}/app_logs.parquet")
    cut = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    history = logs.where(F.col("timestamp") < F.lit(cut))
    forecast = {r.date: r.forecast_rows for r in learn.volume_forecast(history).collect()}
    actual = {r.d: r.n for r in logs.where(F.col("timestamp") >= F.lit(cut))
              .groupBy(F.to_date("timestamp").alias("d")).agg(F.count(F.lit(1)).alias("n"))
              .collect()}
    recent = [r.n for r in history.where(F.col("timestamp") >= F.lit(cut - dt.timedelta(days=56)))
              .groupBy(F.to_date("timestamp").alias("d")).agg(F.count(F.lit(1)).alias("n"))
              .collect()]
    flat = sum(recent) / len(recent)
    days = sorted(forecast)
    model_error = sum(abs(forecast[d] - actual.get(d, 0)) for d in days) / len(days)
    flat_error = sum(abs(flat - actual.get(d, 0)) for d in days) / len(days)
    assert min(days) == dt.date(2024, 10, 1)
    assert model_error <= flat_error, (model_error, flat_error)


def test_classifier_held_out_accuracy(spark):
    logs = spark.read.parquet(f"{data_dir('sf0.01')}/app_logs.parquet")
    labelled = logs.where(F.col("message").isNotNull() & F.col("level").isin(*learn.LEVEL_LABELS))
    held = F.pmod(F.xxhash64("message", F.lit(3)), F.lit(5)) == 0
    model = learn.fit_level_classifier(labelled.where(~held))
    test = labelled.where(held)
    predicted = learn.predict_levels(model, test.select("message").distinct())
    scored = test.join(predicted, "message")
    accuracy = scored.where(F.col("level") == F.col("predicted_level")).count() / test.count()
    majority = (test.groupBy("level").count().orderBy(F.desc("count")).first()[1]) / test.count()
    assert accuracy >= majority, (accuracy, majority)


def test_approx_top_messages_near_the_threshold(spark):
    # Made-up message mix: heavy messages between 0.3% and 2% of rows, and a long
    # tail of unique messages, spread over many partitions.
    shares = [0.003, 0.004, 0.0049, 0.006, 0.009, 0.0099, 0.01, 0.0101, 0.012, 0.02] * 4
    n = 200_000
    heavy = sum(int(s * n) for s in shares)
    ids = spark.range(n, numPartitions=16)
    bounds, start = [], 0
    for i, s in enumerate(shares):
        bounds.append((start, start + int(s * n), f"heavy {i}"))
        start += int(s * n)
    message = F.concat(F.lit("unique "), F.col("id").cast("string"))
    for lo, hi, text in bounds:
        message = F.when((F.col("id") >= lo) & (F.col("id") < hi), F.lit(text)).otherwise(message)
    logs = ids.select(F.lit(None).cast("timestamp").alias("timestamp"),
                      F.lit("INFO").alias("level"), message.alias("message"))
    got = {r.message: r.approx_count for r in sketches.approx_top_messages(logs).collect()}
    truth = {text: hi - lo for lo, hi, text in bounds}
    assert heavy < n
    for text, count in truth.items():
        if count >= 0.01 * n:
            assert text in got, text
    for text, approx in got.items():
        assert truth.get(text, 1) >= 0.005 * n, text
        assert abs(approx - truth[text]) <= 0.001 * n
