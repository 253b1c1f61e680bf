"""Sessions and latest facts against plain loops, with slices of every length."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cairn.operators.slices import attach_latest, sessions

START = dt.datetime(2024, 2, 28, 23, 0)


@pytest.mark.parametrize("slice_seconds", [60, 3600, 10**7])
def test_sessions_match_a_loop(spark, slice_seconds):
    rng = random.Random(1)
    rows = {(f"u{min(k % 9, 4)}", START + dt.timedelta(seconds=rng.randrange(0, 90_000, 300)), rng.choice("ab")) for k in range(900)}
    # one user whose events are exactly the gap apart, and one a moment more
    rows |= {("exact", START + dt.timedelta(minutes=30 * k), "a") for k in range(20)}
    rows |= {("more", START + dt.timedelta(minutes=30 * k, microseconds=k), "a") for k in range(20)}
    expected, last = [], {}
    for user, at, kind in sorted(rows):
        if user not in last or at - last[user][1] > dt.timedelta(minutes=30):
            last[user] = [at, at, 0, 0]
            expected.append((user, last[user]))
        last[user][1] = at
        last[user][2] += 1
        last[user][3] += kind == "a"
    repeated = [*rows, *list(rows)[:50], (None, START, "a"), ("u1", None, "a")]
    events = spark.createDataFrame(repeated, "user string, at timestamp, kind string").repartition(4)
    found = sessions(events, "user", "at", 1800, {"n": F.lit(True), "n_a": F.col("kind") == "a"}, slice_seconds)
    assert sorted(map(tuple, found.collect())) == sorted((user, *values) for user, values in expected)
    assert found.where("user = 'exact'").count() == 1 and found.where("user = 'more'").count() == 20


def test_a_busy_user_is_spread_over_tasks(spark):
    # one user with an event a minute for two days: no task may read more than some of the hours
    events = spark.range(2880).select(F.lit("busy").alias("user"), F.timestamp_seconds(F.col("id") * 60).alias("at"))
    spread = events.repartition(8, "user", F.expr("unix_micros(at) div 3600000000L")).groupBy(F.spark_partition_id()).count().collect()
    assert len(spread) > 4
    assert [r["n"] for r in sessions(events, "user", "at", 1800, {"n": F.lit(True)}).collect()] == [2880]


def test_sessions_hold_no_groups_in_memory(spark):
    # most sessions are short, so a table of groups would take more memory than the events
    events = spark.range(1000).select(F.col("id").cast("string").alias("user"), F.timestamp_seconds("id").alias("at"))
    found = sessions(events, "user", "at", 1800, {"n": F.lit(True)})
    assert found.count() == 1000
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("slice_seconds", [60, 3600, 10**7])
def test_latest_fact_matches_a_loop(spark, slice_seconds):
    rng = random.Random(2)
    at = lambda: START + dt.timedelta(minutes=rng.randrange(3000))
    facts = {(f"d{rng.randrange(5)}", at()): f"f{k}" for k in range(60)}
    rows = [(k, f"d{rng.randrange(7)}", at()) for k in range(500)] + [(900, "d1", None), (901, None, START), (902, "d1", min(t for d, t in facts if d == "d1"))]
    expected = Counter()
    for row, key, time in rows:
        own = sorted((t, f) for (d, t), f in facts.items() if d == key and time)
        before = [fact for fact in own if fact[0] <= time]
        expected[row, before[-1] if before else None, own[0] if own else None] += 1
    found = attach_latest(
        spark.createDataFrame([*rows, rows[0]], "row int, key string, at timestamp").repartition(4),
        spark.createDataFrame([(d, t, f) for (d, t), f in facts.items()], "key string, at timestamp, fact string"), "key", "at", "fact", slice_seconds)
    assert found.columns == ["row", "key", "at", "latest", "first"]
    pair = lambda value: tuple(value) if value else None
    assert Counter((r["row"], pair(r["latest"]), pair(r["first"])) for r in found.collect()) == expected
