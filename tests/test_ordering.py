"""The block-split ordering operators equal plain per-key windows, also when
blocks are tiny and a key's history crosses many of them."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from motionlens.operators.intervals import recording_spans
from motionlens.operators.ordering import mark_sessions, number_rows, placed_rows
from motionlens.operators.selection import oldest_first


def _rows(seed=3, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        user = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        t = rnd.choice([rnd.randrange(0, 5000), rnd.randrange(0, 5000) // 50 * 50])
        out.append((user, t, float(rnd.randrange(-3, 4)), float(rnd.randrange(0, 20)) / 2, float(rnd.randrange(-2, 3))))
    return out


def test_number_rows_equals_row_number(spark):
    df = spark.createDataFrame(_rows(), "user_id string, timestamp long, x double, y double, z double")
    got = number_rows(df, ["user_id"], oldest_first(), out="seq", block_rows=30)
    plain = df.withColumn("seq", F.row_number().over(Window.partitionBy("user_id").orderBy(*oldest_first())).cast("long"))
    assert sorted(map(tuple, got.select("user_id", "seq", "timestamp", "x", "y", "z").collect()), key=str) == sorted(
        map(tuple, plain.select("user_id", "seq", "timestamp", "x", "y", "z").collect()), key=str
    )


@pytest.mark.parametrize("step", [1, 1000])
def test_blocks_stay_below_their_row_count(spark, step):
    """One user's busy hour, in ms and in seconds, holds nine of ten rows."""
    busy = spark.range(45_000).select(F.lit("hot").alias("user_id"), (1_600_000_000 * step + F.col("id") % 3600).alias("timestamp"), F.rand(1).alias("x"))
    calm = spark.range(5_000).select(F.concat(F.lit("u"), F.col("id") % 50).alias("user_id"), F.col("id").alias("timestamp"), F.rand(2).alias("x"))
    rows = busy.union(calm).select("*", F.col("x").alias("y"), F.col("x").alias("z"))
    placed = placed_rows(rows, ["user_id", *oldest_first()], "at", 5_000)
    sizes = [r["count"] for r in placed.groupBy("at_block").count().collect()]
    assert sum(sizes) == 50_000 and max(sizes) <= 5_000
    seq = number_rows(rows, ["user_id"], oldest_first(), block_rows=5_000).where("user_id = 'hot'")
    assert seq.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first()[:] == (1, 45_000, 45_000)


def _sessions_by_hand(rows, gap):
    by_key = {}
    for user, t, *_ in rows:
        by_key.setdefault(user, []).append(t)
    starts = {}
    for user, ts in by_key.items():
        ts.sort()
        start = None
        prev = None
        for t in ts:
            if prev is None or t - prev > gap:
                start = t
            starts.setdefault((user, start), 0)
            starts[(user, start)] += 1
            prev = t
    return starts


def test_mark_sessions_equals_sequential_scan(spark):
    rows = _rows(5, 300)
    df = spark.createDataFrame(rows, "user_id string, timestamp long, x double, y double, z double")
    marked = mark_sessions(df, ["user_id"], lambda p, c: (c["timestamp"] - p["timestamp"]) > F.lit(40), block_ms=113)
    got = {(r["user_id"], r["session_start"]): r["n"] for r in marked.groupBy("user_id", "session_start").agg(F.count("*").alias("n")).collect()}
    assert got == _sessions_by_hand(rows, 40)


def _session_bounds_by_hand(rows, gap):
    by_key = {}
    for user, t, *_ in rows:
        by_key.setdefault(user, []).append(t)
    bounds = {}
    for user, ts in by_key.items():
        ts.sort()
        sessions = []
        for t in ts:
            if not sessions or t - sessions[-1][-1] > gap:
                sessions.append([t])
            else:
                sessions[-1].append(t)
        for s in sessions:
            for t in s:
                bounds[(user, t)] = (s[0], s[-1])
    return bounds


@pytest.mark.parametrize("gap,block_ms", [(40, 113), (300, 50), (5, 10_000)])
def test_session_ends_equal_sequential_scan(spark, gap, block_ms):
    rows = _rows(11, 400)
    df = spark.createDataFrame(rows, "user_id string, timestamp long, x double, y double, z double")
    marked = mark_sessions(df, ["user_id"], lambda p, c: (c["timestamp"] - p["timestamp"]) > F.lit(gap), block_ms=block_ms, end="session_end")
    got = {(r["user_id"], r["timestamp"]): (r["session_start"], r["session_end"]) for r in marked.collect()}
    assert got == _session_bounds_by_hand(rows, gap)
    assert marked.count() == len(rows)


@pytest.mark.parametrize("gap,block_ms", [(40, 113), (300, 50), (5, 10_000)])
def test_recording_spans_equal_sequential_scan_in_one_pass(spark, gap, block_ms):
    rows = _rows(13, 400)
    df = spark.createDataFrame(rows, "user_id string, timestamp long, x double, y double, z double").withColumn("activity", F.lit("Walking"))
    spans = recording_spans(df, gap, 100, block_ms)
    bounds = {(user, *ends) for (user, _), ends in _session_bounds_by_hand(rows, gap).items()}
    counts = _sessions_by_hand(rows, gap)
    expected = {(user, "Walking", start, stop, (stop - start) // 100, counts[(user, start)]) for user, start, stop in bounds}
    plan = spans._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Scan") == 1
    got = [tuple(r) for r in spans.collect()]
    assert len(got) == len(expected) and set(got) == expected
