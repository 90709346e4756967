"""Boundary cases of the selection, interval, codec, vote and accuracy operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from motionlens.functions.columns import activity_index, activity_name
from motionlens.operators import intervals as iv
from motionlens.operators import selection
from motionlens.operators import training as tr
from motionlens.schema import ERROR_TEXT

SAMPLE = "user_id string, timestamp long, x double, y double, z double"


def test_latest_samples_per_user(spark):
    df = spark.createDataFrame([("a", t, 0.0, 0.0, 0.0) for t in (10, 20, 30, 40)] + [("b", 5, 0.0, 0.0, 0.0)], SAMPLE)
    got = sorted((r["user_id"], r["rank"], r["timestamp"]) for r in selection.latest_samples(df, 3).collect())
    assert got == [("a", 1, 40), ("a", 2, 30), ("a", 3, 20), ("b", 1, 5)]


def test_latest_sample_ties_cut_by_axes(spark):
    df = spark.createDataFrame([("a", 10, 1.0, 0.0, 0.0), ("a", 10, 2.0, 0.0, 0.0)], SAMPLE)
    (row,) = selection.latest_samples(df, 1).collect()
    assert row["x"] == 2.0


def test_latest_for_one_user_equals_all_users_restricted(spark):
    df = spark.createDataFrame([("a", t % 7, float(t), 0.0, 0.0) for t in range(30)] + [("b", 1, 0.0, 0.0, 0.0)], SAMPLE)
    one = sorted(tuple(r) for r in selection.latest_samples_for_user(df, "a", 5).collect())
    allu = sorted(tuple(r)[1:] for r in selection.latest_samples(df, 5).where("user_id = 'a'").select("user_id", "rank", "timestamp", "x", "y", "z").collect())
    assert one == allu


def test_open_intervals_with_anchor(spark):
    times = [4999, 5000, 5001, 9999, 10000, 10001, 14999, 15000, 15001]
    df = spark.createDataFrame([("u", t, 0.0, 0.0, 0.0) for t in times], SAMPLE)
    got = dict((r["timestamp"], r["interval_id"]) for r in iv.assign_intervals(df, 10000, 5000).collect())
    assert got == {4999: -1, 5001: 0, 9999: 0, 10001: 1, 14999: 1, 15001: 2}
    first = sorted(r["timestamp"] for r in iv.assign_intervals(df, 10000, 5000).where("interval_id = 1").collect())
    assert first == [10001, 14999]


def test_recording_spans_split_strictly_above_gap(spark):
    df = spark.createDataFrame([("u", "Walking", t, 0.0, 0.0, 0.0) for t in (0, 1000, 2001)], "user_id string, activity string, timestamp long, x double, y double, z double")
    got = sorted((r["start"], r["stop"], r["intervals"], r["n_samples"]) for r in iv.recording_spans(df, gap=1000, length=500).collect())
    assert got == [(0, 1000, 2, 2), (2001, 2001, 0, 1)]


def test_decode_activity(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 1.9, 2.0, 3.0, -0.5, -1.0, 4.0, float("nan"), None)], "p double")
    got = [r[0] for r in df.select(activity_name("p")).collect()]
    assert got == ["Walking", "Jogging", "Standing", "Sitting", "Walking"] + [ERROR_TEXT] * 4


def test_encode_activity(spark):
    df = spark.createDataFrame([(v,) for v in ("Sitting", "sitting", "Cycling", " Walking", None)], "a string")
    assert [r[0] for r in df.select(activity_index("a")).collect()] == [3, None, None, None, None]


@pytest.mark.parametrize("votes,expected", [([1, 1, 1, 1, 0, 0, 0, 2, 2, 3], 1), ([3, 3, 3, 3, 3, 2, 2, 2, 2, 2], 2)])
def test_hard_vote_takes_lowest_class_on_tie(spark, votes, expected):
    df = spark.createDataFrame([tuple(float(v) for v in votes)], ", ".join(f"t{i} double" for i in range(len(votes))))
    (row,) = df.select(tr.vote_index([F.col(f"t{i}") for i in range(len(votes))])).collect()
    assert row[0] == expected


def test_holdout_accuracy_and_empty_test_side(spark):
    rows = [(0, 0.0, "test"), (1, 1.0, "test"), (2, 3.0, "test"), (3, 3.0, "test"), (0, 1.0, "train")]
    df = spark.createDataFrame(rows, "prediction_index int, label double, split string")
    (r,) = tr.holdout_summary(df).collect()
    assert (r["n_train"], r["n_test"], r["n_correct"], r["accuracy"]) == (1, 4, 3, 0.75)
    (e,) = tr.holdout_summary(df.where("split = 'train'")).collect()
    assert e["n_test"] == 0 and e["accuracy"] is None


def test_range_join_matches_brute_force(spark):
    samples = spark.createDataFrame([("u", "A", t) for t in range(0, 40000, 700)] + [("v", "A", 100)], "user_id string, activity string, timestamp long")
    ranges = spark.createDataFrame([(1, "u", "A", 1000, 12000), (2, "u", "A", 11900, 11950), (3, "u", "B", 0, 40000), (4, "v", "A", 100, 100)], "rid int, user_id string, activity string, lo long, hi long")
    got = sorted((r["rid"], r["timestamp"]) for r in iv.range_join(samples, ranges, ["user_id", "activity"], "lo", "hi", 5000, inclusive=True).collect())
    want = sorted(
        (rid, t) for rid, u, a, lo, hi in ranges.collect() for (su, sa, t) in samples.collect() if su == u and sa == a and lo <= t <= hi
    )
    assert got == want
