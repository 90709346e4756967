"""Recordings with a wrong declared activity are found and left out, and a
forest moves from one source of samples to another.  All feature rows are made
up for the tests: each activity has its own level of motion."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from motionlens.operators import training as tr
from motionlens.plans import models
from motionlens.schema import ACTIVITY_NAMES, FEATURE_NAMES


def _intervals(spark, users, wrong=()):
    rnd, rows = random.Random(4), []
    for user in users:
        for c, name in enumerate(ACTIVITY_NAMES):
            declared = ACTIVITY_NAMES[(c + 1) % 4] if (user, name) in wrong else name
            for i in range(6):
                rows.append((user, declared, 1000 * c, -i, float(ACTIVITY_NAMES.index(declared)), *[10.0 * c + rnd.random() for _ in FEATURE_NAMES], "train"))
    features = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    return spark.createDataFrame(rows, f"user_id string, activity string, stop long, interval_index long, label double, {features}, split string")


def test_a_mislabelled_recording_is_suspect_and_left_out(spark, scratch):
    rows = _intervals(spark, [f"u{i}" for i in range(9)], {("u3", "Walking")})
    got = models.audit_labels(rows, scratch + "/audit").collect()
    assert len(got) == 36 and {r["n_rows"] for r in got} == {6}
    assert [(r["user_id"], r["activity"], r["stop"], r["n_agree"], r["predicted"]) for r in got if r["suspect"]] == [("u3", "Jogging", 0, 0, "Walking")]
    kept = spark.read.parquet(scratch + "/audit/training_set")
    assert kept.columns == rows.columns and kept.count() == 35 * 6 and kept.where("user_id = 'u3' AND stop = 0").isEmpty()


def test_one_user_cannot_be_audited(spark, scratch):
    got = models.audit_labels(_intervals(spark, ["only"]), scratch + "/audit").collect()
    assert {(r["n_rows"], r["n_agree"], r["predicted"], r["suspect"]) for r in got} == {(6, None, None, False)}
    assert spark.read.parquet(scratch + "/audit/training_set").count() == 24


def test_ties_go_to_the_declared_activity_then_to_the_lowest_class(spark):
    cases = [("a", "Sitting", [3, 0]), ("b", "Sitting", [2, 1]), ("c", "Jogging", [0, 0, 1])]
    rows = [(user, activity, 0, i, ACTIVITY_NAMES[i]) for user, activity, votes in cases for i in votes]
    scored = spark.createDataFrame(rows, "user_id string, activity string, stop long, prediction_index int, prediction string")
    got = {r["user_id"]: (r["n_agree"], r["predicted"], r["suspect"]) for r in tr.recording_verdicts(scored, scored).collect()}
    assert got == {"a": (1, "Sitting", False), "b": (0, "Jogging", True), "c": (1, "Walking", True)}


def test_a_forest_is_scored_on_another_source(spark, scratch):
    known, collected = _intervals(spark, ["old1", "old2"]), _intervals(spark, ["new"]).where("activity != 'Sitting'")
    got = {r["activity"]: tuple(r)[1:] for r in models.transfer_report(known, collected, f"{scratch}/forest").collect()}
    assert got == {name: (12, 6, 6, 1.0) for name in ACTIVITY_NAMES[:3]} | {"Sitting": (12, 0, 0, None)}
    got = models.transfer_report(known.where(F.lit(False)), collected, f"{scratch}/none").collect()
    assert sorted(tuple(r) for r in got) == sorted((name, 0, 0 if name == "Sitting" else 6, None, None) for name in ACTIVITY_NAMES)
