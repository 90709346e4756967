"""Replayed predictions against brute force: each window cut from the sorted
samples in Python, each tree asked for its vote."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from motionlens.plans import models
from motionlens.schema import PREDICTION_SCHEMA, SAMPLE_SCHEMA
from motionlens.sources.tables import read_table
from test_serving import _features, _valid_samples, _vote, forest


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_brute_force(spark, data_dir, forest, folder):
    root = str(data_dir / folder)
    samples, results = _valid_samples(spark, root), read_table(spark, root, "activity_results")
    histories = defaultdict(list, {u: sorted(rows, reverse=True) for u, rows in samples.items()})
    expected = set()
    for user, ts, text in {tuple(r) for r in results.collect()}:
        window = [r for r in histories[user] if r[0] <= ts][:100]
        answer = _vote(forest, _features(window) if window else [0.0] * 15)
        expected.add((user, ts, text, len(window), window[0][0] if window else None, answer, answer == text))
    got = [tuple(r) for r in models.replay(results, read_table(spark, root, "acceleration"), forest).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_replay_without_samples_or_predictions(spark, forest):
    results = spark.createDataFrame([("u", 5, "Walking"), ("u", 5, "Sitting")], PREDICTION_SCHEMA)
    nothing = spark.createDataFrame([], SAMPLE_SCHEMA)
    answer = _vote(forest, [0.0] * 15)
    got = {tuple(r) for r in models.replay(results, nothing, forest).collect()}
    assert got == {("u", 5, text, 0, None, answer, answer == text) for text in ("Walking", "Sitting")}
    assert models.replay(results.where(F.lit(False)), nothing, forest).count() == 0
