"""Serving, backfill and the prediction stream against brute force: the 15
features computed with plain NumPy from collected samples, each tree asked
for its vote one vector at a time, and the majority taken in Python."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from motionlens.operators import training as tr
from motionlens.plans import models
from motionlens.schema import ACTIVITY_NAMES
from motionlens.sources.tables import read_table


def _features(rows: list[tuple[int, float, float, float]]) -> list[float]:
    """The 15 features of one window of (timestamp, x, y, z) rows."""
    ts = np.array([r[0] for r in rows], dtype=np.int64)
    axes = [np.array([r[i] for r in rows], dtype=float) for i in (1, 2, 3)]
    n = len(rows)
    means = [a.mean() for a in axes]
    var = [float(((a - m) ** 2).sum() / (n - 1)) if n > 1 else 0.0 for a, m in zip(axes, means)]
    std = [math.sqrt(((a - m) ** 2).sum() / n) for a, m in zip(axes, means)]
    abs_dev = [float(np.abs(a - m).mean()) for a, m in zip(axes, means)]
    x, y, z = axes
    resultant = float(np.sqrt(x * x + y * y + z * z).mean())
    peaks = sorted({int(t) for t, v in zip(ts, y) if math.trunc(v) > 0.9 * y.max()})
    peak_interval = (peaks[-1] - peaks[0]) / (len(peaks) - 1) if len(peaks) >= 2 else 0.0
    return [*means, *var, *std, *abs_dev, resultant, peak_interval, means[0] - means[1]]


def _vote(model, features: list[float]) -> str:
    vector = Vectors.dense(features)
    counts = [0] * len(ACTIVITY_NAMES)
    for tree in model.trees:
        counts[int(tree.predict(vector))] += 1
    return ACTIVITY_NAMES[counts.index(max(counts))]


def _valid_samples(spark, root):
    out = defaultdict(list)
    for r in read_table(spark, root, "acceleration").collect():
        if all(v is not None and math.isfinite(v) for v in (r["x"], r["y"], r["z"])):
            out[r["user_id"]].append((r["timestamp"], r["x"], r["y"], r["z"]))
    return out


@pytest.fixture(scope="module")
def forest(spark, data_dir):
    rows = tr.labelled_intervals(read_table(spark, str(data_dir / "sf0.001"), "labelled_acceleration"))
    return tr.fit_forest(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_serving_equals_brute_force(spark, data_dir, forest, folder):
    root = str(data_dir / folder)
    expected = {}
    for user, rows in _valid_samples(spark, root).items():
        window = sorted(rows, reverse=True)[:100]
        expected[user] = (max(r[0] for r in window), _vote(forest, _features(window)))
    served = models.serve_latest(read_table(spark, root, "acceleration"), forest, on_invalid="drop", clock="event")
    got = {r["user_id"]: (r["timestamp"], r["prediction"]) for r in served.collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_equals_brute_force(spark, data_dir, forest, folder):
    root = str(data_dir / folder)
    windows = defaultdict(list)
    for user, rows in _valid_samples(spark, root).items():
        for r in rows:
            if r[0] % 5000 != 0:
                windows[(user, r[0] // 5000 + 1)].append(r)
    expected = {key: (len(rows), _vote(forest, _features(rows))) for key, rows in windows.items()}
    got = {
        (r["user_id"], r["interval_id"]): (r["n_samples"], r["prediction"])
        for r in models.backfill_intervals(read_table(spark, root, "acceleration"), forest).collect()
    }
    assert got == expected
