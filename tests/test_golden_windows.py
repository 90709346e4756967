"""Hand-computed feature values of small windows, one per edge of the definitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from motionlens.operators import features as feat
from motionlens.schema import FEATURE_NAMES

CASES = {
    "basic": [(0, 1, 10, 0), (50, 2, 2, 1), (100, 3, 10, 0), (150, 4, 2, 1), (250, 5, 10, 3)],
    "single": [(0, 3, 4, 12)],
    "trunc": [(0, 0, 5.9, 0), (50, 0, 1, 0), (100, 0, 5.9, 0)],
    "neg": [(0, 0, -1.5, 0), (50, 0, -3, 0), (100, 0, -1.5, 0)],
    "strict": [(0, 0, 10, 0), (50, 0, 9, 0), (200, 0, 10, 0)],
    "flat": [(0, 0, 9.8, 0), (50, 0, 9.8, 0), (100, 0, 9.8, 0)],
    "dup": [(0, 0, 10, 0), (100, 0, 10, 0), (100, 0, 10, 0), (300, 0, 10, 0)],
}

# Expected features in order: means, variances, standard deviations, absolute deviations,
# resultant, peak interval, mean x - mean y.
EXPECTED = {
    "basic": [3, 6.8, 1, 2.5, 19.2, 1.5, 1.414214, 3.919184, 1.095445, 1.2, 3.84, 0.8, 7.929719, 125, -3.8],
    "single": [3, 4, 12, 0, 0, 0, 0, 0, 0, 0, 0, 0, 13, 0, -1],
    "trunc": [0, 4.266667, 0, 0, 8.003333, 0, 0, 2.309882, 0, 0, 2.177778, 0, 4.266667, 0, -4.266667],
    "neg": [0, -2, 0, 0, 0.75, 0, 0, 0.707107, 0, 0, 0.666667, 0, 2, 100, 2],
    "strict": [0, 9.666667, 0, 0, 0.333333, 0, 0, 0.471405, 0, 0, 0.444444, 0, 9.666667, 200, -9.666667],
    "flat": [0, 9.8, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 9.8, 50, -9.8],
    "dup": [0, 10, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 10, 150, -10],
}


@pytest.fixture(scope="module")
def samples(spark):
    rows = [(case, int(t), float(x), float(y), float(z)) for case, pts in CASES.items() for t, x, y, z in pts]
    return spark.createDataFrame(rows, "case string, timestamp long, x double, y double, z double")


def _check(row, case):
    got = [row[c] for c in FEATURE_NAMES]
    assert got == pytest.approx(EXPECTED[case], abs=1e-6), case


def test_grouped_features(samples):
    out = {r["case"]: r for r in feat.window_features(samples, ["case"]).collect()}
    assert set(out) == set(CASES)
    for case in CASES:
        _check(out[case], case)
        assert out[case]["n"] == len(CASES[case])


def test_features_ignore_row_order_and_partitioning(samples):
    a = sorted(tuple(r) for r in feat.report(feat.window_features(samples, ["case"])).collect())
    shuffled = samples.repartition(5).orderBy(F.rand(7))
    b = sorted(tuple(r) for r in feat.report(feat.window_features(shuffled, ["case"])).collect())
    assert a == b


def test_empty_requested_window_gives_zeros(spark, samples):
    wanted = spark.createDataFrame([("basic",), ("empty",)], "case string")
    out = {r["case"]: r for r in feat.empty_window_features(wanted, feat.window_features(samples, ["case"]), ["case"]).collect()}
    assert out["empty"]["n"] == 0
    assert [out["empty"][c] for c in FEATURE_NAMES] == [0.0] * 15
    _check(out["basic"], "basic")


def test_variance_and_stddev_law(samples):
    for r in feat.window_features(samples, ["case"]).collect():
        for a in "xyz":
            assert r[f"var_{a}"] * (r["n"] - 1) == pytest.approx(r[f"std_{a}"] ** 2 * r["n"], abs=1e-9)
