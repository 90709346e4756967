"""Daily feature quartiles within one percent of exact ranks, and merged days
without their samples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from motionlens.operators import drift
from motionlens.operators.training import labelled_intervals


def assert_quartiles(values, found):
    values = sorted(values)
    assert list(found) == sorted(found)
    for p, q in zip((0.25, 0.5, 0.75), found):
        assert q in values
        assert sum(v < q for v in values) <= (p + 0.01) * len(values)
        assert sum(v <= q for v in values) >= (p - 0.01) * len(values)


def test_stored_days_merge_without_their_samples(spark, scratch):
    rows = spark.range(60_000).select((F.col("id") % 5).alias("day"), (F.xxhash64("id") % 1000).cast("double").alias("v"))
    drift.feature_sketches(rows, ["day"], ["v"]).write.parquet(f"{scratch}/days")
    merged = drift.merged_sketches(spark.read.parquet(f"{scratch}/days")).select("n_windows", *drift.quartiles()).first()
    assert merged["n_windows"] == 60_000
    values = sorted(r["v"] for r in rows.collect())
    for p, q in zip((0.25, 0.5, 0.75), merged[1:]):
        assert abs(values.index(q) / 60_000 - p) < 0.01
    nothing = drift.feature_sketches(rows.where("day > 9"), ["day"], ["v"])
    assert drift.feature_drift(drift.feature_sketches(rows, ["day"], ["v"]), nothing).where("train_q50 IS NULL").count() == 5
