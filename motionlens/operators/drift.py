"""Quartiles of window features per day, from sketches that merge.

Each day's features are kept as quantile sketches of bounded size.  They can be
stored, and sketches of several days or tables merge into one without the
samples, so a month's quartiles cost no second look at its data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.schema import FEATURE_NAMES

# Items a sketch keeps near full accuracy: ranks are then within 0.3% of the exact ones.
SKETCH_SIZE = 2000
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def feature_sketches(windows: DataFrame, keys: Sequence[str | Column], names: Sequence[str] = FEATURE_NAMES, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per key and feature: the keys, ``feature``, ``n_windows`` and
    the quantile ``sketch`` of its values.  Sketches are built where the rows
    lie, so a day that holds most windows ships only sketches."""
    sketches = [F.kll_sketch_agg_double(name, size).alias(name) for name in names]
    wide = windows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_windows"), *sketches)
    ids = [c for c in wide.columns if c not in names]
    return wide.unpivot(ids, list(names), "feature", "sketch")


def merged_sketches(sketches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sketches of ``feature_sketches`` merged per key and feature."""
    return sketches.groupBy(*keys, "feature").agg(F.sum("n_windows").alias("n_windows"), F.kll_merge_agg_double("sketch").alias("sketch"))


def quartiles(prefix: str = "", sketch: str = "sketch") -> list[Column]:
    """The quartiles held in a sketch, each a value that it has seen."""
    return [F.kll_sketch_get_quantile_double(sketch, F.lit(rank)).alias(prefix + name) for name, rank in QUARTILES.items()]


def feature_drift(serving: DataFrame, training: DataFrame) -> DataFrame:
    """Per day and feature, the quartiles of daily sketches ``serving`` beside
    those of ``training`` over all its keys, NULL without training windows."""
    trained = merged_sketches(training).select("feature", *quartiles("train_"))
    return serving.select("day", "feature", "n_windows", *quartiles()).join(trained, "feature", "left").select(
        "day", "feature", "n_windows", *QUARTILES, *[f"train_{name}" for name in QUARTILES]
    )
