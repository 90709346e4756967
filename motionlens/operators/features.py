"""The 15 motion features of a window of samples.

A window is any group of valid samples that share the caller's key columns:
a user's 5 s interval, a recording span's interval or a user's newest 100
samples.  The definitions, over the n samples of a window and each axis v:

* ``mean_v``     Σv / n
* ``var_v``      Σ(v - mean_v)² / (n - 1), 0 for a single sample
* ``std_v``      √(Σ(v - mean_v)² / n)  (a different denominator on purpose)
* ``abs_dev_v``  Σ|v - mean_v| / n
* ``resultant``  mean of √(x² + y² + z²)
* ``peak_interval``  with M the largest y, peaks are samples whose y cut toward
  zero is strictly above 0.9·M; with k distinct peak times,
  (last - first) / (k - 1) when k ≥ 2, else 0.  The successive positive gaps
  telescope, so no sort is needed.
* ``mean_diff_xy``   mean_x - mean_y

Two statistics need a per-window value on every sample first (the mean for
the absolute deviation, the maximum y for the peaks).  ``window_features``
takes them from a whole-partition window over the key, which shares one
exchange with the final aggregate; windows are bounded in time or count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlens.functions.columns import magnitude, round_report, truncate_toward_zero
from motionlens.schema import AXES, FEATURE_NAMES

# A sample is a peak when its truncated y lies strictly above this share of the window's maximum y.
PEAK_RATIO = 0.9


def attach_window_stats(samples: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
    """Adds each window's axis means (``mean_x``, ``mean_y``, ``mean_z``) and
    untruncated maximum y (``max_y``) to every sample of the window."""
    w = Window.partitionBy(*keys)
    return samples.select(
        "*",
        *[F.avg(a).over(w).alias(f"{prefix}mean_{a}") for a in AXES],
        F.max("y").over(w).alias(f"{prefix}max_y"),
    )


def peak_flag(y: str | Column = "y", max_y: str | Column = "max_y", ratio: float = PEAK_RATIO) -> Column:
    """True for a sample whose y, cut toward zero, is strictly above ratio · max y."""
    max_y = F.col(max_y) if isinstance(max_y, str) else max_y
    return truncate_toward_zero(y) > F.lit(ratio) * max_y


# Names of the per-sample window statistics while the features are aggregated.
_STAT = "_w_"


def _feature_aggregates(ts: str) -> list[Column]:
    peak_ts = F.col(f"{_STAT}peak_ts")
    k = F.count(F.when(F.col(f"{_STAT}new_peak_time"), 1))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(a).alias(f"mean_{a}") for a in AXES]
    aggs += [F.coalesce(F.var_samp(a), F.lit(0.0)).alias(f"var_{a}") for a in AXES]
    aggs += [F.stddev_pop(a).alias(f"std_{a}") for a in AXES]
    aggs += [F.avg(F.abs(F.col(a) - F.col(f"{_STAT}mean_{a}"))).alias(f"abs_dev_{a}") for a in AXES]
    aggs.append(F.avg(magnitude()).alias("resultant"))
    aggs.append(
        F.when(k >= 2, (F.max(peak_ts) - F.min(peak_ts)) / (k - 1)).otherwise(F.lit(0.0)).alias("peak_interval")
    )
    aggs.append((F.avg("x") - F.avg("y")).alias("mean_diff_xy"))
    return aggs


def _mark_peak_times(stats: DataFrame, keys: list[str], ts: str, ratio: float) -> DataFrame:
    """Adds each sample's peak time (NULL when it is no peak) and whether it
    is the first peak row at that time, so distinct peak times are counted
    by a plain count instead of a distinct aggregate."""
    earlier = Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    peak_ts = F.when(peak_flag("y", f"{_STAT}max_y", ratio), F.col(ts))
    marked = stats.withColumn(f"{_STAT}peak_ts", peak_ts)
    prev = F.max(f"{_STAT}peak_ts").over(earlier)
    new_time = F.col(f"{_STAT}peak_ts").isNotNull() & F.coalesce(prev < F.col(f"{_STAT}peak_ts"), F.lit(True))
    return marked.withColumn(f"{_STAT}new_peak_time", new_time)


def window_features(
    samples: DataFrame,
    keys: Sequence[str],
    ts: str = "timestamp",
    ratio: float = PEAK_RATIO,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per window: the keys, the named ``extra`` aggregates, ``n``
    and the 15 features in order.

    ``samples`` must hold only valid samples (finite axes).  The window
    statistics come from whole-partition windows over ``keys`` ordered by
    time, so each window is buffered in one task; use it for windows bounded
    in time or count.  One exchange serves the windows and the aggregate.
    ``extra`` aggregates see the sample columns and ``ts``.
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stats = samples.select(
        *keys, ts, *AXES,
        *[F.avg(a).over(whole).alias(f"{_STAT}mean_{a}") for a in AXES],
        F.max("y").over(whole).alias(f"{_STAT}max_y"),
    )
    marked = _mark_peak_times(stats, keys, ts, ratio)
    out = marked.groupBy(*keys).agg(*extra, *_feature_aggregates(ts))
    named = [c for c in out.columns if c not in keys and c != "n" and c not in FEATURE_NAMES]
    return out.select(*keys, *named, "n", *FEATURE_NAMES)


def empty_window_features(keys_df: DataFrame, features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Features of every requested window in ``keys_df``: a window without
    samples gets ``n = 0`` and all 15 features 0.0."""
    keys = list(keys)
    joined = keys_df.select(*keys).join(features, keys, "left")
    return joined.fillna(0, subset=["n"]).fillna(0.0, subset=list(FEATURE_NAMES)).select(*keys, "n", *FEATURE_NAMES)


def report(df: DataFrame, digits: int = 6) -> DataFrame:
    """Rounds every feature column present to ``digits`` decimals for reporting."""
    return df.withColumns({c: round_report(c, digits) for c in FEATURE_NAMES if c in df.columns})
