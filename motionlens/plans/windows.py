"""Jobs over the serving sample table: interval windows, their features and
parts of them, and the newest-samples windows serving classifies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlens.functions.columns import axes_valid, day_of, round_report
from motionlens.operators import features as feat
from motionlens.operators import drift, rolling
from motionlens.operators.intervals import INTERVAL_MS, interval_windows
from motionlens.operators.selection import LATEST_N, latest_samples
from motionlens.operators.training import labelled_intervals
from motionlens.sources.tables import read_table

WINDOW_KEYS = ["user_id", "interval_id"]


def _windowed(spark: SparkSession, root: str, length: int = INTERVAL_MS) -> DataFrame:
    samples = read_table(spark, root, "acceleration")
    return interval_windows(samples, anchor=0, length=length)


def window_features(spark: SparkSession, root: str) -> DataFrame:
    """The 15 features of every user's 5 s interval window (anchor 0)."""
    return feat.report(feat.window_features(_windowed(spark, root), WINDOW_KEYS))


def _feature_subset(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return window_features(spark, root).select(*WINDOW_KEYS, *cols)


def axis_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each axis per interval window."""
    return _windowed(spark, root).groupBy(*WINDOW_KEYS).agg(
        *[round_report(F.avg(a)).alias(f"mean_{a}") for a in "xyz"]
    )


def axis_variance(spark: SparkSession, root: str) -> DataFrame:
    """Sample variance (n - 1) of each axis per interval window, 0 for one sample."""
    return _windowed(spark, root).groupBy(*WINDOW_KEYS).agg(
        *[round_report(F.coalesce(F.var_samp(a), F.lit(0.0))).alias(f"var_{a}") for a in "xyz"]
    )


def axis_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Population standard deviation (n) of each axis per interval window."""
    return _windowed(spark, root).groupBy(*WINDOW_KEYS).agg(
        *[round_report(F.stddev_pop(a)).alias(f"std_{a}") for a in "xyz"]
    )


def axis_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest stored value of each axis per interval window."""
    return _windowed(spark, root).groupBy(*WINDOW_KEYS).agg(*[F.max(a).alias(f"max_{a}") for a in "xyz"])


def axis_abs_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute deviation from the window mean per axis and window."""
    return _feature_subset(spark, root, ["abs_dev_x", "abs_dev_y", "abs_dev_z"])


def mean_resultant(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the per-sample magnitudes per interval window."""
    return _feature_subset(spark, root, ["resultant"])


def axis_mean_difference(spark: SparkSession, root: str) -> DataFrame:
    """Mean x minus mean y per interval window."""
    return _feature_subset(spark, root, ["mean_diff_xy"])


def mean_peak_interval(spark: SparkSession, root: str) -> DataFrame:
    """Mean time between successive distinct peak times per interval window."""
    return _feature_subset(spark, root, ["peak_interval"])


def attach_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Every windowed sample with its window's axis means and maximum y."""
    rows = _windowed(spark, root).select(*WINDOW_KEYS, "timestamp", "x", "y", "z")
    out = feat.attach_window_stats(rows, WINDOW_KEYS)
    return out.withColumns({f"mean_{a}": round_report(f"mean_{a}") for a in "xyz"})


def sample_deviations(spark: SparkSession, root: str) -> DataFrame:
    """Absolute and squared distance of every windowed sample's axes from
    its window mean."""
    rows = _windowed(spark, root).select(*WINDOW_KEYS, "timestamp", "x", "y", "z")
    stats = feat.attach_window_stats(rows, WINDOW_KEYS, prefix="_")
    dev = {f"abs_dev_{a}": round_report(F.abs(F.col(a) - F.col(f"_mean_{a}"))) for a in "xyz"}
    dev |= {f"sq_dev_{a}": round_report(F.pow(F.col(a) - F.col(f"_mean_{a}"), 2)) for a in "xyz"}
    return stats.withColumns(dev).select(*WINDOW_KEYS, "timestamp", "x", "y", "z", *dev)


def _peaks(spark: SparkSession, root: str) -> DataFrame:
    rows = _windowed(spark, root).select(*WINDOW_KEYS, "timestamp", "x", "y", "z")
    stats = feat.attach_window_stats(rows, WINDOW_KEYS)
    return stats.withColumn("is_peak", feat.peak_flag())


def peak_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples whose truncated y lies strictly above 0.9 of their window's maximum y."""
    return _peaks(spark, root).where("is_peak").select(*WINDOW_KEYS, "timestamp", "y")


def peak_span(spark: SparkSession, root: str) -> DataFrame:
    """Per interval window: peak rows, distinct peak times, first and last peak time."""
    peak_ts = F.when(F.col("is_peak"), F.col("timestamp"))
    return _peaks(spark, root).groupBy(*WINDOW_KEYS).agg(
        F.count(peak_ts).alias("n_peaks"),
        F.count_distinct(peak_ts).alias("n_peak_times"),
        F.min(peak_ts).alias("first_peak_ts"),
        F.max(peak_ts).alias("last_peak_ts"),
    )


def peak_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gap from each distinct peak time to the previous one in its window."""
    times = _peaks(spark, root).where("is_peak").select(*WINDOW_KEYS, F.col("timestamp").alias("peak_ts")).distinct()
    w = Window.partitionBy(*WINDOW_KEYS).orderBy("peak_ts")
    gaps = times.withColumn("gap_ms", F.col("peak_ts") - F.lag("peak_ts").over(w))
    return gaps.where(F.col("gap_ms").isNotNull())


def latest_window_features(spark: SparkSession, root: str, n: int = LATEST_N) -> DataFrame:
    """The 15 features of each user's newest ``n`` valid samples, with the
    newest sample time; one exchange on user_id serves the top-n and the
    features."""
    samples = read_table(spark, root, "acceleration").where(axes_valid())
    window = latest_samples(samples, n)
    features = feat.window_features(window, ["user_id"], extra=[F.max("timestamp").alias("newest_ts")])
    return feat.report(features)


def rolling_latest_features(spark: SparkSession, root: str, n: int = LATEST_N) -> DataFrame:
    """For every valid sample, the features of the newest ``n`` samples up to it."""
    samples = read_table(spark, root, "acceleration").where(axes_valid())
    return feat.report(rolling.rolling_features(samples, n))


def feature_drift_by_day(spark: SparkSession, root: str, n: int = LATEST_N) -> DataFrame:
    """Quartiles of the serving windows' features per day beside those of the
    training intervals, to notice sensors or users that changed."""
    samples = read_table(spark, root, "acceleration").where(axes_valid())
    serving = drift.feature_sketches(rolling.rolling_features(samples, n), [day_of("timestamp").alias("day")])
    training = drift.feature_sketches(labelled_intervals(read_table(spark, root, "labelled_acceleration")), ["split"])
    return drift.feature_drift(serving, training)
