"""Row selection over sample tables: one user's samples, one user's and
activity's timestamps, the newest N samples per user and time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlens.functions.columns import axes_valid
from motionlens.operators.ordering import BLOCK_ROWS, number_rows

# Samples a serving window holds: each user's newest 100.
LATEST_N = 100

# Columns that order samples: time first, then the axes to cut ties.
SAMPLE_ORDER = ("timestamp", "x", "y", "z")


def newest_first() -> list:
    """Sort order of the newest-samples rank: time, then axes, all descending."""
    return [F.col(c).desc() for c in SAMPLE_ORDER]


def oldest_first() -> list:
    """Time order of samples: time, then axes, all ascending."""
    return [F.col(c).asc() for c in SAMPLE_ORDER]


def user_samples(samples: DataFrame, user: str) -> DataFrame:
    """Timestamp and axes of every row of one user, compared exactly; the
    equality reaches the Parquet scan as a pushed filter."""
    return samples.where(F.col("user_id") == F.lit(user)).select("timestamp", "x", "y", "z")


def activity_timestamps(labelled: DataFrame, user: str, activity: str) -> DataFrame:
    """Timestamps of one user's rows for one exactly spelled activity, with
    repeats and in no order."""
    cond = (F.col("user_id") == F.lit(user)) & (F.col("activity") == F.lit(activity))
    return labelled.where(cond).select("timestamp")


def latest_samples(
    samples: DataFrame,
    n: int = LATEST_N,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Each key's newest ``n`` rows with ``rank`` 1 = newest.

    Ties are cut by (timestamp, x, y, z) descending, so every rank's values
    are fixed.  Spark plans this as a partial top-n per key before the
    exchange (``WindowGroupLimit``), so a key with a huge history ships at
    most ``n`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first())
    ranked = samples.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n)


def latest_samples_for_user(samples: DataFrame, user: str, n: int = LATEST_N) -> DataFrame:
    """One user's newest ``n`` rows, ranked as in ``latest_samples``; planned
    as a pushed-down user filter and a single top-n."""
    one = samples.where(F.col("user_id") == F.lit(user))
    top = one.orderBy(*newest_first()).limit(n)
    w = Window.orderBy(*newest_first())
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "timestamp", "x", "y", "z")


def time_ordered_samples(labelled: DataFrame, keys: Sequence[str] = ("user_id", "activity"), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Valid rows numbered from 1 within each key in (timestamp, x, y, z)
    order; a NULL key value forms its own group."""
    valid = labelled.where(axes_valid())
    numbered = number_rows(valid, keys, oldest_first(), out="seq", block_rows=block_rows)
    return numbered.select(*keys, "seq", "timestamp", "x", "y", "z")


def distinct_users(samples: DataFrame) -> DataFrame:
    """Every distinct user id, compared exactly as stored."""
    return samples.select("user_id").distinct()


def sample_counts(samples: DataFrame) -> DataFrame:
    """Per user: all rows, valid rows and the stored time range."""
    return samples.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(axes_valid(), F.lit(1))).alias("n_valid"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
