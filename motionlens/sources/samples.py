"""Sample validation: the axes of every sample must be finite numbers.

A missing axis is never read as 0.  By default a job fails on the first
invalid row; in drop mode the invalid rows are split off into a quarantine
that records the reason, so valid plus quarantined rows equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.functions.columns import activity_index, axes_valid, invalid_reason
from motionlens.schema import ACTIVITY_NAMES

FAIL = "fail"
DROP = "drop"


class InvalidSampleError(ValueError):
    """Raised when a sample with a null, NaN or infinite axis is found."""


def checked_samples(df: DataFrame, on_invalid: str = FAIL) -> DataFrame:
    """The valid samples of ``df``.

    With ``on_invalid="fail"`` the plan raises an error when it meets a row
    with a null, NaN or infinite axis (lazily, inside the scan's task, so no
    extra pass is made).  With ``"drop"`` such rows are left out.
    """
    if on_invalid == DROP:
        return df.where(axes_valid())
    if on_invalid != FAIL:
        raise ValueError(f"on_invalid must be '{FAIL}' or '{DROP}'")
    guard = F.when(axes_valid(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid sample axis ("), invalid_reason(), F.lit(") for user "), F.coalesce(F.col("user_id"), F.lit("NULL"))))
    )
    return df.where(guard)


def invalid_samples(df: DataFrame) -> DataFrame:
    """Rows with a null, NaN or infinite axis, values as stored, with
    ``reason`` naming the first bad axis and its kind."""
    return df.where(~axes_valid()).withColumn("reason", invalid_reason())


def labelled_rejection(activity: str = "activity"):
    """Reason a labelled sample is rejected, NULL when it is kept."""
    known = F.col(activity).isin(*ACTIVITY_NAMES)
    return F.coalesce(invalid_reason(), F.when(F.col(activity).isNull(), F.lit("activity:null")).when(~known, F.lit("activity:unknown")))


def kept_labelled_samples(df: DataFrame) -> DataFrame:
    """Labelled samples with finite axes and an exactly spelled activity,
    with the class index ``activity_id`` added after ``activity``."""
    kept = df.where(axes_valid() & F.col("activity").isin(*ACTIVITY_NAMES))
    return kept.select("user_id", "activity", activity_index().alias("activity_id"), "timestamp", "x", "y", "z")


def rejected_labelled_samples(df: DataFrame) -> DataFrame:
    """Labelled samples that ``kept_labelled_samples`` leaves out, with the reason."""
    return df.withColumn("reason", labelled_rejection()).where(F.col("reason").isNotNull())
