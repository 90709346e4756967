"""Jobs over the stored prediction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionlens.operators import results as res
from motionlens.session import run_folder
from motionlens.sources.results import append_predictions, compact_in_place, read_results
from motionlens.sources.tables import read_table


def _results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity_results")


def latest_prediction_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's newest stored prediction."""
    return res.latest_prediction_per_user(_results(spark, root))


def daily_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user, day and prediction: distinct rows and their daily share."""
    return res.daily_activity_summary(_results(spark, root))


def activity_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each user's predictions grouped into episodes of one activity."""
    return res.activity_episodes(_results(spark, root))


def smooth_activity_results(spark: SparkSession, root: str) -> DataFrame:
    """Stored predictions without flicker: the activity that prevails around each."""
    return res.smoothed_predictions(_results(spark, root))


def result_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user: repeats, conflicts and error texts in the result table."""
    return res.result_table_profile(_results(spark, root))


def compact_activity_results(spark: SparkSession, root: str) -> DataFrame:
    """The stored predictions as a table keyed by user and timestamp holds
    them, compacted in place.  Works on a copy, so the table in ``root`` stays
    as it is."""
    table = f"{run_folder(spark, 'compact_results')}/activity_results"
    append_predictions(_results(spark, root), table)
    compact_in_place(spark, table)
    return read_results(spark, table)
