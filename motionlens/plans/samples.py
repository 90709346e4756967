"""Jobs over the serving sample table: ingest with quarantine, selections,
per-sample values and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.functions.columns import axes_valid, magnitude, round_report
from motionlens.operators import quality, selection
from motionlens.operators.intervals import INTERVAL_MS, assign_intervals as _assign
from motionlens.schema import SAMPLE_SCHEMA
from motionlens.session import run_folder
from motionlens.sources.sample_table import create_sample_table, read_sample_table
from motionlens.sources.samples import DROP, FAIL, checked_samples, invalid_samples as _invalid
from motionlens.sources.tables import read_path, read_table, table_path, write_table

# User read by the single-user selections unless another is named: the shared demo account.
DEFAULT_USER = "demo-shared"


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "acceleration")


def ingest_samples(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    fmt: str = "parquet",
    on_invalid: str = FAIL,
    mode: str = "errorifexists",
    **options: str,
) -> DataFrame:
    """Reads samples at ``source`` with the declared schema, writes the valid
    ones to ``target`` and, in drop mode, the invalid ones with their reason
    to ``quarantine``; returns the written valid table.  In fail mode the
    write fails on the first invalid row and nothing is quarantined."""
    raw = read_path(spark, source, fmt, SAMPLE_SCHEMA, **options)
    write_table(checked_samples(raw, on_invalid), target, mode=mode)
    if on_invalid == DROP:
        write_table(_invalid(raw), quarantine, mode=mode)
    return spark.read.schema(SAMPLE_SCHEMA).parquet(target)


def ingest_acceleration(spark: SparkSession, root: str, on_invalid: str = DROP) -> DataFrame:
    """Ingests the sample table into a new run folder in drop mode."""
    run = run_folder(spark, "ingest_acceleration")
    return ingest_samples(
        spark, table_path(root, "acceleration"), f"{run}/samples", f"{run}/quarantine", on_invalid=on_invalid
    )


def invalid_samples(spark: SparkSession, root: str) -> DataFrame:
    """The rows validation rejects, with the first bad axis and its kind."""
    return _invalid(_samples(spark, root))


def invalid_sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user: null, NaN, infinite and invalid row counts."""
    return quality.invalid_sample_counts(_samples(spark, root))


def sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user: rows, valid rows and the stored time range."""
    return selection.sample_counts(_samples(spark, root))


def distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Every user id in the sample table, compared exactly."""
    return selection.distinct_users(_samples(spark, root))


def user_samples(spark: SparkSession, root: str, user: str = DEFAULT_USER) -> DataFrame:
    """All rows of one user, values as stored."""
    return selection.user_samples(_samples(spark, root), user)


def axis_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each valid sample's axes as the array [x, y, z]."""
    valid = _samples(spark, root).where(axes_valid())
    return valid.select("user_id", "timestamp", F.array("x", "y", "z").alias("xyz"))


def truncated_y_series(spark: SparkSession, root: str) -> DataFrame:
    """Each valid sample's time and y cut toward zero to a whole number."""
    valid = _samples(spark, root).where(axes_valid())
    return valid.select("user_id", "timestamp", F.when(axes_valid(), F.col("y").cast("long")).alias("y_trunc"))


def sample_magnitude(spark: SparkSession, root: str) -> DataFrame:
    """Each valid sample with the length of its acceleration vector."""
    valid = _samples(spark, root).where(axes_valid())
    return valid.select("user_id", "timestamp", "x", "y", "z", round_report(magnitude()).alias("magnitude"))


def assign_intervals(spark: SparkSession, root: str, anchor: int = 0, length: int = INTERVAL_MS) -> DataFrame:
    """Each non-boundary row with its open interval's index."""
    return _assign(_samples(spark, root), anchor, length).select("user_id", "timestamp", "interval_id")


def latest_samples(spark: SparkSession, root: str, n: int = selection.LATEST_N) -> DataFrame:
    """Each user's newest ``n`` valid samples, rank 1 = newest."""
    valid = _samples(spark, root).where(axes_valid())
    return selection.latest_samples(valid, n).select("user_id", F.col("rank").cast("int"), "timestamp", "x", "y", "z")


def latest_samples_for_user(spark: SparkSession, root: str, user: str = DEFAULT_USER, n: int = selection.LATEST_N) -> DataFrame:
    """The newest ``n`` valid samples of one user."""
    valid = _samples(spark, root).where(axes_valid())
    return selection.latest_samples_for_user(valid, user, n).withColumn("rank", F.col("rank").cast("int"))


def repeated_samples(spark: SparkSession, root: str) -> DataFrame:
    """(user, timestamp) keys held by several rows, and whether they conflict."""
    return quality.repeated_samples(_samples(spark, root))


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per UTC day."""
    return quality.approx_distinct_users(_samples(spark, root))


def late_sample_report(spark: SparkSession, root: str, late_ms: int = quality.LATE_MS) -> DataFrame:
    """Per user: samples that arrived behind newer ones, and by how much."""
    return quality.late_sample_report(_samples(spark, root), late_ms)


def build_sample_table(spark: SparkSession, root: str) -> DataFrame:
    """The sample table keyed by account and time, built from all arrivals."""
    path = f"{run_folder(spark, 'build_sample_table')}/samples"
    create_sample_table(_samples(spark, root), path)
    return read_sample_table(spark, path)
