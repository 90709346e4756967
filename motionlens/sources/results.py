"""The result table: prediction rows appended by serving runs and streams.

Every writer adds files or folders of its own.  Readers take all files below
the table's folder, however deep, so the rows of batch runs, streams and
older single files are read together."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from motionlens.operators.results import one_per_key
from motionlens.schema import PREDICTION_SCHEMA
from motionlens.sources.tables import read_path, write_table


def append_predictions(rows: DataFrame, path: str | None, fmt: str = "parquet", **options: str) -> None:
    """Appends prediction rows (user_id, timestamp, prediction) to the result table."""
    write_table(rows.select("user_id", "timestamp", "prediction"), path, fmt, mode="append", **options)


def read_results(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every row of the result table, whoever wrote it."""
    return read_path(spark, path, fmt, PREDICTION_SCHEMA, recursiveFileLookup="true")


def compact_results(spark: SparkSession, path: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Writes the result table at ``path`` with one row per (user_id,
    timestamp) as a new table at ``target`` and returns that."""
    write_table(one_per_key(read_results(spark, path, fmt)), target, fmt)
    return read_results(spark, target, fmt)


def compact_in_place(spark: SparkSession, path: str, fmt: str = "parquet") -> str:
    """Puts a compacted table in place of the result table at ``path`` and
    returns where the old one went; its owner deletes it when nobody needs it.

    The new table is written in full beside the old one before the two folders
    are renamed, so a failure while it is written leaves the old table as it
    was, and a failed second rename puts it back.  Writers must pause meanwhile:
    rows that they add would stay behind in the old table.
    """
    mark = uuid.uuid4().hex[:12]
    new, old = f"{path.rstrip('/')}.compact-{mark}", f"{path.rstrip('/')}.before-{mark}"
    compact_results(spark, path, new, fmt)
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.rename(to_path(path), to_path(old)):
        raise OSError(f"cannot move {path}")
    if not files.rename(to_path(new), to_path(path)):
        files.rename(to_path(old), to_path(path))
        raise OSError(f"cannot move {new} into place; the old table is back")
    return old
