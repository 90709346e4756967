"""Jobs that import raw CSV export lines as labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionlens.session import run_folder
from motionlens.sources import csv_lines as csv
from motionlens.sources.tables import read_table, write_table


def import_lines(spark: SparkSession, lines: DataFrame, target: str, quarantine: str, mode: str = "errorifexists") -> DataFrame:
    """Parses export lines, writes the samples to ``target`` and the
    rejected lines with their reason to ``quarantine``; returns the samples.
    The lines are classified once and cached for both writes."""
    classified = csv.classify_lines(lines).persist()
    try:
        write_table(csv.parsed_samples(classified), target, mode=mode)
        write_table(csv.rejected_lines(classified), quarantine, mode=mode)
    finally:
        classified.unpersist()
    return spark.read.parquet(target)


def import_csv_samples(spark: SparkSession, root: str) -> DataFrame:
    """Imports the export lines table into a new run folder."""
    run = run_folder(spark, "import_csv_samples")
    return import_lines(spark, read_table(spark, root, "csv_lines"), f"{run}/samples", f"{run}/quarantine")


def csv_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """The export lines that do not parse, with the first failing check."""
    return csv.rejected_lines(csv.classify_lines(read_table(spark, root, "csv_lines")))
