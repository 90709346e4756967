"""Validation of sample axes: fail by default, quarantine on request, and
CSV export lines parsed, skipped or rejected one by one."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from motionlens.plans.csv_import import import_lines
from motionlens.plans.samples import ingest_samples
from motionlens.sources import csv_lines as csv
from motionlens.sources.samples import DROP, checked_samples, invalid_samples
from motionlens.sources.tables import write_table

SAMPLE = "user_id string, timestamp long, x double, y double, z double"
NAN, INF = float("nan"), float("inf")

ROWS = [
    ("a", 1, 1.0, 2.0, 3.0),
    ("a", 1, 1.0, 2.0, 3.0),
    ("a ", 2, None, 2.0, 3.0),
    ("b", 3, 1.0, NAN, 3.0),
    ("b", 4, 1.0, 2.0, -INF),
    ("B", 5, NAN, None, INF),
]


def test_fail_mode_raises_on_invalid_axis(spark):
    df = spark.createDataFrame(ROWS, SAMPLE)
    with pytest.raises(PySparkException):
        checked_samples(df).collect()


def test_drop_mode_and_quarantine_partition_the_input(spark):
    df = spark.createDataFrame(ROWS, SAMPLE)
    kept = [tuple(r) for r in checked_samples(df, DROP).collect()]
    bad = {(r["user_id"], r["timestamp"]): r["reason"] for r in invalid_samples(df).collect()}
    assert sorted(kept) == [("a", 1, 1.0, 2.0, 3.0)] * 2
    assert bad == {("a ", 2): "x:null", ("b", 3): "y:nan", ("b", 4): "z:infinite", ("B", 5): "x:nan"}
    assert len(kept) + len(bad) == len(ROWS)


def test_ingest_writes_valid_rows_and_quarantine(spark, scratch):
    src = f"{scratch}/src"
    write_table(spark.createDataFrame(ROWS, SAMPLE), src)
    out = ingest_samples(spark, src, f"{scratch}/ok", f"{scratch}/bad", on_invalid=DROP)
    assert out.count() == 2
    assert spark.read.parquet(f"{scratch}/bad").count() == 4


def test_ingest_reads_csv_with_declared_schema(spark, scratch):
    src = f"{scratch}/csv"
    write_table(spark.createDataFrame(ROWS[:2], SAMPLE), src, fmt="csv")
    out = ingest_samples(spark, src, f"{scratch}/ok", f"{scratch}/bad", fmt="csv", on_invalid=DROP)
    assert [tuple(r) for r in out.collect()] == [("a", 1, 1.0, 2.0, 3.0)] * 2


# Made-up export lines for the test, one per parsing rule.
LINES = [
    ("f.csv", 1, "﻿user_id,activity,timestamp,x,y,z"),
    ("f.csv", 2, "7,Walking,1000,0.5,9.8,-1e-3"),
    ("f.csv", 3, " 7 , Jogging , +1001 , .5 , 9. , 2E2 \r"),
    ("f.csv", 4, "7,SITTING,1002,1,2,3;"),
    ("f.csv", 5, ""),
    ("f.csv", 6, "\r"),
    ("f.csv", 7, "user_id,activity,timestamp,x,y,z"),
    ("f.csv", 8, "7,Walking,1003,1,2"),
    ("f.csv", 9, ",Walking,1004,1,2,3"),
    ("f.csv", 10, "7,Walking,10.5,1,2,3"),
    ("f.csv", 11, "7,Walking,1005,NaN,2,3"),
    ("f.csv", 12, "7,Walking,1006,1,n/a,3"),
    ("f.csv", 13, "7,Walking,1007,1,2,-"),
    ("f.csv", 14, "7,Walking,1008,1,2,1e400"),
    ("f.csv", 15, "7,,1009,1,2,3"),
    ("f.csv", 16, "7,Walking,1010,1,2,3,4"),
    ("f.csv", 17, "   "),
]


def test_csv_lines_parse_skip_or_reject(spark):
    lines = spark.createDataFrame(LINES, "source_file string, line_no long, line string")
    classified = csv.classify_lines(lines)
    parsed = {r["line_no"]: tuple(r)[2:] for r in csv.parsed_samples(classified).collect()}
    rejected = {r["line_no"]: r["reason"] for r in csv.rejected_lines(classified).collect()}
    assert parsed == {
        2: ("7", "Walking", 1000, 0.5, 9.8, -0.001),
        3: ("7", "Jogging", 1001, 0.5, 9.0, 200.0),
        4: ("7", "SITTING", 1002, 1.0, 2.0, 3.0),
        15: ("7", "", 1009, 1.0, 2.0, 3.0),
    }
    assert rejected == {
        8: "field_count", 9: "empty_user", 10: "bad_timestamp", 11: "bad_number", 12: "bad_number",
        13: "bad_number", 14: "bad_number", 16: "field_count", 17: "field_count",
    }
    skipped = len(LINES) - len(parsed) - len(rejected)
    assert skipped == 4


def test_csv_import_writes_samples_and_quarantine(spark, scratch):
    lines = spark.createDataFrame(LINES, "source_file string, line_no long, line string")
    out = import_lines(spark, lines, f"{scratch}/samples", f"{scratch}/rejected")
    assert out.count() == 4
    assert spark.read.parquet(f"{scratch}/rejected").count() == 9
