"""Parsing of raw lines from older CSV exports of labelled samples.

Each line is cleaned (a leading byte-order mark, then one trailing carriage
return, then one trailing ';' removed), split on commas and each field
trimmed of white space.  A line is then blank (nothing left), a header (the
six column names), data, or rejected with the first failing check:
``field_count``, ``empty_user``, ``bad_timestamp`` or ``bad_number``.
Parsing looks at one line alone, so batch and stream give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.functions.columns import is_finite

# Column names of the export header line, in file order.
HEADER = ("user_id", "activity", "timestamp", "x", "y", "z")

# An optionally signed base-10 integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A decimal number with an optional exponent (no NaN, infinity or hex forms).
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

BLANK, HEADER_LINE, DATA, REJECTED = "blank", "header", "data", "rejected"


def clean_line(line: str | Column = "line") -> Column:
    """The line without a leading byte-order mark, then one trailing
    carriage return, then one trailing ';'."""
    c = F.col(line) if isinstance(line, str) else line
    c = F.regexp_replace(c, "^﻿", "")
    c = F.regexp_replace(c, r"\r\z", "")
    return F.regexp_replace(c, r";\z", "")


def split_fields(cleaned: Column) -> Column:
    """Comma-separated fields, each trimmed of white space."""
    return F.transform(F.split(cleaned, ",", -1), lambda f: F.regexp_replace(f, r"^\s+|\s+$", ""))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``kind``, ``reason`` (for rejected lines) and the parsed
    ``user_id``, ``activity``, ``timestamp``, ``x``, ``y``, ``z`` (for data lines)."""
    cleaned = clean_line("line")
    df = lines.withColumn("_fields", split_fields(cleaned)).withColumn("_empty", cleaned == F.lit(""))
    f = [F.col("_fields")[i] for i in range(len(HEADER))]
    six = F.size("_fields") == F.lit(len(HEADER))
    is_header = six & F.array_join("_fields", ",").eqNullSafe(F.lit(",".join(HEADER)))
    ts_ok = f[2].rlike(INTEGER_PATTERN)
    ts = F.when(six & ts_ok, F.expr("try_cast(_fields[2] AS BIGINT)"))
    nums = [F.when(six & f[i].rlike(DECIMAL_PATTERN), F.expr(f"try_cast(_fields[{i}] AS DOUBLE)")) for i in (3, 4, 5)]
    nums_ok = is_finite(nums[0]) & is_finite(nums[1]) & is_finite(nums[2])
    reason = (
        F.when(~six, F.lit("field_count"))
        .when(f[0] == F.lit(""), F.lit("empty_user"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(~nums_ok, F.lit("bad_number"))
    )
    kind = F.when(F.col("_empty"), F.lit(BLANK)).when(is_header, F.lit(HEADER_LINE)).when(reason.isNull(), F.lit(DATA)).otherwise(F.lit(REJECTED))
    out = df.withColumns({"kind": kind})
    out = out.withColumns({
        "reason": F.when(F.col("kind") == F.lit(REJECTED), reason),
        "user_id": F.when(F.col("kind") == F.lit(DATA), f[0]),
        "activity": F.when(F.col("kind") == F.lit(DATA), f[1]),
        "timestamp": F.when(F.col("kind") == F.lit(DATA), ts),
        "x": F.when(F.col("kind") == F.lit(DATA), nums[0]),
        "y": F.when(F.col("kind") == F.lit(DATA), nums[1]),
        "z": F.when(F.col("kind") == F.lit(DATA), nums[2]),
    })
    return out.drop("_fields", "_empty")


def parsed_samples(classified: DataFrame) -> DataFrame:
    """The data lines as typed labelled samples."""
    return classified.where(F.col("kind") == F.lit(DATA)).select(
        "source_file", "line_no", "user_id", "activity", "timestamp", "x", "y", "z"
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The lines that neither parse nor are blank or a header, with the reason."""
    return classified.where(F.col("kind") == F.lit(REJECTED)).select("source_file", "line_no", "line", "reason")
