"""Schemas and fixed vocabularies of the sample, training and result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Activity class names in class-index order: 0 Walking, 1 Jogging, 2 Standing, 3 Sitting.
ACTIVITY_NAMES = ("Walking", "Jogging", "Standing", "Sitting")

# Text stored as the prediction of a class index outside the four activities.
ERROR_TEXT = "!!ERROR!! Activity not defined"

# The 15 window features, in the fixed order of the classifier's feature vector.
FEATURE_NAMES = (
    "mean_x", "mean_y", "mean_z",
    "var_x", "var_y", "var_z",
    "std_x", "std_y", "std_z",
    "abs_dev_x", "abs_dev_y", "abs_dev_z",
    "resultant",
    "peak_interval",
    "mean_diff_xy",
)

AXES = ("x", "y", "z")

SAMPLE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

LABELLED_SAMPLE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

RECORDING_WINDOW_SCHEMA = T.StructType([
    T.StructField("window_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("stop_ms", T.LongType()),
    T.StructField("intervals", T.IntegerType()),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("prediction", T.StringType()),
])

ACTIVITY_TYPE_SCHEMA = T.StructType([
    T.StructField("activity_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Declared schema of each named table, so no reader ever infers one.
TABLE_SCHEMAS = {
    "acceleration": SAMPLE_SCHEMA,
    "labelled_acceleration": LABELLED_SAMPLE_SCHEMA,
    "recording_windows": RECORDING_WINDOW_SCHEMA,
    "activity_results": PREDICTION_SCHEMA,
    "activity_types": ACTIVITY_TYPE_SCHEMA,
    "csv_lines": CSV_LINE_SCHEMA,
}
