"""motionlens: activity recognition over three-axis accelerometer samples on Spark.

The package turns raw phone accelerometer samples into per-window motion
features, trains and applies tree ensembles that label each window as
Walking, Jogging, Standing or Sitting, and serves those labels in batch or as
a Structured Streaming job.  Every operator is a function from DataFrame to
DataFrame, so plans stay lazy and Catalyst sees the whole query.
"""

from motionlens.schema import ACTIVITY_NAMES, ERROR_TEXT, FEATURE_NAMES

__all__ = ["ACTIVITY_NAMES", "ERROR_TEXT", "FEATURE_NAMES"]
