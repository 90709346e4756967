"""Column expressions shared by the operators: validity, magnitude, truncation,
interval assignment and the activity codec.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from motionlens.functions.columns import (
    activity_index,
    activity_name,
    axes_valid,
    day_of,
    interval_id,
    invalid_reason,
    is_finite,
    magnitude,
    round_report,
    truncate_toward_zero,
)

__all__ = [
    "activity_index",
    "activity_name",
    "axes_valid",
    "day_of",
    "interval_id",
    "invalid_reason",
    "is_finite",
    "magnitude",
    "round_report",
    "truncate_toward_zero",
]
