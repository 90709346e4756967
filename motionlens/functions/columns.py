"""Scalar column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionlens.schema import ACTIVITY_NAMES, AXES, ERROR_TEXT

_INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True when the value is non-null, not NaN and not infinite.

    Spark orders NaN above +infinity, so ``abs(v) < inf`` rejects NaN and
    both infinities at once; ``coalesce`` turns the NULL of a null value into
    false.
    """
    return F.coalesce(F.abs(_col(c)) < F.lit(_INF), F.lit(False))


def axes_valid(axes=AXES) -> Column:
    """True when every axis is a finite number."""
    cond = None
    for a in axes:
        cond = is_finite(a) if cond is None else cond & is_finite(a)
    return cond


def invalid_reason(axes=AXES) -> Column:
    """Names the first bad axis and its kind (``x:null``, ``y:nan``,
    ``z:infinite``), NULL for a valid row."""
    branches = None
    for a in axes:
        c = F.col(a)
        for test, kind in ((c.isNull(), "null"), (F.isnan(c), "nan"), (F.abs(c) == F.lit(_INF), "infinite")):
            branches = F.when(test, F.lit(f"{a}:{kind}")) if branches is None else branches.when(test, F.lit(f"{a}:{kind}"))
    return branches


def magnitude(x="x", y="y", z="z") -> Column:
    """Length of the acceleration vector, sqrt(x² + y² + z²)."""
    x, y, z = _col(x), _col(y), _col(z)
    return F.sqrt(x * x + y * y + z * z)


def truncate_toward_zero(c: str | Column) -> Column:
    """The value cut toward zero to a whole number, kept as a double.

    9.9 gives 9, -1.5 gives -1.  It never casts, so it cannot fail on NaN
    under ANSI mode.
    """
    c = _col(c)
    return F.signum(c) * F.floor(F.abs(c))


def interval_id(ts: str | Column = "timestamp", anchor: int | str | Column = 0, length: int = 5000) -> Column:
    """Index of the open interval ``anchor + (i-1)·length < ts < anchor + i·length``.

    NULL for a timestamp on a boundary, which belongs to no interval.  The
    remainder is taken in ``[0, length)`` also for timestamps before the anchor.
    """
    if length <= 0:
        raise ValueError("interval length must be positive")
    d = _col(ts) - (F.lit(anchor) if isinstance(anchor, int) else _col(anchor))
    r = F.pmod(d, F.lit(length))
    return F.when(r != 0, F.floor((d - r) / F.lit(length)).cast("long") + 1)


def activity_index(c: str | Column = "activity") -> Column:
    """Class index of an exactly spelled activity name, NULL otherwise."""
    c = _col(c)
    expr = None
    for i, name in enumerate(ACTIVITY_NAMES):
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    return expr.cast("int")


def activity_name(c: str | Column) -> Column:
    """Name of a class index; the fixed error text for anything else.

    The index is cut toward zero first, as a classifier's double output is,
    so 1.9 names class 1 and -0.5 names class 0.  NULL, NaN, -1 and
    indices beyond the last class give the error text.
    """
    c = _col(c).cast("double")
    idx = F.when(is_finite(c), truncate_toward_zero(c))
    expr = None
    for i, name in enumerate(ACTIVITY_NAMES):
        test = idx == F.lit(float(i))
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit(ERROR_TEXT))


def day_of(ts: str | Column = "timestamp") -> Column:
    """UTC calendar date of an epoch-millisecond timestamp, independent of
    the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ts) / F.lit(86_400_000)).cast("int"))


def round_report(c: str | Column, digits: int = 6) -> Column:
    """Rounds a reported double and folds -0.0 into 0.0."""
    return F.round(_col(c), digits) + F.lit(0.0)
