"""Order-blind comparison of result rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        r = round(v, digits) + 0.0
        return float(f"{r:.10g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(e, digits) for e in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def normalise(rows, digits=5):
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows, digits=5, columns=None):
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"row sets differ ({sum(a.values())} vs {sum(b.values())} rows; columns {columns})\n"
            f"only in Spark: {only_a}\nonly in SQL: {only_b}"
        )
