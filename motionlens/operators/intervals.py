"""Fixed-length intervals, recording spans and declared recording windows.

Intervals are open at both ends: interval i of an anchor a and length f holds
``a + (i-1)·f < ts < a + i·f``, so a sample on a boundary belongs to none.
Serving uses anchor 0; training anchors each recording on its stop time and
counts intervals back from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlens.functions.columns import axes_valid, interval_id
from motionlens.operators.ordering import BLOCK_MS, mark_sessions
from motionlens.schema import ACTIVITY_NAMES

# Interval length of training and serving windows, in ms (2000 is the other length in use).
INTERVAL_MS = 5000

# Largest pause inside one recording span, in ms; a longer gap starts a new span.
SPAN_GAP_MS = 1000


def assign_intervals(samples: DataFrame, anchor: int = 0, length: int = INTERVAL_MS, out: str = "interval_id") -> DataFrame:
    """Adds the interval index of every row, dropping rows on a boundary."""
    return samples.withColumn(out, interval_id("timestamp", anchor, length)).where(F.col(out).isNotNull())


def interval_windows(samples: DataFrame, anchor: int = 0, length: int = INTERVAL_MS) -> DataFrame:
    """Valid samples with their ``interval_id``: the rows of the per-user
    interval windows."""
    return assign_intervals(samples.where(axes_valid()), anchor, length)


def span_rows(labelled: DataFrame, gap: int = SPAN_GAP_MS, block_ms: int = BLOCK_MS, stop: str | None = None) -> DataFrame:
    """Rows of exactly named activities with the ``start`` of their recording
    span: per user and activity, a new span begins where the gap to the
    previous timestamp exceeds ``gap``.  ``stop`` names an optional column
    for the span's last timestamp."""
    named = labelled.where(F.col("activity").isin(*ACTIVITY_NAMES))
    return mark_sessions(
        named,
        ["user_id", "activity"],
        lambda prev, cur: (cur["timestamp"] - prev["timestamp"]) > F.lit(gap),
        out="start",
        block_ms=block_ms,
        end=stop,
    )


def recording_spans(labelled: DataFrame, gap: int = SPAN_GAP_MS, length: int = INTERVAL_MS, block_ms: int = BLOCK_MS) -> DataFrame:
    """One row per recording span: user_id, activity, start, stop, the whole
    intervals of ``length`` between them and the span's row count.

    Each time block gives the pieces between its pauses; pieces of neighbouring
    blocks with no pause between them are then stitched together.  The samples
    are read and shuffled once, and only pieces are ordered per user.
    """
    keys, ts = ["user_id", "activity"], F.col("timestamp")
    rows = labelled.where(F.col("activity").isin(*ACTIVITY_NAMES)).select(*keys, "timestamp", F.floor(ts / F.lit(block_ms)).alias("_blk"))
    in_block = Window.partitionBy(*keys, "_blk").orderBy("timestamp")
    rows = rows.withColumn("_pause", F.when(ts - F.lag(ts).over(in_block) > gap, 1))
    rows = rows.withColumn("_piece", F.count("_pause").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = rows.groupBy(*keys, "_blk", "_piece").agg(F.min(ts).alias("start"), F.max(ts).alias("stop"), F.count(F.lit(1)).alias("n_samples"))

    of_user = Window.partitionBy(*keys).orderBy("start")
    pieces = pieces.withColumn("_pause", F.when(F.col("start") - F.lag("stop").over(of_user) > gap, 1))
    pieces = pieces.withColumn("_span", F.count("_pause").over(of_user.rowsBetween(Window.unboundedPreceding, 0)))
    spans = pieces.groupBy(*keys, "_span").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("n_samples").alias("n_samples"))
    intervals = F.floor((F.col("stop") - F.col("start")) / F.lit(length)).cast("long").alias("intervals")
    return spans.select(*keys, "start", "stop", intervals, "n_samples")


def span_interval_rows(labelled: DataFrame, gap: int = SPAN_GAP_MS, length: int = INTERVAL_MS, block_ms: int = BLOCK_MS) -> DataFrame:
    """Valid rows of each span's intervals counted back from its stop:
    interval i = 1 - intervals ... 0 holds ``stop + (i-1)·f < ts < stop + i·f``.
    Columns: user_id, activity, start, stop, interval_index, timestamp, x, y, z."""
    rows = span_rows(labelled, gap, block_ms, stop="stop")
    spans = rows.withColumn("intervals", F.floor((F.col("stop") - F.col("start")) / F.lit(length)).cast("long"))
    valid = spans.where(axes_valid() & (F.col("intervals") >= 1))
    out = valid.withColumn("interval_index", interval_id("timestamp", "stop", length)).where(
        F.col("interval_index").isNotNull() & (F.col("interval_index") >= 1 - F.col("intervals")) & (F.col("interval_index") <= 0)
    )
    return out.select("user_id", "activity", "start", "stop", "interval_index", "timestamp", "x", "y", "z")


def declared_windows(windows: DataFrame) -> DataFrame:
    """One row per distinct ``window_id``; rows equal in window_id are copies."""
    return windows.dropDuplicates(["window_id"])


def requested_intervals(windows: DataFrame) -> DataFrame:
    """Every interval i = 1 - intervals ... 0 of each closed declared window
    with at least one interval, with its open bounds ``lo < ts < hi``."""
    closed = declared_windows(windows).where(F.col("stop_ms").isNotNull() & (F.col("intervals") >= 1))
    seq = F.sequence(F.lit(1).cast("long") - F.col("intervals").cast("long"), F.lit(0).cast("long"))
    out = closed.select("window_id", "user_id", "activity", "stop_ms", F.explode(seq).alias("interval_index"))
    return out.withColumns({
        "lo": F.col("stop_ms") + (F.col("interval_index") - 1) * F.lit(INTERVAL_MS),
        "hi": F.col("stop_ms") + F.col("interval_index") * F.lit(INTERVAL_MS),
    })


def range_join(samples: DataFrame, ranges: DataFrame, keys: Sequence[str], lo: str, hi: str, bucket_ms: int, inclusive: bool) -> DataFrame:
    """Pairs each range with the samples of its keys whose timestamp lies in
    it, without pairing all samples and ranges of a key.

    Time is cut into buckets of ``bucket_ms``; a range is listed once per
    bucket it touches and a sample once, so the equi-join on (keys, bucket)
    only meets candidates in the same bucket.  ``inclusive`` chooses
    ``lo <= ts <= hi`` over ``lo < ts < hi``.
    """
    keys = list(keys)
    b = F.lit(bucket_ms)
    first = F.floor(F.col(lo) / b).cast("long")
    last = F.floor(F.col(hi) / b).cast("long")
    ranged = ranges.where(F.col(lo) <= F.col(hi)).withColumn("_bucket", F.explode(F.sequence(first, last)))
    sampled = samples.withColumn("_bucket", F.floor(F.col("timestamp") / b).cast("long"))
    joined = sampled.join(ranged, [*keys, "_bucket"])
    ts = F.col("timestamp")
    inside = (ts >= F.col(lo)) & (ts <= F.col(hi)) if inclusive else (ts > F.col(lo)) & (ts < F.col(hi))
    return joined.where(inside).drop("_bucket")
