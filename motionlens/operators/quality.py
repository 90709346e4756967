"""Data-quality reports over sample tables: invalid axes, repeated keys,
late arrivals and daily user counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlens.functions.columns import axes_valid, day_of
from motionlens.schema import AXES

_INF = float("inf")

# Samples whose time lies this far behind the newest earlier arrival of their user count as late (ms).
LATE_MS = 60_000

# Rows per arrival block when the newest earlier arrival is carried across a user's history.
ARRIVAL_BLOCK_ROWS = 100_000


def invalid_sample_counts(samples: DataFrame) -> DataFrame:
    """Per user: all rows and those with a null, NaN or infinite axis."""
    def any_of(test):
        cond = None
        for a in AXES:
            t = test(F.col(a))
            cond = t if cond is None else cond | t
        return F.coalesce(cond, F.lit(False))

    null = any_of(lambda c: c.isNull())
    nan = any_of(F.isnan)
    inf = any_of(lambda c: F.abs(c) == F.lit(_INF))
    return samples.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(null, 1)).alias("n_null"),
        F.count(F.when(nan, 1)).alias("n_nan"),
        F.count(F.when(inf, 1)).alias("n_infinite"),
        F.count(F.when(~axes_valid(), 1)).alias("n_invalid"),
    )


def repeated_samples(samples: DataFrame) -> DataFrame:
    """(user_id, timestamp) keys held by two or more rows, with the number
    of distinct readings (null equals null, NaN equals NaN).  The readings
    are counted per key first, so a hot key is combined map-side."""
    readings = samples.groupBy("user_id", "timestamp", *AXES).agg(F.count(F.lit(1)).alias("_c"))
    keys = readings.groupBy("user_id", "timestamp").agg(
        F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_readings")
    )
    return keys.where(F.col("n_rows") >= 2).withColumn("conflicting", F.col("n_readings") > 1)


def approx_distinct_users(samples: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC day of the stored timestamp, an estimate of the distinct users.

    Uses mergeable HLL sketches (relative error about 0.8% at ``lg_k`` 14);
    below a few hundred users the sketch still lists every hash, so small
    counts come out exact.
    """
    daily = samples.groupBy(day_of("timestamp").alias("day")).agg(F.hll_sketch_agg("user_id", lg_k).alias("_s"))
    est = F.round(F.hll_sketch_estimate("_s")).cast("long")
    return daily.select("day", F.greatest(est, F.lit(1)).alias("n_users_approx"))


def arrival_order(samples: DataFrame) -> DataFrame:
    """Adds the arrival position of every row: its file (by modification
    time, then name) and its row index in the file."""
    return samples.select(
        "*",
        F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def late_sample_report(samples: DataFrame, late_ms: int = LATE_MS, block_rows: int = ARRIVAL_BLOCK_ROWS) -> DataFrame:
    """Per user: how many samples arrived behind the newest sample the user
    had already sent, and by how much.

    A sample's lateness is the newest timestamp among the user's earlier
    arrivals minus its own timestamp (0 when it is the newest so far).  The
    running maximum is split into arrival blocks so no user's history is
    ordered in one task.  Columns: user_id, n_rows, n_late (lateness above
    ``late_ms``), share_late, max_lateness_ms and p99_lateness_ms over the
    late rows (approximate).
    """
    rows = arrival_order(samples.select("user_id", "timestamp"))
    rows = rows.withColumn("_blk", F.floor(F.col("_row") / F.lit(block_rows)))
    bk = ["user_id", "_file_time", "_file", "_blk"]
    inner = Window.partitionBy(*bk).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prev_in_block", F.max("timestamp").over(inner))
    blocks = rows.groupBy(*bk).agg(F.max("timestamp").alias("_blk_max"))
    before = Window.partitionBy("user_id").orderBy("_file_time", "_file", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*bk, F.max("_blk_max").over(before).alias("_prev_blocks"))
    joined = rows.join(blocks, bk)
    newest_before = F.greatest(F.col("_prev_in_block"), F.col("_prev_blocks"))
    lateness = F.greatest(F.coalesce(newest_before - F.col("timestamp"), F.lit(0)), F.lit(0))
    scored = joined.withColumn("lateness_ms", lateness)
    late = F.col("lateness_ms") > F.lit(late_ms)
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        (F.count(F.when(late, 1)) / F.count(F.lit(1))).alias("share_late"),
        F.max("lateness_ms").alias("max_lateness_ms"),
        F.percentile_approx(F.when(late, F.col("lateness_ms")), 0.99).alias("p99_lateness_ms"),
    )
