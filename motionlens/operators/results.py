"""Analyses of the stored prediction table, which is written at least once:
rows repeat, and a few (user, timestamp) pairs carry two predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlens.functions.columns import day_of
from motionlens.operators.ordering import BLOCK_MS, mark_sessions
from motionlens.schema import ERROR_TEXT

# A pause longer than this between stored predictions ends an activity episode (ms).
EPISODE_GAP_MS = 15_000

# Predictions at most this far from one another in time vote on each other (ms).
SMOOTHING_REACH_MS = 12_500


def one_per_key(results: DataFrame) -> DataFrame:
    """One row per (user_id, timestamp), keeping the smallest prediction text
    when a pair carries several: what a table keyed on both holds."""
    return results.groupBy("user_id", "timestamp").agg(F.min("prediction").alias("prediction"))


def latest_prediction_per_user(results: DataFrame) -> DataFrame:
    """Each user's newest stored prediction (smallest text on a tied time),
    found in one aggregate: the minimum of (-timestamp, prediction)."""
    best = F.min(F.struct((-F.col("timestamp")).alias("neg_ts"), F.col("prediction").alias("prediction")))
    out = results.groupBy("user_id").agg(best.alias("_b"))
    return out.select("user_id", (-F.col("_b.neg_ts")).alias("timestamp"), F.col("_b.prediction").alias("prediction"))


def daily_activity_summary(results: DataFrame) -> DataFrame:
    """Per user, UTC day and prediction: distinct stored rows and their share
    of the user's distinct rows that day."""
    distinct = results.select("user_id", "timestamp", "prediction").distinct()
    counts = distinct.groupBy("user_id", day_of("timestamp").alias("day"), "prediction").agg(
        F.count(F.lit(1)).alias("n_predictions")
    )
    day_total = F.sum("n_predictions").over(Window.partitionBy("user_id", "day"))
    return counts.withColumn("share", F.col("n_predictions") / day_total)


def activity_episodes(results: DataFrame, gap: int = EPISODE_GAP_MS, block_ms: int = BLOCK_MS) -> DataFrame:
    """Runs of one prediction per user, split where the prediction changes
    or the pause since the previous row exceeds ``gap``."""
    keyed = one_per_key(results)
    marked = mark_sessions(
        keyed,
        ["user_id"],
        lambda prev, cur: (cur["prediction"] != prev["prediction"]) | ((cur["timestamp"] - prev["timestamp"]) > F.lit(gap)),
        carry=["prediction"],
        out="start_ts",
        block_ms=block_ms,
    )
    return marked.groupBy("user_id", "start_ts").agg(
        F.max("timestamp").alias("end_ts"), F.min("prediction").alias("prediction"), F.count(F.lit(1)).alias("n_predictions")
    )


def smoothed_predictions(results: DataFrame, reach: int = SMOOTHING_REACH_MS, block_ms: int = BLOCK_MS) -> DataFrame:
    """Per (user, timestamp) the prediction and the text that prevails among
    the user's predictions within ``reach`` of it.  On a tie the row's own text
    stays if it is among the tied ones, else the smallest is taken.

    Rows are handled per user and time block; those near an edge are copied to
    the block beyond it as voters, so no user's history meets in one task.
    """
    block = lambda ts: F.floor(ts / F.lit(block_ms))
    ts = F.col("timestamp")
    copies = one_per_key(results).withColumn("_blk", F.explode_outer(F.sequence(block(ts - reach), block(ts + reach))))
    around = Window.partitionBy("user_id", "_blk").orderBy("timestamp").rangeBetween(-reach, reach)
    voted = copies.withColumns({"_texts": F.collect_list("prediction").over(around), "n_voters": F.count(F.lit(1)).over(around)})
    ranks = F.transform(
        F.array_distinct("_texts"),
        lambda t: F.struct((-F.size(F.filter("_texts", lambda x: x == t))).alias("votes"), (t != F.col("prediction")).alias("other"), t.alias("text")),
    )
    own = voted.where(F.col("_blk").eqNullSafe(block(ts)))
    return own.select("user_id", "timestamp", "prediction", F.array_min(ranks)["text"].alias("smoothed"), "n_voters")


def result_table_profile(results: DataFrame) -> DataFrame:
    """Per user: rows, exact repeats, conflicting pairs, error texts and the
    time range; three partial aggregates, no per-user buffering."""
    rows = results.groupBy("user_id", "timestamp", "prediction").agg(F.count(F.lit(1)).alias("_c"))
    pairs = rows.groupBy("user_id", "timestamp").agg(
        F.sum("_c").alias("_rows"),
        F.count(F.lit(1)).alias("_texts"),
        F.sum(F.when(F.col("prediction") == F.lit(ERROR_TEXT), F.col("_c")).otherwise(0)).alias("_errors"),
    )
    return pairs.groupBy("user_id").agg(
        F.sum("_rows").alias("n_rows"),
        (F.sum("_rows") - F.sum("_texts")).alias("n_repeats"),
        F.count(F.when(F.col("_texts") >= 2, 1)).alias("n_conflicts"),
        F.sum("_errors").alias("n_errors"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
