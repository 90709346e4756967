"""Mixing sources to target weights by repeating or thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlens.llm.frames import kept_once, n_words, record_key, uniform, unused

# Weights dealt to sources in code-point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
# Share of all words the mix takes.
SHARE = 1.5
# Most times a source's words may be taken.
MOST = 2.0
SEED = 17


def dealt_weight(rank: Column, weights: tuple[float, ...] = WEIGHTS) -> Column:
    """The weight of the source at ``rank`` (from 1), dealt in turn."""
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((rank - 1) % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``(source, source_size, target)`` from rows ``(source, size)``.

    Sources get weights in code-point order, NULL last, and split ``share``
    of all words by weight.  A target stops at ``most`` times its source's
    words and the excess goes to the others by weight: with sources ordered
    by how much weight reaches their limit, the common level is the largest
    of the levels left once all earlier ones are full.  The table holds one
    row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full = totals.withColumn("weight", dealt_weight(F.row_number().over(by_name), weights))
    full = full.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = full.withColumn("level", left / weight_left).withColumn("level", F.max("level").over(every))
    return level.select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def copies(rate: Column, draw: Column) -> Column:
    """How often a document is taken: the whole part of the rate, plus once
    more when its draw falls below the fraction."""
    return F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)


def rate(target: Column, size: Column) -> Column:
    """Repetition rate of a source; 1 for a source without any words."""
    return F.when(size > 0, target / size).otherwise(F.lit(1.0))


def planned_copies(docs: DataFrame, seed: int = SEED, **settings) -> DataFrame:
    """One row per document: its words, its source's words and target, and
    how many ``copies`` the mix takes.  ``docs`` has doc_id, text and source;
    a NULL or empty text has size 0, a NULL source is a source of its own.
    Rows with the same id share their draw, so reruns agree."""
    sized = docs.select(
        "doc_id", "source", n_words("text").alias("size"), uniform(record_key(), F.lit(seed)).alias("draw")
    )
    sized = kept_once(sized, "sized_documents")
    targets = source_targets(sized, **settings).withColumnRenamed("source", "of_source")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    taken = copies(rate(F.col("target"), F.col("source_size")), F.col("draw"))
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, seed: int = SEED, **settings) -> DataFrame:
    """The documents of the mix, each row repeated as often as it is taken,
    with the columns of ``docs``, which may hold any others besides doc_id,
    text and source."""
    targets = source_targets(docs.select("source", n_words("text").alias("size")), **settings)
    of_source, times, copy = unused(docs, "of_source", "times", "copy")
    rates = targets.select(F.col("source").alias(of_source), rate(F.col("target"), F.col("source_size")).alias(times))
    joined = docs.join(rates, F.col("source").eqNullSafe(F.col(of_source)))
    taken = copies(F.col(times), uniform(record_key(), F.lit(seed))).cast("int")
    return joined.withColumn(copy, F.explode(F.array_repeat(F.lit(True), taken))).drop(of_source, times, copy)
