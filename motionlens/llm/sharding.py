"""Rendezvous hashing of records over weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlens.llm.frames import kept_once, record_key, uniform


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, with the highest score for a key.

    Each shard scores ``-weight / ln(u)`` with ``u`` from the hash of key and
    shard, so shards receive records in proportion to their weights.  Scores
    do not depend on the other shards: a new shard only takes the records it
    wins, and a removed one only gives up its own.
    """
    scores = [
        F.struct((F.lit(-float(w)) / F.log(uniform(key, F.lit(i)))).alias("score"), F.lit(i).alias("shard"))
        for i, w in enumerate(weights)
    ]
    return F.array_max(F.array(*scores))["shard"]


def sharded(docs: DataFrame, weights: Sequence[float] = (1.0,) * 8, new_weight: float = 1.0) -> DataFrame:
    """One row per document: its shard, its slot there, and the shard it
    would have after one more shard of weight ``new_weight`` is added.

    The key is doc_id; rows without one are keyed by their text, and rows
    that repeat an id share a shard.  A NULL text has no bytes.  Slots run
    from 0 without gaps: rows are numbered inside each pair of shard and
    input partition, and a small table of counts gives each pair its start,
    so neither a large shard nor a repeated key is numbered by one task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    place = F.monotonically_increasing_id()
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(record_key(), weights).alias("shard"),
        rendezvous_shard(record_key(), [*weights, new_weight]).alias("grown_shard"),
        place.alias("place"),
    )
    rows = kept_once(rows, "sharded_documents").withColumn("part", F.shiftright("place", 33))
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place"))
    numbered = rows.withColumn("within", within).join(starts, ["shard", "part"])
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot"), "grown_shard"
    )
