"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.llm.frames import kept_once


def _stars_to_smaller(edges: DataFrame) -> DataFrame:
    """Links every node, and its smaller neighbours, to its smallest one."""
    least = edges.groupBy("node").agg(F.min("near").alias("root"))
    moved = edges.join(least, "node").where(F.col("near") > F.col("root")).select(F.col("near").alias("node"), "root")
    return moved.union(least).distinct().withColumnRenamed("root", "near")


def _stars_from_larger(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
    moved = both.join(least, "node").where(F.col("near") > F.col("node"))
    return moved.select(F.col("near").alias("node"), F.col("root").alias("near")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an edge table whose first two
    columns name the ends; the component is its smallest node.

    Alternates two local steps, each one aggregate and one join, that turn
    every component into a star around its smallest node in a number of
    rounds logarithmic in the graph.  Each round is written to the shared
    folder.  Direction, repeated edges and order do not matter; edges with a
    NULL end are ignored, and an edge from a node to itself makes it a
    component of its own.  No edges give no rows.
    """
    left, right = edges.columns[:2]
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    ends = kept_once(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "links")
    current, before = ends.where("node <> near"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        current = kept_once(_stars_to_smaller(_stars_from_larger(current)), "stars")
    roots = current.select(F.col("near").alias("node"), F.col("near").alias("component"))
    alone = ends.where("node = near").select("node").join(current, "node", "left_anti")
    labelled = current.select("node", F.col("near").alias("component")).union(roots)
    return labelled.union(alone.select("node", F.col("node").alias("component"))).distinct()
