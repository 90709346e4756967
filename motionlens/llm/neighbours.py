"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their components make good binary
codes.  Codes are cut into bytes, each with an index of its own.  Two codes
within a Hamming radius agree in some byte up to the radius divided by the
number of bytes, so probing every byte's index that far finds all codes within
the radius; those are then ranked by their exact inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlens.llm.frames import kept_once, uniform

NEIGHBOURS = 20
# Vectors that the codes are learned from, in expectation; every vector is indexed.
SAMPLE = 8000
# Share of true neighbours in the sample that the radius must reach.
REACHED = 0.96
BLOCK = 8192
_VALUES = np.arange(256, dtype=np.uint8)


class Codes(NamedTuple):
    """A projection whose signs are the code bits, the Hamming radius to
    search, and the largest norm among the vectors."""

    projection: np.ndarray
    radius: int
    norm: float

    def of(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as 64-bit words.  An added component lifts all vectors to one
        norm, so that the nearest angle is the largest inner product."""
        lift = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(0, self.norm**2 - (vectors**2).sum(axis=1)))
        signs = np.column_stack([vectors, lift]) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64)


def _rotation(points: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A rotation that brings points close to the corners of a cube, by
    alternating between signs and the best rotation onto them."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(points.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = left @ right
    return rotation


def learn_codes(sample: np.ndarray, norm: float, k: int = NEIGHBOURS, rotations: int = 2, reached: float = REACHED) -> Codes:
    """Learns ``rotations`` rotations of the main components (to a multiple of
    64 bits in all) and the radius that reaches ``reached`` of the true
    neighbours among the sample.  Neighbours in the whole table are nearer, so
    the radius is on the safe side."""
    lifted = np.column_stack([sample, np.sqrt(np.maximum(0, norm**2 - (sample**2).sum(axis=1)))])
    _, _, axes = np.linalg.svd(lifted.T @ lifted)
    main = axes[: max(1, sample.shape[1])].T
    bits = math.ceil(rotations * main.shape[1] / 64) * 64
    parts = [main @ _rotation(lifted @ main, seed) for seed in range(math.ceil(bits / main.shape[1]))]
    codes = Codes(np.concatenate(parts, axis=1)[:, :bits], bits, norm)
    some = sample[:: max(1, len(sample) // 256)]
    own = np.arange(0, len(sample), max(1, len(sample) // 256))
    near = some @ sample.T
    near[np.arange(len(some)), own] = -np.inf
    best = np.argsort(-near, axis=1)[:, : min(k, len(sample) - 1)]
    if not best.size:
        return codes
    differ = np.bitwise_count(codes.of(some, True)[:, None] ^ codes.of(sample)[best]).sum(axis=2)
    return codes._replace(radius=int(np.quantile(differ, reached, method="higher")))


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components, not all of them 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(rows: DataFrame, codes: Codes, queries: bool, most: int = BLOCK) -> DataFrame:
    """Rows ``(vec_id, embedding)`` packed into blocks of up to ``most``, each
    without repeated rows, whose copies would take the places of others."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, most):
                part = batch.slice(low, most)
                ids = np.asarray(part.column(0), np.int64)
                vectors = np.asarray(part.column(1).flatten(), np.float32).reshape(part.num_rows, -1)
                if len(np.unique(ids)) < len(ids):
                    first = list({(i, v.tobytes()): row for row, (i, v) in enumerate(zip(ids.tolist(), vectors))}.values())
                    ids, vectors = ids[first], vectors[first]
                columns = [ids, vectors, codes.of(vectors.astype(np.float64), queries)]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names=["ids", "vectors", "codes"])

    return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).mapInArrow(pack, "ids binary, vectors binary, codes binary")


class ByteIndex:
    """For every byte of the codes and every value it can have, the rows whose
    byte is within reach of that value, as a bitmap."""

    def __init__(self, codes: np.ndarray, radius: int):
        parts = codes.view(np.uint8)
        reach = radius // parts.shape[1]
        self.rows = np.stack([np.packbits(np.bitwise_count(_VALUES[:, None] ^ p) <= reach, axis=1) for p in parts.T])

    def probe(self, codes: np.ndarray, n: int) -> np.ndarray:
        """Which of the ``n`` rows each query code meets in some byte."""
        parts = codes.view(np.uint8)
        found = self.rows[0][parts[:, 0]]
        for rows, values in zip(self.rows[1:], parts.T[1:]):
            found = found | rows[values]
        return np.unpackbits(found, axis=1, count=n).view(bool)


def best_of(near: np.ndarray, queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Which of the vectors ``near`` each query can be among its ``k`` nearest.
    One matrix product ranks them; those that its rounding could have put too
    low stay, so that exact scores and ids decide between them."""
    if len(vectors) <= k:
        return near
    scores = np.where(near, queries @ vectors.T, -np.inf)
    least = np.partition(scores, -k, axis=1)[:, -k]
    rounding = 1e-10 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    return near & (scores >= (least - rounding)[:, None])


def _search(batches: Iterator[pa.RecordBatch], radius: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest of each block of vectors for each block of queries."""
    last, index = None, None
    for batch in batches:
        for row in batch.to_pylist():
            ids, q_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "q_ids"))
            vectors = np.frombuffer(row["vectors"], np.float32).reshape(len(ids), -1).astype(np.float64)
            queries = np.frombuffer(row["q_vectors"], np.float32).reshape(len(q_ids), -1).astype(np.float64)
            codes = np.frombuffer(row["codes"], np.uint64).reshape(len(ids), -1)
            q_codes = np.frombuffer(row["q_codes"], np.uint64).reshape(len(q_ids), -1)
            if last != row["ids"]:
                last, index = row["ids"], ByteIndex(codes, radius)
            for low in range(0, len(q_ids), 64):
                part = slice(low, low + 64)
                near = index.probe(q_codes[part], len(ids))
                differ = sum(np.bitwise_count(q_codes[part, i, None] ^ codes[:, i]).astype(np.int16) for i in range(codes.shape[1]))
                near = best_of(near & (differ <= radius) & (q_ids[part, None] != ids), queries[part], vectors, k)
                q, x = np.nonzero(near)
                score = np.einsum("ij,ij->i", queries[part][q], vectors[x])
                order = np.lexsort((ids[x], -score, q))
                starts = np.searchsorted(q, np.arange(len(q_ids[part]) + 1))
                first = np.repeat(starts[:-1], np.diff(starts))
                order = order[np.arange(len(q)) - first < k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[part][q[order]]), pa.array(ids[x[order]]), pa.array(score[order])], names=["query_id", "vec_id", "score"]
                )


def nearest(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, sample: int = SAMPLE, **settings) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for
    each row of ``vectors`` (vec_id, embedding) that ``queries`` selects.

    Nearest is the largest inner product, equal ones by the smaller vec_id;
    a row is no neighbour of its own id.  Vectors that are NULL, zero, or hold
    NULL or non-finite components take no part, nor do those of another size
    than most.  Repeated rows count once.  The stated queries meet all vectors
    block by block, and only each block's best go on.  Queries that find fewer
    than there are to find meet all vectors again, at any distance.
    """
    sizes = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if common is None or common["size"] < 1:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"), common["size"]))
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    n, n_queries, norm = rows.agg(F.count(F.lit(1)), F.count_if(queries), F.max(length)).first()
    if not n_queries:
        return vectors.sparkSession.createDataFrame([], empty)
    learned = rows.where(uniform(F.col("vec_id"), F.lit("codes")) < sample / n).select("embedding").toPandas()["embedding"]
    learned = np.array(learned.tolist() or [[1.0] * common["size"]], np.float64)
    codes = learn_codes(learned, math.sqrt(norm), k, **settings)
    stored = kept_once(_blocks(rows, codes, False), "vector_blocks")

    def within(radius: int, asking: DataFrame, n_asking: int) -> DataFrame:
        asked = _blocks(asking.repartition(math.ceil(n_asking / BLOCK)), codes, True).toDF("q_ids", "q_vectors", "q_codes")
        found = stored.crossJoin(asked).mapInArrow(lambda b: _search(b, radius, k), "query_id long, vec_id long, score double")
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.distinct().withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    near = kept_once(within(codes.radius, rows.where(queries), n_queries), "near_vectors")
    served = near.groupBy("query_id").count().where(F.col("count") >= min(k, n - 1)).select("query_id")
    short = rows.where(queries).join(served, F.col("vec_id") == F.col("query_id"), "left_anti")
    n_short = short.count()
    if not n_short:
        return near
    return near.join(served, "query_id", "left_semi").union(within(codes.projection.shape[1], short, n_short))
