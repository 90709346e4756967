"""Near duplicates by SimHash fingerprints and pigeonring filtering.

A pair of 64-bit fingerprints at ``d`` or fewer differing bits, cut into
``d + 1`` segments on a ring, has a segment from which every chain of ``l``
consecutive segments differs in at most ``l * d / (d + 1)`` bits, that is
``l - 1``.  So the first segment is equal, the second differs in one bit at
most, the third in two.  Cutting the l-th segment into l parts leaves one part
untouched, which gives exact keys for a hash join; chains are then checked
against their budgets before the full distance is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlens.llm.components import connected_components
from motionlens.llm.frames import kept_once, record_key, unused

SHINGLE = 3
DISTANCE = 3
# Most fingerprints of one key that a task compares at once; larger groups are cut into blocks of this size.
BLOCK = 4096
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_LANES = np.arange(8) * 256


def fingerprint(text: bytes | None, length: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's shingles of ``length`` words, A-Z in
    lower case: a bit is 1 if more than half of the shingles' XXH64 values
    (seed 42) have it.  A text of fewer words is one shingle; without words
    the fingerprint is 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - length + 1)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    ends = starts[min(length, len(words)) :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), ends.tolist())), np.uint64, n)
    lanes = hashes.view(np.uint8).reshape(n, 8) + _LANES
    counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, length: int = SHINGLE) -> Column:
    """The fingerprint as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, length) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return prints(text.cast("binary"))


def _bits(start: int, stop: int) -> int:
    return (1 << stop) - (1 << start)


def segments(distance: int) -> list[int]:
    """Bit masks of the ``distance + 1`` segments of a fingerprint."""
    m = distance + 1
    return [_bits(64 * i // m, 64 * (i + 1) // m) for i in range(m)]


def key_masks(distance: int, depth: int = 3) -> list[tuple[int, int]]:
    """``(first segment, mask of the untouched bits)`` for every way in which
    the first ``depth`` segments of a chain can stay within their budgets."""
    m, out = distance + 1, []
    for first in range(m):
        parts = []
        for place in range(min(depth, m)):
            i = (first + place) % m
            low, high = 64 * i // m, 64 * (i + 1) // m
            cuts = [low + (high - low) * k // (place + 1) for k in range(place + 2)]
            parts.append([_bits(a, b) for a, b in zip(cuts, cuts[1:])])
        out += [(first, sum(chosen)) for chosen in product(*parts)]
    return out


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _within(differ: np.ndarray, first: np.ndarray | int, chains: np.ndarray, distance: int) -> np.ndarray:
    """Which differences keep every chain from segment ``first`` within its
    budget; the last chain is the whole ring, so its budget is the distance."""
    ok = np.ones(differ.shape, bool)
    for place in range(distance + 1):
        ok &= np.bitwise_count(differ & chains[first, place]) <= place
    return ok


def _tree(prints: np.ndarray, first: int, chains: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever is linked among ``prints``: a spanning
    forest, never all pairs."""
    group, links = np.arange(len(prints)), []
    for i in range(1, len(prints)):
        near = np.flatnonzero(_within(prints[:i] ^ prints[i], first, chains, distance))
        for g, at in zip(*np.unique(group[near], return_index=True)):
            links.append((near[at], i))
            group[:i][group[:i] == g] = i
    return links


def _links(batches: Iterator[pa.RecordBatch], firsts: np.ndarray, chains: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal keys in batches sorted by key."""
    rest = None
    for batch in chain(batches, [None]):
        if batch is not None:
            new = [np.asarray(c) for c in batch.columns]
            rest = new if rest is None else [np.concatenate(x) for x in zip(rest, new)]
        if rest is None or not len(rest[0]):
            continue
        *keys, prints = rest
        change = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
        edges = np.concatenate([[0], change, [len(prints)]])
        if batch is not None:  # the last run may go on in the next batch
            rest = [c[edges[-2] :] for c in rest]
            edges = edges[:-1]
        else:
            rest = None
        if len(edges) < 2:
            continue
        prints, sizes = prints[: edges[-1]].view(np.uint64), np.diff(edges)
        run, first = np.repeat(np.arange(len(sizes)), sizes), firsts[keys[0][: edges[-1]]]
        small, found = sizes[run] <= 4, []
        for step in (1, 2, 3):
            i = np.flatnonzero((run[step:] == run[:-step]) & small[step:])
            i = i[_within(prints[i] ^ prints[i + step], first[i], chains, distance)]
            found.append(np.stack([i, i + step], axis=1))
        for r in np.flatnonzero(sizes > 4):
            a, b = edges[r], edges[r + 1]
            tree = _tree(prints[a:b], first[a], chains, distance)
            found.append(np.array(tree, np.int64).reshape(-1, 2) + a)
        pairs = prints[np.concatenate(found).astype(np.int64)].view(np.int64)
        if len(pairs):
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def near_links(prints: DataFrame, distance: int = DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``print``) at
    ``distance`` or fewer differing bits, enough to connect all that are.

    Fingerprints meet on exact keys.  A key that more than ``block`` of them
    share is cut into blocks, and each pair of blocks is compared by itself,
    so no task holds more than two blocks of a key.
    """
    masks = key_masks(distance)
    firsts = np.array([first for first, _ in masks])
    ring = segments(distance)
    chains = np.array(
        [[sum(ring[(i + k) % len(ring)] for k in range(n + 1)) for n in range(len(ring))] for i in range(len(ring))], np.uint64
    )
    keys = F.array(*[F.struct(F.lit(i).alias("way"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, (_, m) in enumerate(masks)])
    keyed = prints.select("print", F.explode(keys).alias("k")).select("k.way", "k.key", "print")
    shared = keyed.groupBy("way", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda x: (blocks == 1) | (x != own))
    met = keyed.join(shared, ["way", "key"]).select("way", "key", own.alias("own"), F.explode(others).alias("other"), "print")
    met = met.select("way", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    order = ["way", "key", "low", "high"]
    runs = met.repartition(*order).sortWithinPartitions(*order, "print")
    return runs.mapInArrow(lambda batches: _links(batches, firsts, chains, distance), "a long, b long")


def near_duplicates(docs: DataFrame, length: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, its fingerprint ``print``, and
    ``component_id``, the smallest doc_id reachable over links between
    fingerprints, its own included.

    Equal texts meet as one fingerprint before any comparison.  NULL and
    empty texts have fingerprint 0 and are linked like any other.  A group
    whose documents all lack an id has a NULL ``component_id``; its
    ``component_key`` is then the least text key of its documents.
    """
    without_id = F.when(F.col("doc_id").isNull(), record_key())
    rows = docs.select("doc_id", without_id.alias("text_key"), fingerprint_column(F.col("text"), length).alias("print"))
    rows = kept_once(rows, "fingerprints")
    least = [F.min("component_id").alias("component_id"), F.min("component_key").alias("component_key")]
    prints = rows.select("print", F.col("doc_id").alias("component_id"), F.col("text_key").alias("component_key"))
    prints = kept_once(prints.groupBy("print").agg(*least), "distinct_fingerprints")
    groups = connected_components(near_links(prints.select("print"), distance))
    prints = prints.join(groups.withColumnRenamed("node", "print"), "print", "left")
    prints = prints.withColumn("component", F.coalesce("component", "print"))
    heads = prints.groupBy("component").agg(*least)
    of_print = prints.select("print", "component").join(heads, "component").drop("component")
    return rows.join(of_print, "print").select("doc_id", "print", "component_id", "component_key")


def first_of_each_group(docs: DataFrame, length: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents that stay when one of each group of near duplicates does:
    the one with the smallest id.  Of rows that repeat an id one stays, chosen by
    the hash of its text.  All columns of ``docs`` are kept."""
    no_id, row_id, nth = unused(docs, "no_id", "row_id", "nth")
    heads = near_duplicates(docs, length, distance).select(
        F.col("component_id").isNull().alias(no_id), F.coalesce("component_id", "component_key").alias(row_id)
    )
    heads = kept_once(heads.distinct(), "group_heads")
    marked = docs.withColumns({no_id: F.col("doc_id").isNull(), row_id: F.coalesce(F.col("doc_id"), record_key())})
    stay = marked.join(heads, [no_id, row_id], "left_semi")
    stay = stay.withColumn(nth, F.row_number().over(Window.partitionBy(no_id, row_id).orderBy(F.xxhash64("text"))))
    return stay.where(F.col(nth) == 1).drop(no_id, row_id, nth)
