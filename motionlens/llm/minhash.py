"""Near duplicates by MinHash: many minima per document, banding, and links
confirmed on whole shingle sets.

Documents with equal shingle sets form one class first.  Classes that agree in
all minima of a band share a bucket.  Within a bucket their minima estimate how
alike they are; close enough pairs are confirmed on the sets themselves.  Only
links that join two groups are kept, never all pairs of a bucket.

Two rounds keep large buckets cheap without losing a link.  The first looks at a
few bands, and only within blocks of a bucket, which already joins most of any
large group.  The second takes every band but only buckets that still hold more
than one group, and compares only members of different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.llm.components import connected_components
from motionlens.llm.frames import kept_once, record_key, unused

SHINGLE = 5
# Two documents are linked if their shingle sets share this percentage of their union.
SIMILARITY = 80
# 32 bands of 4 minima leave out a pair of similarity 0.8 once in 20 million times.
MINIMA, BAND = 128, 4
# The minima may underestimate a pair's similarity by this much, over five standard deviations.
MARGIN = 0.2
# Bands of the first round.
FIRST_BANDS = 2
# Most shingles that one block of a bucket holds; each is 8 bytes.
BLOCK = 1 << 20
# Parts in which buckets are formed and texts fetched again, so that only one part at a time lies in shuffle files.
PARTS = 4
# Bits of the map that tells texts to be fetched again from most others, a power of two; at most 4 MB.
MAP_BITS = 1 << 25
_RUN = ["band", "bucket", "low", "high"]
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_TIMES, _PLUS = np.random.default_rng(7).integers(0, 1 << 64, (2, MINIMA), np.uint64) | np.uint64(1)


def shingle_set(text: bytes | None, length: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``length`` words,
    A-Z in lower case.  Fewer words are one shingle, no words none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    length = min(length, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - length + 1
    mixed = np.full(n, length, np.uint64)
    for k in range(length):
        mixed = mixed * _STEP + hashes[k : k + n]
    mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX
    return np.unique(mixed ^ mixed >> np.uint64(29))


def minima(shingles: np.ndarray) -> np.ndarray:
    """For each of ``MINIMA`` universal hash functions, the least value over
    the shingles."""
    least = np.full(MINIMA, (1 << 64) - 1, np.uint64)
    for low in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[low : low + 1024, None] * _TIMES + _PLUS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def shingle_sets(docs: DataFrame, length: int = SHINGLE, whole: bool = False) -> DataFrame:
    """``(doc_id, key, digest, n_shingles, minima)`` per document, and with
    ``whole`` the shingles themselves.  ``key`` finds the document again; equal
    sets have equal digests.  Without words digest and minima are NULL."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = batch.slice(low, 256)
                sets = [shingle_set(text.as_py(), length) for text in rows.column(2)]
                columns = {
                    "doc_id": rows.column(0),
                    "key": rows.column(1),
                    "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "minima": pa.array([minima(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                }
                if whole:
                    columns["shingles"] = pa.array([s.tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, key long, digest binary, n_shingles long, minima binary" + (", shingles binary" if whole else "")
    return docs.select("doc_id", record_key().alias("key"), F.col("text").cast("binary")).mapInArrow(run, schema)


class _Members(NamedTuple):
    """The members of a bucket, or of two blocks of it, column by column."""

    band: int
    own: np.ndarray
    group: np.ndarray
    sizes: np.ndarray
    least: np.ndarray
    percent: int
    each_once: bool

    @classmethod
    def of(cls, band: int, own, component, sizes, least, percent: int, each_once: bool) -> _Members:
        number = {c: k for k, c in enumerate(dict.fromkeys(component))}
        table = np.frombuffer(b"".join(least), np.uint32).reshape(len(least), -1)
        return cls(band, np.array(own), np.array([number[c] for c in component]), np.array(sizes), table, percent, each_once)

    def near(self, i: int, low: int, high: int, across: bool) -> tuple[np.ndarray, np.ndarray]:
        """Members from ``low`` to ``high`` of other groups whose minima are
        close enough to those of ``i``, and how many agree.  ``each_once``
        leaves a pair to the first band it shares."""
        j = np.arange(low, high)
        j = j[self.group[j] != self.group[i]]
        if across:
            j = j[self.own[j] != self.own[i]]
        smaller, larger = np.minimum(self.sizes[j], self.sizes[i]), np.maximum(self.sizes[j], self.sizes[i])
        j = j[100 * smaller >= self.percent * larger]
        same = self.least[j] == self.least[i]
        alike = same.sum(axis=1)
        near = alike >= (self.percent / 100 - MARGIN) * self.least.shape[1]
        if self.each_once:
            near &= same.reshape(len(j), MINIMA // BAND, BAND).all(axis=2).argmax(axis=1) == self.band
        return j[near], alike[near]

    def links(self, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Links between members of different groups, enough to join all that
        are linked."""
        group, across = self.group, len(np.unique(self.own)) > 1
        for i in range(1, len(sets)):
            for high in range(i, 0, -256):
                found, alike = self.near(i, max(0, high - 256), high, across)
                for k in found[np.argsort(-alike, kind="stable")]:
                    if group[k] == group[i]:
                        continue
                    both = len(np.intersect1d(sets[k], sets[i], assume_unique=True))
                    if 100 * both >= self.percent * (len(sets[k]) + len(sets[i]) - both):
                        yield k, i
                        group[group == group[k]] = group[i]

    def with_partner(self) -> np.ndarray:
        """Which members have a near one in another group."""
        out, across = np.zeros(len(self.own), bool), len(np.unique(self.own)) > 1
        for i in range(1, len(out)):
            for low in range(0, i, 4096):
                found, _ = self.near(i, low, min(i, low + 4096), across)
                out[found] = True
                out[i] |= len(found) > 0
        return out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each run of rows with equal first four columns: the first of these, and
    the other columns."""
    small = (b.slice(k, 256) for b in batches for k in range(0, b.num_rows, 256))
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in small)
    for key, members in groupby(rows, key=lambda row: row[:4]):
        yield key, *zip(*(m[4:] for m in members))


def _by_run(placed: DataFrame, *columns: str) -> DataFrame:
    return placed.select(*_RUN, "own", "component", "digest", *columns).repartition(*_RUN).sortWithinPartitions(*_RUN, "minima")


def _bucket_links(placed: DataFrame, percent: int, each_once: bool) -> DataFrame:
    """Links ``(a, b)`` between the digests of members that share a run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (band, *_), own, component, digest, least, shingles in _runs(batches):
            if len(set(component)) < 2:
                continue
            sets = [np.frombuffer(s, np.uint64) for s in shingles]
            members = _Members.of(band, own, component, [len(s) for s in sets], least, percent, each_once)
            found = list(members.links(sets))
            if found:
                ends = [pa.array([digest[pair[side]] for pair in found], pa.binary()) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    return _by_run(placed, "minima", "shingles").mapInArrow(run, "a binary, b binary")


def _with_partner(placed: DataFrame, percent: int) -> DataFrame:
    """The members that have a near one in another group of their run, by
    their minima alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, own, component, digest, least, sizes in _runs(batches):
            if len(set(component)) < 2:
                continue
            at = np.flatnonzero(_Members.of(key[0], own, component, sizes, least, percent, True).with_partner())
            if len(at):
                columns = [[k] * len(at) for k in key] + [[c[i] for i in at] for c in (own, component, digest)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    whole, text = pa.int32(), pa.binary()
    types = [whole, pa.int64(), whole, whole, whole, text, text]
    schema = pa.schema(list(zip([*_RUN, "own", "component", "digest"], types)))
    return _by_run(placed, "minima", "n_shingles").mapInArrow(run, "band int, bucket long, low int, high int, own int, component binary, digest binary")


def _first_round(members: DataFrame, sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Links within blocks of the first bands' buckets."""
    few = members.where(F.col("band") < FIRST_BANDS)
    blocks = F.ceil(F.col("weight") / F.lit(block))
    own = F.pmod(F.xxhash64("digest", "band"), blocks).cast("int")
    placed = few.withColumns({"own": own, "low": own, "high": own, "component": F.col("digest")})
    return _bucket_links(placed.join(sets, "digest"), percent, False)


def _second_round(members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int, block: int) -> DataFrame:
    """Links between the groups that still meet in any bucket.  The largest
    group of a bucket is never compared with itself: its blocks meet only the
    blocks of the others.  Whole sets are fetched only where the minima of two
    members are close."""
    known = members.drop("weight").join(groups.withColumnRenamed("node", "digest"), "digest", "left")
    known = kept_once(known.withColumn("component", F.coalesce("component", "digest")), "bucket_groups")
    of_group = known.groupBy("band", "bucket", "component").agg(F.sum("n_shingles").alias("held"))
    open_buckets = of_group.groupBy("band", "bucket").agg(
        F.count(F.lit(1)).alias("n_groups"), F.max_by("component", F.struct("held", "component")).alias("major"), F.max("held").alias("most"), F.sum("held").alias("all_held")
    ).where("n_groups > 1")
    whole = F.col("all_held") <= block
    largest, rest = F.ceil(F.col("most") / F.lit(block)).cast("int"), F.ceil((F.col("all_held") - F.col("most")) / F.lit(block)).cast("int")
    spread, is_major = F.xxhash64("digest"), F.col("component") == F.col("major")
    own = F.when(whole, F.lit(0)).when(is_major, F.pmod(spread, largest)).otherwise(largest + F.pmod(spread, rest)).cast("int")
    others = F.when(whole, F.array(F.lit(0))).otherwise(F.sequence(F.when(is_major, largest).otherwise(F.lit(0)), largest + rest - 1))
    placed = known.join(open_buckets, ["band", "bucket"]).withColumns({"own": own, "other": F.explode(others)})
    placed = placed.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    close = _with_partner(placed.join(sets.select("digest", "minima"), "digest"), percent)
    return _bucket_links(kept_once(close, "close_members").join(sets, "digest"), percent, True)


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """``(band, bucket, weight, digest, n_shingles)`` of every class in every
    bucket that it shares with others."""
    size, found = 4 * BAND, []
    bands = [F.struct(F.lit(k).alias("band"), F.xxhash64(F.substring("minima", 1 + k * size, size)).alias("bucket")) for k in range(MINIMA // BAND)]
    for part in range(PARTS):
        placed = classes.select("digest", "n_shingles", F.explode(F.array(*bands[part::PARTS])).alias("at")).select("at.*", "digest", "n_shingles")
        shared = placed.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("weight")).where("size > 1")
        found.append(kept_once(placed.join(shared.drop("size"), ["band", "bucket"]), "buckets"))
    return reduce(DataFrame.union, found)


def _slot(key: str) -> Column:
    """A key's place in the map of keys."""
    return F.pmod(F.col(key), F.lit(MAP_BITS))


def likely_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key has its bit set in a map of all ``keys``, which is
    small enough to be sent to every executor.  None of the keys is missed; a
    few others share a bit with one."""
    number, bits = unused(rows, "map_number", "map_bits")
    maps = keys.groupBy(F.bitmap_bucket_number(_slot(key)).alias(number)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(_slot(key))).alias(bits))
    at = F.bitmap_bit_position(_slot(key))
    byte = F.conv(F.hex(F.substring(F.col(bits), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    return rows.join(F.broadcast(maps), (F.bitmap_bucket_number(_slot(key)) == F.col(number)) & is_set, "left_semi")


def _compared_sets(docs: DataFrame, sets: DataFrame, members: DataFrame, length: int) -> DataFrame:
    """``(digest, minima, shingles)`` of every class that shares a bucket, from
    one document of each.  Other texts are left out where they are read, before
    any text is shuffled."""
    (key,) = unused(docs, "key")
    wanted = sets.join(members.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(F.min("key").alias(key))
    wanted = kept_once(wanted.select(key).distinct(), "compared_documents")
    again, found = likely_among(docs.select("doc_id", "text").withColumn(key, record_key()), wanted, key), []
    for part in range(PARTS):
        chosen = F.pmod(F.col(key), F.lit(PARTS)) == part
        sets = shingle_sets(again.where(chosen).join(wanted.where(chosen), key, "left_semi"), length, whole=True)
        found.append(kept_once(sets.where("n_shingles > 0").select("digest", "minima", "shingles").dropDuplicates(["digest"]), "compared_sets"))
    return reduce(DataFrame.union, found)


def near_groups(docs: DataFrame, sets: DataFrame, length: int = SHINGLE, percent: int = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """``(node, component)``: the digests among the documents' ``shingle_sets``
    that are linked with others, and the least digest that each reaches."""
    classes = kept_once(sets.where("n_shingles > 0").select("digest", "minima", "n_shingles").dropDuplicates(["digest"]), "set_classes")
    members = _shared_buckets(classes)
    held = _compared_sets(docs, sets, members, length)
    first = kept_once(connected_components(_first_round(members, held, percent, block)), "first_groups")
    second = _second_round(members, held, first, percent, block)
    return connected_components(first.toDF("a", "b").union(second))


def near_duplicates(docs: DataFrame, length: int = SHINGLE, percent: int = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """One row per document: doc_id, ``n_shingles``, the size of its set of
    distinct shingles, ``component_id``, the smallest doc_id reachable over
    links, its own included, and ``kept``, whether that is its own.

    NULL texts and texts without words have no shingles and are linked with
    nothing.  Rows that repeat an id are each returned.  Rows without an id are
    grouped like others but give no group its name; they are kept where no row
    of their group has an id.
    """
    sets = kept_once(shingle_sets(docs, length), "shingle_sets")
    least = F.min("component_id").alias("component_id")
    classes = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("component_id"))
    groups = near_groups(docs, sets, length, percent, block).withColumnRenamed("node", "digest")
    classes = classes.join(groups, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    classes = kept_once(classes, "near_classes")
    named = classes.select("digest", "component").join(classes.groupBy("component").agg(least), "component").drop("component")
    out = sets.select("doc_id", "digest", "n_shingles").join(named, "digest", "left")
    out = out.withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
