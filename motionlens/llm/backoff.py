"""Stupid-backoff language-model scores, computed with joins.

Every word of a document becomes one row holding the n-gram that ends there.
Counting those rows gives the n-gram table, from which the tables of all
shorter n-grams follow; each n-gram's backed-off score is worked out once and
joined back to the rows, which are then summed per document.  N-grams that one
document alone holds, most of them, need no such join: their counts name the
document.

A few n-grams make up much of any text.  Those that are a millionth of all words
or more, so never more than a million, go to every executor, and rows that
hold them are scored where they are read.  Only the other rows are shuffled to
their scores, in several parts by the n-grams' hash, so that the rows of one
part at a time lie on the executors' disks.

What only one document holds tells nothing about that document: there it is
scored as an n-gram never seen, by the shorter one, and a word that no other
document has counts as less than one occurrence.  Otherwise texts of random
letters, whose every pair follows its first word each time, would read as the
most fluent ones.

Every word counts as itself: words are numbered by their hash, so no list of
them is gathered and the tables grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from motionlens.llm.frames import kept_once

ORDER = 2
BACKOFF = 0.4
# Occurrences that a word counts for in the only document that holds it.
UNSEEN = 0.5
# An n-gram is frequent if it is one in so many or more, so there are never more frequent ones than that.
FREQUENT = 1_000_000
# Parts of the other n-grams, joined one after another; each reads the texts again.
PARTS = 2
_BITS = 32
_START, _FIRST = 0, 1
_NO_GRAM, _NO_WIDE_GRAM = -1, b""


def _wide(order: int) -> bool:
    """Whether n-grams of ``order`` words are kept as bytes, not as one number."""
    return order * _BITS > 64


def has_gram(order: int) -> Column:
    """Whether a row of ``document_grams`` stands for a word."""
    return F.col("gram") != F.lit(_NO_WIDE_GRAM if _wide(order) else _NO_GRAM)


def in_part(order: int, part: int, parts: int) -> Column:
    """Whether an n-gram belongs to ``part`` of ``parts``."""
    return F.pmod(F.xxhash64("gram") if _wide(order) else F.col("gram"), F.lit(parts)) == part


def _wide_grams(codes: np.ndarray, order: int) -> list[bytes]:
    """The bytes of each run of ``order`` words."""
    packed, size = codes.astype(">u4").tobytes(), _BITS // 8
    return [packed[k : k + order * size] for k in range(0, len(packed) - (order - 1) * size, size)]


def document_grams(docs: DataFrame, order: int = ORDER, part: int = 0, parts: int = 1) -> DataFrame:
    """One row ``(doc_id, gram)`` per word: the ``order`` words ending there,
    32 bits each, with start marks before the text.  Up to two words make one
    number, more are kept as bytes.  Two words share a number with a chance of
    one in four billion.  A document without words has one row without an
    n-gram.  Of ``parts`` parts of all n-grams only ``part`` is returned."""
    if order < 1:
        raise ValueError("n-grams have one word or more")
    numbers = (1 << _BITS) - 1 - _FIRST  # the largest is left out, so no n-gram equals _NO_GRAM
    wide = _wide(order)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows, grams = batch.slice(low, 256), []
                for text in rows.column(1):
                    own = (text.as_py() or b"").split()
                    codes = np.full(len(own) + order - 1, _START, np.int64)
                    hashes = np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own))
                    codes[order - 1 :] = hashes % numbers + _FIRST
                    if wide:
                        grams.append(_wide_grams(codes, order) if own else [_NO_WIDE_GRAM])
                        continue
                    gram = codes if order == 1 else codes[:-1] << _BITS | codes[1:]
                    gram = gram if own else np.array([_NO_GRAM])
                    grams.append(gram[gram % parts == part] if parts > 1 else gram)
                of_row = pa.array(np.repeat(np.arange(len(grams)), [len(g) for g in grams]))
                found = pa.array(chain.from_iterable(grams), pa.binary()) if wide else pa.array(np.concatenate(grams))
                yield pa.RecordBatch.from_arrays([rows.column(0).take(of_row), found], names=["doc_id", "gram"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(explode, f"doc_id {id_type}, gram {'binary' if wide else 'long'}")
    return found.where(in_part(order, part, parts)) if wide and parts > 1 else found


def gram_counts(grams: DataFrame) -> DataFrame:
    """``(gram, n, holder)`` from rows of document n-grams: occurrences, and
    the hash of the document that holds the n-gram, NULL for several."""
    found = grams.select("gram", F.xxhash64("doc_id").alias("holder")).groupBy("gram")
    return found.agg(F.count(F.lit(1)).alias("n"), F.when(F.min("holder") == F.max("holder"), F.min("holder")).alias("holder"))


def _counts_of(counts: DataFrame, gram: Column) -> DataFrame:
    # Where several documents hold an n-gram, its NULL counts as both the least and the largest holder.
    least, most = F.min(F.coalesce("holder", F.lit(-(1 << 63)))), F.max(F.coalesce("holder", F.lit((1 << 63) - 1)))
    return counts.groupBy(gram.alias("gram")).agg(F.sum("n").alias("n"), F.when(least == most, least).alias("holder"))


def frequent_from(counts: DataFrame) -> float:
    """How often an n-gram occurs at least that counts as frequent."""
    return (counts.agg(F.sum("n")).first()[0] or 0) / FREQUENT


def word_scores(counts: DataFrame) -> DataFrame:
    """``(gram, n, score)`` of single words: the natural log of each word's share,
    of ``UNSEEN`` occurrences for one that a single document holds."""
    total = counts.agg(F.sum("n").alias("total"))
    seen = F.when(F.col("holder").isNull(), F.col("n")).otherwise(F.lit(UNSEEN))
    return counts.crossJoin(F.broadcast(total)).select("gram", "n", F.log(seen / F.col("total")).alias("score"))  # one row


def ends(counts: DataFrame, order: int) -> tuple[Column, Column]:
    """The n-grams without their last and without their first word."""
    if isinstance(counts.schema["gram"].dataType, BinaryType):
        size = _BITS // 8
        return F.substring("gram", 1, (order - 1) * size), F.substring("gram", 1 + size, (order - 1) * size)
    return F.shiftrightunsigned("gram", _BITS), F.col("gram").bitwiseAND(F.lit((1 << _BITS) - 1))


class GramTables(NamedTuple):
    """Counts of n-grams, of what stands before their last words ``(before,
    n_before)``, the scores ``(after, n_after, shorter)`` of the n-grams without
    the first word, and the occurrences from which an n-gram is frequent."""

    grams: DataFrame
    contexts: DataFrame
    shorter: DataFrame
    frequent: float


def gram_tables(counts: DataFrame, order: int, backoff: float = BACKOFF) -> GramTables:
    """The tables that n-grams of two words or more are scored from, each
    written once."""
    before, after = ends(counts, order)
    contexts = kept_once(counts.groupBy(before.alias("before")).agg(F.sum("n").alias("n_before")), "context_counts")
    fewer = kept_once(_counts_of(counts, after), "shorter_counts")
    if order == 2:
        shorter = word_scores(fewer)
    else:
        shorter = kept_once(gram_scores(gram_tables(fewer, order - 1, backoff), order - 1, backoff), "shorter_scores")
    return GramTables(counts, contexts, shorter.toDF("after", "n_after", "shorter"), frequent_from(fewer))


def shared_scores(tables: GramTables, order: int, chosen: Column) -> DataFrame:
    """``(gram, n, score)`` of the ``chosen`` n-grams that several documents hold:
    the natural log of their share among those with the same words before the
    last."""
    before, _ = ends(tables.grams, order)
    shared = tables.grams.where(chosen & F.col("holder").isNull()).join(tables.contexts, before == F.col("before"))
    return shared.select("gram", "n", F.log(F.col("n") / F.col("n_before")).alias("score"))


def lone_scores(tables: GramTables, order: int, backoff: float = BACKOFF) -> DataFrame:
    """``(gram, n, holder, score)`` of the n-grams that one document alone
    holds: the natural log of ``backoff`` times what the n-gram without the
    first word scores.  Only those whose shorter n-gram is not frequent are
    shuffled to its score."""
    _, after = ends(tables.grams, order)
    alone = tables.grams.where(F.col("holder").isNotNull()).withColumn("after", after)
    is_frequent = F.col("n_after") >= tables.frequent
    frequent = F.broadcast(tables.shorter.where(is_frequent))  # FREQUENT rows at most
    others = alone.join(frequent, "after", "left_anti").join(tables.shorter.where(~is_frequent), "after")
    alone = alone.join(frequent, "after").union(others)
    return alone.select("gram", "n", "holder", (F.col("shorter") + float(np.log(backoff))).alias("score"))


def gram_scores(tables: GramTables, order: int, backoff: float = BACKOFF) -> DataFrame:
    """``(gram, n, score)`` of all n-grams: the natural log of the backed-off
    score."""
    return shared_scores(tables, order, F.lit(True)).union(lone_scores(tables, order, backoff).select("gram", "n", "score"))


def score_sums(docs: DataFrame, scores: DataFrame, order: int, frequent: float, parts: int = PARTS) -> list[DataFrame]:
    """Tables ``(doc_id, n_words, total)`` that add up to each document's words
    and the sum of their ``scores`` (gram, n, score).  The first has every
    document, its words and its frequent n-grams, the others one part each of
    the remaining n-grams."""
    is_frequent = F.col("n") >= frequent
    head = F.broadcast(scores.where(is_frequent).select("gram", "score"))  # FREQUENT rows at most
    rows, total = document_grams(docs, order).join(head, "gram", "left"), F.sum("score").alias("total")
    sums = [rows.groupBy("doc_id").agg(F.count_if(has_gram(order)).alias("n_words"), total)]
    for part in range(parts):
        # The scores are few beside the rows, which a hash join need not sort.
        rare = scores.where(~is_frequent & in_part(order, part, parts)).select("gram", "score").hint("shuffle_hash")
        rows = document_grams(docs, order, part, parts).join(head, "gram", "left_anti").join(rare, "gram")
        sums.append(rows.groupBy("doc_id").agg(F.lit(0).cast("long").alias("n_words"), total))
    return sums


def scored_documents(docs: DataFrame, order: int = ORDER, parts: int = PARTS, backoff: float = BACKOFF) -> DataFrame:
    """``(doc_id, n_words, score)``: each document's words and their mean log
    score under the counts of all documents.  Without words the score is NULL;
    rows that share an id, or have none, are scored together."""
    grams = document_grams(docs, order).where(has_gram(order))
    counts = kept_once(gram_counts(grams), "gram_counts")
    tables = gram_tables(counts, order, backoff) if order > 1 else None
    scores = kept_once(shared_scores(tables, order, F.lit(True)), "shared_scores") if tables else word_scores(counts)
    frequent = tables.frequent if tables else frequent_from(counts)
    sums = [kept_once(part, "gram_sums") for part in score_sums(docs, scores, order, frequent, parts)]
    whole = reduce(DataFrame.union, sums).groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total"))
    if tables:
        alone = lone_scores(tables, order, backoff).groupBy("holder").agg(F.sum(F.col("n") * F.col("score")).alias("alone"))
        whole = whole.join(kept_once(alone, "lone_gram_sums"), F.xxhash64("doc_id") == F.col("holder"), "left")
        whole = whole.withColumn("total", F.coalesce("total", F.lit(0.0)) + F.coalesce("alone", F.lit(0.0)))
    return whole.select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("score"))
