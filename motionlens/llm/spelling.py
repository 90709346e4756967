"""Groups spelling variants by finite-state composition.

The minimised acceptor of the vocabulary, composed with a transducer that makes
exactly one edit and with the acceptor again, accepts the pairs of words one
inserted, deleted or replaced character apart.  The composition is enumerated in
partitions: two near words differ in one half only, so they agree in the other,
and each partition holds the words that share such a half.  Up to the edit both
copies of the acceptor have read the same characters and are in the same state,
so the search follows one path until the edit and two paths from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.llm.frames import kept_once

LETTERS = "[a-zÀ-ÿ]+"
# Words shorter or rarer than this are not compared.
LEAST_LENGTH, LEAST_SEEN = 5, 3
# A variant belongs to a near word that is seen at least this many times as often.
DOMINANCE = 2
# Most words of one partition that a task compares at once; larger partitions are cut into blocks of this size.
BLOCK = 20_000
_FRONT, _BACK = 0, 1
_RUN = ["side", "longer", "half", "low", "high"]


class Acceptor:
    """The minimised automaton that accepts exactly the given words, which
    must be sorted and distinct.  State 0 is the initial one."""

    def __init__(self, words: list[str]):
        self.final: list[bool] = [False]
        self.moves: list[dict[str, int]] = [{}]
        path, last, known = [0], "", {}
        for word in words:
            same = len(commonprefix((word, last)))
            self._merge(path, last, same, known)
            for letter in word[same:]:
                self.moves[path[-1]][letter] = len(self.final)
                path.append(len(self.final))
                self.final.append(False)
                self.moves.append({})
            self.final[path[-1]], last = True, word
        self._merge(path, last, 0, known)

    def _merge(self, path: list[int], last: str, keep: int, known: dict) -> None:
        """Replaces the states of ``last`` beyond ``keep`` letters, whose moves
        are complete, by equal ones that exist."""
        for k in range(len(last) - 1, keep - 1, -1):
            state = path.pop()
            same = known.setdefault((self.final[state], *self.moves[state].items()), state)
            self.moves[path[-1]][last[k]] = same

    def shared(self, one: int, other: int, but: str = "") -> Iterator[str]:
        """The texts accepted from both states that don't start with ``but``."""
        todo = [(one, other, "")]
        while todo:
            one, other, read = todo.pop()
            steps: list[str] = []
            while True:
                if self.final[one] and self.final[other]:
                    yield read + "".join(steps)
                a, b = self.moves[one], self.moves[other]
                both = [c for c in a if c in b and (steps or read or c != but)]
                if len(both) != 1:
                    break
                steps.append(both[0])
                one, other = a[both[0]], b[both[0]]
            if both:
                read += "".join(steps)
                todo += [(a[c], b[c], read + c) for c in both]

    def one_edit_pairs(self, low: int, high: int) -> Iterator[tuple[str, str]]:
        """Each pair of accepted words that one edit turns into one another,
        once, where their first ``low`` to ``high - 1`` letters agree."""
        todo = [(0, "")]
        while todo:
            state, read = todo.pop()
            steps: list[str] = []
            while len(self.moves[state]) == 1 and not self.final[state]:  # no edit fits where only one letter can follow
                ((letter, state),) = self.moves[state].items()
                steps.append(letter)
            read += "".join(steps)
            if len(read) >= high:
                continue
            moves = sorted(self.moves[state].items())
            if len(read) >= low:
                for k, (letter, after) in enumerate(moves):
                    for rest in self.shared(after, state, but=letter):
                        yield read + letter + rest, read + rest
                    for other, beyond in moves[k + 1 :]:
                        for rest in self.shared(after, beyond):
                            yield read + letter + rest, read + other + rest
            todo += [(after, read + letter) for letter, after in moves]


def letter_runs(docs: DataFrame) -> DataFrame:
    """One row ``(doc_id, word)`` per maximal run of Latin letters in the
    whole texts, A-Z in lower case; none for NULL."""
    text, upper = F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, least_length: int = LEAST_LENGTH, least_seen: int = LEAST_SEEN) -> DataFrame:
    """``(word, n)`` of the words, one row per occurrence, that have
    ``least_length`` characters and occur ``least_seen`` times.  NULL is no
    word."""
    long_enough = words.where(F.char_length("word") >= least_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_seen)


def _halves() -> Column:
    """The partitions of a word: each half it may share with a near word.
    Halves are cut by the length of the longer word of a pair, which is the
    word's own or one more."""
    word, parts = F.col("word"), []
    for longer in (F.char_length(word), F.char_length(word) + 1):
        cut = F.floor(longer / 2).cast("int")
        parts.append(F.struct(F.lit(_FRONT).alias("side"), longer.alias("longer"), F.left(word, cut).alias("half")))
        parts.append(F.struct(F.lit(_BACK).alias("side"), longer.alias("longer"), F.right(word, longer - cut).alias("half")))
    return F.array(*parts)


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs, in both directions, within each partition of batches that
    are sorted by partition and word."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
    found: list[tuple[str, str, int]] = []
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
    for (side, longer, _, low, high), run in groupby(rows, key=lambda row: row[:5]):
        of_word = {word: (own, n) for *_, own, word, n in run}
        if len(of_word) < 2:
            continue
        cut = longer // 2
        for a, b in Acceptor(list(of_word)).one_edit_pairs(*((cut, longer) if side == _FRONT else (0, cut))):
            if longer in (len(a), len(b)) and (low == high or of_word[a][0] != of_word[b][0]):
                found += [(a, b, of_word[b][1]), (b, a, of_word[a][1])]
        if len(found) > 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(word, near, near_n)`` for every two words of a vocabulary ``(word,
    n)`` that exactly one inserted, deleted or replaced character separates,
    in both directions.

    Partitions of more than ``block`` words are cut into blocks, and each pair
    of blocks is searched by itself, so a task holds two blocks at most.
    """
    placed = words.select("word", "n", F.explode(_halves()).alias("part")).select("part.*", "word", "n")
    shared = placed.groupBy("side", "longer", "half").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64("word"), blocks).cast("int")
    met = placed.join(shared, ["side", "longer", "half"]).withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    met = met.select("side", "longer", "half", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "word", "n")
    runs = met.repartition(*_RUN).sortWithinPartitions(*_RUN, "word")
    return runs.mapInArrow(_compose, "word string, near string, near_n long")


def followed(forms: DataFrame) -> DataFrame:
    """``(word, root)`` of every word with a form: the end of the chain of
    forms.  Each pass doubles how far all words look ahead."""
    ahead, moved = kept_once(forms.select("word", F.col("form").alias("root")), "spelling_roots"), True
    while moved:
        then = ahead.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        ahead = ahead.select("word", "root").join(then, "root", "left")
        ahead = kept_once(ahead.select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "spelling_roots")
        moved = not ahead.where("moved").isEmpty()
    return ahead.select("word", "root")


def spelling_forms(words: DataFrame, dominance: int = DOMINANCE, block: int = BLOCK) -> DataFrame:
    """The spelling that each word of a vocabulary ``(word, n)`` is a variant of.

    Returns word, ``form``: its most frequent near word (ties: the first in
    code-point order) if that occurs ``dominance`` times as often, else NULL;
    ``root``: the word at the end of the chain of forms, itself without a form;
    n; ``n_near``: the number of near words; ``form_n``: the form's count.  As
    counts grow along a chain, no chain is a circle.  An empty vocabulary gives
    no rows.
    """
    words = kept_once(words, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, block).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    chosen = -F.col("best.less") >= dominance * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.less")).alias("form_n"),
    )
    judged = kept_once(judged, "spelling_forms")
    out = judged.join(followed(judged.where("form IS NOT NULL")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
