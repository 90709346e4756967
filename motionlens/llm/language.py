"""Language identification: first the family, then the language within it.

Each decision between two families, or two languages of one family, is a
linear support vector machine over a text's byte trigrams; the class that wins
most of its duels is predicted.  Some class always wins, so whether a text is in
the language at all is told by how common its trigrams are there.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.llm.frames import record_key, uniform

# Related languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "Germanic": ("en", "de", "nl", "sv", "da", "nb", "nn", "no", "is", "af"),
    "Romance": ("fr", "es", "it", "pt", "ca", "gl", "ro", "oc"),
    "Slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
}
UNKNOWN = "und"
BUCKETS = 1 << 14
# Labelled documents of each language that a model is fitted on, in expectation.
ROWS_PER_LANGUAGE = 1500
_OTHER = re.compile(r"[\W\d_]+")


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of a text's lower-case letters, words parted by
    one space; empty for a text without letters."""
    plain = _OTHER.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, plain)):  # fractions and superscripts are neither digits nor letters
        return np.zeros(0, np.int64)
    b = np.frombuffer(f" {plain} ".encode(), np.uint8).astype(np.uint32)
    mixed = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(18)).astype(np.int64)


def _features(text: Column) -> Column:
    """The distinct trigrams of a text and their shares in percent."""

    @F.pandas_udf("grams array<int>, parts array<float>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            grams, times = np.unique(trigrams(text or ""), return_counts=True)
            rows.append((grams.astype(np.int32), (times * (100.0 / max(1, times.sum()))).astype(np.float32)))
        return pd.DataFrame(rows, columns=["grams", "parts"])

    return count(text)


def fit_duel(rows: Sequence[tuple[np.ndarray, np.ndarray]], second: np.ndarray, cost: float = 1.0, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine that is positive
    for the ``second`` class, by coordinate descent on its dual problem: each
    step moves one row's multiplier to its best value between 0 and ``cost``."""
    weights, offset, held = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    sides, squares = np.where(second, 1.0, -1.0), [float(parts @ parts) + 1 for _, parts in rows]
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            grams, parts = rows[i]
            short = 1 - sides[i] * (weights[grams] @ parts + offset)
            new = min(max(held[i] + short / squares[i], 0.0), cost)
            step, held[i] = (new - held[i]) * sides[i], new
            if step:
                weights[grams] += step * parts
                offset += step
    return weights, offset


class Duels:
    """Pairwise linear classifiers between named classes."""

    def __init__(self, names: Sequence[str], pairs: Mapping[tuple[str, str], tuple[np.ndarray, float]]):
        self.names = list(names)
        self.pairs = [(self.names.index(a), self.names.index(b)) for a, b in pairs]
        self.weights = np.stack([w for w, _ in pairs.values()], axis=1) if pairs else np.zeros((BUCKETS, 0))
        self.offsets = np.array([b for _, b in pairs.values()])

    def winner(self, grams: np.ndarray) -> tuple[str, float]:
        """The class with most duels won, the larger sum of margins deciding
        ties, and a score from 0 to 1 that its closest duel gives."""
        if not self.pairs:
            return self.names[0], 1.0
        margins = self.weights[grams].sum(axis=0) * (100.0 / len(grams)) + self.offsets
        won, total, closest = np.zeros(len(self.names)), np.zeros(len(self.names)), np.full(len(self.names), np.inf)
        for (a, b), m in zip(self.pairs, margins):
            for side, value in ((b, m), (a, -m)):
                won[side] += value > 0
                total[side] += value
                closest[side] = min(closest[side], value)
        best = max(range(len(self.names)), key=lambda i: (won[i], total[i]))
        return self.names[best], float(1 / (1 + np.exp(np.clip(-2 * closest[best], -500, 500))))


class Profile(NamedTuple):
    """How common each trigram is in a language, as natural logs; their spread
    within its texts; and the least mean that a long text of it has."""

    logs: np.ndarray
    spread: float
    floor: float

    def fits(self, grams: np.ndarray) -> bool:
        """Whether a text can be in the language.  The mean over few trigrams
        varies more, so short texts may lie further below."""
        return bool(self.logs[grams].mean() + 3 * self.spread / np.sqrt(len(grams)) >= self.floor)


def _shares(rows: Sequence[tuple[np.ndarray, np.ndarray]], new: float = 0.01) -> np.ndarray:
    """The share of each trigram in texts; ``new`` of all is left to unseen ones."""
    total = np.zeros(BUCKETS)
    for grams, parts in rows:
        total[grams] += parts
    return (1 - new) * total / max(total.sum(), 1e-9) + new / BUCKETS


def fit_profile(rows: Sequence[tuple[np.ndarray, np.ndarray]], folds: int = 5) -> Profile:
    """Learns a profile from a language's texts.  Each fold of them is measured
    by the others; the floor lies twice as far below the middle as the lowest
    hundredth of these texts.  A single text gives no floor."""
    rows, fits = [row for row in rows if len(row[0])], []
    for fold in range(min(folds, len(rows)) if len(rows) > 1 else 0):
        logs = np.log(_shares([row for i, row in enumerate(rows) if i % folds != fold]))
        fits += [float(logs[grams] @ parts) / 100 for grams, parts in rows[fold::folds]]
    shares = _shares(rows)
    logs = np.log(shares)
    spread = float(np.sqrt(shares @ (logs - shares @ logs) ** 2))
    return Profile(logs, spread, 2 * float(np.quantile(fits, 0.01)) - float(np.median(fits)) if fits else -np.inf)


class LanguageModel:
    """Duels between families and, for each family, between its languages,
    with a profile of every language."""

    def __init__(self, families: Duels | None, languages: Mapping[str, Duels], profiles: Mapping[str, Profile]):
        self.families, self.languages, self.profiles = families, dict(languages), dict(profiles)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its score; ``und`` and 0 for a NULL text,
        one without letters, or a model that has learned no language."""
        return self._told(trigrams(text or ""))

    def _told(self, grams: np.ndarray) -> tuple[str, float]:
        if not len(grams) or self.families is None:
            return UNKNOWN, 0.0
        family, sure = self.families.winner(grams)
        language, within = self.languages[family].winner(grams)
        return language, sure * within

    def knows(self, text: str | None) -> bool:
        """Whether a text is in one of the learned languages."""
        grams = trigrams(text or "")
        language, _ = self._told(grams)
        return language in self.profiles and self.profiles[language].fits(grams)


def _duels(rows: pd.DataFrame, column: str, names: Sequence[str]) -> Duels:
    pairs = {}
    for a, b in combinations(names, 2):
        two = rows[rows[column].isin([a, b])]
        pairs[a, b] = fit_duel(list(zip(two["grams"], two["parts"])), (two[column] == b).to_numpy())
    return Duels(names, pairs)


def fit_languages(labelled: DataFrame, families: Mapping[str, Sequence[str]] = FAMILIES, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learns from rows with text and a language ``lang``.

    Every language is represented by about ``rows_per_language`` of its rows,
    chosen by the hash of their id, which bounds at any table size what the
    driver gathers and fits on.
    Rows whose text or language is NULL are left out.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(None, {}, {})
    family_of = {c: name for name, members in families.items() for c in members}
    share, family = F.lit(0.0), F.col("lang")
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, rows_per_language / n).otherwise(share)
        family = F.when(F.col("lang") == lang, family_of.get(lang, lang)).otherwise(family)
    sample = rows.where(uniform(record_key(), F.lit("language")) < share)
    sample = sample.select("lang", family.alias("family"), _features(F.col("text")).alias("x")).select("lang", "family", "x.*").toArrow().to_pandas()
    sample = sample.sort_values(["lang", "grams"], key=lambda c: c if c.name == "lang" else c.map(lambda x: x.tobytes()), ignore_index=True)
    members = {name: sorted(langs.unique()) for name, langs in sample.groupby("family")["lang"]}
    if not members:
        return LanguageModel(None, {}, {})
    profiles = {lang: fit_profile(list(zip(own["grams"], own["parts"]))) for lang, own in sample.groupby("lang")}
    return LanguageModel(_duels(sample, "family", sorted(members)), {f: _duels(sample, "lang", m) for f, m in members.items()}, profiles)


def predicted(text: Column, model: LanguageModel) -> Column:
    """``struct(lang_pred, score)`` of a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is kept from learning: CRC-32 of its id, as text,
    leaves ``fold`` when divided by ``folds``.  Rows without an id are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def identified(docs: DataFrame, **settings) -> DataFrame:
    """Per document whether it was held out, its predicted language and the
    score, from a model that learned from the documents not held out."""
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))), **settings)
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted(F.col("text"), model).alias("found"))
    return rows.select("doc_id", "held_out", "found.lang_pred", "found.score")


def known_language(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` in a language that was learned, with all their
    columns.  Texts without letters, in other languages or of random letters
    are left out."""
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))), **settings)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return texts.map(model.knows).astype(bool)

    return docs.where(known(F.col("text")))
