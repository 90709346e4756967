"""Document quality by weak supervision.

Rules look at counts of a text and vote good, bad or abstain.  Expectation
maximisation over the counts of vote patterns estimates how each rule votes on
good and on bad documents, without labels, and a document's votes then give
the probability that it is good.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.llm.frames import kept_once, unused

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5
GOOD, ABSTAIN, BAD = 1, 0, -1
# Highest chance that a rule votes bad on a good document: rules are written to be right there.
WRONGLY_BAD = 0.001
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_marks", "n_shouts")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more."""
    windows = list(zip(*[words[i:] for i in range(window)]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, reach = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered += i + window - max(i, reach)
            reach = i + window
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(bytes.isupper, words)),
        text.count(".") + text.count("?"),
        text.count("!"),
    )


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (its text column last) with the text replaced by its counts."""
    kept = docs.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(t.as_py()) for t in batch.column(len(kept))], np.int64).reshape(-1, len(COUNTS))
            columns = [*batch.columns[:-1], *[pa.array(c) for c in rows.T]]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *COUNTS])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[:-1]]
    return docs.mapInArrow(run, ", ".join([*fields, *[f"{c} long" for c in COUNTS]]))


class Rule(NamedTuple):
    """Votes bad above ``bad``, good up to ``good``, else abstains."""

    name: str
    value: Column
    good: float
    bad: float


def rules(count=F.col) -> list[Rule]:
    """The voting rules over columns that ``count`` finds by name."""
    words = F.greatest(count("n_words"), F.lit(1))
    length = count("word_chars") / words
    return [
        Rule("symbols", count("n_symbols") / words, 0.05, 0.15),
        Rule("capitals", count("n_upper_words") / words, 0.15, 0.4),
        Rule("shouts", count("n_shouts") / words, 0.05, 0.2),
        Rule("repeated passages", count("n_repeat_words") / words, 0.1, 0.2),
        Rule("repeated lines", count("n_dup_lines") / words, 0.01, 0.05),
        Rule("word length", F.abs(length - 6.0), 2.5, 5.0),
        Rule("sentence marks", F.when(count("n_words") >= 50, F.abs(count("n_marks") / words - 0.1)).otherwise(0.075), 0.07, 0.25),
    ]


def votes(count=F.col) -> list[Column]:
    """Each rule's vote: 1 good, 0 abstains, -1 bad."""
    return [F.when(r.value > r.bad, BAD).when(r.value <= r.good, GOOD).otherwise(ABSTAIN) for r in rules(count)]


class Voting(NamedTuple):
    """What expectation maximisation found: the share of good documents and,
    for each rule, the chance of each vote (bad, abstain, good) on bad and on
    good documents."""

    good_share: float
    chances: np.ndarray  # rule, class (bad, good), vote + 1


def fit_votes(patterns: np.ndarray, times: np.ndarray, rounds: int = 100) -> Voting:
    """Estimates the rules' accuracies from distinct vote patterns and how
    many documents have each.  It starts from the view that a document with
    any bad vote is bad, and holds each rule's bad votes on good documents to
    ``WRONGLY_BAD``, so that a rare defect that one rule alone finds is not
    taken for a habit of good documents.  Without documents, votes say nothing."""
    if not len(patterns):
        return Voting(0.5, np.full((len(rules()), 2, 3), 1 / 3))
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    hot = patterns[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
    for _ in range(rounds):
        weight = np.stack([times * (1 - good), times * good])
        totals = weight.sum(axis=1)
        chances = (np.einsum("cp,pjv->jcv", weight, hot) + 0.01) / (totals[None, :, None] + 0.03)
        chances[:, 1, 0] = np.minimum(chances[:, 1, 0], WRONGLY_BAD)
        share = (totals[1] + 1) / (totals.sum() + 2)
        logs = np.einsum("pjv,jcv->pc", hot, np.log(chances)) + np.log([1 - share, share])
        good = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))
    return Voting(float(share), chances)


def fit(counts: DataFrame) -> Voting:
    """Fits the votes of all documents of a table of counts that pass the base
    checks.  Only distinct vote patterns reach the driver, at most three to the
    power of the number of rules."""
    names = [f"v{i}" for i in range(len(rules()))]
    found = counts.where(~base_failed()).select(*[v.alias(n) for n, v in zip(names, votes())]).groupBy(*names).count().collect()
    table = np.array(sorted(map(tuple, found)), np.int64).reshape(-1, len(names) + 1)
    return fit_votes(table[:, :-1], table[:, -1])


def posterior(voting: Voting, count=F.col) -> Column:
    """The probability that a document is good, given its votes."""
    total = F.lit(float(np.log(voting.good_share / (1 - voting.good_share))))
    for vote, chance in zip(votes(count), voting.chances):
        ratio = np.log(chance[1] / chance[0])
        total = total + F.element_at(F.array(*[F.lit(float(x)) for x in ratio]), vote + 2)
    return 1 / (1 + F.exp(-total))


def base_failed(count=F.col) -> Column:
    """Under 10 words, or over a fifth of them in repeated passages."""
    return (count("n_words") < 10) | (100 * count("n_repeat_words") > 20 * count("n_words"))


def judged_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Per document its counts, ``base_failed``, the probability ``quality``
    and ``kept``: not failed, and at least ``least`` probable to be good.  A
    NULL or empty text has no words and fails; repeated rows are judged alike."""
    counts = kept_once(with_counts(docs.select("doc_id", "text")), "text_counts")
    judged = counts.withColumn("quality", posterior(fit(counts))).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))


def good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns.  NULL and
    empty texts go; repeated rows are judged alike."""
    voting = fit(kept_once(with_counts(docs.select("text")), "text_counts"))
    (counts,) = unused(docs, "counts")

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS))

    rows = docs.withColumn(counts, counted("text"))
    count = lambda name: F.col(counts)[name]
    return rows.where(~base_failed(count) & (posterior(voting, count) >= least)).drop(counts)
