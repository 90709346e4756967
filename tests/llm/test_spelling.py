"""Spelling variants against comparison of all pairs.  All words are made up."""

from __future__ import annotations

import random

import pytest

from motionlens.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_forms(counts: dict[str, int]) -> set[tuple]:
    rows, form = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * n else None
        rows[word] = (n, len(others))
    out = set()
    for word, (n, n_near) in rows.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, n_near, counts.get(form[word])))
    return out


def some_words(seed: int, letters: str, size: int) -> list[str]:
    rnd = random.Random(seed)
    return sorted({"".join(rnd.choice(letters) for _ in range(rnd.randint(1, 8))) for _ in range(size)})


@pytest.mark.parametrize("seed,letters", [(1, "ab"), (2, "abé"), (3, "abcdefg")])
def test_acceptor_composition_gives_every_pair_once(seed, letters):
    words = some_words(seed, letters, 250)
    pairs = [frozenset(p) for p in spelling.Acceptor(words).one_edit_pairs(0, 99)]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {frozenset((a, b)) for a in words for b in words if a < b and near(a, b)}


@pytest.mark.parametrize("block", [20_000, 7])
def test_forms_equal_comparison_of_all_pairs(spark, block):
    rnd = random.Random(5)
    words = [w for w in some_words(4, "abc", 700)] + ["straße", "strase", "strasse", "x" * 3000, "x" * 3001, "y" + "x" * 3000]
    counts = {w: rnd.choice([1, 2, 3, 4, 6, 8, 20, 50, 400]) for w in words}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = [tuple(r) for r in spelling.spelling_forms(frame, block=block).collect()]
    assert len(got) == len(counts) and set(got) == brute_forms(counts)


def test_words_of_odd_texts(spark):
    texts = [None, "", "  ", "Straße ÉTÉ Été x2y", "Hello, hello HELLO hello!", "nothing—here", "long" * 50_000, "1 2 3 ÷×"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    counts = {r["word"]: r["n"] for r in spelling.vocabulary(spelling.letter_runs(docs), 1, 1).collect()}
    assert counts == {"straße": 1, "ÉtÉ": 1, "Été": 1, "x": 1, "y": 1, "hello": 4, "nothing": 1, "here": 1, "long" * 50_000: 1, "÷×": 1}
    assert [tuple(r) for r in spelling.vocabulary(spelling.letter_runs(docs)).collect()] == [("hello", 4)]
    empty = spelling.spelling_forms(spelling.vocabulary(spelling.letter_runs(docs.limit(0))))
    assert empty.columns == ["word", "form", "root", "n", "n_near", "form_n"] and empty.count() == 0
