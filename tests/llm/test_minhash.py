"""MinHash groups against comparison of all pairs of documents.  All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from motionlens.llm import minhash

SCHEMA = "doc_id long, text string, digest string, component string"


def shingles(text: str | None, length: int) -> frozenset:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))) if words else frozenset()


def brute_groups(rows: list[tuple], length: int, percent: int) -> set[tuple]:
    sets = {i: shingles(t, length) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


@pytest.fixture(scope="module")
def rows():
    """Chains of copies that drift apart, some of them only just alike."""
    rnd, texts = random.Random(11), []
    vocabulary = [f"w{k}" for k in range(400)]
    for size in (1, 1, 2, 3, 30, 60):
        words = [rnd.choice(vocabulary) for _ in range(rnd.randint(60, 120))]
        for _ in range(size):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rnd.choice([0, 1, 1, 2, 3])):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
    texts += [None, "", " \n", "one", "One", "one two three", "ONE two  three", "é ü", "É ü", "word " * 50_000, "word " * 9]
    rnd.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("length,block", [(4, 1 << 20), (4, 400), (5, 1 << 20)])
def test_groups_equal_comparison_of_all_pairs(spark, rows, length, block):
    docs = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in minhash.near_duplicates(docs, length, block=block).collect()]
    assert len(got) == len(rows) and set(got) == brute_groups(rows, length, 80)


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    text = "a made up text with enough words to be compared"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (None, "alone here"), (None, "alone here"), (4, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in minhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 6, 3, False), (3, 6, 3, True), (3, 6, 3, True), (None, 1, None, True), (None, 1, None, True), (4, 0, 4, True)], key=str)
    assert minhash.near_duplicates(docs.where(F.lit(False))).count() == 0


def test_other_texts_are_left_out_before_texts_are_shuffled(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("key"), F.lit("a made up text").alias("text"))
    keys = rows.where("id % 10 = 0").select("key")
    found = minhash.likely_among(rows, keys, "key")
    assert keys.join(found, "key", "left_anti").count() == 0 and found.count() < 2_100
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = found.join(keys, "key", "left_semi")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert 0 < plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning(key") < plan.index("BroadcastHashJoin")
