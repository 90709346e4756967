"""The keyed sample table: merging in any order, and reading one account.
The ids and readings are made up for the tests."""

from __future__ import annotations

import random

from motionlens.schema import SAMPLE_SCHEMA
from motionlens.sources import sample_table as table

MONTH = 30 * 86_400_000


def _arrivals(seed, n=300):
    rnd = random.Random(seed)
    spelled = ["ann", " Ann", "ANN\t", "bob", "Bob ", "eve"]
    times = [1_600_000_000, 1_600_000_000_000, 1_600_000_000_000 + MONTH, 5, *range(1_600_000_000_001, 1_600_000_000_040)]
    return [(rnd.choice(spelled), rnd.choice(times), rnd.choice([0.5, 1.5, None, float("nan")]), float(rnd.randrange(3)), float(rnd.randrange(3))) for _ in range(n)]


def _by_hand(rows):
    best = {}
    for user, ts, *reading in rows:
        if reading[0] is not None and reading[0] == reading[0]:
            key = (user.strip().lower(), ts * 1000 if 10**9 <= ts < 10**10 else ts)
            best[key] = max(best.get(key, tuple(reading)), tuple(reading))
    return {(*key, *reading) for key, reading in best.items()}


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_merging_later_arrivals_equals_building_from_all(spark, scratch):
    first, later = _arrivals(1), _arrivals(2, 60) + [("new", 7 * MONTH, 1.0, 2.0, 3.0)]
    path = f"{scratch}/samples"
    table.create_sample_table(spark.createDataFrame(first, SAMPLE_SCHEMA), path)
    assert _rows(table.read_sample_table(spark, path)) == _by_hand(first)
    merged = table.merge_arrivals(spark.createDataFrame(later, SAMPLE_SCHEMA), path)
    assert _rows(table.read_sample_table(spark, path)) == _by_hand(first + later)
    for again in (lambda: spark.read.parquet(merged), lambda: table.read_sample_table(spark, path), lambda: spark.createDataFrame([], SAMPLE_SCHEMA)):
        table.merge_arrivals(again().select("user_id", "timestamp", "x", "y", "z"), path)
        assert _rows(table.read_sample_table(spark, path)) == _by_hand(first + later)


def test_newest_samples_of_an_account_read_its_files_alone(spark, scratch):
    rows = _arrivals(3)
    table.create_sample_table(spark.createDataFrame(rows, SAMPLE_SCHEMA), f"{scratch}/samples")
    newest = table.newest_of_account(spark, f"{scratch}/samples", " ANN", 5)
    expected = sorted((r[1:] for r in _by_hand(rows) if r[0] == "ann"), reverse=True)[:5]
    assert [tuple(r)[1:] for r in newest.orderBy("rank").collect()] == expected
    assert "PartitionFilters: [isnotnull(bucket" in newest._jdf.queryExecution().executedPlan().toString()
