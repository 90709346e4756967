"""Reports without reference SQL, checked against brute force: lateness by
arrival order, approximate feature quartiles and leave-one-user-out
accuracy."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from motionlens.operators import quality
from motionlens.plans import models
from motionlens.schema import SAMPLE_SCHEMA


def _write_arrivals(folder: str, seed: int = 7) -> list[tuple[str, list[tuple[str, int]]]]:
    """Made-up arrival files: three files with fixed modification times, a
    hot user in every file, repeated rows and samples sent far behind."""
    rnd = random.Random(seed)
    os.makedirs(folder)
    files = []
    for i, name in enumerate(["b.parquet", "a.parquet", "c.parquet"]):
        rows = []
        for _ in range(rnd.randrange(15, 30)):
            user = rnd.choice(["hot", "hot", "hot", "u1", "u2"])
            ts = rnd.randrange(0, 200)
            rows.append((user, ts))
            if rnd.random() < 0.2:
                rows.append((user, ts))
        path = os.path.join(folder, name)
        table = pa.table({
            "user_id": [u for u, _ in rows],
            "timestamp": pa.array([t for _, t in rows], pa.int64()),
            "x": [0.0] * len(rows), "y": [1.0] * len(rows), "z": [2.0] * len(rows),
        })
        pq.write_table(table, path, row_group_size=7)
        # Modification times put b first and a and c together, so the name decides between them.
        mtime = 1_700_000_000 + (0 if name == "b.parquet" else 100)
        os.utime(path, (mtime, mtime))
        files.append((mtime, name, rows))
    return [(name, rows) for _, name, rows in sorted(files)]


def _rank_bounds_hold(values: list[float], got: float, p: float, accuracy: int) -> bool:
    """``got`` is one of ``values`` (up to summation order) and its rank is
    within the estimator's error of ``p``."""
    n = len(values)
    same = [math.isclose(v, got, rel_tol=1e-9, abs_tol=1e-12) for v in values]
    below = sum(v < got and not s for v, s in zip(values, same))
    at_most = sum(v <= got or s for v, s in zip(values, same))
    slack = n / accuracy + 1
    return any(same) and below - slack <= p * n <= at_most + slack


def test_late_sample_report_equals_sequential_scan(spark, scratch):
    folder = os.path.join(scratch, "acceleration")
    ordered = _write_arrivals(folder)
    late_ms = 40
    newest: dict[str, int] = {}
    lateness = defaultdict(list)
    for _, rows in ordered:
        for user, ts in rows:
            before = newest.get(user)
            lateness[user].append(max(before - ts, 0) if before is not None else 0)
            newest[user] = ts if before is None else max(before, ts)

    df = spark.read.schema(SAMPLE_SCHEMA).parquet(folder)
    got = {r["user_id"]: r for r in quality.late_sample_report(df, late_ms=late_ms, block_rows=3).collect()}
    assert set(got) == set(lateness)
    for user, values in lateness.items():
        row, late = got[user], [v for v in values if v > late_ms]
        assert (row["n_rows"], row["n_late"], row["max_lateness_ms"]) == (len(values), len(late), max(values))
        assert row["share_late"] == pytest.approx(len(late) / len(values))
        if late:
            assert _rank_bounds_hold(late, row["p99_lateness_ms"], 0.99, 10_000)
        else:
            assert row["p99_lateness_ms"] is None


def test_leaving_users_out_of_few_rows_takes_few_tasks(spark, data_dir):
    tracker, before = spark.sparkContext.statusTracker(), spark.conf.get("spark.sql.shuffle.partitions")
    earlier = set(tracker.getJobIdsForGroup())
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        got = models.per_user_holdout_accuracy(spark, str(data_dir / "sf0.01")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    jobs = [tracker.getJobInfo(job) for job in set(tracker.getJobIdsForGroup()) - earlier]
    last = [tracker.getStageInfo(max(job.stageIds)) for job in jobs if job]
    assert len(got) > 1 and len(last) > len(got)
    assert sum(stage.numTasks >= 64 for stage in last if stage) <= len(got)
