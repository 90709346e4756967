"""Cross-validated forest settings against a plain loop over folds, and the
winner served from where it is stored."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from motionlens.operators import training as tr
from motionlens.plans import models
from motionlens.sources.tables import read_table

SETTINGS = (dict(numTrees=10, maxDepth=20), dict(numTrees=2, maxDepth=3), dict(numTrees=2, maxDepth=1))


def test_every_setting_scores_each_row_once(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    rows = tr.labelled_intervals(read_table(spark, root, "labelled_acceleration"))
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    got = models.select_forest(rows, f"{scratch}/forest", SETTINGS).collect()
    users = [r[0] for r in rows.select("user_id").distinct().collect()]
    folds = {fold: [u for u in users if zlib.crc32(u.encode()) % 3 == fold] for fold in range(3)}
    correct = []
    for setting in SETTINGS:
        right = 0
        for own in (u for u in folds.values() if u):
            model = tr.fit_forest(rows.where(~F.col("user_id").isin(own)), **setting)
            right += tr.classify(model, rows.where(F.col("user_id").isin(own))).where("prediction_index = label").count()
        correct.append(right)
    n = rows.count()
    best = min(range(3), key=lambda k: (-correct[k], SETTINGS[k]["numTrees"], SETTINGS[k]["maxDepth"]))
    assert [tuple(r) for r in got] == [(s["numTrees"], s["maxDepth"], n, c, c / n, k == best) for k, (s, c) in enumerate(zip(SETTINGS, correct))]
    stored = tr.load_forest(f"{scratch}/forest")
    assert stored.getNumTrees == SETTINGS[best]["numTrees"]
    served = models.serve_latest(read_table(spark, root, "acceleration"), stored, on_invalid="drop", clock="event")
    assert served.count() > 0


def test_one_user_or_none_leaves_the_usual_forest(spark, data_dir, scratch):
    rows = tr.labelled_intervals(read_table(spark, str(data_dir / "sf0.001"), "labelled_acceleration"))
    one = rows.where(F.col("user_id") == rows.first()["user_id"])
    for name, chosen in (("one", one), ("none", rows.where(F.lit(False)))):
        got = models.select_forest(chosen, f"{scratch}/{name}").collect()
        assert [(r["num_trees"], r["max_depth"]) for r in got if r["selected"]] == [(10, 20)] and len(got) == 4
        assert {(r["n_correct"], r["accuracy"]) for r in got} == {(None, None)}
    assert tr.load_forest(f"{scratch}/one").getNumTrees == 10
