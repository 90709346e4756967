"""Model wiring: four classes even when some are absent, the same
predictions after save and load, no silent overwrite, the vote against a
plain count, and accuracy on held-out users of a separable signal."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from motionlens.operators import training as tr
from motionlens.schema import FEATURE_NAMES
from motionlens.session import shuffle_partitions


def _rows(spark, seed=1, users=("u1", "u2", "u3", "u4", "u5", "u6"), classes=(0, 1, 2, 3)):
    rnd = random.Random(seed)
    out = []
    for user in users:
        for i in range(40):
            label = classes[i % len(classes)]
            feats = [label * 3.0 + rnd.random() for _ in FEATURE_NAMES]
            out.append((user, "act", 1000 * i, i, float(label), *feats))
    cols = "user_id string, activity string, stop long, interval_index long, label double, " + ", ".join(f"{c} double" for c in FEATURE_NAMES)
    return spark.createDataFrame(out, cols)


def test_forest_has_four_classes_with_two_present(spark):
    model = tr.fit_forest(_rows(spark, classes=(0, 1)))
    assert model.numClasses == 4


def test_saved_forest_predicts_the_same_and_refuses_overwrite(spark, scratch):
    rows = _rows(spark)
    model = tr.fit_forest(rows)
    path = f"{scratch}/forest"
    tr.save_model(model, path)
    with pytest.raises(Exception):
        tr.save_model(model, path)
    tr.save_model(model, path, overwrite=True)
    a = sorted((r["user_id"], r["stop"], r["prediction_index"]) for r in tr.classify(model, rows).collect())
    b = sorted((r["user_id"], r["stop"], r["prediction_index"]) for r in tr.classify(tr.load_forest(path), rows).collect())
    assert a == b


def test_same_rows_and_seed_give_the_same_forest(spark):
    rows = _rows(spark, seed=4)
    one = tr.fit_forest(rows.repartition(3))
    two = tr.fit_forest(rows.repartition(7).orderBy(F.rand(3)))
    a = sorted((r["stop"], r["user_id"], r["prediction_index"]) for r in tr.classify(one, rows).collect())
    b = sorted((r["stop"], r["user_id"], r["prediction_index"]) for r in tr.classify(two, rows).collect())
    assert a == b


def test_growth_settings_leave_the_forest_unchanged(spark):
    rows = _rows(spark, seed=5)

    def bodies(model):
        return [t.toDebugString.split("\n", 1)[1] for t in model.trees]

    assert bodies(tr.fit_forest(rows)) == bodies(tr.fit_forest(rows, cacheNodeIds=False))


def test_fit_layout_without_a_partition_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.unset("spark.sql.shuffle.partitions")
    try:
        assert shuffle_partitions(spark) >= 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_vote_equals_plain_count_of_tree_predictions(spark):
    rows = _rows(spark, seed=2)
    model = tr.fit_forest(rows)
    scored = tr.classify(model, rows).collect()
    vectors = tr.assemble(rows).collect()
    by_key = {(r["user_id"], r["stop"]): r["prediction_index"] for r in scored}
    for r in vectors[:40]:
        votes = [int(t.predict(r["features"])) for t in model.trees]
        counts = [votes.count(c) for c in range(4)]
        assert by_key[(r["user_id"], r["stop"])] == counts.index(max(counts))


def test_held_out_user_is_classified(spark):
    rows = _rows(spark, seed=5)
    model = tr.fit_forest(rows.where("user_id != 'u6'"))
    test = tr.classify(model, rows.where("user_id = 'u6'"))
    acc = test.agg(F.avg((F.col("prediction_index").cast("double") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.9


def test_tree_and_user_split(spark):
    rows = _rows(spark, seed=6)
    tree = tr.fit_tree(rows)
    assert tree.numClasses == 4 and tree.numNodes >= 1
    split = {r["user_id"]: r["s"] for r in rows.select("user_id", tr.user_split().alias("s")).distinct().collect()}
    assert set(split.values()) <= {"train", "test"} and len(split) == 6
