"""Labelled interval features, the user-level train/test split, tree
ensemble fitting and hard-vote scoring.

Labels are the fixed class indices 0 Walking, 1 Jogging, 2 Standing,
3 Sitting; the label column carries nominal metadata with all four names so
a model always has four classes, even when some are absent from the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.functions.columns import activity_index, activity_name
from motionlens.operators import features as feat
from motionlens.operators import intervals as iv
from motionlens.schema import ACTIVITY_NAMES, FEATURE_NAMES
from motionlens.session import shuffle_partitions

# How trees are grown, not what they hold: each row's node id is cached between levels instead of shipping the partial
# trees to every task, and the cache is checkpointed to the shared folder every 10 levels to cut lineage.
GROWTH = dict(cacheNodeIds=True, checkpointInterval=10)

# Forest settings: 10 trees, features per split chosen automatically, gini, depth 20, 32 bins, seed 12345.
FOREST_PARAMS = dict(numTrees=10, featureSubsetStrategy="auto", impurity="gini", maxDepth=20, maxBins=32, seed=12345) | GROWTH

# Single-tree settings, the forest's impurity, depth, bins and seed.
TREE_PARAMS = dict(impurity="gini", maxDepth=20, maxBins=32, seed=12345) | GROWTH

# Interval rows that one task of a leave-one-user-out fit takes.
ROWS_PER_TASK = 50_000

# Users whose id's MD5 digest starts with one of these hex digits form the test side (a quarter of ids).
TEST_DIGITS = ("0", "1", "2", "3")

# Forest sizes and depths that cross-validation compares.
FOREST_SETTINGS = tuple(dict(numTrees=trees, maxDepth=depth) for trees in (10, 30) for depth in (10, 20))
FOLDS = 3

TRAIN, TEST = "train", "test"
INTERVAL_KEYS = ["user_id", "activity", "stop", "interval_index"]


def user_split(user: str | Column = "user_id", test_digits: Sequence[str] = TEST_DIGITS) -> Column:
    """'test' for users whose id's MD5 hex digest starts with one of
    ``test_digits``, else 'train': a rule on the user id alone, so all rows
    of a user fall on one side, and the same in every engine."""
    user = F.col(user) if isinstance(user, str) else user
    first = F.substring(F.md5(user), 1, 1)
    return F.when(first.isin(*test_digits), F.lit(TEST)).otherwise(F.lit(TRAIN))


def user_fold(user: str | Column = "user_id", folds: int = FOLDS) -> Column:
    """The fold of a user, from 0, by a hash of the id alone."""
    user = F.col(user) if isinstance(user, str) else user
    return F.pmod(F.crc32(user.cast("binary")), F.lit(folds)).cast("int")


def label_column(label: str | Column = "label") -> Column:
    """The label as a double with nominal metadata naming all four classes."""
    label = F.col(label) if isinstance(label, str) else label
    meta = {"ml_attr": {"type": "nominal", "name": "label", "vals": list(ACTIVITY_NAMES)}}
    return label.cast("double").alias("label", metadata=meta)


def labelled_intervals(labelled: DataFrame, length: int = iv.INTERVAL_MS, test_digits: Sequence[str] = TEST_DIGITS) -> DataFrame:
    """One row per user, activity, span stop and interval with samples:
    the class ``label``, the 15 features and the ``split`` mark."""
    rows = iv.span_interval_rows(labelled, length=length)
    features = feat.window_features(rows, INTERVAL_KEYS)
    out = features.select(
        *INTERVAL_KEYS,
        activity_index("activity").cast("double").alias("label"),
        *FEATURE_NAMES,
        user_split("user_id", test_digits).alias("split"),
    )
    return out


def assemble(df: DataFrame, out: str = "features") -> DataFrame:
    """Adds the feature vector in the fixed feature order."""
    return VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol=out).transform(df)


def fit_partitions(df: DataFrame) -> int:
    """Partitions a fit lays its rows out in: the session's shuffle
    partitions, so the layout grows with the cluster's setting and stays the
    same from run to run."""
    return shuffle_partitions(df.sparkSession)


def fit_layout(df: DataFrame, partitions: int | None = None, keys: Sequence[str] = INTERVAL_KEYS) -> DataFrame:
    """Lays rows out by key into a stated number of sorted partitions: the
    same rows then always reach the learner in the same order, whatever the
    input's partitioning, so the seed repeats the model."""
    return df.repartition(partitions or fit_partitions(df), *keys).sortWithinPartitions(*keys)


def _training_frame(train: DataFrame, partitions: int | None) -> DataFrame:
    laid = fit_layout(train, partitions)
    return assemble(laid.select(*INTERVAL_KEYS, label_column("label"), *FEATURE_NAMES))


def fit_forest(train: DataFrame, partitions: int | None = None, **params) -> RandomForestClassificationModel:
    """Fits the activity forest on labelled interval rows."""
    return RandomForestClassifier(**(FOREST_PARAMS | params)).fit(_training_frame(train, partitions))


def correct_when_unseen(rows: DataFrame, users: Sequence[str], parallelism: int | None = None) -> list[int]:
    """For each of ``users``, how many of their labelled interval rows a forest
    classifies correctly that was fitted on all other users' rows.

    Rows are laid out for the learner once, in as many partitions as their
    number needs, and every fit leaves one user out of that layout, so a fit
    on few rows costs few tasks.  Up to ``parallelism`` fits run at once, by
    default as many as the session has cores; only counts come to the driver.
    """
    spark = rows.sparkSession
    frame = _training_frame(rows, -(-rows.count() // ROWS_PER_TASK) or 1).persist()
    learner = RandomForestClassifier(**(FOREST_PARAMS | dict(cacheNodeIds=frame.rdd.getNumPartitions() > 1)))

    def correct(user: str) -> int:
        model = learner.fit(frame.where(F.col("user_id") != F.lit(user)))
        scored = classify(model, frame.drop("features").where(F.col("user_id") == F.lit(user)))
        return scored.where(F.col("prediction_index").cast("double") == F.col("label")).count()

    try:
        with ThreadPoolExecutor(max_workers=parallelism or spark.sparkContext.defaultParallelism) as pool:
            return list(pool.map(correct, users))
    finally:
        frame.unpersist()


def fit_tree(train: DataFrame, partitions: int | None = None, **params) -> DecisionTreeClassificationModel:
    """Fits a single activity decision tree on labelled interval rows."""
    return DecisionTreeClassifier(**(TREE_PARAMS | params)).fit(_training_frame(train, partitions))


def save_model(model, path: str, overwrite: bool = False) -> str:
    """Stores a fitted model at ``path``; an existing path is an error unless
    ``overwrite`` is asked for."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_forest(path: str) -> RandomForestClassificationModel:
    """Loads a stored activity forest."""
    return RandomForestClassificationModel.load(path)


def load_tree(path: str) -> DecisionTreeClassificationModel:
    """Loads a stored activity decision tree."""
    return DecisionTreeClassificationModel.load(path)


def vote_index(votes: Sequence[Column], n_classes: int = len(ACTIVITY_NAMES)) -> Column:
    """The class most votes name, the lowest class on a tie."""
    counts = F.array(*[sum((F.when(v == F.lit(float(c)), 1).otherwise(0) for v in votes), F.lit(0)) for c in range(n_classes)])
    return (F.array_position(counts, F.array_max(counts)) - 1).cast("int")


def _tree_predictions(trees, df: DataFrame) -> tuple[DataFrame, list[str]]:
    cols = []
    for i, tree in enumerate(trees):
        col = f"_tree{i}"
        tree = tree.copy()
        tree.setFeaturesCol("features").setPredictionCol(col).setRawPredictionCol("").setProbabilityCol("")
        df = tree.transform(df)
        cols.append(col)
    return df, cols


def classify(model, df: DataFrame) -> DataFrame:
    """Adds ``prediction_index`` and ``prediction`` (the class name) to rows
    holding the 15 feature columns.  A forest's trees each cast one vote and
    the majority wins, lowest class on a tie; a single tree decides alone."""
    trees = model.trees if hasattr(model, "trees") else [model]
    scored, cols = _tree_predictions(trees, assemble(df, "features"))
    idx = vote_index([F.col(c) for c in cols])
    out = scored.withColumn("prediction_index", idx).drop("features", *cols)
    return out.withColumn("prediction", activity_name("prediction_index"))


def correct_by_setting(rows: DataFrame, settings: Sequence[dict] = FOREST_SETTINGS, folds: int = FOLDS, parallelism: int = 4) -> list[int] | None:
    """For each forest setting, how many labelled interval rows a forest
    classifies correctly that saw no row of their user: every fold of users is
    scored by a forest fitted on the other folds.  None if fewer than two folds
    hold rows.  ``rows`` is read once per fit, so pass a stored table; up to
    ``parallelism`` fits run at once, and only counts come to the driver."""
    held = [r[0] for r in rows.select(user_fold(folds=folds)).distinct().collect()]
    if len(held) < 2:
        return None

    def correct(case: tuple[dict, int]) -> int:
        setting, fold = case
        model = fit_forest(rows.where(user_fold(folds=folds) != fold), **setting)
        scored = classify(model, rows.where(user_fold(folds=folds) == fold))
        return scored.where(F.col("prediction_index").cast("double") == F.col("label")).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(correct, [(setting, fold) for setting in settings for fold in held]))
    return [sum(counts[k : k + len(held)]) for k in range(0, len(counts), len(held))]


def scored_unseen(rows: DataFrame, folds: int = FOLDS) -> DataFrame | None:
    """Labelled interval rows, each classified by a forest that saw no row of
    its user: every fold of users by a forest fitted on the other folds.  None
    if fewer than two folds hold rows.  Pass a stored table: each fit reads it."""
    held = sorted(r[0] for r in rows.select(user_fold(folds=folds)).distinct().collect())
    if len(held) < 2:
        return None
    own = lambda fold: user_fold(folds=folds) == fold
    return reduce(DataFrame.union, [classify(fit_forest(rows.where(~own(fold))), rows.where(own(fold))) for fold in held])


def recording_verdicts(rows: DataFrame, scored: DataFrame | None) -> DataFrame:
    """One row per recording (user_id, activity, stop) of labelled interval
    ``rows``: how many it has, how many ``scored`` gives the declared activity,
    the activity it gives most of them, and whether that contradicts the
    declared one.  On a tie the declared activity wins, then the lowest class.
    Without scores nothing is suspect."""
    recording, n_rows = ["user_id", "activity", "stop"], F.count(F.lit(1)).alias("n_rows")
    if scored is None:
        unknown = [F.lit(None).cast("long").alias("n_agree"), F.lit(None).cast("string").alias("predicted"), F.lit(False).alias("suspect")]
        return rows.groupBy(*recording).agg(n_rows).select("*", *unknown)
    votes = F.array(*[F.count(F.when(F.col("prediction_index") == c, 1)) for c in range(len(ACTIVITY_NAMES))])
    counted = scored.groupBy(*recording).agg(n_rows, F.count(F.when(F.col("prediction") == F.col("activity"), 1)).alias("n_agree"), votes.alias("votes"))
    most = F.array_max("votes")
    predicted = F.when(F.col("n_agree") == most, F.col("activity")).otherwise(activity_name((F.array_position("votes", most) - 1).cast("int")))
    return counted.select(*recording, "n_rows", "n_agree", predicted.alias("predicted"), (predicted != F.col("activity")).alias("suspect"))


def holdout_summary(scored: DataFrame) -> DataFrame:
    """One row: training and test row counts, correct test rows and their
    share (NULL without test rows)."""
    test = F.col("split") == F.lit(TEST)
    correct = test & (F.col("prediction_index").cast("double") == F.col("label"))
    n_test = F.count(F.when(test, 1))
    return scored.agg(
        F.count(F.when(F.col("split") == F.lit(TRAIN), 1)).alias("n_train"),
        n_test.alias("n_test"),
        F.count(F.when(correct, 1)).alias("n_correct"),
        F.when(n_test > 0, F.count(F.when(correct, 1)) / n_test).alias("accuracy"),
    )
