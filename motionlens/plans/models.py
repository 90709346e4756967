"""Model jobs: fit and store the activity forest or tree, score labelled
intervals, measure held-out accuracy, serve each user's newest window and
backfill a full activity timeline."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.functions.columns import activity_name, axes_valid
from motionlens.operators import features as feat
from motionlens.operators import rolling
from motionlens.operators import training as tr
from motionlens.operators.intervals import INTERVAL_MS, interval_windows
from motionlens.operators.selection import LATEST_N, latest_samples
from motionlens.schema import ACTIVITY_NAMES
from motionlens.session import run_folder
from motionlens.sources import csv_lines as csv
from motionlens.sources.results import append_predictions, read_results
from motionlens.sources.samples import FAIL, checked_samples
from motionlens.sources.tables import read_table, stored, write_table


def _stored_training_rows(spark: SparkSession, root: str, length: int = INTERVAL_MS) -> DataFrame:
    """The labelled intervals written once as a table in a new folder under
    the shared checkpoint folder.  The fit's passes and the scoring read the
    stored rows instead of recomputing features."""
    rows = tr.labelled_intervals(read_table(spark, root, "labelled_acceleration"), length)
    return stored(rows, f"{run_folder(spark, 'training_rows')}/rows")


def train_forest_to(spark: SparkSession, root: str, model_path: str, length: int = INTERVAL_MS) -> DataFrame:
    """Fits the forest on the training side of the labelled intervals of
    ``length`` ms, stores it at ``model_path``, which must be new, and returns
    the intervals scored by the stored model (loaded back from that path)."""
    rows = _stored_training_rows(spark, root, length)
    tr.save_model(tr.fit_forest(rows.where(F.col("split") == tr.TRAIN)), model_path)
    return tr.classify(tr.load_forest(model_path), rows)


def train_activity_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fits, stores and evaluates the 10-tree activity forest on held-out users."""
    scored = train_forest_to(spark, root, f"{run_folder(spark, 'train_activity_forest')}/forest")
    return tr.holdout_summary(scored).select("n_train", "n_test", "accuracy")


def train_activity_tree(spark: SparkSession, root: str) -> DataFrame:
    """Fits, stores and evaluates a single activity decision tree."""
    path = f"{run_folder(spark, 'train_activity_tree')}/tree"
    rows = _stored_training_rows(spark, root)
    tr.save_model(tr.fit_tree(rows.where(F.col("split") == tr.TRAIN)), path)
    model = tr.load_tree(path)
    summary = tr.holdout_summary(tr.classify(model, rows))
    return summary.select("n_train", "n_test", F.lit(model.numNodes).cast("long").alias("n_nodes"), "accuracy")


def classify_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled interval scored by a stored forest's hard vote."""
    scored = train_forest_to(spark, root, f"{run_folder(spark, 'classify_windows')}/forest")
    return feat.report(scored).select(
        *tr.INTERVAL_KEYS, "label", "split", "prediction_index", "prediction"
    )


def holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Correct share of the held-out interval rows."""
    scored = train_forest_to(spark, root, f"{run_folder(spark, 'holdout_accuracy')}/forest")
    return tr.holdout_summary(scored).select("n_test", "n_correct", "accuracy")


def holdout_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Held-out interval rows per true and predicted activity."""
    scored = train_forest_to(spark, root, f"{run_folder(spark, 'holdout_confusion_matrix')}/forest")
    test = scored.where(F.col("split") == tr.TEST)
    return test.groupBy(activity_name("label").alias("label"), F.col("prediction")).agg(F.count(F.lit(1)).alias("n_rows"))


def per_user_holdout_accuracy(spark: SparkSession, root: str, parallelism: int | None = None) -> DataFrame:
    """Leave-one-user-out accuracy: one forest per user, fitted on all others.

    Each fit is a distributed job; up to ``parallelism`` of them run at once
    from driver threads, as a cross-validator runs its folds.  The users and
    their two counts are the only things brought to the driver.
    """
    rows = _stored_training_rows(spark, root)
    held = {r["user_id"]: r["count"] for r in rows.groupBy("user_id").count().orderBy("user_id").collect()}
    correct = tr.correct_when_unseen(rows, list(held), parallelism) if len(held) > 1 else [None] * len(held)
    report = [(user, n_rows, n) for (user, n_rows), n in zip(held.items(), correct)]
    counts = spark.createDataFrame(report, "user_id string, n_rows bigint, n_correct bigint")
    return counts.withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def serve_latest(
    samples: DataFrame,
    model,
    n: int = LATEST_N,
    on_invalid: str = FAIL,
    clock: str = "wall",
) -> DataFrame:
    """One prediction row per user from their newest ``n`` valid samples.

    ``clock="wall"`` stamps rows with the current time in ms, as a live
    service does; ``clock="event"`` with the newest sample time in the
    window, which makes the rows reproducible.
    """
    valid = checked_samples(samples, on_invalid)
    window = latest_samples(valid, n)
    features = feat.window_features(window, ["user_id"], extra=[F.max("timestamp").alias("newest_ts")])
    scored = tr.classify(model, features)
    stamp = F.col("newest_ts") if clock == "event" else F.unix_millis(F.current_timestamp())
    return scored.select("user_id", stamp.cast("long").alias("timestamp"), "prediction")


def serve_into(samples: DataFrame, model_path: str, results: str, on_invalid: str = FAIL, clock: str = "wall") -> None:
    """One serving run: labels each user's current activity with the forest
    stored at ``model_path`` and appends the rows to the result table at
    ``results``, without fitting anything."""
    append_predictions(serve_latest(samples, tr.load_forest(model_path), on_invalid=on_invalid, clock=clock), results)


def serve_latest_activity(spark: SparkSession, root: str, clock: str = "event") -> DataFrame:
    """Each user's current activity as a first serving run stores it: fits and
    stores a forest, then serves from that path into a new result table."""
    run = run_folder(spark, "serve_latest_activity")
    train_forest_to(spark, root, f"{run}/forest")
    serve_into(read_table(spark, root, "acceleration"), f"{run}/forest", f"{run}/activity_results", "drop", clock)
    return read_results(spark, f"{run}/activity_results")


def serve_into_result_table(spark: SparkSession, root: str, clock: str = "event") -> DataFrame:
    """The whole result table after one more serving run has appended to it.
    The run works on a copy of the stored table, which it leaves as it is."""
    run = run_folder(spark, "serve_into_result_table")
    append_predictions(read_table(spark, root, "activity_results"), f"{run}/activity_results")
    train_forest_to(spark, root, f"{run}/forest")
    serve_into(read_table(spark, root, "acceleration"), f"{run}/forest", f"{run}/activity_results", "drop", clock)
    return read_results(spark, f"{run}/activity_results")


def select_forest(rows: DataFrame, model_path: str, settings: Sequence[dict] = tr.FOREST_SETTINGS) -> DataFrame:
    """Cross-validates forest settings over folds of whole users, fits the best
    one on all labelled interval rows and stores that forest at ``model_path``,
    which must be new and is where serving loads it from.

    One row per setting: num_trees, max_depth, n_rows, n_correct, accuracy and
    whether it was selected: most rows correct, then fewer trees, then less
    depth.  With rows in fewer than two folds nothing can be compared, and the
    usual settings are taken; without rows no forest is stored.
    """
    n_rows, correct = rows.count(), tr.correct_by_setting(rows, settings)
    usual = {k: tr.FOREST_PARAMS[k] for k in ("numTrees", "maxDepth")}
    ranked = sorted(range(len(settings)), key=lambda k: (-correct[k], settings[k]["numTrees"], settings[k]["maxDepth"])) if correct else [settings.index(usual)]
    best = ranked[0]
    if n_rows:
        tr.save_model(tr.fit_forest(rows, **settings[best]), model_path)
    report = [
        (s["numTrees"], s["maxDepth"], n_rows, correct[k] if correct else None, correct[k] / n_rows if correct else None, k == best)
        for k, s in enumerate(settings)
    ]
    return rows.sparkSession.createDataFrame(report, "num_trees int, max_depth int, n_rows bigint, n_correct bigint, accuracy double, selected boolean")


def select_forest_settings(spark: SparkSession, root: str) -> DataFrame:
    """Compares forests of 10 and 30 trees, 10 and 20 levels deep, and stores
    the best for serving."""
    return select_forest(_stored_training_rows(spark, root), f"{run_folder(spark, 'select_forest_settings')}/forest")


def replay(results: DataFrame, samples: DataFrame, model, n: int = LATEST_N) -> DataFrame:
    """What ``model`` would have answered in place of each distinct stored
    prediction: classifies the newest ``n`` valid samples that the user had at
    the stored time and tells whether the texts agree."""
    stored_rows = results.select("user_id", "timestamp", "prediction").distinct()
    windows = rolling.features_as_of(stored_rows, samples.where(axes_valid()), n)
    replayed = tr.classify(model, windows).select("user_id", "timestamp", F.col("n").alias("n_samples"), "newest_ts", F.col("prediction").alias("replayed"))
    out = stored_rows.join(replayed, ["user_id", "timestamp"])
    return out.select("user_id", "timestamp", "prediction", "n_samples", "newest_ts", "replayed", (F.col("replayed") == F.col("prediction")).alias("agrees"))


def replay_stored_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Compares a newly fitted and stored forest with every stored prediction
    before it takes over."""
    path = f"{run_folder(spark, 'replay_stored_predictions')}/forest"
    train_forest_to(spark, root, path)
    return replay(read_table(spark, root, "activity_results"), read_table(spark, root, "acceleration"), tr.load_forest(path))


def train_by_interval_length(spark: SparkSession, root: str, lengths: tuple[int, ...] = (2000, 5000)) -> DataFrame:
    """Fits and stores a forest for each interval length, at a path of its
    own, and compares their accuracy on the same held-out users."""
    run, rows = run_folder(spark, "train_by_interval_length"), []
    for length in lengths:
        summary = tr.holdout_summary(train_forest_to(spark, root, f"{run}/forest_{length}", length))
        rows.append(summary.select(
            F.lit(length).cast("long").alias("interval_ms"), (F.col("n_train") + F.col("n_test")).alias("n_rows"), "n_train", "n_test", "accuracy"
        ))
    return reduce(DataFrame.union, rows)


def audit_labels(rows: DataFrame, run: str) -> DataFrame:
    """Checks the declared activity of every recording of labelled interval
    ``rows`` with forests that never saw its user.  Writes the verdicts to
    ``<run>/recordings``, which are returned, and the rows of all recordings
    that are not suspect to ``<run>/training_set``."""
    verdicts = stored(tr.recording_verdicts(rows, tr.scored_unseen(rows)), f"{run}/recordings")
    write_table(rows.join(verdicts.where("suspect"), ["user_id", "activity", "stop"], "left_anti"), f"{run}/training_set")
    return verdicts


def audit_recording_labels(spark: SparkSession, root: str) -> DataFrame:
    """Finds recordings whose declared activity other users' motion contradicts
    and writes the training set without them."""
    return audit_labels(_stored_training_rows(spark, root), run_folder(spark, "audit_recording_labels"))


def transfer_report(known: DataFrame, collected: DataFrame, model_path: str) -> DataFrame:
    """Fits a forest on the labelled interval rows ``known``, stores it at
    ``model_path`` and scores ``collected`` with it.  One row per activity:
    its intervals on both sides, those of ``collected`` that are recognised and
    their share.  Without known rows there is no forest, and both are NULL."""
    trained = not known.isEmpty()
    right = F.lit(None).cast("long")
    if trained:
        tr.save_model(tr.fit_forest(known), model_path)
        collected = tr.classify(tr.load_forest(model_path), collected)
        right = F.count(F.when(F.col("prediction") == F.col("activity"), 1))
    names = known.sparkSession.createDataFrame([(name,) for name in ACTIVITY_NAMES], "activity string")
    before = known.groupBy("activity").agg(F.count(F.lit(1)).alias("n_csv"))
    since = collected.groupBy("activity").agg(F.count(F.lit(1)).alias("n_collected"), right.alias("n_correct"))
    report = names.join(before, "activity", "left").join(since, "activity", "left").fillna(0, ["n_csv", "n_collected", *["n_correct"] * trained])
    return report.select("*", F.when(F.col("n_collected") > 0, F.col("n_correct") / F.col("n_collected")).alias("accuracy"))


def csv_model_transfer(spark: SparkSession, root: str) -> DataFrame:
    """Tells whether a forest trained on the older CSV exports still recognises
    the samples collected since."""
    run = run_folder(spark, "csv_model_transfer")
    exported = csv.parsed_samples(csv.classify_lines(read_table(spark, root, "csv_lines")))
    known = stored(tr.labelled_intervals(exported), f"{run}/csv_rows")
    return transfer_report(known, _stored_training_rows(spark, root), f"{run}/forest")


def backfill_intervals(samples: DataFrame, model, length: int = INTERVAL_MS) -> DataFrame:
    """Every interval window of every user classified by the model."""
    windows = interval_windows(samples, 0, length)
    features = feat.window_features(windows, ["user_id", "interval_id"])
    scored = tr.classify(model, features)
    return scored.select(
        "user_id", "interval_id",
        ((F.col("interval_id") - 1) * F.lit(length)).alias("interval_start"),
        F.col("n").alias("n_samples"), "prediction",
    )


def backfill_interval_predictions(spark: SparkSession, root: str) -> DataFrame:
    """A full activity timeline: each user's 5 s intervals classified by a
    stored forest, written as a table."""
    run = run_folder(spark, "backfill_interval_predictions")
    train_forest_to(spark, root, f"{run}/forest")
    model = tr.load_forest(f"{run}/forest")
    write_table(backfill_intervals(read_table(spark, root, "acceleration"), model), f"{run}/timeline")
    return spark.read.parquet(f"{run}/timeline")
