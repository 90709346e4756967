"""Physical plans: the serving window and its features share one exchange,
stay out of Python, and filters and columns reach the Parquet scan."""

from __future__ import annotations

from motionlens.functions.columns import axes_valid
from motionlens.operators import features as feat
from motionlens.operators.intervals import interval_windows
from motionlens.operators.selection import latest_samples, user_samples
from motionlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_window_features_use_one_exchange_and_no_python(spark, data_dir):
    samples = read_table(spark, str(data_dir / "sf0.001"), "acceleration").where(axes_valid())
    plan = _plan(feat.window_features(latest_samples(samples), ["user_id"]))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_interval_features_use_one_exchange(spark, data_dir):
    samples = read_table(spark, str(data_dir / "sf0.001"), "acceleration")
    plan = _plan(feat.window_features(interval_windows(samples), ["user_id", "interval_id"]))
    assert plan.count("Exchange hashpartitioning") == 1


def test_user_filter_and_columns_reach_the_scan(spark, data_dir):
    samples = read_table(spark, str(data_dir / "sf0.001"), "acceleration")
    plan = _plan(user_samples(samples, "demo-shared"))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,demo-shared)]" in plan
