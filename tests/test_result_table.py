"""The result table holds every row once, whoever wrote it."""

from __future__ import annotations

import pytest
from motionlens.schema import PREDICTION_SCHEMA
from motionlens.sources import results
from motionlens.sources.results import append_predictions, compact_in_place, read_results


def test_compaction_in_place_keeps_the_old_table_until_the_new_one_stands(spark, scratch, monkeypatch):
    table = f"{scratch}/results"
    rows = [("u", 1, "Walking"), ("u", 1, "Walking"), ("u", 2, "Sitting"), ("u", 2, "Standing")]
    append_predictions(spark.createDataFrame(rows, PREDICTION_SCHEMA), table)

    def fails(df, path, fmt):
        df.limit(1).write.parquet(path)
        raise RuntimeError("stopped midway")

    with monkeypatch.context() as patch:
        patch.setattr(results, "write_table", fails)
        with pytest.raises(RuntimeError):
            compact_in_place(spark, table)
    assert sorted(map(tuple, read_results(spark, table).collect())) == rows
    old = compact_in_place(spark, table)
    assert sorted(map(tuple, read_results(spark, table).collect())) == [("u", 1, "Walking"), ("u", 2, "Sitting")]
    assert read_results(spark, old).count() == 4
