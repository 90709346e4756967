"""Shared fixtures: one local Spark session, the test-data folder and a
DuckDB connection with the tables registered as views."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from motionlens.schema import TABLE_SCHEMAS
from motionlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="motionlens-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="motionlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="motionlens-test-")


def duck_views(root: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
