"""Shared fixtures: a local Spark session and DuckDB views over the stored tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from trailwatch.session import build_session, checkpoint_root

TABLES = ("access_events", "session_labels", "entity_profiles", "profile_updates",
          "injection_requests", "detector_alerts", "resource_catalog")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    # Uses spark.checkpoint.dir when the environment sets it, else a private local folder.
    checkpoint_root(session)
    yield session


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_over(sf_dir)
