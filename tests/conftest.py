"""Shared fixtures: one local Spark session and the test tables folder."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from shelfwise.session import build_session
from shelfwise.sources.schemas import TABLE_NAMES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "shelfwise-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shelfwise-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET threads TO 1")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_over(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_over(odd_dir)
