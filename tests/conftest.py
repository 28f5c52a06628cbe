"""Shared fixtures: one local Spark session, the test data folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from ledgerflow.session import build_session

TABLES = ("bank_users", "bank_cards", "card_txns", "txn_logs", "scheduled_payments", "daily_reports",
          "column_map", "landing_files")


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the small odd-rows copy beside them)."""
    return os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    base = data_dir()
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(base.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(root, table)}.parquet')")
    return con
