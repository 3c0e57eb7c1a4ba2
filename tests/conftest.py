"""Shared fixtures: one local Spark session, dataset folders, and DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from clickscope.sources.tables import SCHEMAS


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("clickscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="ckpt-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="clickscope-test-")


def duck(dataset: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{dataset}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=repr)


def frame(spark, table: str, rows: list[tuple]):
    """A DataFrame with a table's declared schema, from hand-made rows."""
    return spark.createDataFrame(rows, SCHEMAS[table])


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
