"""Shared fixtures: one local Spark session and DuckDB views over the same files.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
export folders (and the small ``odd`` folder with nulls and repeated rows).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from string import Template

import duckdb
import pytest
from pyspark.sql import SparkSession

from quire.sources.schema import TABLE_NAMES
from quire.sources.tables import open_tables, table_path

AS_OF = "2026-12-01 00:00:00"


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="quire-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("quire-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(work, "shared"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="session")
def tables(spark, folder):
    return open_tables(spark, folder)


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _duck_cache:
        con = duckdb.connect()
        for name in TABLE_NAMES:
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')"
            )
        _duck_cache[folder] = con
    return _duck_cache[folder]


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=sort_key)


def rows_of_sql(folder, sql, **params):
    text = Template(sql).substitute(**params) if params else sql
    return sorted(
        (tuple(normalize(v) for v in r) for r in duck(folder).execute(text).fetchall()),
        key=sort_key,
    )


def assert_same_rows(df, folder, sql, **params):
    got = rows_of_spark(df)
    want = rows_of_sql(folder, sql, **params)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert got == want
