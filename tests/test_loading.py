"""Loads against DuckDB statements of their accepted rows, and load laws."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quire.functions.text import fold
from quire.plans import loading as L
from quire.sources.schema import LOAD_ORDER, RAW_DDL
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def loaded(spark, folder):
    out = tempfile.mkdtemp(prefix="run-")
    return out, L.build_store(spark, folder, out)


@pytest.mark.parametrize("name", LOAD_ORDER)
def test_accepted_rows_match_sql(loaded, folder, name):
    _, results = loaded
    sql = getattr(L, f"LOAD_{name.upper()}_SQL")
    assert_same_rows(results[name].accepted, folder, sql)


def test_counts_match_sql(loaded, folder):
    _, results = loaded
    assert_same_rows(L.load_counts(results), folder, L.BUILD_STORE_DATABASE_SQL)


def test_publisher_names_unique_once_folded(loaded):
    _, results = loaded
    pubs = results["publishers"].accepted
    assert pubs.count() == pubs.select(fold("name")).distinct().count()


def test_rerun_replaces_output(spark, loaded, folder):
    out, results = loaded
    before = results["reviews"].accepted.count()
    again = L.build_store(spark, folder, out, tables=L.required_tables("reviews"))
    assert again["reviews"].accepted.count() == before
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.filter(F.col("table_name") == "reviews").count() == again["reviews"].rejected.count()


def test_required_tables_in_dependency_order():
    assert L.required_tables("order_lines") == ["publishers", "buyers", "books", "book_orders", "order_lines"]


@pytest.mark.parametrize("name", ["promotions", "order_lines"])
def test_single_load_matches_full_build_and_writes_one_table(spark, loaded, folder, name):
    _, results = loaded
    out = tempfile.mkdtemp(prefix="run-")
    alone = L.load_one(spark, folder, out, name)
    assert sorted(alone.collect()) == sorted(results[name].accepted.collect())
    assert sorted(os.listdir(out)) == sorted([name, "quarantine"])
    assert [p for p in os.listdir(f"{out}/quarantine") if not p.startswith((".", "_"))] == [
        f"table_name={name}"
    ]


def test_rejected_promotions_can_be_found_again(spark):
    """Made-up promotions: the quarantine keeps the values of rows without a key."""
    rows = [(99, "Nobody", None, None), (None, None, 7, None), (1, None, None, None)]
    frames = {
        "books": spark.createDataFrame([(1,)], "id bigint"),
        "publishers": spark.createDataFrame([("Pub",)], "name string"),
        "buyers": spark.createDataFrame([(1,)], "id bigint"),
    }
    raw = spark.createDataFrame(rows, RAW_DDL["promotions"])
    result = L.load_table(spark, "promotions", raw, frames, tempfile.mkdtemp(prefix="run-"))
    kept = [json.loads(r.row_values) for r in result.rejected.collect()]
    assert sorted((v["book_id"] or 0, v["buyer_id"] or 0) for v in kept) == [(0, 7), (99, 0)]
    assert result.accepted.count() == 1


def made_up_payments(spark):
    """Payments invented for the tests: 2 twice, 3 with two amounts, 4 of an unknown order."""
    rows = [(1, 1, 5), (2, 1, 5), (2, 1, 5), (3, 1, 5), (3, 1, 6), (4, 9, 5)]
    return spark.createDataFrame(rows, "id bigint, order_id bigint, payment_amount int").selectExpr(
        "id", "order_id", "3L AS book_id", "'Card' AS payment_method",
        "timestamp_ntz'2024-01-01 00:00:00' AS payment_date", "payment_amount",
    )


def test_whole_rows_stay_where_few_are_in_doubt(spark):
    parents = {"book_orders": spark.range(1, 3), "books": spark.range(3, 4)}
    classified = L.classify("payments", made_up_payments(spark), parents)
    assert sorted((r.id, r.payment_amount, r._rule or "") for r in classified.collect()) == [
        (1, 5, ""), (2, 5, ""), (3, 5, "primary_key"), (3, 6, "primary_key"), (4, 5, "foreign_key"),
    ]
    assert "hashpartitioning" not in classified._jdf.queryExecution().executedPlan().toString()
