"""A change set is applied as one unit or not at all."""

from __future__ import annotations

import decimal
import os
import tempfile

from pyspark.sql import functions as F

from quire.operators.guarded import ChangeSet, apply_change_set, apply_guarded_changes
from quire.sources.schema import RAW_DDL
from quire.sources.tables import ShopTables

D = decimal.Decimal


def shop(spark):
    rows = {
        "publishers": [("Pub", "e", "a", "p")],
        "books": [
            (1, "A", "x", None, D("5"), 0, "i1", "Pub"),
            (2, "B", "x", None, D("5"), 0, "i2", "Pub"),
            (3, "C", "x", None, D("5"), 4, "i3", "Pub"),
        ],
        "reviews": [(10, 1, 1, 5, "t", None), (11, 1, 2, 5, "t", None)],
        "order_lines": [(100, 1, 2, 1, 5)],
        "payments": [],
        "editions": [],
        "promotions": [],
        "buyers": [(1, "n", None, "a", None, "d")],
        "book_orders": [(1, 1, None, D(5), "x")],
    }
    return ShopTables(spark, None, {k: spark.createDataFrame(v, RAW_DDL[k]) for k, v in rows.items()})


def test_delete_with_set_default_is_applied(spark):
    t = shop(spark)
    change = ChangeSet(deletes={"books": F.col("id") == 1})
    out = tempfile.mkdtemp(prefix="run-")
    summary = {r.table_name: r for r in apply_guarded_changes(t, change, out).collect()}
    assert summary["books"].applied and summary["books"].rows_after == 2
    reviews = {r.id: r.book_id for r in spark.read.parquet(f"{out}/reviews").collect()}
    assert reviews == {10: 3, 11: 2}


def test_referenced_book_blocks_the_whole_change(spark):
    t = shop(spark)
    change = ChangeSet(
        deletes={"books": F.col("stock") == 0},
        inserts={"reviews": spark.createDataFrame([(12, 1, 3, 4, "t", None)], RAW_DDL["reviews"])},
    )
    outcome = apply_change_set(t, change)
    got = {(r.table_name, r.rule, r.row_key) for r in outcome.violations.collect()}
    assert got == {("order_lines", "foreign_key", "100")}
    out = tempfile.mkdtemp(prefix="run-")
    summary = {r.table_name: r for r in apply_guarded_changes(t, change, out).collect()}
    assert not summary["books"].applied and summary["books"].rows_after == 3


def test_review_updates_and_bad_inserts_are_violations(spark):
    t = shop(spark)
    change = ChangeSet(
        updates={"reviews": (F.col("id") == 10, {"rating": F.lit(9)})},
        inserts={
            "books": spark.createDataFrame(
                [(3, "D", "x", None, D("5"), 1, "i4", "Pub"), (4, "E", "x", None, D("5"), 1, "i5", "Nobody")],
                RAW_DDL["books"],
            )
        },
    )
    got = {(r.table_name, r.rule, r.row_key) for r in apply_change_set(t, change).violations.collect()}
    assert got == {
        ("reviews", "no_update", "10"),
        ("books", "primary_key", "3"),
        ("books", "foreign_key", "4"),
    }


def test_only_modified_tables_are_written(spark):
    t = shop(spark)
    change = ChangeSet(deletes={"books": F.col("id") == 1})
    out = tempfile.mkdtemp(prefix="run-")
    summary = {r.table_name: r for r in apply_guarded_changes(t, change, out).collect()}
    assert summary["order_lines"].applied and summary["order_lines"].rows_after == 1
    written = sorted(p for p in os.listdir(out) if not p.startswith((".", "_")))
    assert written == ["books", "reviews", "violations"]


def test_taken_titles_and_isbns_are_violations(spark):
    t = shop(spark)
    rows = [(4, "a  ", "x", None, D("5"), 1, "i4", "Pub"), (5, "E", "x", None, D("5"), 1, "I2 ", "Pub")]
    rows += [(6, "F", "x", None, D("5"), 1, None, "Pub"), (7, "G", "x", None, D("5"), 1, None, "Pub")]
    change = ChangeSet(inserts={"books": spark.createDataFrame(rows, RAW_DDL["books"])})
    got = {(r.rule, r.row_key) for r in apply_change_set(t, change).violations.collect()}
    assert got == {("unique_title", "4"), ("unique_isbn", "5"), ("unique_isbn", "6"), ("unique_isbn", "7")}


def test_changed_book_id_is_carried_into_reviews_or_refused(spark):
    t = shop(spark)
    change = ChangeSet(updates={"books": (F.col("id") == 1, {"id": F.col("id") + 100})})
    out = tempfile.mkdtemp(prefix="run-")
    assert {r.applied for r in apply_guarded_changes(t, change, out).collect()} == {True}
    assert {r.id: r.book_id for r in spark.read.parquet(f"{out}/reviews").collect()} == {10: 101, 11: 2}
    named = ChangeSet(updates={"books": (F.col("id") == 2, {"id": F.col("id") + 100})})
    got = {(r.table_name, r.rule, r.row_key) for r in apply_change_set(t, named).violations.collect()}
    assert got == {("order_lines", "foreign_key", "100")}
