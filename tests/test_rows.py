"""Generic inserts, joined updates and bulk files.

The statement cases run on the narrow variant of books and reviews (titles of
45 characters, ISBNs of 6, whole-unit prices, review text of 50).
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quire.operators import rows as W
from quire.operators.changes import ChangeRefused, accept_review_version, delete_rows, update_book_stock
from quire.plans.loading import build_store
from quire.operators.prices import PRICE_LIST_DDL, apply_price_list
from quire.sources.files import read_export
from quire.sources.schema import NARROW_FOREIGN_KEYS, NARROW_SPECS, RAW_DDL, SPECS

BOOKS, REVIEWS = NARROW_SPECS["books"], NARROW_SPECS["reviews"]


@pytest.fixture()
def empty(spark):
    return {n: spark.createDataFrame([], RAW_DDL[n]) for n in ("books", "reviews")}


def lantern(publisher="Allen"):
    return (1, "Lantern Road", "Mira Castell", "Travel", 10.60, 50, "55-01", publisher)


def test_short_positional_insert_is_refused(empty):
    with pytest.raises(ChangeRefused):
        W.insert_rows(BOOKS, empty["books"], [lantern()[:7]], by_position=True)


def test_repaired_insert_stores_whole_units(empty):
    books, violations = W.insert_rows(BOOKS, empty["books"], [lantern()], by_position=True)
    assert violations.isEmpty()
    row = books.first()
    assert row.price == decimal.Decimal(11) and row.stock == 50


@pytest.mark.parametrize(
    ("changed", "rule", "column"),
    [
        ({}, None, None),
        ({"rating": 10, "review_text": None, "review_date": None}, None, None),
        ({"rating": -1}, "rating_range", "rating"),
        ({"rating": "ten"}, "unparsable", "rating"),
        ({"review_text": "x" * 51}, "too_long", "review_text"),
        ({"buyer_id": None}, "not_null", "buyer_id"),
        ({"book_id": 8}, "foreign_key", "book_id"),
        ({"id": 40}, "primary_key", "id"),
    ],
)
def test_inserted_review_keeps_the_rules(spark, empty, changed, rule, column):
    """A made-up review of book 6 joins review 40, with one value changed."""
    books = spark.createDataFrame([(6, "Tin Harbour", "Ana Bel", None, None, 1, None, "p")], RAW_DDL["books"])
    reviews = spark.createDataFrame([(40, 1, 6, 3, None, None)], RAW_DDL["reviews"])
    new = {"id": 41, "buyer_id": 12, "book_id": 6, "rating": 7, "review_text": "quiet", "review_date": "2025-12-01"}
    result, violations = W.insert_rows(
        REVIEWS, reviews, [tuple((new | changed).values())],
        by_position=True, parents={"books": books}, references=NARROW_FOREIGN_KEYS,
    )
    assert [(r.rule, r.column_name) for r in violations.collect()] == ([(rule, column)] if rule else [])
    assert result.count() == (1 if rule else 2)


def test_changed_reviews_are_put_back(spark):
    before = spark.createDataFrame([(i, 1, i, i, None, None) for i in range(4)], RAW_DDL["reviews"])
    after = before.filter("id > 0").withColumn("rating", F.when(F.col("id") == 2, 8).otherwise(F.col("rating")))
    kept, changed = accept_review_version(before, after)
    assert sorted(r.rating for r in kept.collect()) == [0, 1, 2, 3] and changed.count() == 1


def test_long_isbn_is_rejected_by_name(spark, empty):
    named = spark.createDataFrame(
        [(1, "Salt Stairs", "Odo Wren", "Drama", "7.25", 12, "5501-2203-7741-9", "Allen")],
        "id bigint, title string, author string, genre string, price string, stock int, isbn string, publisher string",
    )
    books, violations = W.insert_rows(BOOKS, empty["books"], named)
    assert [(r.rule, r.column_name) for r in violations.collect()] == [("too_long", "isbn")]
    assert books.isEmpty()


def test_omitted_columns_take_defaults(spark, empty):
    named = spark.createDataFrame([(7, "T", "A", "9.50", "P")], "id long, title string, author string, price string, publisher string")
    books, violations = W.insert_rows(BOOKS, empty["books"], named)
    assert violations.isEmpty()
    row = books.first()
    assert row.stock == 20 and row.genre is None and row.price == decimal.Decimal(10)


def test_stock_decrement_and_sold_out_delete(spark):
    books = spark.createDataFrame(
        [(1, "A", "x", None, decimal.Decimal(5), 50, None, "p"), (2, "B", "x", None, decimal.Decimal(5), 0, None, "p"),
         (3, "C", "x", None, decimal.Decimal(5), 49, None, "p"), (4, "D", "x", None, decimal.Decimal(5), None, None, "p")],
        RAW_DDL["books"],
    )
    assert update_book_stock(books).filter("id = 1").first().stock == 49
    assert sorted(r.id for r in delete_rows(books, F.col("stock") == 0).collect()) == [1, 3, 4]


def test_update_from_sets_matched_rows_and_refuses_ambiguity(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, None, 6), (3, "c", 7)], "k long, tag string, v int")
    source = spark.createDataFrame([(1, "a", 50), (2, None, 60)], "k long, tag string, nv int")
    got = {r.k: r.v for r in W.update_from(target, source, ["k", "tag"], {"v": "nv"}).collect()}
    assert got == {1: 50, 2: 60, 3: 7}
    with pytest.raises(ChangeRefused):
        W.update_from(target, source.unionByName(source), ["k", "tag"], {"v": "nv"})


def test_add_column_is_null_in_existing_rows(spark):
    reviews = spark.createDataFrame([(1, 1, 1, 5, "t")], "id bigint, buyer_id bigint, book_id bigint, rating int, review_text string")
    widened = W.add_column(reviews, "review_date", "date")
    assert widened.first().review_date is None
    with pytest.raises(ChangeRefused):
        W.add_column(widened, "review_date", "date")


def test_csv_export_is_typed_and_loads_like_parquet(spark, folder):
    path = tempfile.mkdtemp(prefix="run-")
    raw = spark.read.schema(RAW_DDL["book_orders"]).parquet(os.path.join(folder, "book_orders.parquet"))
    (
        raw.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{path}/orders_csv")
    )
    typed, unparsable = read_export(spark, f"{path}/orders_csv", "book_orders", format="csv")
    assert unparsable.isEmpty()
    assert typed.exceptAll(raw).isEmpty() and raw.exceptAll(typed).isEmpty()


def test_csv_junk_is_reported(spark):
    path = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(path, "reviews.csv"), "w") as f:
        # made-up rows for the test: a bad date and a bad rating
        f.write("id,buyer_id,book_id,rating,review_text,review_date\n")
        f.write("1,2,3,5,ok,2022-7-9\n2,2,3,five,bad,2022-7-9\n3,2,3,4,bad date,0000-00-00\n")
    typed, unparsable = read_export(spark, path, "reviews", format="csv")
    assert sorted((r.row_key, r.column_name) for r in unparsable.collect()) == [("2", "rating"), ("3", "review_date")]
    assert [r.id for r in typed.collect()] == [1]


def test_spec_tables_still_load(spark, folder):
    out = tempfile.mkdtemp(prefix="run-")
    results = build_store(spark, folder, out, tables=["publishers", "books"])
    assert results["books"].accepted.schema["price"].dataType.simpleString() == "decimal(6,2)"
    assert SPECS["books"].stored_type("price") == "decimal(6,2)"


def test_insert_leaves_existing_rows_alone(spark):
    """A stored price beyond the declared width stays as it is."""
    ddl = RAW_DDL["books"]
    current = spark.createDataFrame([(1, "A", "x", None, decimal.Decimal("12000.00"), 5, "i1", "p")], ddl)
    new = spark.createDataFrame([(2, "B", "x", None, decimal.Decimal("7.25"), 5, "i2", "p")], ddl)
    books, violations = W.insert_rows(SPECS["books"], current, new)
    assert violations.isEmpty()
    assert {r.id: r.price for r in books.collect()} == {1: decimal.Decimal("12000.00"), 2: decimal.Decimal("7.25")}


def test_price_list_by_hand(spark):
    """Made-up books and prices: one of each outcome."""
    def day(n):
        return dt.date(2026, 11, n)

    p = decimal.Decimal
    books = [(i, f"t{i}", "x", None, p(5), 1, isbn, "p") for i, isbn in enumerate(["A ", "b", "c", None, "d"], 1)]
    prices = [(1, "a", p(7), day(1)), (2, "A", p(9), day(2)), (3, "a", p(1), dt.date(2027, 1, 1)), (4, "B", p(5), day(1))]
    prices += [(5, "c", p(3), day(1)), (6, "c ", p(4), day(1)), (7, None, p(4), day(1)), (8, "d", p(10000), day(1))]
    frame = spark.createDataFrame(books, RAW_DDL["books"])
    done = apply_price_list(frame, spark.createDataFrame(prices, PRICE_LIST_DDL), "2026-12-01")
    assert {r.id: (r.new_price, r.outcome) for r in done.report.collect()} == {
        1: (9, "updated"), 2: (5, "unchanged"), 3: (5, "conflict"), 4: (5, "unlisted"), 5: (5, "unlisted"),
    }
    assert {r.id: r.price for r in done.books.collect()} == {1: 9, 2: 5, 3: 5, 4: 5, 5: 5}
    assert {r.id: r.reason for r in done.rejected.collect()} == {7: "missing_isbn", 8: "price_out_of_range"}
    again = apply_price_list(done.books, spark.createDataFrame(prices, PRICE_LIST_DDL), "2026-12-01")
    assert again.report.filter("outcome = 'updated'").isEmpty()
