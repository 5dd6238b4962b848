"""Change operators and business rules on hand-made rows, plus checks on real exports."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from quire.operators import changes as C
from quire.operators.numbering import KeyViolation, number_rows, verify_dense_key
from quire.plans import reports as R
from quire.sources.schema import RAW_DDL
from quire.sources.tables import ShopTables
from tests.conftest import assert_same_rows

D = decimal.Decimal


def book(i, stock=5, title=None, isbn=None, publisher="Pub", price="10.00"):
    return (i, title or f"t{i}", "a", "Fiction", None if price is None else D(price), stock, isbn, publisher)


def review(i, book_id, rating=5, buyer=1):
    return (i, buyer, book_id, rating, "ok", None)


CASES = [
    ("update_book_stock", lambda t: C.update_book_stock(t["books"]).select("id", "stock"), C.UPDATE_BOOK_STOCK_SQL),
    ("delete_sold_out_books", lambda t: C.delete_sold_out_books(t)[0], C.DELETE_SOLD_OUT_BOOKS_SQL),
    (
        "apply_orders_to_stock",
        lambda t: C.apply_orders_to_stock(t["books"], t["order_lines"]).select("id", "stock"),
        C.APPLY_ORDERS_TO_STOCK_SQL,
    ),
    ("apply_column_defaults", lambda t: C.apply_column_defaults(t["payments"], t["reviews"]), C.APPLY_COLUMN_DEFAULTS_SQL),
    (
        "default_loyalty_points",
        lambda t: C.default_loyalty_points(t["buyer_profiles"]).select("buyer_id", "loyalty_points"),
        C.DEFAULT_LOYALTY_POINTS_SQL,
    ),
    ("reject_duplicate_reviews", lambda t: C.split_duplicate_reviews(t["reviews"])[0], C.REJECT_DUPLICATE_REVIEWS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_change_matches_sql(tables, folder, name, fn, sql):
    assert_same_rows(fn(tables), folder, sql)


def test_validate_payment_methods_matches_sql(tables, folder):
    allowed = ["Card", "Cash", "Transfer", "Gift Card"]
    got = C.validate_payment_methods(tables["payments"], allowed)
    assert_same_rows(
        got, folder, C.VALIDATE_PAYMENT_METHODS_SQL, allowed="'card', 'cash', 'transfer', 'gift card'"
    )


def test_reassign_refuses_when_default_book_goes(spark):
    reviews = spark.createDataFrame([review(1, 7)], RAW_DDL["reviews"])
    with pytest.raises(C.ChangeRefused):
        C.reassign_reviews(reviews, spark.createDataFrame([(3,), (7,)], "id bigint"))
    moved = C.reassign_reviews(reviews, spark.createDataFrame([(7,)], "id bigint"))
    assert [r.book_id for r in moved.collect()] == [3]


def test_cascade_swaps_once_and_refuses_clash(spark):
    books = spark.createDataFrame([book(1), book(2), book(3)], RAW_DDL["books"])
    reviews = spark.createDataFrame([review(10, 1), review(11, 2), review(12, 3)], RAW_DDL["reviews"])
    swap = spark.createDataFrame([(1, 2), (2, 1)], "old_id bigint, new_id bigint")
    _, moved = C.cascade_key_changes(books, reviews, swap)
    assert {r.id: r.book_id for r in moved.collect()} == {10: 2, 11: 1, 12: 3}
    clash = spark.createDataFrame([(1, 3)], "old_id bigint, new_id bigint")
    with pytest.raises(C.ChangeRefused):
        C.cascade_key_changes(books, reviews, clash)


def test_merge_refuses_repeated_source_ids(spark):
    target = spark.createDataFrame([book(1), book(2)], RAW_DDL["books"])
    source = spark.createDataFrame([book(2, stock=9), book(5)], RAW_DDL["books"])
    merged = {r.id: r.stock for r in C.merge_rows(target, source).collect()}
    assert merged == {1: 5, 2: 9, 5: 5}
    with pytest.raises(C.ChangeRefused):
        C.merge_rows(target, source.unionByName(source))


def test_review_updates_are_rejected_inserts_and_deletes_allowed(spark):
    before = spark.createDataFrame([review(1, 1, 5), review(2, 1, None)], RAW_DDL["reviews"])
    after = spark.createDataFrame([review(1, 1, 9), review(3, 1, 4)], RAW_DDL["reviews"])
    kept, changed = C.accept_review_version(before, after)
    assert [(r.id, r.column_name) for r in changed.collect()] == [(1, "rating")]
    assert kept.exceptAll(before).isEmpty()
    ok_after = spark.createDataFrame([review(1, 1, 5), review(2, 1, None), review(4, 2)], RAW_DDL["reviews"])
    kept, changed = C.accept_review_version(before, ok_after)
    assert changed.isEmpty() and kept.count() == 3


def test_insert_batch_rules(spark):
    publishers = spark.createDataFrame([("Pub", "e", "a", "p")], RAW_DDL["publishers"])
    current = spark.createDataFrame([book(1, title="Lantern Road", isbn="55-01")], RAW_DDL["books"])
    batch = spark.createDataFrame(
        [
            book(2, title="lantern road  ", isbn="x2"),  # title taken once folded
            book(3, isbn="55-01"),  # isbn taken
            book(4, isbn="x4", price="10000.00"),  # price beyond decimal(6,2)
            book(5, isbn="x5", publisher="Nobody"),  # unknown publisher
            book(6, isbn="55-06", title="Salt Stairs", publisher="PUB "),
            book(1, isbn="x7", title="Other"),  # id taken
        ],
        RAW_DDL["books"],
    )
    result, rejected = C.insert_books(current, batch, publishers, on_error="quarantine")
    assert sorted(r.id for r in result.collect()) == [1, 6]
    rules = {(r.row_key, r.rule) for r in rejected.collect()}
    assert rules == {
        ("2", "unique_title"),
        ("3", "unique_isbn"),
        ("4", "overflow"),
        ("5", "foreign_key"),
        ("1", "primary_key"),
    }
    all_or_nothing, _ = C.insert_books(current, batch, publishers)
    assert all_or_nothing.count() == 1


def test_insert_rejects_second_missing_isbn(spark):
    publishers = spark.createDataFrame([("Pub", "e", "a", "p")], RAW_DDL["publishers"])
    current = spark.createDataFrame([book(1, isbn=None)], RAW_DDL["books"])
    batch = spark.createDataFrame([book(2, isbn=None)], RAW_DDL["books"])
    result, rejected = C.insert_books(current, batch, publishers, on_error="quarantine")
    assert result.count() == 1 and rejected.first().rule == "unique_isbn"


def test_orders_to_stock_can_go_negative(spark):
    books = spark.createDataFrame([book(1, stock=5), book(2, stock=None), book(3, stock=7)], RAW_DDL["books"])
    lines = spark.createDataFrame(
        [(1, 1, 1, 2, 0), (2, 1, 1, 4, 0), (2, 1, 1, 4, 0), (3, 1, 2, 1, 0), (4, 1, 9, 1, 0)],
        RAW_DDL["order_lines"],
    )
    got = {r.id: r.stock for r in C.apply_orders_to_stock(books, lines).collect()}
    assert got == {1: -1, 2: None, 3: 7}


def test_defaults_fill_only_omitted_values(spark):
    payments = spark.createDataFrame([(1, 1, None, "Card", None, 5)], RAW_DDL["payments"])
    reviews = spark.createDataFrame([(2, 1, None, None, None, None), (3, 1, 8, 0, None, None)], RAW_DDL["reviews"])
    got = {(r.table_name, r.id): (r.book_id, r.rating) for r in C.apply_column_defaults(payments, reviews).collect()}
    assert got == {("payments", 1): (3, None), ("reviews", 2): (3, 5), ("reviews", 3): (8, 0)}


def test_dense_numbering_under_any_partitioning(spark):
    rows = [(i % 7 if i % 5 else None, None if i % 11 == 0 else f"p{i % 3}", i % 4, None) for i in range(500)]
    df = spark.createDataFrame(rows, RAW_DDL["promotions"])
    for parts in (1, 3, 17):
        numbered = number_rows(df.repartition(parts), [F.col(c) for c in df.columns], "promotion_id")
        verify_dense_key(numbered, "promotion_id")
        got = [tuple(r) for r in numbered.orderBy("promotion_id").select(*df.columns).collect()]
        want = sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))
        assert got == want


def test_verify_dense_key_catches_gaps(spark):
    with pytest.raises(KeyViolation):
        verify_dense_key(spark.createDataFrame([(1,), (3,)], "k bigint"), "k")
    with pytest.raises(KeyViolation):
        verify_dense_key(spark.createDataFrame([(1,), (1,)], "k bigint"), "k")


def test_time_shift_keeps_time_and_clamps(spark):
    orders = [
        (1, 1, dt.datetime(2024, 3, 1, 11, 59), D(5), "x"),
        (2, 1, dt.datetime(2024, 3, 1, 12, 0), D(5), "x"),
        (3, 1, dt.datetime(2024, 4, 5), D(5), "x"),
    ]
    buyers = [(1, "a", None, "x", None, "d"), (2, "b", None, "x", None, "d"), (3, "c", None, "x", None, "d")]
    t = ShopTables(spark, None, {
        "book_orders": spark.createDataFrame(orders, RAW_DDL["book_orders"]),
        "buyers": spark.createDataFrame(buyers, RAW_DDL["buyers"]),
    })
    recent = R.recent_orders(t, as_of="2024-03-31 12:00:00")
    assert sorted(r.order_id for r in recent.collect()) == [2, 3]
    last = [
        (1, 1, dt.datetime(2024, 2, 29, 11, 59), D(5), "x"),
        (2, 2, dt.datetime(2024, 2, 29, 12, 0), D(5), "x"),
    ]
    t = t.replace(book_orders=spark.createDataFrame(last, RAW_DDL["book_orders"]))
    inactive = R.inactive_customers(t, as_of="2024-08-31 12:00:00")
    assert sorted(r.id for r in inactive.collect()) == [1, 3]

