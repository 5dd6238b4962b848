"""List prices, merged publishers, archived orders and signups, by hand-made rows and DuckDB statements."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quire import jobs
from quire.operators import archive, prices, publishers
from quire.plans import signups
from tests.conftest import AS_OF, assert_same_rows, duck
from tests.test_companions import shop


def at(day):
    return dt.datetime.fromisoformat(day)


def test_list_price_in_force_on_the_day(spark):
    # made-up prices: one from the 10th, two that differ from the 20th, one again from March
    listed = [(1, "A-1 ", 5, "2024-01-10"), (2, "a-1", 7, "2024-01-20"), (3, "a-1", 8, "2024-01-20")]
    listed += [(4, "A-1", 9, "2024-03-01"), (5, None, 1, "2020-01-01"), (6, "A-1", None, "2024-01-12"), (7, "b", 3, None)]
    rows = [(i, isbn, price and Decimal(price), day and dt.date.fromisoformat(day)) for i, isbn, price, day in listed]
    days = ["2024-01-09T23:00", "2024-01-10T00:00", "2024-01-19T23:59", "2024-01-20T08:00", "2024-03-02T10:00"]
    t = shop(
        spark,
        books=[(1, "t", "a", None, None, None, "a-1", None), (2, "t", "a", None, None, None, None, None)],
        book_orders=[(i, 1, at(day), None, None) for i, day in enumerate(days)],
        # a copied line, one without quantity, one of an unlisted book, of no order, of no book
        order_lines=[(i, i, 1, 2, 11) for i in range(5)]
        + [(4, 4, 1, 2, 11), (10, 1, 1, None, 50), (11, 1, 2, 1, 60), (12, 99, 1, 1, 1), (13, 1, 99, 1, 1), (14, 2, 1, -1, -4)],
    )
    result = prices.sales_against_list_price(
        t["book_orders"], t["order_lines"], t["books"], spark.createDataFrame(rows, prices.PRICE_LIST_DDL)
    )
    assert sorted(tuple(r) for r in result.collect()) == [
        (dt.date(2024, 1, 1), 7, 3, 18, Decimal("15.00")),
        (dt.date(2024, 3, 1), 1, 1, 11, Decimal("18.00")),
    ]


def test_publishers_merge_once(spark):
    listed = [("NOVA PRESS", "n@x.example", None, "1"), (" Nova Press ", None, None, "2"), ("nova press", "m@x.example", "Road 1", None)]
    listed += [("Nova  Press", None, None, None)]
    t = shop(
        spark,
        publishers=listed,
        books=[(i, "t", "a", None, None, None, None, name) for i, name in enumerate(["nova press", "NOVA PRESS ", "Else ", None])],
        promotions=[(1, " nova press", 1, None), (1, " nova press", 1, None), (1, None, 1, None)],
    )
    merge = publishers.merge_publishers(t["publishers"], t["books"], t["promotions"])
    got = {r["publisher"]: tuple(r)[1:] for r in publishers.publisher_counts(merge).collect()}
    assert got == {
        "nova press": ("Nova Press", "n@x.example", "Road 1", "2", 3, 2, 2),
        "nova  press": ("Nova  Press", None, None, None, 1, 0, 0),
    }
    assert [r["publisher"] for r in merge.books.orderBy("id").collect()] == ["Nova Press", "Nova Press", "Else ", None]
    assert merge.books.columns == t["books"].columns and merge.promotions.count() == 3
    again = publishers.merge_publishers(merge.publishers.select(t["publishers"].columns), merge.books, merge.promotions)
    assert again.publishers.filter("rows_merged > 1").isEmpty() and again.publishers.count() == 2


def old_shop(spark):
    orders = [(1, 1, at("2020-05-01"), None, "Pending"), (2, 1, at("2021-11-30T23:59:59"), None, None)]
    orders += [(3, 1, at("2021-12-01"), None, None), (4, 1, None, None, None)]
    return shop(
        spark,
        book_orders=orders,
        order_lines=[(i * 10, i, 1, 1, 1) for i in (1, 2, 3, 9)] + [(10, 1, 1, 1, 1)],
        payments=[(1, 1, 3, "Card", at("2026-01-01"), 1), (2, 3, 3, "Card", at("2019-01-01"), 1), (3, 9, 3, "Card", None, 1)],
    )


def test_old_orders_move_once_with_all_that_names_them(spark):
    out, t = tempfile.mkdtemp(prefix="run-"), old_shop(spark)
    want = {("book_orders", 2020): (1, 0), ("book_orders", 2021): (1, 1), ("book_orders", None): (0, 1)}
    want |= {("order_lines", 2020): (1, 0), ("order_lines", 2021): (1, 1), ("order_lines", None): (0, 1)}
    want |= {("payments", 2020): (1, 0), ("payments", 2021): (0, 1), ("payments", None): (0, 1)}
    ids = lambda part, name: sorted(r["id"] for r in spark.read.parquet(f"{out}/{part}/{name}").collect())
    for _ in range(2):
        counts = archive.archive_orders(t, out, AS_OF)
        assert {(r[0], r[1]): (r[2], r[3]) for r in counts.collect()} == want
        assert [ids("archive", name) for name in ("book_orders", "order_lines", "payments")] == [[1, 2], [10, 20], [1]]
        assert [ids("shop", name) for name in ("book_orders", "order_lines", "payments")] == [[3, 4], [30, 90], [2, 3]]
    # a year later, from the tables that remained and an old order that arrived late
    remaining = {name: spark.createDataFrame(spark.read.parquet(f"{out}/shop/{name}").collect(), t[name].schema)
                 for name in ("book_orders", "order_lines", "payments")}
    late = spark.createDataFrame([(5, 1, at("2020-06-01"), None, None)], t["book_orders"].schema)
    remaining["book_orders"] = remaining["book_orders"].unionByName(late)
    archive.archive_orders(remaining, out, "2027-12-01 00:00:00")
    assert [ids("archive", name) for name in ("book_orders", "order_lines", "payments")] == [[1, 2, 3, 5], [10, 20, 30], [1, 2]]


@pytest.mark.parametrize(
    ("text", "want"),
    [
        (" 2020-5-07 ", dt.date(2020, 5, 7)),
        ("05/7/2020 23:10:00", dt.date(2020, 5, 7)),
        ("2020-02-30", None),
        ("13/01/2020", None),
        ("0000-00-00", None),
        ("2020-05-07T10:00:00", None),
        ("2020-05-07 10:00", None),
        ("2020-05", None),
        ("20-05-07", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_signup_dates(spark, text, want):
    frame = spark.createDataFrame([(text,)], "written string")
    assert frame.select(signups.parse_signup_date("written")).first()[0] == want


def test_conversion_of_hand_made_buyers(spark):
    written = {1: "2024-01-31", 2: "01/02/2024", 3: "2024-1-5", 4: "unknown", 5: None}
    orders = {1: ["2024-04-30", "2024-01-30"], 2: ["2024-04-02"], 3: ["2024-01-05"], 4: ["2024-01-01"], 9: ["2024-01-09"]}
    t = shop(
        spark,
        buyers=[(i, "n", None, "a", None, day) for i, day in written.items()],
        book_orders=[(i * 10 + j, i, at(day), None, None) for i, days in orders.items() for j, day in enumerate(days)],
    )
    got = signups.signup_conversion_by_month(t).collect()
    # 90 days after 31 January is 30 April; 2 April is 91 days after 2 January
    assert {tuple(r) for r in got} == {(dt.date(2024, 1, 1), 3, 2, 1), (None, 2, 0, 0)}


def test_jobs_match_sql(spark, folder, tables):
    duck(folder).execute(f"CREATE OR REPLACE VIEW price_list AS FROM read_parquet('{folder}/price_list.parquet')")
    assert_same_rows(jobs.sales_against_list_price(spark, folder), folder, prices.SALES_AGAINST_LIST_PRICE_SQL)
    assert_same_rows(jobs.merge_duplicate_publishers(spark, folder), folder, publishers.MERGE_DUPLICATE_PUBLISHERS_SQL)
    assert_same_rows(jobs.signup_conversion_by_month(spark, folder), folder, signups.SIGNUP_CONVERSION_BY_MONTH_SQL)
    assert_same_rows(jobs.archive_old_orders(spark, folder), folder, archive.ARCHIVE_OLD_ORDERS_SQL, as_of=AS_OF)
