"""Reservations, estimates of active buyers and erased buyers, by hand-made rows and past periods."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.operators import erasure
from quire.plans import activity, reservations
from tests.conftest import assert_same_rows
from tests.test_companions import shop


def test_stock_goes_to_the_first_orders(spark):
    day = lambda d, h=0: dt.datetime(2026, 1, d, h)
    book = lambda i, stock: (i, "t", "a", None, None, stock, None, None)
    orders = [(7, day(2), "Pending "), (5, day(2), "PENDING"), (9, day(1, 9), "pending"), (3, day(1), "Shipped"), (4, day(3), "Pending")]
    lines = [(70, 7, 1, 4), (50, 5, 1, 3), (51, 5, 2, 1), (90, 9, 1, 2), (30, 3, 1, 99), (40, 4, 1, 1), (41, 4, 8, 1), (42, 4, 1, 0)]
    t = shop(
        spark,
        books=[book(1, 8), book(2, None), book(3, -4)],
        book_orders=[(i, 1, when, None, status) for i, when, status in orders],
        order_lines=[(i, order, named, n, 1) for i, order, named, n in lines + lines[:2]],
    )
    got = {r["line_id"]: (r["reserved"], r["order_complete"]) for r in reservations.reserve_stock_for_orders(t).collect()}
    # 2 for order 9, 3 for order 5, the last 3 for order 7, nothing for order 4
    assert got == {90: (2, True), 50: (3, False), 51: (0, False), 70: (3, False), 40: (0, False), 41: (0, False)}


def test_reservations_match_sql(tables, folder):
    assert_same_rows(reservations.reserve_stock_for_orders(tables), folder, reservations.RESERVE_STOCK_FOR_ORDERS_SQL)


@pytest.mark.parametrize("as_of", ["2024-06-01 00:00:00", "2026-09-01 00:00:00"])
def test_estimates_beat_the_true_share(tables, as_of):
    estimate = activity.predict_active_buyers(tables, as_of)
    assert estimate.count() == tables["buyers"].count()
    start = dt.datetime.fromisoformat(as_of)
    period = F.col("order_date").between(start, start + dt.timedelta(days=90, seconds=-1))
    active = tables["book_orders"].filter(period).select("buyer_id").distinct().withColumn("active", F.lit(1.0))
    rows = estimate.join(active, "buyer_id", "left").fillna(0.0, ["active"])
    assert rows.filter("probability is null or probability < 0 or probability > 1").isEmpty()
    error, share = rows.agg(F.avg((F.col("probability") - F.col("active")) ** 2), F.avg("active")).first()
    assert error <= share * (1 - share)
    before = tables.replace(book_orders=tables["book_orders"].filter(F.col("order_date") < start))
    assert sorted(activity.predict_active_buyers(before, as_of).collect()) == sorted(estimate.collect())


def test_forgotten_buyers_leave_their_orders(spark):
    t = shop(
        spark,
        buyers=[(i, f"n{i}", "e", "a", "1", "2020-01-01") for i in (1, 2)],
        buyer_profiles=[(1, None, None, None, 5), (2, None, None, None, 5), (9, None, None, None, 5)],
        reviews=[(1, 1, 3, 5, "x", None), (2, 2, 3, 5, "x", None), (3, 9, 3, 5, "x", None)],
        promotions=[(3, "p", 1, None), (3, "p", 1, None), (3, "p", None, None), (3, "p", 9, None)],
        book_orders=[(1, 1, None, None, None)],
    )
    # made-up requests: buyer 9 is not in the table
    forgotten = spark.createDataFrame([(1,), (9,)], "buyer_id long")
    assert [tuple(r) for r in erasure.erasure_report(t, forgotten).collect()] == [(1, 1, 1, 2, 1)]
    left = erasure.erase_buyers(t, forgotten)
    assert all(rows.columns == t[name].columns for name, rows in left.items())
    assert sorted(tuple(r) for r in left["buyers"].collect())[0] == (1, "erased", None, "erased", None, "2020-01-01")
    assert left["buyers"].filter("name = 'n2' and email = 'e'").count() == 1
    assert sorted(r["buyer_id"] for r in left["buyer_profiles"].collect()) == [2, 9]
    assert sorted(r["buyer_id"] for r in left["reviews"].collect()) == [2, 9]
    assert sorted(r["buyer_id"] or 0 for r in left["promotions"].collect()) == [0, 0, 0, 9]
    assert [tuple(r) for r in erasure.erasure_report(t.replace(**left), forgotten).collect()] == [(1, 0, 0, 0, 1)]
