"""The eighteen reports against their DuckDB statements, on two export folders."""

from __future__ import annotations

import pytest

from quire.plans import reports as R
from tests.conftest import AS_OF, assert_same_rows

CASES = [
    ("customer_purchase_summary", R.customer_purchase_summary, R.CUSTOMER_PURCHASE_SUMMARY_SQL, {}),
    ("book_inventory", R.book_inventory, R.BOOK_INVENTORY_SQL, {}),
    ("customer_order_history", R.customer_order_history, R.CUSTOMER_ORDER_HISTORY_SQL, {}),
    ("payment_summary", R.payment_summary, R.PAYMENT_SUMMARY_SQL, {}),
    ("unpaid_orders", R.unpaid_orders, R.UNPAID_ORDERS_SQL, {}),
    ("top_rated_books", R.top_rated_books, R.TOP_RATED_BOOKS_SQL, {}),
    ("recent_orders", R.recent_orders, R.RECENT_ORDERS_SQL, {"as_of": AS_OF}),
    ("book_with_editions", R.book_with_editions, R.BOOK_WITH_EDITIONS_SQL, {}),
    ("low_stock_books", R.low_stock_books, R.LOW_STOCK_BOOKS_SQL, {}),
    ("book_promotions", R.book_promotions, R.BOOK_PROMOTIONS_SQL, {}),
    ("book_edition_details", R.book_edition_details, R.BOOK_EDITION_DETAILS_SQL, {}),
    ("most_purchased_books", R.most_purchased_books, R.MOST_PURCHASED_BOOKS_SQL, {}),
    ("customers_with_no_orders", R.customers_with_no_orders, R.CUSTOMERS_WITH_NO_ORDERS_SQL, {}),
    ("daily_sales_summary", R.daily_sales_summary, R.DAILY_SALES_SUMMARY_SQL, {}),
    ("payment_method_stats", R.payment_method_stats, R.PAYMENT_METHOD_STATS_SQL, {}),
    ("books_never_reviewed", R.books_never_reviewed, R.BOOKS_NEVER_REVIEWED_SQL, {}),
    ("inactive_customers", R.inactive_customers, R.INACTIVE_CUSTOMERS_SQL, {"as_of": AS_OF}),
    ("customers_by_genre", R.customers_by_genre, R.CUSTOMERS_BY_GENRE_SQL, {}),
]


@pytest.mark.parametrize("name,fn,sql,params", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(tables, folder, name, fn, sql, params):
    df = fn(tables, **params)
    assert_same_rows(df, folder, sql, **params)


def test_every_report_is_listed():
    assert sorted(R.REPORTS) == sorted(c[0] for c in CASES)


def test_report_columns(tables):
    df = R.customer_purchase_summary(tables)
    assert [f.name for f in df.schema] == ["buyer_id", "name", "total_orders", "total_spent"]
    assert [f.dataType.simpleString() for f in df.schema] == ["bigint", "string", "bigint", "bigint"]


def test_payment_method_stats_is_payment_summary_renamed(tables):
    a = R.payment_summary(tables).toDF("payment_method", "payment_count", "total_paid")
    b = R.payment_method_stats(tables)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_no_orders_is_subset_of_inactive(tables):
    never = R.customers_with_no_orders(tables).select("id")
    inactive = R.inactive_customers(tables, as_of=AS_OF).select("id")
    assert never.exceptAll(inactive).isEmpty()
