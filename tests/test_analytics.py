"""Analytics against DuckDB statements, and the estimates against exact answers."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from quire.plans import analytics as A
from quire.sources.schema import RAW_DDL
from quire.sources.tables import ShopTables
from tests.conftest import AS_OF, assert_same_rows, duck, rows_of_spark

CASES = [
    ("top_selling_books", A.top_selling_books, A.TOP_SELLING_BOOKS_SQL),
    ("buyer_order_intervals", A.buyer_order_intervals, A.BUYER_ORDER_INTERVALS_SQL),
    ("genre_price_bands", A.genre_price_bands, A.GENRE_PRICE_BANDS_SQL),
    ("buyer_activity_summary", A.buyer_activity_summary, A.BUYER_ACTIVITY_SUMMARY_SQL),
    ("publisher_sales_summary", A.publisher_sales_summary, A.PUBLISHER_SALES_SUMMARY_SQL),
    ("author_sales_summary", A.author_sales_summary, A.AUTHOR_SALES_SUMMARY_SQL),
    ("preferred_genre_share", A.preferred_genre_share, A.PREFERRED_GENRE_SHARE_SQL),
    ("payment_methods_by_month", A.payment_methods_by_month, A.PAYMENT_METHODS_BY_MONTH_SQL),
    ("buyer_genre_affinity", A.buyer_genre_affinity, A.BUYER_GENRE_AFFINITY_SQL),
    ("review_sales_lag", A.review_sales_lag, A.REVIEW_SALES_LAG_SQL),
    ("sales_by_edition_age", A.sales_by_edition_age, A.SALES_BY_EDITION_AGE_SQL),
    ("monthly_sales_by_genre", A.monthly_sales_by_genre, A.MONTHLY_SALES_BY_GENRE_SQL),
    ("payment_reconciliation", A.payment_reconciliation, A.PAYMENT_RECONCILIATION_SQL),
    ("order_total_mismatch", A.order_total_mismatch, A.ORDER_TOTAL_MISMATCH_SQL),
    ("reviews_by_month_and_genre", A.reviews_by_month_and_genre, A.REVIEWS_BY_MONTH_AND_GENRE_SQL),
    ("buyer_cohort_retention", A.buyer_cohort_retention, A.BUYER_COHORT_RETENTION_SQL),
    ("publisher_promotion_effect", A.publisher_promotion_effect, A.PUBLISHER_PROMOTION_EFFECT_SQL),
]


def test_unpaid_orders_by_age_matches_sql(tables, folder):
    got = A.unpaid_orders_by_age(tables, as_of=AS_OF)
    assert_same_rows(got, folder, A.UNPAID_ORDERS_BY_AGE_SQL, as_of_date=AS_OF[:10])


def test_stock_reorder_list_matches_sql(tables, folder):
    got = A.stock_reorder_list(tables, as_of=AS_OF)
    assert_same_rows(got, folder, A.STOCK_REORDER_LIST_SQL, as_of=AS_OF)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_analytics_match_sql(tables, folder, name, fn, sql):
    assert_same_rows(fn(tables), folder, sql)


def test_approx_daily_sales_within_five_percent(tables, folder):
    exact = {
        r[0]: (r[1], r[2])
        for r in duck(folder)
        .execute(
            "SELECT CAST(o.order_date AS DATE), COUNT(DISTINCT o.id), SUM(l.subtotal) "
            "FROM (SELECT DISTINCT * FROM order_lines) l JOIN book_orders o ON l.order_id = o.id "
            "GROUP BY 1"
        )
        .fetchall()
    }
    got = A.approx_daily_sales_summary(tables).collect()
    assert len(got) == len(exact)
    for day, approx, total in got:
        n, s = exact[day]
        assert abs(approx - n) <= 0.05 * n
        assert total == s


def test_approx_top_selling_books_within_bounds(tables, folder):
    exact = dict(
        duck(folder)
        .execute(
            "SELECT bk.id, SUM(l.quantity) FROM (SELECT DISTINCT * FROM order_lines) l "
            "JOIN books bk ON bk.id = l.book_id GROUP BY 1 HAVING SUM(l.quantity) IS NOT NULL"
        )
        .fetchall()
    )
    u = sum(exact.values())
    k = 10
    t_k = sorted(exact.values(), reverse=True)[k - 1]
    got = rows_of_spark(A.approx_top_selling_books(tables, k=k))
    ids = {r[0] for r in got}
    assert len(got) <= k
    for book_id, total in exact.items():
        if total > t_k + 0.01 * u:
            assert book_id in ids
    for book_id, _title, est in got:
        assert exact[book_id] >= t_k - 0.01 * u
        assert abs(est - exact[book_id]) <= 0.01 * u


def test_approx_top_selling_books_with_many_books_and_returns(spark):
    """More books than cells, some with negative sums; all rows are made up for the test."""
    books = [(i, f"t{i}", "a", None, Decimal(5), 1, None, "p") for i in range(9000)]
    sold = {i: 4000 - 100 * i if i < 12 else i % 7 - 2 for i in range(9000)}
    lines = [(i, i, book, units, 1) for i, (book, units) in enumerate(sold.items())]
    t = ShopTables(
        spark,
        None,
        {n: spark.createDataFrame(r, RAW_DDL[n]) for n, r in {"books": books, "order_lines": lines}.items()},
    )
    allowed = 0.01 * sum(sold.values())
    got = {r.id: r.est_total_sold for r in A.approx_top_selling_books(t, k=10).collect()}
    assert set(got) == set(range(10))
    assert all(abs(got[i] - sold[i]) <= allowed for i in got)


def test_promotion_effect_window_edges(spark):
    """Units on day d-30 and d+29 count; d-31 and d+30 do not; copies and nulls are skipped."""
    def at(day: int) -> datetime:
        return datetime(2024, 3, 1) + timedelta(days=day)

    ten = Decimal(10)
    orders = [(i, 1, at(day), ten, "Delivered") for i, day in enumerate((-31, -30, -1, 0, 29, 30), 1)]
    orders.append((7, 1, None, ten, "Delivered"))
    quantities = {1: 1, 2: 2, 3: 4, 4: 8, 5: 16, 6: 32, 7: 64}
    lines = [(o * 100 + 1, o, 5, q, q) for o, q in quantities.items()]
    lines.append(lines[0])  # a re-sent copy of a line
    lines.append((901, 3, 6, 1000, 1000))  # another book
    promotions = [
        (5, "Acme Press ", 1, datetime(2024, 3, 1, 15, 30)),
        (5, "acme press", 2, datetime(2024, 3, 1)),  # same event, another buyer
        (5, None, 3, datetime(2024, 3, 1)),
        (None, "Acme Press", 3, datetime(2024, 3, 1)),
        (5, "Other", 4, None),
    ]
    t = {
        "book_orders": spark.createDataFrame(orders, RAW_DDL["book_orders"]),
        "order_lines": spark.createDataFrame(lines, RAW_DDL["order_lines"]),
        "promotions": spark.createDataFrame(promotions, RAW_DDL["promotions"]),
    }
    got = [tuple(r) for r in A.publisher_promotion_effect(t).collect()]
    assert got == [("acme press", 1, 2 + 4, 8 + 16, 8 + 16 - 6)]


def test_author_summary_odd_rows(spark):
    """Folded authors merge, a re-sent book row counts once, unsold books count with zeros."""
    price = Decimal("9.99")
    books = [
        (1, "A", "Ann Lee ", "x", price, 1, "i1", "p"),
        (1, "A", "Ann Lee ", "x", price, 1, "i1", "p"),  # a re-sent copy of a book row
        (2, "B", "ann lee", "x", price, 1, "i2", "p"),
        (3, "C", "Bo", "x", price, 1, "i3", "p"),
        (4, "D", None, "x", price, 1, "i4", "p"),
        (None, "E", "Bo", "x", price, 1, "i5", "p"),
    ]
    lines = [(10, 1, 1, 2, 20), (10, 1, 1, 2, 20), (11, 1, 2, None, 5), (12, 1, 4, 7, 70)]
    reviews = [
        (1, 1, 1, 5, "t", None),
        (2, 2, 2, -4, "t", None),
        (3, 3, 2, None, "t", None),
        (4, 1, 3, None, "t", None),
    ]
    t = {
        "books": spark.createDataFrame(books, RAW_DDL["books"]),
        "order_lines": spark.createDataFrame(lines, RAW_DDL["order_lines"]),
        "reviews": spark.createDataFrame(reviews, RAW_DDL["reviews"]),
    }
    got = sorted(tuple(r) for r in A.author_sales_summary(t).collect())
    assert got == [("ann lee", 2, 2, 25, 3, 0), ("bo", 1, 0, 0, 1, None)]


def test_preferred_genre_share_odd_rows(spark):
    """Repeated profiles and orders count once; folded genres match; unknown books count in totals only."""
    price = Decimal("9.99")
    books = [
        (1, "A", "a", "Fantasy ", price, 1, "i1", "p"),
        (2, "B", "b", "crime", price, 1, "i2", "p"),
    ]
    when = datetime(2024, 1, 1)
    orders = [
        (10, 7, when, Decimal(1), "Delivered"),
        (10, 7, when, Decimal(1), "Delivered"),  # a re-sent copy of an order
        (11, 8, when, Decimal(1), "Delivered"),
    ]
    lines = [
        (1, 10, 1, 3, 3),
        (2, 10, 1, 2, 2),
        (3, 10, 2, 5, 5),
        (4, 10, 99, 10, 10),  # a book not in the catalogue
        (5, 11, 2, None, 1),
        (5, 11, 2, None, 1),
    ]
    profiles = [
        (7, None, "F", "fantasy", 0),
        (7, None, "F", "Fantasy ", 0),  # the same preference, spelled differently
        (8, None, "M", "Crime", 0),
        (9, None, "M", "crime", 0),
        (None, None, "M", "crime", 0),
    ]
    t = {
        "books": spark.createDataFrame(books, RAW_DDL["books"]),
        "book_orders": spark.createDataFrame(orders, RAW_DDL["book_orders"]),
        "order_lines": spark.createDataFrame(lines, RAW_DDL["order_lines"]),
        "buyer_profiles": spark.createDataFrame(profiles, RAW_DDL["buyer_profiles"]),
    }
    got = sorted(tuple(r) for r in A.preferred_genre_share(t).collect())
    assert got == [("crime", 2, 0, 0, 0, None), ("fantasy", 1, 1, 20, 5, 0.25)]


def test_buyer_genre_affinity_ties_and_missing_profiles(spark):
    """Ties go to the first genre name; no profile gives null; unknown books count only in the total."""
    price = Decimal("9.99")
    books = [
        (1, "A", "a", "Mystery", price, 1, "i1", "p"),
        (2, "B", "b", "crime ", price, 1, "i2", "p"),
        (3, "C", "c", "Crime", price, 1, "i3", "p"),
    ]
    when = datetime(2024, 1, 1)
    orders = [(10, 7, when, Decimal(1), "Delivered"), (11, 8, when, Decimal(1), "Delivered"),
              (12, 9, when, Decimal(1), "Delivered")]
    lines = [
        (1, 10, 1, 4, 4),
        (2, 10, 2, 1, 1),
        (3, 10, 3, 3, 3),  # crime: 1 + 3 ties with mystery: 4
        (4, 10, 99, 6, 6),  # a book not in the catalogue
        (5, 11, 1, 2, 2),
        (6, 12, 99, 1, 1),
    ]
    profiles = [(7, None, "F", "Mystery", 0), (7, None, "F", "Crime", 0), (9, None, "M", "Crime", 0)]
    t = {
        "books": spark.createDataFrame(books, RAW_DDL["books"]),
        "book_orders": spark.createDataFrame(orders, RAW_DDL["book_orders"]),
        "order_lines": spark.createDataFrame(lines, RAW_DDL["order_lines"]),
        "buyer_profiles": spark.createDataFrame(profiles, RAW_DDL["buyer_profiles"]),
    }
    got = sorted(tuple(r) for r in A.buyer_genre_affinity(t).collect())
    assert got == [(7, "crime", 4, 14, True), (8, "mystery", 2, 2, None)]


def test_review_sales_lag_edges(spark):
    """Units on the review's own day are not before it; a review before any order gives a negative lag."""
    def order(i: int, day: int) -> tuple:
        return (i, 1, datetime(2024, 1, 1, 18) + timedelta(days=day), Decimal(1), "Delivered")

    orders = [order(1, 0), order(2, 5), order(3, 9), (4, 1, None, Decimal(1), "Delivered")]
    lines = [
        (1, 1, 5, 2, 2),
        (1, 1, 5, 2, 2),  # a re-sent copy of a line
        (2, 2, 5, None, 1),
        (3, 3, 5, 7, 7),
        (4, 4, 5, 100, 100),
        (5, 2, 6, 1, 1),
    ]
    reviews = [
        (1, 1, 5, 3, "t", date(2024, 1, 10)),
        (2, 1, 5, 3, "t", None),
        (3, 1, 6, 3, "t", date(2024, 1, 2)),
        (4, 1, 7, 3, "t", date(2024, 1, 2)),  # a book never ordered
    ]
    t = {
        "book_orders": spark.createDataFrame(orders, RAW_DDL["book_orders"]),
        "order_lines": spark.createDataFrame(lines, RAW_DDL["order_lines"]),
        "reviews": spark.createDataFrame(reviews, RAW_DDL["reviews"]),
    }
    got = sorted(tuple(r) for r in A.review_sales_lag(t).collect())
    assert got == [
        (5, date(2024, 1, 1), date(2024, 1, 10), 9, 2),
        (6, date(2024, 1, 6), date(2024, 1, 2), -4, 0),
    ]


def test_sales_by_edition_age_takes_the_latest_edition_by_the_order_year(spark):
    """An edition of the order's own year is in force (age 0); later editions are not; no edition gives null."""
    def order(i: int, year: int) -> tuple:
        return (i, 1, datetime(year, 6, 1), Decimal(1), "Delivered")

    orders = [order(1, 2010), order(2, 2015), order(3, 2015), order(4, 2001)]
    lines = [(1, 1, 5, 1, 10), (2, 2, 5, 2, 20), (2, 2, 5, 2, 20), (3, 3, 5, 4, 40), (4, 4, 5, 8, 80), (5, 2, 6, 16, 160)]
    editions = [(1, 5, 2005, "2nd"), (2, 5, 2005, "2nd again"), (3, 5, 2015, "3rd"), (4, 5, 2020, "4th")]
    t = {
        "book_orders": spark.createDataFrame(orders, RAW_DDL["book_orders"]),
        "order_lines": spark.createDataFrame(lines, RAW_DDL["order_lines"]),
        "editions": spark.createDataFrame(editions, RAW_DDL["editions"]),
    }
    got = sorted((tuple(r) for r in A.sales_by_edition_age(t).collect()), key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [(0, 6, 60, 2, 1), (5, 1, 10, 1, 1), (None, 24, 240, 2, 2)]
