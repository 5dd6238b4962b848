"""The shop's eighteen standing reports.

Each report takes the shop tables (a mapping from table name to DataFrame, see
:class:`quire.sources.tables.ShopTables`) and returns an unordered DataFrame.
Reports pre-aggregate the large fact tables (order lines, payments, reviews)
on their join key before joining them to a dimension, so the skewed keys of
the shop (a best-selling book, a reseller buyer) meet a map-side partial
aggregate rather than a hot join partition.

Next to each report is DuckDB SQL stating the same result over tables
registered under their raw names; the tests compare the two. ``$as_of`` in the
time-relative statements stands for the reference timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.dates import AsOf, days_before, months_before
from quire.functions.numeric import truncated_int_mean
from quire.functions.text import fold
from quire.plans.common import (
    distinct_lines_by_order,
    lines_per_order,
    payments_per_order,
    units_per_book,
)

Tables = Mapping[str, DataFrame]


def customer_purchase_summary(t: Tables) -> DataFrame:
    """Per buyer, the number of order-payment pairs and the amount paid.

    An order paid in two parts counts twice and an unpaid order once; a buyer
    without orders has 0 pairs and a null amount. Payments are summed per
    order and orders per buyer before the buyer join, so no pair is ever
    materialized.
    """
    per_order = (
        t["book_orders"]
        .select(F.col("id").alias("order_id"), "buyer_id")
        .join(payments_per_order(t["payments"]), "order_id", "left")
    )
    per_buyer = per_order.groupBy("buyer_id").agg(
        F.sum(F.greatest(F.coalesce("payment_count", F.lit(0)), F.lit(1))).alias("pairs"),
        F.sum("paid").alias("spent"),
    )
    buyers = t["buyers"].select(F.col("id").alias("buyer_id"), "name")
    return buyers.join(per_buyer, "buyer_id", "left").select(
        "buyer_id",
        "name",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("total_orders"),
        F.col("spent").cast("bigint").alias("total_spent"),
    )


CUSTOMER_PURCHASE_SUMMARY_SQL = """
SELECT b.id AS buyer_id, b.name,
       CAST(COALESCE(a.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(a.total_spent AS BIGINT) AS total_spent
FROM buyers b
LEFT JOIN (
    SELECT o.buyer_id, COUNT(*) AS total_orders, SUM(p.payment_amount) AS total_spent
    FROM book_orders o LEFT JOIN payments p ON p.order_id = o.id
    GROUP BY o.buyer_id
) a ON a.buyer_id = b.id
"""


def book_inventory(t: Tables) -> DataFrame:
    """The catalogue: every book with title, author, genre, price and stock, as stored."""
    return t["books"].select(
        F.col("id").alias("book_id"), "title", "author", "genre", "price", "stock"
    )


BOOK_INVENTORY_SQL = """
SELECT id AS book_id, title, author, genre, price, stock FROM books
"""


def customer_order_history(t: Tables) -> DataFrame:
    """One row per distinct order line whose order, buyer and book exist."""
    orders = t["book_orders"].select(F.col("id").alias("order_id"), "buyer_id", "order_date")
    buyers = t["buyers"].select(F.col("id").alias("buyer_id"), "name")
    books = t["books"].select(F.col("id").alias("book_id"), F.col("title").alias("book_title"))
    lines = distinct_lines_by_order(t["order_lines"]).select("order_id", "book_id", "quantity", "subtotal")
    return (
        lines.join(orders, "order_id")
        .join(buyers, "buyer_id")
        .join(books, "book_id")
        .select("buyer_id", "name", "order_id", "order_date", "book_title", "quantity", "subtotal")
    )


CUSTOMER_ORDER_HISTORY_SQL = """
SELECT b.id AS buyer_id, b.name, o.id AS order_id, o.order_date,
       bk.title AS book_title, l.quantity, l.subtotal
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN book_orders o ON l.order_id = o.id
JOIN buyers b ON o.buyer_id = b.id
JOIN books bk ON l.book_id = bk.id
"""


def _payments_by_method(payments: DataFrame) -> DataFrame:
    return payments.groupBy(fold("payment_method").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("payment_amount").cast("bigint").alias("total"),
    )


def payment_summary(t: Tables) -> DataFrame:
    """Payments and amount paid per payment method, spellings folded together."""
    return _payments_by_method(t["payments"]).select(
        "payment_method",
        F.col("n").alias("number_of_payments"),
        F.col("total").alias("total_amount"),
    )


PAYMENT_SUMMARY_SQL = """
SELECT lower(rtrim(payment_method, ' ')) AS payment_method,
       COUNT(*) AS number_of_payments,
       CAST(SUM(payment_amount) AS BIGINT) AS total_amount
FROM payments GROUP BY 1
"""


def unpaid_orders(t: Tables) -> DataFrame:
    """Orders with no payment row at all; partly paid orders count as paid."""
    paid = t["payments"].select(F.col("order_id").alias("id")).distinct()
    return (
        t["book_orders"]
        .join(paid, "id", "left_anti")
        .select(F.col("id").alias("order_id"), "buyer_id", "order_date", "total_amount", "status")
    )


UNPAID_ORDERS_SQL = """
SELECT o.id AS order_id, o.buyer_id, o.order_date, o.total_amount, o.status
FROM book_orders o
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.id)
"""


def top_rated_books(t: Tables, min_reviews: int = 4) -> DataFrame:
    """Books with at least ``min_reviews`` reviews and their truncated integer mean rating."""
    per_book = (
        t["reviews"]
        .groupBy("book_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rating_n"),
        )
        .filter(F.col("review_count") >= min_reviews)
    )
    books = t["books"].select(F.col("id").alias("book_id"), "title")
    return books.join(per_book, "book_id").select(
        "book_id",
        "title",
        truncated_int_mean("rating_sum", "rating_n").alias("average_rating"),
        "review_count",
    )


TOP_RATED_BOOKS_SQL = """
SELECT bk.id AS book_id, bk.title,
       CAST(trunc(SUM(r.rating)::DOUBLE / NULLIF(COUNT(r.rating), 0)) AS INTEGER) AS average_rating,
       COUNT(*) AS review_count
FROM books bk JOIN reviews r ON r.book_id = bk.id
GROUP BY bk.id, bk.title
HAVING COUNT(*) >= 4
"""


def recent_orders(t: Tables, as_of: AsOf = None, days: int = 30) -> DataFrame:
    """Orders dated at or after ``as_of`` minus ``days`` days, with the buyer's name.

    There is no upper bound: orders dated after ``as_of`` qualify. The date
    filter is a literal comparison and reaches the Parquet scan.
    """
    orders = t["book_orders"].filter(F.col("order_date") >= days_before(as_of, days))
    buyers = t["buyers"].select(F.col("id").alias("buyer_id"), F.col("name").alias("buyer_name"))
    return orders.join(buyers, "buyer_id").select(
        F.col("id").alias("order_id"),
        "buyer_id",
        "buyer_name",
        "order_date",
        "total_amount",
        "status",
    )


RECENT_ORDERS_SQL = """
SELECT o.id AS order_id, o.buyer_id, b.name AS buyer_name, o.order_date, o.total_amount, o.status
FROM book_orders o JOIN buyers b ON o.buyer_id = b.id
WHERE o.order_date >= TIMESTAMP '$as_of' - INTERVAL 30 DAY
"""


def book_with_editions(t: Tables, min_editions: int = 1) -> DataFrame:
    """Books with at least ``min_editions`` edition rows and their edition count."""
    per_book = (
        t["editions"]
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("edition_count"))
        .filter(F.col("edition_count") >= min_editions)
    )
    books = t["books"].select(F.col("id").alias("book_id"), "title")
    return books.join(per_book, "book_id").select("book_id", "title", "edition_count")


BOOK_WITH_EDITIONS_SQL = """
SELECT bk.id AS book_id, bk.title, COUNT(*) AS edition_count
FROM books bk JOIN editions e ON e.book_id = bk.id
GROUP BY bk.id, bk.title
HAVING COUNT(*) >= 1
"""


def low_stock_books(t: Tables, threshold: int = 10) -> DataFrame:
    """Books whose known stock is below ``threshold``, zero and negative included."""
    return (
        t["books"]
        .filter(F.col("stock").isNotNull() & (F.col("stock") < threshold))
        .select("id", "title", "stock")
    )


LOW_STOCK_BOOKS_SQL = """
SELECT id, title, stock FROM books WHERE stock < 10
"""


def book_promotions(t: Tables) -> DataFrame:
    """Promotions with book title, publisher email and buyer name.

    A promotion missing any of the three links drops out; a publisher name
    matching two publisher rows (after folding) gives two rows.
    """
    books = t["books"].select(F.col("id").alias("book_id"), "title")
    publishers = t["publishers"].select(
        fold("name").alias("publisher_key"), F.col("email").alias("publisher_email")
    )
    buyers = t["buyers"].select(F.col("id").alias("buyer_id"), F.col("name").alias("buyer_name"))
    return (
        t["promotions"]
        .withColumn("publisher_key", fold("publisher_name"))
        .join(books, "book_id")
        .join(publishers, "publisher_key")
        .join(buyers, "buyer_id")
        .select(
            "book_id",
            "title",
            "publisher_name",
            "publisher_email",
            "buyer_id",
            "buyer_name",
            "promotion_date",
        )
    )


BOOK_PROMOTIONS_SQL = """
SELECT p.book_id, bk.title, p.publisher_name, pub.email AS publisher_email,
       p.buyer_id, b.name AS buyer_name, p.promotion_date
FROM promotions p
JOIN books bk ON p.book_id = bk.id
JOIN publishers pub ON lower(rtrim(p.publisher_name, ' ')) = lower(rtrim(pub.name, ' '))
JOIN buyers b ON p.buyer_id = b.id
"""


def book_edition_details(t: Tables) -> DataFrame:
    """Every edition row of an existing book, with the book's title."""
    books = t["books"].select(F.col("id").alias("book_id"), "title")
    return (
        t["editions"]
        .join(books, "book_id")
        .select("book_id", "title", "edition_id", "published_year", "edition_info")
    )


BOOK_EDITION_DETAILS_SQL = """
SELECT e.book_id, bk.title, e.edition_id, e.published_year, e.edition_info
FROM editions e JOIN books bk ON e.book_id = bk.id
"""


def most_purchased_books(t: Tables) -> DataFrame:
    """Units sold per existing book that has at least one line; no order or limit."""
    books = t["books"].select(F.col("id").alias("book_id"), "title")
    return (
        units_per_book(t["order_lines"])
        .join(books, "book_id")
        .select(F.col("book_id").alias("id"), "title", F.col("total_sold").cast("bigint"))
    )


MOST_PURCHASED_BOOKS_SQL = """
SELECT bk.id, bk.title, CAST(SUM(l.quantity) AS BIGINT) AS total_sold
FROM (SELECT DISTINCT * FROM order_lines) l JOIN books bk ON l.book_id = bk.id
GROUP BY bk.id, bk.title
"""


def customers_with_no_orders(t: Tables) -> DataFrame:
    """Buyers who never placed an order."""
    ordered = t["book_orders"].select(F.col("buyer_id").alias("id")).distinct()
    return t["buyers"].join(ordered, "id", "left_anti").select("id", "name", "email")


CUSTOMERS_WITH_NO_ORDERS_SQL = """
SELECT id, name, email FROM buyers b
WHERE NOT EXISTS (SELECT 1 FROM book_orders o WHERE o.buyer_id = b.id)
"""


def daily_sales_summary(t: Tables) -> DataFrame:
    """Per calendar day, orders with lines and the sum of their line subtotals.

    Lines are summed per order first, so each order meets the orders table
    once and the daily count needs no distinct aggregation.
    """
    per_order = lines_per_order(t["order_lines"])
    orders = t["book_orders"].select(
        F.col("id").alias("order_id"), F.to_date("order_date").alias("sale_date")
    )
    return (
        per_order.join(orders, "order_id")
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("lines_total").cast("bigint").alias("total_sales"),
        )
    )


DAILY_SALES_SUMMARY_SQL = """
SELECT CAST(o.order_date AS DATE) AS sale_date,
       COUNT(DISTINCT o.id) AS orders_count,
       CAST(SUM(l.subtotal) AS BIGINT) AS total_sales
FROM (SELECT DISTINCT * FROM order_lines) l JOIN book_orders o ON l.order_id = o.id
GROUP BY 1
"""


def payment_method_stats(t: Tables) -> DataFrame:
    """The payment summary under the names payment_count and total_paid."""
    return _payments_by_method(t["payments"]).select(
        "payment_method",
        F.col("n").alias("payment_count"),
        F.col("total").alias("total_paid"),
    )


PAYMENT_METHOD_STATS_SQL = """
SELECT lower(rtrim(payment_method, ' ')) AS payment_method,
       COUNT(*) AS payment_count,
       CAST(SUM(payment_amount) AS BIGINT) AS total_paid
FROM payments GROUP BY 1
"""


def books_never_reviewed(t: Tables) -> DataFrame:
    """Books that have no review."""
    reviewed = t["reviews"].select(F.col("book_id").alias("id")).distinct()
    return t["books"].join(reviewed, "id", "left_anti").select("id", "title", "author")


BOOKS_NEVER_REVIEWED_SQL = """
SELECT id, title, author FROM books bk
WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.book_id = bk.id)
"""


def inactive_customers(t: Tables, as_of: AsOf = None, months: int = 6) -> DataFrame:
    """Buyers without orders, or whose last order is before ``as_of`` minus ``months`` months."""
    last = t["book_orders"].groupBy("buyer_id").agg(F.max("order_date").alias("last_order_date"))
    buyers = t["buyers"].select("id", "name")
    return (
        buyers.join(last, buyers["id"] == last["buyer_id"], "left")
        .filter(
            F.col("last_order_date").isNull()
            | (F.col("last_order_date") < months_before(as_of, months))
        )
        .select("id", "name", "last_order_date")
    )


INACTIVE_CUSTOMERS_SQL = """
SELECT b.id, b.name, m.last_order_date
FROM buyers b
LEFT JOIN (SELECT buyer_id, MAX(order_date) AS last_order_date FROM book_orders GROUP BY buyer_id) m
  ON m.buyer_id = b.id
WHERE m.last_order_date IS NULL OR m.last_order_date < TIMESTAMP '$as_of' - INTERVAL 6 MONTH
"""


def customers_by_genre(t: Tables) -> DataFrame:
    """Buyer profiles per folded preferred genre; null genres skipped."""
    return (
        t["buyer_profiles"]
        .filter(F.col("preferred_genre").isNotNull())
        .groupBy(fold("preferred_genre").alias("preferred_genre"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


CUSTOMERS_BY_GENRE_SQL = """
SELECT lower(rtrim(preferred_genre, ' ')) AS preferred_genre, COUNT(*) AS customer_count
FROM buyer_profiles WHERE preferred_genre IS NOT NULL GROUP BY 1
"""


# The eighteen reports, by the name under which they are registered and published.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "customer_purchase_summary": customer_purchase_summary,
    "book_inventory": book_inventory,
    "customer_order_history": customer_order_history,
    "payment_summary": payment_summary,
    "unpaid_orders": unpaid_orders,
    "top_rated_books": top_rated_books,
    "recent_orders": recent_orders,
    "book_with_editions": book_with_editions,
    "low_stock_books": low_stock_books,
    "book_promotions": book_promotions,
    "book_edition_details": book_edition_details,
    "most_purchased_books": most_purchased_books,
    "customers_with_no_orders": customers_with_no_orders,
    "daily_sales_summary": daily_sales_summary,
    "payment_method_stats": payment_method_stats,
    "books_never_reviewed": books_never_reviewed,
    "inactive_customers": inactive_customers,
    "customers_by_genre": customers_by_genre,
}

# Reports whose result depends on a reference time.
TIME_RELATIVE_REPORTS = ("recent_orders", "inactive_customers")


def build_report(name: str, t: Tables, as_of: AsOf = None) -> DataFrame:
    """Report ``name`` with its default parameters, at ``as_of`` if time-relative."""
    fn = REPORTS[name]
    if name in TIME_RELATIVE_REPORTS:
        return fn(t, as_of=as_of)
    return fn(t)
