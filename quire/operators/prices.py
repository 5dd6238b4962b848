"""Updating the catalogue from a supplier's dated price list."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import fold
from quire.operators.rows import update_from
from quire.plans.common import distinct_lines
from quire.sources.schema import PRICE_LIMIT

PRICE_LIST_DDL = "id bigint, isbn string, price decimal(8,2), valid_from date"


class PriceUpdate(NamedTuple):
    """The updated books, what happened to each, refused prices with a reason, and ISBNs in conflict."""

    books: DataFrame
    report: DataFrame
    rejected: DataFrame
    conflicts: DataFrame


def judge_prices(prices: DataFrame) -> DataFrame:
    """``prices`` with the ``reason`` for which a price can't be used, null for the others."""
    reason = (
        F.when(F.col("isbn").isNull(), "missing_isbn")
        .when(F.col("price").isNull(), "missing_price")
        .when(F.col("valid_from").isNull(), "missing_date")
        .when(F.abs("price") > F.lit(PRICE_LIMIT).cast("decimal(8,2)"), "price_out_of_range")
    )
    return prices.withColumn("reason", reason)


def dated_prices(judged: DataFrame) -> DataFrame:
    """Per folded ISBN and day, the ``least`` and the ``most`` of the usable prices valid from then."""
    return (
        judged.filter(F.col("reason").isNull())
        .groupBy(fold("isbn").alias("folded_isbn"), "valid_from")
        .agg(F.min("price").alias("least"), F.max("price").alias("most"))
    )


def apply_price_list(books: DataFrame, prices: DataFrame, as_of: str) -> PriceUpdate:
    """Give each book the price in force for its folded ISBN on the day ``as_of``.

    In force are the prices with the latest ``valid_from`` up to that day; if
    they differ, the ISBN is in conflict and its books keep their price. Prices
    without ISBN, amount or date, or too high to store, are rejected.
    """
    judged = judge_prices(prices)
    latest = (
        dated_prices(judged)
        .filter(F.col("valid_from") <= F.lit(as_of).cast("date"))
        .groupBy("folded_isbn")
        .agg(F.max_by(F.struct("least", "most"), "valid_from").alias("now"), F.max("valid_from").alias("valid_from"))
        .select("folded_isbn", "valid_from", "now.*")
    )
    agreed = F.col("least") == F.col("most")
    keyed = books.withColumn("folded_isbn", fold("isbn"))
    updated = update_from(
        keyed, latest.filter(agreed), ["folded_isbn"], {"price": "least"}
    ).drop("folded_isbn")
    new = F.when(agreed, F.col("least")).otherwise(F.col("price"))
    outcome = (
        F.when(F.col("least").isNull(), "unlisted")
        .when(~agreed, "conflict")
        .when(F.col("price").eqNullSafe(F.col("least")), "unchanged")
        .otherwise("updated")
    )
    report = keyed.join(latest, "folded_isbn", "left").select(
        "id", F.col("price").alias("old_price"), new.alias("new_price"), outcome.alias("outcome")
    )
    return PriceUpdate(updated, report, judged.filter(F.col("reason").isNotNull()), latest.filter(~agreed))


def sales_against_list_price(
    orders: DataFrame, order_lines: DataFrame, books: DataFrame, prices: DataFrame
) -> DataFrame:
    """Per month, what sold books brought in against the list price in force on each order's day.

    Lines are first summed per ISBN and day, which bounds the rows of a best
    seller by the days it sold on. Prices and sales then stand in one order by
    day, and each sale takes the last price before it, so no two rows are ever
    multiplied. A day whose prices differ leaves the ISBN without one until the
    next. Only lines whose order and book exist count.
    """
    sold = (
        distinct_lines(order_lines)
        .join(orders.select(F.col("id").alias("order_id"), F.col("order_date").cast("date").alias("day")), "order_id")
        .join(books.select(F.col("id").alias("book_id"), fold("isbn").alias("folded_isbn")), "book_id")
        .groupBy("folded_isbn", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("quantity").alias("counted"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
            F.coalesce(F.sum(F.when(F.col("quantity").isNotNull(), F.col("subtotal"))), F.lit(0)).alias("sales"),
        )
    )
    listed = dated_prices(judge_prices(prices)).select(
        "folded_isbn",
        F.col("valid_from").alias("day"),
        F.struct(F.when(F.col("least") == F.col("most"), F.col("least")).alias("agreed")).alias("change"),
    )
    until_then = (
        Window.partitionBy("folded_isbn")
        .orderBy("day", F.col("change").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    priced = (
        sold.unionByName(listed, allowMissingColumns=True)
        .withColumn("price", F.last("change", ignorenulls=True).over(until_then)["agreed"])
        .filter("lines is not null")
    )
    has_price = F.col("price").isNotNull()
    total = lambda column: F.coalesce(F.sum(F.when(has_price, column)), F.lit(0))
    return priced.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("lines").alias("lines"),
        total(F.col("counted")).alias("priced_lines"),
        total(F.col("sales")).alias("sales"),
        total(F.col("units").cast("decimal(18,0)") * F.col("price")).cast("decimal(38,2)").alias("list_value"),
    )


#: $as_of: the day as a date.
PRICE_LIST_REPORT_SQL = """
WITH usable AS (
    SELECT lower(rtrim(isbn, ' ')) AS isbn, price, valid_from FROM price_list
    WHERE price BETWEEN -9999.99 AND 9999.99 AND valid_from <= DATE '$as_of' AND isbn IS NOT NULL
), last_prices AS (
    SELECT isbn, list(DISTINCT price) AS prices
    FROM (SELECT *, rank() OVER (PARTITION BY isbn ORDER BY valid_from DESC) AS age FROM usable)
    WHERE age = 1 GROUP BY isbn
)
SELECT id, price AS old_price, CASE WHEN len(prices) = 1 THEN prices[1] ELSE price END AS new_price,
       CASE WHEN prices IS NULL THEN 'unlisted' WHEN len(prices) > 1 THEN 'conflict'
            WHEN price = prices[1] THEN 'unchanged' ELSE 'updated' END AS outcome
FROM books LEFT JOIN last_prices p ON p.isbn = lower(rtrim(books.isbn, ' '))
"""

SALES_AGAINST_LIST_PRICE_SQL = """
WITH usable AS (
    SELECT lower(rtrim(isbn, ' ')) AS isbn, valid_from, min(price) AS least, max(price) AS most FROM price_list
    WHERE price BETWEEN -9999.99 AND 9999.99 AND valid_from IS NOT NULL AND isbn IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT CAST(order_date AS DATE) AS day, quantity, subtotal, lower(rtrim(isbn, ' ')) AS isbn
    FROM (SELECT DISTINCT ON (id) * FROM order_lines) l
    JOIN book_orders o ON o.id = l.order_id JOIN books b ON b.id = l.book_id
), priced AS (
    SELECT c.*, CASE WHEN quantity IS NOT NULL AND least = most THEN least END AS price
    FROM counted c ASOF LEFT JOIN usable u ON c.isbn = u.isbn AND c.day >= u.valid_from
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, COUNT(*) AS lines, COUNT(price) AS priced_lines,
       CAST(COALESCE(SUM(subtotal) FILTER (price IS NOT NULL), 0) AS BIGINT) AS sales,
       CAST(COALESCE(SUM(quantity * price), 0) AS DECIMAL(38, 2)) AS list_value
FROM priced GROUP BY month
"""
