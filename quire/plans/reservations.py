"""Sharing out the stock among pending orders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import fold
from quire.plans.common import distinct_lines


def reserve_stock_for_orders(t: Mapping[str, DataFrame]) -> DataFrame:
    """What each line of a pending order gets of its book's stock, first come, first served.

    A line gets what the earlier ones leave. The units asked for earlier are
    the sum of all earlier days, taken over one row per book and day, and of
    the earlier lines of the same day, so no task sorts all lines of a best
    seller. ``order_complete`` tells whether all lines of the order are served.
    """
    pending = t["book_orders"].filter(fold("status") == "pending").select(F.col("id").alias("order_id"), "order_date")
    lines = (
        distinct_lines(t["order_lines"].filter("quantity > 0"))
        .join(pending, "order_id")
        .select(F.col("id").alias("line_id"), "order_id", "book_id", "quantity", "order_date")
        .withColumn("day", F.col("order_date").cast("date"))
    )
    earlier = (Window.unboundedPreceding, -1)
    days = lines.groupBy(F.col("book_id").alias("day_book"), F.col("day").alias("day_date")).agg(
        F.sum("quantity").alias("units")
    )
    days = days.withColumn("days_before", F.sum("units").over(Window.partitionBy("day_book").orderBy("day_date").rowsBetween(*earlier)))
    on_day = Window.partitionBy("book_id", "day").orderBy("order_date", "order_id", "line_id").rowsBetween(*earlier)
    asked = F.coalesce("days_before", F.lit(0)) + F.coalesce(F.sum("quantity").over(on_day), F.lit(0))
    same_day = (F.col("book_id") == F.col("day_book")) & F.col("day").eqNullSafe(F.col("day_date"))
    stock = t["books"].select(F.col("id").alias("stock_book"), "stock")
    left = F.greatest(F.coalesce("stock", F.lit(0)) - F.col("asked"), F.lit(0))
    served = (
        lines.join(days, same_day)
        .withColumn("asked", asked)
        .join(stock, F.col("book_id") == F.col("stock_book"), "left")
        .withColumn("reserved", F.least("quantity", left).cast("int"))
    )
    whole = F.min(F.col("reserved") == F.col("quantity")).over(Window.partitionBy("order_id"))
    return served.select("line_id", "order_id", "book_id", "quantity", "reserved", whole.alias("order_complete"))


RESERVE_STOCK_FOR_ORDERS_SQL = """
WITH asked AS (
    SELECT l.id AS line_id, order_id, book_id, quantity, greatest(COALESCE(stock, 0), 0) AS shelf,
           SUM(quantity) OVER (PARTITION BY book_id ORDER BY order_date, order_id, l.id) AS so_far
    FROM (SELECT DISTINCT ON (id) * FROM order_lines WHERE quantity > 0) l
    JOIN book_orders o ON o.id = order_id AND lower(rtrim(status, ' ')) = 'pending'
    LEFT JOIN books b ON b.id = book_id
), served AS (SELECT *, greatest(least(quantity, shelf - so_far + quantity), 0) AS reserved FROM asked)
SELECT line_id, order_id, book_id, quantity, CAST(reserved AS INT) AS reserved,
       bool_and(reserved = quantity) OVER (PARTITION BY order_id) AS order_complete
FROM served
"""
