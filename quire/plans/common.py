"""Building blocks shared by the reports and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with re-sent copies removed: one row per line id.

    A repeated id always repeats the whole row, so keeping any one copy is
    exact. The shuffle is on the line id, which is evenly spread, and runs
    before any grouping on skewed keys such as the best-selling book.
    """
    return order_lines.dropDuplicates(["id"])


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with equal ``keys`` together, in as many partitions as the session has for shuffles.

    For steps that hold a partition in memory, many times its shuffled size:
    partitions that Spark shuffles by itself may be merged down to one per core.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_lines_by_order(order_lines: DataFrame) -> DataFrame:
    """Order lines with re-sent copies removed, partitioned by order.

    Copies of a line name the same order, so one shuffle by order id serves
    the removal and whatever joins or sums the lines by order next.
    """
    return dealt_by(order_lines, "order_id").dropDuplicates(["order_id", "id"])


def units_per_book(order_lines: DataFrame) -> DataFrame:
    """``book_id, total_sold, line_count`` over distinct lines.

    total_sold sums non-null quantities (null if all are null). The map-side
    partial aggregate makes the shuffle on book_id at most one row per book
    per task, however skewed the book popularity is.
    """
    return distinct_lines(order_lines).groupBy("book_id").agg(
        F.sum("quantity").alias("total_sold"),
        F.count(F.lit(1)).alias("line_count"),
    )


def lines_per_order(order_lines: DataFrame) -> DataFrame:
    """``order_id, lines_total, units, line_count`` over distinct lines."""
    return distinct_lines_by_order(order_lines).groupBy("order_id").agg(
        F.sum("subtotal").alias("lines_total"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("line_count"),
    )


def payments_per_order(payments: DataFrame) -> DataFrame:
    """``order_id, payment_count, paid``: payments summed per order."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_amount").alias("paid"),
    )
