"""Orders that weren't paid in time, kept current while orders and payments arrive.

Each micro-batch is reduced to one row per order and stored. These facts only
need the least or greatest value over all batches, so the list doesn't depend
on the order of arrival, and a payment that arrives late takes its order off
the list again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.streaming.incremental import arriving, run_available, store_rows, write_batch

_FACTS = "order_id bigint, buyer_id bigint, order_date timestamp_ntz, paid_date timestamp_ntz, undated boolean"


def overdue_orders(
    spark: SparkSession,
    landing: str,
    output: str,
    as_of: str,
    days: int = 7,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in what has arrived in ``landing``; return the orders overdue at ``as_of``.

    An order is due ``days`` days after its date. It is overdue if that was
    before ``as_of`` and no payment is dated at or before it; a payment without
    a date counts as in time. Returns ``order_id``, ``buyer_id``, ``due_date``
    and ``paid_date``, the earliest payment's date. Stored facts and progress
    are under ``output``; a later run goes on from there.
    """
    limit = {"max_files_per_trigger": max_files_per_trigger}
    date = F.col("payment_date").cast("timestamp_ntz")
    orders = arriving(spark, landing, "book_orders", **limit).select(
        F.col("id").alias("order_id"), "buyer_id", F.col("order_date").cast("timestamp_ntz").alias("order_date")
    )
    payments = arriving(spark, landing, "payments", **limit).select(
        "order_id", date.alias("paid_date"), date.isNull().alias("undated")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_by_order(batch), f"{output}/facts", batch_id)

    run_available(orders.unionByName(payments, allowMissingColumns=True), handle, f"{output}/_checkpoint")
    due = F.col("order_date") + F.make_dt_interval(days=F.lit(days))
    in_time = F.coalesce("undated", F.lit(False)) | F.coalesce(F.col("paid_date") <= F.col("due_date"), F.lit(False))
    return (
        _by_order(store_rows(spark, f"{output}/facts", _FACTS))
        .withColumn("due_date", due)
        .where((F.col("due_date") < F.lit(as_of).cast("timestamp_ntz")) & ~in_time)
        .select("order_id", "buyer_id", "due_date", "paid_date")
    )


def _by_order(rows: DataFrame) -> DataFrame:
    """What is known of each order: payments and orders may come in any batch."""
    return rows.groupBy("order_id").agg(
        F.max("buyer_id").alias("buyer_id"),
        F.max("order_date").alias("order_date"),
        F.min("paid_date").alias("paid_date"),
        F.bool_or("undated").alias("undated"),
    )


# $as_of: the time at which orders are overdue.
OVERDUE_ORDERS_SQL = """
SELECT o.id AS order_id, o.buyer_id, o.order_date + INTERVAL 7 DAY AS due_date, min(p.payment_date) AS paid_date
FROM book_orders o LEFT JOIN payments p ON p.order_id = o.id
WHERE o.order_date + INTERVAL 7 DAY < TIMESTAMP '$as_of'
GROUP BY o.id, o.buyer_id, o.order_date
HAVING COUNT(*) FILTER (p.id IS NOT NULL AND (p.payment_date IS NULL OR p.payment_date <= o.order_date + INTERVAL 7 DAY)) = 0
"""
