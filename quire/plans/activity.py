"""Estimating which buyers will order again soon."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Past periods from which the estimate is learned.
PERIODS = 4
#: Buyers of average behaviour that are added to each group, so that small groups don't go to extremes.
PRIOR = 20


def predict_active_buyers(t: Mapping[str, DataFrame], as_of: str, days: int = 90) -> DataFrame:
    """For each buyer the ``probability`` of an order in the ``days`` days from ``as_of``.

    Buyers are grouped by how many orders they placed and how long ago the last
    one was. Each group's probability is the share of such buyers who ordered
    in the past periods of the same length, judged by what was known before
    each. Only orders before ``as_of`` are looked at.
    """
    start = F.lit(as_of).cast("timestamp_ntz")
    # whole periods before as_of: 0 for the last one
    ago = F.floor(F.timestamp_diff("SECOND", F.col("order_date"), start - F.expr("INTERVAL '1' SECOND")) / (days * 86400))
    orders = t["book_orders"].filter(F.col("order_date") < start).select("buyer_id", ago.cast("int").alias("ago"))
    placed = orders.groupBy("buyer_id", "ago").agg(F.count(F.lit(1)).alias("orders"))
    history = placed.groupBy("buyer_id").agg(F.collect_list(F.struct("ago", "orders")).alias("history"))
    buyers = t["buyers"].select(F.col("id").alias("buyer_id")).join(history, "buyer_id", "left")
    buyers = buyers.withColumn("history", F.coalesce("history", F.array().cast(history.schema["history"].dataType)))

    def group(period: int) -> Column:
        """Orders before a period, by powers of two, and periods since the last one."""
        known = F.filter("history", lambda h: h["ago"] >= period)
        count = F.aggregate(known, F.lit(0).cast("long"), lambda total, h: total + h["orders"])
        last = F.array_min(F.transform(known, lambda h: h["ago"])) - period
        return F.struct(
            F.floor(F.log2(count + 1)).cast("int").alias("volume"),
            F.coalesce(F.least(last, F.lit(8)), F.lit(-1)).alias("since"),
        )

    past = [F.struct(group(i + 1).alias("group"), _ordered_in(i).alias("active")) for i in range(PERIODS)]
    seen = buyers.select(F.explode(F.array(*past)).alias("past")).select("past.*")
    overall = F.coalesce(seen.agg(F.avg("active").alias("share")).scalar(), F.lit(0.0))
    # at most 64 volumes and ten times since the last order
    shares = seen.groupBy("group").agg(F.sum("active").alias("active"), F.count(F.lit(1)).alias("buyers"))
    share = (F.coalesce("active", F.lit(0)) + overall * PRIOR) / (F.coalesce("buyers", F.lit(0)) + PRIOR)
    return (
        buyers.select("buyer_id", group(0).alias("group"))
        .join(F.broadcast(shares), "group", "left")
        .select("buyer_id", share.alias("probability"))
    )


def _ordered_in(period: int) -> Column:
    return F.exists("history", lambda h: h["ago"] == period).cast("int")
