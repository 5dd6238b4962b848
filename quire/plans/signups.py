"""How soon buyers order after signing up."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TIME = r"( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
#: Accepted dates, spaces at the ends removed, and the order of year, month and day in them.
DATE_FORMATS = {
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME: (1, 2, 3),
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME: (3, 1, 2),
}


def parse_signup_date(column: str) -> Column:
    """Text written as YYYY-MM-DD or MM/DD/YYYY, with or without a time, as a date; else null."""
    text = F.trim(F.col(column))
    dates = []
    for pattern, places in DATE_FORMATS.items():
        parts = F.concat_ws("-", *[F.regexp_extract(text, pattern, place) for place in places])
        dates.append(F.when(text.rlike(pattern), parts.try_cast("date")))
    return F.coalesce(*dates)


def signup_conversion_by_month(t: Mapping[str, DataFrame], days: int = 90) -> DataFrame:
    """Per month of account creation, the buyers who ordered within ``days`` days, and before it.

    Buyers without a readable creation date share the month null. Orders are
    reduced to the days on which a buyer ordered before they meet the buyers.
    """
    buyers = t["buyers"].select(F.col("id").alias("buyer_id"), parse_signup_date("account_creation_date").alias("signup"))
    ordered = t["book_orders"].select("buyer_id", F.col("order_date").cast("date").alias("day")).distinct()
    after = F.datediff("day", "signup")
    per_buyer = (
        buyers.filter("signup is not null")
        .join(ordered, "buyer_id")
        .groupBy("buyer_id")
        .agg(F.max(after.between(0, days)).alias("converted"), F.max(after < 0).alias("before"))
    )
    return (
        buyers.join(per_buyer, "buyer_id", "left")
        .groupBy(F.trunc("signup", "month").alias("signup_month"))
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if("converted").alias("converted"),
            F.count_if("before").alias("ordered_before"),
        )
    )


SIGNUP_CONVERSION_BY_MONTH_SQL = r"""
WITH signups AS (
    SELECT id, trim(account_creation_date, ' ') AS written,
           regexp_extract(written, '^(.*?)( \d\d:\d\d:\d\d)?$', 1) AS day,
           CASE WHEN regexp_full_match(day, '\d{4}-\d{1,2}-\d{1,2}') THEN TRY_CAST(day AS DATE)
                WHEN regexp_full_match(day, '\d{1,2}/\d{1,2}/\d{4}')
                THEN CAST(try_strptime(day, '%m/%d/%Y') AS DATE) END AS signup
    FROM buyers
), marked AS (
    SELECT signup, EXISTS (SELECT 1 FROM book_orders o WHERE o.buyer_id = s.id
                           AND CAST(order_date AS DATE) BETWEEN signup AND signup + 90) AS converted,
           EXISTS (SELECT 1 FROM book_orders o WHERE o.buyer_id = s.id AND CAST(order_date AS DATE) < signup) AS before
    FROM signups s
)
SELECT CAST(date_trunc('month', signup) AS DATE) AS signup_month, COUNT(*) AS buyers,
       COUNT(*) FILTER (converted) AS converted, COUNT(*) FILTER (before) AS ordered_before
FROM marked GROUP BY signup_month
"""
