"""Means that truncate as the shop database's integer and decimal arithmetic did.

Spark's ``avg`` returns a double for integers and rounds decimals; the shop's
reports truncate toward zero instead. These helpers turn an already aggregated
sum and count (named columns) into the exact truncated value, so the
aggregation itself stays a plain, partially aggregated ``sum`` and ``count``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_int_mean(total: str, count: str) -> Column:
    """``total / count`` truncated toward zero as an int; null when ``count`` is 0."""
    return F.expr(f"CASE WHEN {count} > 0 THEN CAST({total} div {count} AS INT) END")


def truncated_decimal_mean(total: str, count: str, scale: int = 6) -> Column:
    """``total / count`` truncated toward zero to ``scale`` decimals, as decimal(38, scale).

    The whole part and the remainder are divided separately with integral
    division, so nothing is rounded and no intermediate exceeds the sum itself.
    Null when ``count`` is 0.
    """
    unit = 10**scale
    whole = f"CAST({total} AS DECIMAL(38,0))"
    quotient = f"CAST(({whole} div {count}) AS DECIMAL(38,0))"
    remainder = f"({whole} - {quotient} * {count})"
    fraction = f"CAST((({remainder}) * {unit}) div {count} AS DECIMAL(38,0))"
    return F.expr(
        f"CASE WHEN {count} > 0 THEN "
        f"CAST({quotient} + {fraction} / {unit} AS DECIMAL(38,{scale})) END"
    )
