"""Forecasting the demand for books from their monthly sales.

Each book has a series of units a day, month by month, without gaps since its
first order. Exponential smoothing follows it; how quickly it forgets is chosen
for all books of similar sales together, as the setting that would have
forecast their last months best. Repeating the last month is one of the
settings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.plans.common import distinct_lines

#: Weights of the latest month; 1 repeats it.
WEIGHTS = (0.1, 0.2, 0.4, 0.7, 1.0)
#: Months of history that a forecast uses.
HISTORY = 36
#: Latest months on which the weights are compared.
TRIAL = 12


def monthly_units(t: Mapping[str, DataFrame], as_of: str, history: int) -> DataFrame:
    """``book_id, age, units``: units ordered ``age`` months before ``as_of``, for the last ``history`` months."""
    month = F.lit(as_of).cast("date")
    day = F.col("order_date").cast("date")
    age = F.months_between(month, F.trunc(day, "month")).cast("int")
    orders = t["book_orders"].select(F.col("id").alias("order_id"), day.alias("day"), age.alias("age"))
    orders = orders.filter((F.col("day") < month) & (F.col("age") <= history)).select("order_id", "age")
    lines = distinct_lines(t["order_lines"].select("id", "order_id", "book_id", "quantity"))
    return lines.join(orders, "order_id").groupBy("book_id", "age").agg(
        F.sum(F.coalesce("quantity", F.lit(0))).alias("units")
    )


def forecast_book_demand(t: Mapping[str, DataFrame], as_of: str) -> DataFrame:
    """Units of each book expected to be ordered in the month that starts at ``as_of``.

    Only orders before ``as_of`` count. One row per book of the catalogue; books
    without orders in the last ``HISTORY`` months are expected to sell nothing.
    """
    month = F.lit(as_of).cast("date")
    # units a day, so that short months don't look like weak ones
    rate = F.col("units") / F.dayofmonth(F.last_day(F.add_months(month, -F.col("age"))))
    series = (
        monthly_units(t, as_of, HISTORY)
        .groupBy("book_id")
        .agg(
            F.floor(F.log2(F.sum(F.abs("units")) + 1)).alias("volume"),
            F.array(*[F.sum(F.when(F.col("age") == age, rate)) for age in range(HISTORY, 0, -1)]).alias("rates"),
        )
    )
    errors = [F.sum(_smoothed("rates", F.lit(weight))["error"]) for weight in WEIGHTS]
    least = F.least(*[F.col(f"error_{i}") for i in range(len(WEIGHTS))])
    # one row per power of two in units sold, so never more than 64
    chosen = (
        series.groupBy("volume")
        .agg(*[error.alias(f"error_{i}") for i, error in enumerate(errors)])
        .select("volume", F.coalesce(*[F.when(F.col(f"error_{i}") == least, w) for i, w in enumerate(WEIGHTS)]).alias("weight"))
    )
    levels = series.join(F.broadcast(chosen), "volume").select(
        "book_id", _smoothed("rates", F.col("weight"))["level"].alias("level")
    )
    units = F.greatest(F.col("level") * F.dayofmonth(F.last_day(month)), F.lit(0.0))
    return (
        t["books"]
        .join(levels, F.col("id") == F.col("book_id"), "left")
        .select(F.col("id").alias("book_id"), month.alias("month"), F.coalesce(units, F.lit(0.0)).alias("forecast_units"))
    )


def _smoothed(rates: str, weight: Column) -> Column:
    """The smoothed ``level`` after a series, and the squared ``error`` of its forecasts in the trial months.

    A series starts with the first month that has a value; later gaps are months without sales.
    """

    def step(state: Column, rate: Column) -> Column:
        level = state["level"]
        now = F.coalesce(rate, F.when(level.isNotNull(), 0.0))
        return F.struct(
            F.coalesce(level + (now - level) * weight, now).alias("level"),
            (state["error"] + F.coalesce((now - level) * (now - level), F.lit(0.0))).alias("error"),
        )

    start = F.struct(F.lit(None).cast("double").alias("level"), F.lit(0.0).alias("error"))
    before = F.aggregate(F.slice(rates, 1, HISTORY - TRIAL), start, step)["level"]
    return F.aggregate(
        F.slice(rates, HISTORY - TRIAL + 1, TRIAL), F.struct(before.alias("level"), F.lit(0.0).alias("error")), step
    )
