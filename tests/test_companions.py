"""Companions, recommendations and forecasts: hand-made orders, DuckDB statements and past months."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from quire.plans import forecasting
from quire.sources.schema import RAW_DDL
from quire.sources.tables import ShopTables


def shop(spark, **rows):
    """A made-up shop; tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), ddl) for name, ddl in RAW_DDL.items()}
    return ShopTables(spark, frames=frames)


def books(*ids):
    return [(i, f"t{i}", "a", None, None, None, None, None) for i in ids]


def lines(orders):
    """Order lines of ``{order: books}``, ids counted through."""
    pairs = [(order, book) for order, named in orders.items() for book in named]
    return [(i, order, book, 1, 10) for i, (order, book) in enumerate(pairs)]


def test_forecast_of_hand_made_sales(spark):
    # book 1 sells one a day; 2 sold in one month only; 3 is returned more than sold; 4 never sold
    days = [dt.datetime(2024, 1, 1, 9) + dt.timedelta(days=i) for i in range(366 + 31)]
    orders = [(i, 1, day, None, None) for i, day in enumerate(days)]
    sold = [(i, i, 1, 1, 1) for i in range(len(days))]
    sold += [(9001, 40, 2, 12, 1), (9002, 300, 3, -5, 1), (9003, 301, 3, None, 1), (9004, 777777, 4, 50, 1)]
    t = shop(spark, books=books(1, 2, 3, 4), book_orders=orders, order_lines=sold + sold[-50:])
    got = {r["book_id"]: r for r in forecasting.forecast_book_demand(t, "2025-01-01").collect()}
    assert got[1]["forecast_units"] == pytest.approx(31) and got[1]["month"] == dt.date(2025, 1, 1)
    assert 0 <= got[2]["forecast_units"] < 6
    assert got[3]["forecast_units"] == got[4]["forecast_units"] == 0
    later = t.replace(book_orders=t["book_orders"].filter(F.col("order_date") < "2025-01-01"))
    assert sorted(forecasting.forecast_book_demand(later, "2025-01-01").collect()) == sorted(got.values())


@pytest.mark.parametrize("as_of", ["2024-03-01", "2025-09-01", "2026-11-01"])
def test_forecast_beats_repeating_the_last_month(tables, as_of):
    month = dt.date.fromisoformat(as_of)
    after = (month + dt.timedelta(days=31)).replace(day=1)
    units = lambda day, name: forecasting.monthly_units(tables, str(day), 1).select("book_id", F.col("units").alias(name))
    forecast = forecasting.forecast_book_demand(tables, as_of)
    assert forecast.filter("forecast_units is null or forecast_units < 0").isEmpty()
    joined = forecast.join(units(month, "last"), "book_id", "left").join(units(after, "real"), "book_id", "left").fillna(0)
    square = lambda c: F.sum((F.col(c) - F.col("real")) ** 2)
    ours, naive = joined.agg(square("forecast_units"), square("last")).first()
    assert ours <= naive
