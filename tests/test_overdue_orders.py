"""Overdue orders from streams: hand-made arrivals in any order, and the batch statement."""

from __future__ import annotations

import datetime as dt

import pytest

from quire import jobs
from quire.sources.schema import RAW_DDL
from quire.streaming import overdue
from tests.conftest import AS_OF, assert_same_rows


def arrive(spark, landing, name, number, rows):
    """One file of made-up rows, named by column; the others are null."""
    schema = spark.createDataFrame([], RAW_DDL[name]).schema
    values = [tuple(row.get(c) for c in schema.names) for row in rows]
    part = spark.createDataFrame(values, schema).coalesce(1)
    part.toPandas().to_parquet(f"{landing}/{name}-{number}.parquet", index=False, coerce_timestamps="us")


@pytest.mark.parametrize("orders_first", [True, False])
def test_late_payments_take_orders_off_the_list(spark, tmp_path, orders_first):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    day = lambda d, h=0: dt.datetime(2026, 1, d, h)
    orders = [{"id": i, "buyer_id": 10 + i, "order_date": day(1, 9)} for i in (1, 2, 3, 4)]
    orders.append({"id": 5, "buyer_id": 15, "order_date": day(20)})
    paid = lambda i, order, when: {"id": i, "order_id": order, "payment_date": when}
    payments = [paid(1, 1, day(8, 9)), paid(2, 2, day(8, 10)), paid(3, 2, day(9)), paid(4, 77, day(2))]
    batches = [("book_orders", orders), ("payments", payments)]
    for name, rows in batches if orders_first else batches[::-1]:
        arrive(spark, landing, name, 1, rows)
        got = overdue.overdue_orders(spark, str(landing), out, "2026-01-20 00:00:00")
        got = {r["order_id"]: (r["buyer_id"], r["due_date"], r["paid_date"]) for r in got.collect()}
    due = day(8, 9)
    assert got == {2: (12, due, day(8, 10)), 3: (13, due, None), 4: (14, due, None)}
    arrive(spark, landing, "payments", 2, [paid(5, 3, day(3)), paid(6, 4, day(12)), paid(1, 1, day(8, 9))])
    got = overdue.overdue_orders(spark, str(landing), out, "2026-01-20 00:00:00").collect()
    assert sorted((r["order_id"], r["paid_date"]) for r in got) == [(2, day(8, 10)), (4, day(12))]


def test_overdue_orders_match_sql(spark, folder):
    assert_same_rows(jobs.stream_overdue_orders(spark, folder, AS_OF), folder, overdue.OVERDUE_ORDERS_SQL, as_of=AS_OF)
