"""CSV records read by hand-made cases, and a whole import against its DuckDB statement."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quire import jobs
from quire.plans import csv_import as C
from tests.conftest import assert_same_rows, duck

# made-up records of reviews: id, buyer_id, book_id, rating, review_text, review_date
REVIEWS = {
    '1,2,3,4,"one, two",2020-1-9': (1, 2, 3, 4, "one, two", dt.date(2020, 1, 9)),
    '+1, 2 ,3,,"a ""b""\r\nc",': (1, 2, 3, None, 'a "b"\r\nc', None),
    '1,2,3,-4,"",2020-02-29': (1, 2, 3, -4, "", dt.date(2020, 2, 29)),
    '1,2,3,"4", x , 2020-12-31 ': (1, 2, 3, 4, " x ", dt.date(2020, 12, 31)),
    ",,,,,": (None,) * 6,
    "1,2,3,4,x": "fields",
    "1,2,3,4,x,2020-01-01,": "fields",
    "": "fields",
    None: "fields",
    "\n": "fields",
    "1,2,3,4.5,x,": "rating",
    "1,2,3,4.0,x,": "rating",
    "1,2,3,2147483648,x,": "rating",
    '1,2,3,"",x,': "rating",
    "1,2,3, ,x,": "rating",
    "1,2,3,4,x,2021-02-30": "review_date",
    "1,2,3,4,x,2021-02": "review_date",
    "1,2,3,4,x,2021-02-03 10:00:00": "review_date",
    "1,2,3,4,x,03/02/2021": "review_date",
    "1x,2,3,n/a,x,": "id",
}


def test_records_are_typed_or_refused(spark):
    rows = [(i, record) for i, record in enumerate(REVIEWS)]
    frame = spark.createDataFrame(rows, "record_id long, record string")
    got = {r["record_id"]: r for r in C.parse_records(frame, "reviews").collect()}
    for (i, record), want in zip(rows, REVIEWS.values(), strict=True):
        row = got[i]
        assert row["record"] == record
        if want == "fields":
            assert (row["reason"], row["reason_column"]) == ("fields", None)
        elif isinstance(want, str):
            assert (row["reason"], row["reason_column"]) == ("value", want)
        else:
            assert row["reason"] is None and tuple(row)[2:8] == want


@pytest.mark.parametrize(
    ("text", "kind", "want"),
    [
        ("12.5", "decimal(8,2)", Decimal("12.50")),
        (" .5", "decimal(8,2)", Decimal("0.50")),
        ("7.", "decimal(8,2)", Decimal("7.00")),
        ("12,50", "decimal(8,2)", None),
        ("1.234", "decimal(8,2)", None),
        ("1234567", "decimal(8,2)", None),
        ("125.00", "decimal(18,0)", Decimal(125)),
        ("1e3", "decimal(18,0)", None),
        ("2020-1-2 03:04:05", "timestamp_ntz", dt.datetime(2020, 1, 2, 3, 4, 5)),
        ("2020-01-02", "timestamp_ntz", None),
        ("2020-01-02 25:00:00", "timestamp_ntz", None),
        ("9223372036854775808", "bigint", None),
    ],
)
def test_values(spark, text, kind, want):
    assert spark.range(1).select(C.typed_value(F.lit(text), kind)).first()[0] == want


@pytest.fixture(scope="module")
def imported(spark, folder):
    out = tempfile.mkdtemp(prefix="run-")
    return out, jobs.import_csv_exports(spark, folder, out)


def test_import_matches_sql(imported, folder):
    duck(folder).execute(f"CREATE OR REPLACE VIEW csv_records AS FROM read_parquet('{folder}/csv_records.parquet')")
    assert_same_rows(imported[1], folder, C.IMPORT_CSV_EXPORTS_SQL)


def test_every_record_is_accounted_for(spark, imported, folder):
    out, counts = imported
    rows = {r["table_name"]: r for r in counts.collect()}
    assert len(rows) == 10
    records = spark.read.parquet(f"{folder}/csv_records.parquet").groupBy("file").count().collect()
    assert {r["file"]: r["count"] for r in records if r["file"] in rows} == {
        name: r["rows_read"] for name, r in rows.items() if r["rows_read"]
    }
    unreadable = spark.read.parquet(f"{out}/unreadable")
    assert unreadable.count() == sum(r["rows_unreadable"] for r in rows.values())
    assert unreadable.filter("reason is null").isEmpty()


def test_rerun_replaces_and_tables_may_be_missing(spark):
    out = tempfile.mkdtemp(prefix="run-")
    # made-up records of one table and of an unknown one
    rows = [(1, "publishers", "A,a@example.com,x,1"), (2, "publishers", "B,,x"), (3, "Publishers", "?"), (4, None, "")]
    frame = spark.createDataFrame(rows, C.RECORDS_DDL)
    for records, want in ((frame, (2, 1, 1, 0)), (frame.filter("record_id = 1"), (1, 0, 1, 0))):
        counts = {r[0]: tuple(r)[1:] for r in C.import_csv_exports(spark, records, out).collect()}
        assert counts.pop("publishers") == want
        assert set(counts.values()) == {(0, 0, 0, 0)} and len(counts) == 9
