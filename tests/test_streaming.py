"""Stream jobs: results after all input equal the batch jobs, across stops and re-sent files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quire.operators import changes as C
from quire.plans import reports as R
from quire.sources.tables import open_tables
from quire.streaming import incremental as S
from tests.conftest import rows_of_spark


def same(a, b):
    return rows_of_spark(a) == rows_of_spark(b.select(*a.columns))


def split_into_files(df, landing, name, parts):
    """Write ``df`` as ``parts`` arrival files ``<name>-<i>.parquet`` in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(_arrival_window()))
    for i in range(1, parts + 1):
        piece = ranked.filter(F.col("_part") == i).drop("_part").toArrow()
        pq.write_table(piece, os.path.join(landing, f"{name}-{i:04d}.parquet"))


def _arrival_window():
    from pyspark.sql import Window

    return Window.orderBy(F.monotonically_increasing_id())


@pytest.fixture(scope="module")
def small(spark):
    return open_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_ingest_skips_resent_copies_across_restarts(spark, small):
    landing, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    lines = small["order_lines"]
    half = lines.filter(F.col("id") % 2 == 0)
    rest = lines.filter(F.col("id") % 2 == 1)
    split_into_files(half, landing, "order_lines", 2)
    S.ingest_order_lines(spark, landing, f"{out}/lines", f"{out}/cp")
    split_into_files(rest.unionByName(half.limit(50)), landing, "order_lines-late", 3)
    got = S.ingest_order_lines(spark, landing, f"{out}/lines", f"{out}/cp")
    assert same(got, lines.dropDuplicates(["id"]))
    again = S.ingest_order_lines(spark, landing, f"{out}/lines", f"{out}/cp")
    assert again.count() == got.count()


def test_stock_stream_equals_batch(spark, small):
    landing, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    split_into_files(small["order_lines"], landing, "order_lines", 3)
    got = S.stock_from_order_lines(spark, small["books"], landing, out)
    want = C.apply_orders_to_stock(small["books"], small["order_lines"])
    assert same(got.select("id", "stock"), want.select("id", "stock"))


def test_daily_sales_stream_equals_batch_with_lines_before_orders(spark, small):
    landing, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    split_into_files(small["order_lines"], landing, "order_lines", 2)
    partial = S.daily_sales_stream(spark, landing, out)
    assert partial.count() == 0
    split_into_files(small["book_orders"], landing, "book_orders", 3)
    got = S.daily_sales_stream(spark, landing, out)
    assert same(got, R.daily_sales_summary(small))


def test_review_intake_lowest_id_wins_whatever_arrival(spark, small):
    landing, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    reviews = small["reviews"]
    split_into_files(reviews.orderBy(F.col("id").desc()), landing, "reviews", 3)
    got = S.review_intake(spark, landing, out)
    ruled = C.review_intake_rules(reviews).filter(F.col("_rule").isNull()).drop("_rule")
    want, _ = C.split_duplicate_reviews(ruled)
    assert same(got, want)


def test_payment_validation_stream_equals_batch(spark, small):
    landing, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    allowed = ["Card", "Cash", "Transfer", "Gift Card"]
    split_into_files(small["payments"], landing, "payments", 2)
    got = S.payment_validation(spark, landing, out, allowed)
    want, bad = C.split_payments_by_method(small["payments"], allowed)
    assert same(got, want)
    quarantined = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    assert quarantined.count() == bad.count()
    assert got.count() + quarantined.count() == small["payments"].count()


def test_stream_state_is_kept_per_landing_folder(spark):
    from quire import jobs
    from tests.conftest import data_dir

    for name in ("sf0.001", "odd", "sf0.001"):
        folder = data_dir(name)
        got = jobs.ingest_order_lines_incremental(spark, folder)
        want = open_tables(spark, folder)["order_lines"].dropDuplicates(["id"])
        assert same(got, want)


def test_unseen_ids_look_only_at_earlier_batches(spark):
    """Ids in many blocks; a replayed batch finds the same new rows, and a damaged store is an error."""
    store, ddl = f"{tempfile.mkdtemp(prefix='run-')}/lines", "id bigint, v int"
    ids = [i * S.ID_BLOCK + 5 for i in range(-2, 40)]
    first = spark.createDataFrame([(i, 1) for i in [*ids, None]], ddl)
    second = spark.createDataFrame([(i, 2) for i in [*ids[::2], 7, 7, 8]], ddl)
    assert S.unseen_ids(first, spark, store, ddl, 0).count() == len(ids) + 1
    for _ in range(2):  # the second write is a replay
        S.write_id_batch(first, store, 0)
    for _ in range(2):
        fresh = S.unseen_ids(second, spark, store, ddl, 1)
        assert sorted(r.id for r in fresh.collect()) == [7, 8]
        S.write_id_batch(fresh, store, 1)
    assert S.id_store_rows(spark, store, ddl).count() == len(ids) + 3
    broken = f"{tempfile.mkdtemp(prefix='run-')}/lines"
    os.makedirs(f"{broken}/id_block=0/batch_id=0")
    with open(f"{broken}/id_block=0/batch_id=0/part-0.parquet", "wb") as file:
        file.write(b"not a parquet file")  # made up for the test
    with pytest.raises(Exception, match="parquet"):
        S.unseen_ids(spark.createDataFrame([(5, 1)], ddl), spark, broken, ddl, 1).collect()


def test_backlog_of_files_is_one_batch(spark, small):
    landing, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    split_into_files(small["payments"], landing, "payments", 20)
    S.payment_validation(spark, landing, out, ["Card"])
    assert len([d for d in os.listdir(f"{out}/accepted") if d.startswith("batch_id=")]) == 1
    limited = tempfile.mkdtemp(prefix="run-")
    S.payment_validation(spark, landing, limited, ["Card"], max_files_per_trigger=7)
    assert len([d for d in os.listdir(f"{limited}/accepted") if d.startswith("batch_id=")]) == 3
