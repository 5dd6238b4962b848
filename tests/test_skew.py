"""Jobs stay exact when one key holds a third of a table.

The export is derived from the small odd folder: a third of the order lines
name book 17, a third of the orders buyer 11, a third of the reviews the same
(buyer, book) pair, and a third of the promotions are one repeated row.
"""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quire.operators import changes as C
from quire.operators import integrity as I
from quire.operators.numbering import number_rows, verify_dense_key
from quire.plans import analytics as A
from quire.plans import loading as L
from quire.plans import reports as R
from quire.sources.schema import FOREIGN_KEYS, TABLE_NAMES
from quire.sources.tables import open_tables, table_path
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def skewed(spark):
    src = open_tables(spark, data_dir("odd"))
    hot = F.col("id") % 3 == 0
    derived = {
        "order_lines": src["order_lines"].withColumn(
            "book_id", F.when(hot, F.lit(17).cast("bigint")).otherwise(F.col("book_id"))
        ),
        "book_orders": src["book_orders"].withColumn(
            "buyer_id", F.when(hot, F.lit(11).cast("bigint")).otherwise(F.col("buyer_id"))
        ),
        "reviews": src["reviews"]
        .withColumn("book_id", F.when(hot, F.lit(17).cast("bigint")).otherwise(F.col("book_id")))
        .withColumn("buyer_id", F.when(hot, F.lit(11).cast("bigint")).otherwise(F.col("buyer_id"))),
        "promotions": src["promotions"].withColumn("_n", F.monotonically_increasing_id()).select(
            *[
                F.when(F.col("_n") % 3 == 0, F.lit(v)).otherwise(F.col(c)).cast(t).alias(c)
                for c, v, t in (
                    ("book_id", 17, "bigint"),
                    ("publisher_name", "Hot Press", "string"),
                    ("buyer_id", 11, "bigint"),
                    ("promotion_date", "2024-01-01 00:00:00", "timestamp_ntz"),
                )
            ]
        ),
    }
    folder = tempfile.mkdtemp(prefix="run-")
    for name in TABLE_NAMES:
        df = derived.get(name, src[name])
        pq.write_table(df.toArrow(), table_path(folder, name))
    return folder, open_tables(spark, folder)


CASES = [
    ("most_purchased_books", R.most_purchased_books, R.MOST_PURCHASED_BOOKS_SQL),
    ("customer_order_history", R.customer_order_history, R.CUSTOMER_ORDER_HISTORY_SQL),
    ("customer_purchase_summary", R.customer_purchase_summary, R.CUSTOMER_PURCHASE_SUMMARY_SQL),
    ("top_rated_books", R.top_rated_books, R.TOP_RATED_BOOKS_SQL),
    ("customers_with_no_orders", R.customers_with_no_orders, R.CUSTOMERS_WITH_NO_ORDERS_SQL),
    ("books_never_reviewed", R.books_never_reviewed, R.BOOKS_NEVER_REVIEWED_SQL),
    ("book_promotions", R.book_promotions, R.BOOK_PROMOTIONS_SQL),
    ("daily_sales_summary", R.daily_sales_summary, R.DAILY_SALES_SUMMARY_SQL),
    ("monthly_sales_by_genre", A.monthly_sales_by_genre, A.MONTHLY_SALES_BY_GENRE_SQL),
    ("publisher_sales_summary", A.publisher_sales_summary, A.PUBLISHER_SALES_SUMMARY_SQL),
    ("author_sales_summary", A.author_sales_summary, A.AUTHOR_SALES_SUMMARY_SQL),
    ("preferred_genre_share", A.preferred_genre_share, A.PREFERRED_GENRE_SHARE_SQL),
    ("buyer_genre_affinity", A.buyer_genre_affinity, A.BUYER_GENRE_AFFINITY_SQL),
    ("review_sales_lag", A.review_sales_lag, A.REVIEW_SALES_LAG_SQL),
    ("sales_by_edition_age", A.sales_by_edition_age, A.SALES_BY_EDITION_AGE_SQL),
    ("buyer_activity_summary", A.buyer_activity_summary, A.BUYER_ACTIVITY_SUMMARY_SQL),
    ("top_selling_books", A.top_selling_books, A.TOP_SELLING_BOOKS_SQL),
    ("publisher_promotion_effect", A.publisher_promotion_effect, A.PUBLISHER_PROMOTION_EFFECT_SQL),
    ("check_foreign_keys", I.check_foreign_keys, I.CHECK_FOREIGN_KEYS_SQL),
    ("reject_duplicate_reviews", lambda t: C.split_duplicate_reviews(t["reviews"])[0], C.REJECT_DUPLICATE_REVIEWS_SQL),
    (
        "apply_orders_to_stock",
        lambda t: C.apply_orders_to_stock(t["books"], t["order_lines"]).select("id", "stock"),
        C.APPLY_ORDERS_TO_STOCK_SQL,
    ),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_hot_keys_stay_exact(skewed, name, fn, sql):
    folder, t = skewed
    assert_same_rows(fn(t), folder, sql)


def test_numbering_a_hot_repeated_row(skewed):
    _, t = skewed
    promotions = t["promotions"]
    numbered = number_rows(promotions, [F.col(c) for c in promotions.columns], "promotion_id")
    verify_dense_key(numbered, "promotion_id")
    assert numbered.count() == promotions.count()


@pytest.fixture
def shuffled_joins(spark):
    """No join is broadcast and no shuffle partition merged or split."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def default_book_payments(spark):
    """400 made-up payments that all name book 3, one per order."""
    return spark.range(1, 401).selectExpr(
        "id", "id AS order_id", "id % 1 + 3 AS book_id", "'Card' AS payment_method",
        "timestamp_ntz'2024-01-01 00:00:00' AS payment_date", "5 AS payment_amount",
    )


def largest_partition(rows) -> int:
    return max(rows.rdd.glom().map(len).collect())


def test_payments_of_one_book_are_loaded_by_many_tasks(spark, shuffled_joins):
    payments = default_book_payments(spark)
    parents = {"book_orders": payments.select(F.col("order_id").alias("id")), "books": spark.range(3, 4)}
    classified = L.classify("payments", payments, parents)
    assert classified.filter(F.col("_rule").isNull()).count() == 400
    assert largest_partition(classified) < 200


def test_rows_of_one_missing_book_are_found_by_many_tasks(spark, shuffled_joins):
    fk = next(f for f in FOREIGN_KEYS if (f.child, f.column) == ("payments", "book_id"))
    others = I.parent_keys({"books": spark.range(4, 9)}, fk)
    broken = I.broken_references(default_book_payments(spark), others, fk)
    assert broken.count() == 400
    assert largest_partition(broken) < 200
