"""Entry points: one function per job, taking a session and an export folder.

Every function here reads the raw tables of ``folder`` with their declared
schemas and returns the job's result as a DataFrame. Jobs whose purpose
includes writing (loads, changes, publishing, streams) write under the
session's shared work folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import AsOf
from quire.operators import archive, changes, duplicates, integrity, prices, publishers
from quire.operators.numbering import number_rows, verify_dense_key
from quire.plans import (
    activity,
    analytics,
    catalog,
    companions,
    csv_import,
    forecasting,
    loading,
    queries,
    reports,
    reservations,
    signups,
)
from quire.sources.tables import job_folder_for, open_tables, table_path, write_table
from quire.streaming import incremental, overdue

# ---------------------------------------------------------------- reports


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer, order-payment pairs and amount paid."""
    return reports.customer_purchase_summary(open_tables(spark, folder))


def book_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with price and stock."""
    return reports.book_inventory(open_tables(spark, folder))


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order line with buyer, order date and book title."""
    return reports.customer_order_history(open_tables(spark, folder))


def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and amount per folded payment method."""
    return reports.payment_summary(open_tables(spark, folder))


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders without any payment."""
    return reports.unpaid_orders(open_tables(spark, folder))


def top_rated_books(spark: SparkSession, folder: str, min_reviews: int = 4) -> DataFrame:
    """Books with enough reviews and their integer mean rating."""
    return reports.top_rated_books(open_tables(spark, folder), min_reviews=min_reviews)


def recent_orders(
    spark: SparkSession, folder: str, as_of: AsOf = None, days: int = 30
) -> DataFrame:
    """Orders of the last ``days`` days before ``as_of`` (default: now), future ones included."""
    return reports.recent_orders(open_tables(spark, folder), as_of=as_of, days=days)


def book_with_editions(spark: SparkSession, folder: str, min_editions: int = 1) -> DataFrame:
    """Books with at least ``min_editions`` edition rows."""
    return reports.book_with_editions(open_tables(spark, folder), min_editions=min_editions)


def low_stock_books(spark: SparkSession, folder: str, threshold: int = 10) -> DataFrame:
    """Books whose known stock is below ``threshold``."""
    return reports.low_stock_books(open_tables(spark, folder), threshold=threshold)


def book_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Promotions with book, publisher and buyer."""
    return reports.book_promotions(open_tables(spark, folder))


def book_edition_details(spark: SparkSession, folder: str) -> DataFrame:
    """Edition rows with their book's title."""
    return reports.book_edition_details(open_tables(spark, folder))


def most_purchased_books(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per book."""
    return reports.most_purchased_books(open_tables(spark, folder))


def customers_with_no_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers who never ordered."""
    return reports.customers_with_no_orders(open_tables(spark, folder))


def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with lines and line sales per calendar day."""
    return reports.daily_sales_summary(open_tables(spark, folder))


def payment_method_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The payment summary under other column names."""
    return reports.payment_method_stats(open_tables(spark, folder))


def books_never_reviewed(spark: SparkSession, folder: str) -> DataFrame:
    """Books without reviews."""
    return reports.books_never_reviewed(open_tables(spark, folder))


def inactive_customers(
    spark: SparkSession, folder: str, as_of: AsOf = None, months: int = 6
) -> DataFrame:
    """Buyers without orders or whose last order is older than ``months`` months."""
    return reports.inactive_customers(open_tables(spark, folder), as_of=as_of, months=months)


def customers_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer profiles per folded preferred genre."""
    return reports.customers_by_genre(open_tables(spark, folder))


# ---------------------------------------------------------------- queries


def genre_or_bargain_books(
    spark: SparkSession,
    folder: str,
    genre: str = "Dystopian",
    price_below: float = 15,
    stock_above: int = 5,
) -> DataFrame:
    """Books of a genre, or cheap and well stocked."""
    return queries.genre_or_bargain_books(
        open_tables(spark, folder), genre=genre, price_below=price_below, stock_above=stock_above
    )


def customers_with_large_orders(
    spark: SparkSession, folder: str, amount_above: float = 100
) -> DataFrame:
    """Buyers with an order above ``amount_above``."""
    return queries.customers_with_large_orders(open_tables(spark, folder), amount_above=amount_above)


def genre_books_under_price(
    spark: SparkSession, folder: str, genre: str = "Romace", price_below: float = 20
) -> DataFrame:
    """Books of one genre under a price."""
    return queries.genre_books_under_price(
        open_tables(spark, folder), genre=genre, price_below=price_below
    )


def book_times_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines per book, 0 when never ordered."""
    return queries.book_times_ordered(open_tables(spark, folder))


def customer_ids_except_orders(spark: SparkSession, folder: str, order_key: str = "id") -> DataFrame:
    """Buyer ids that are not values of ``book_orders.<order_key>``."""
    return queries.customer_ids_except_orders(open_tables(spark, folder), order_key=order_key)


def books_pricier_than_any(spark: SparkSession, folder: str, genre: str = "Romance") -> DataFrame:
    """Books above at least one price of a genre."""
    return queries.books_pricier_than_any(open_tables(spark, folder), genre=genre)


def books_cheaper_than_all(spark: SparkSession, folder: str, genre: str = "Fiction") -> DataFrame:
    """Books below every price of a genre."""
    return queries.books_cheaper_than_all(open_tables(spark, folder), genre=genre)


def customer_orders_by_status(
    spark: SparkSession, folder: str, status: str = "Delivered"
) -> DataFrame:
    """Orders of one status with their buyer."""
    return queries.customer_orders_by_status(open_tables(spark, folder), status=status)


def small_or_no_orders(spark: SparkSession, folder: str, amount_below: float = 20) -> DataFrame:
    """Small orders with their buyer, plus buyers with no order."""
    return queries.small_or_no_orders(open_tables(spark, folder), amount_below=amount_below)


def cheap_books_with_reviews(spark: SparkSession, folder: str, price_below: float = 25) -> DataFrame:
    """Cheap books with each review, or one padded row."""
    return queries.cheap_books_with_reviews(open_tables(spark, folder), price_below=price_below)


def small_or_unmatched_orders(
    spark: SparkSession, folder: str, amount_below: float = 20
) -> DataFrame:
    """Small orders with or without buyer, plus buyers with no order."""
    return queries.small_or_unmatched_orders(open_tables(spark, folder), amount_below=amount_below)


def repeat_customers(spark: SparkSession, folder: str, min_orders: int = 2) -> DataFrame:
    """Buyers with at least ``min_orders`` dated orders."""
    return queries.repeat_customers(open_tables(spark, folder), min_orders=min_orders)


def repeat_customers_in_orders(
    spark: SparkSession, folder: str, order_key: str = "id", min_orders: int = 2
) -> DataFrame:
    """Repeat buyers whose id also occurs in ``book_orders.<order_key>``."""
    return queries.repeat_customers_in_orders(
        open_tables(spark, folder), order_key=order_key, min_orders=min_orders
    )


def orders_above_average(spark: SparkSession, folder: str) -> DataFrame:
    """Orders above the truncated mean order amount."""
    return queries.orders_above_average(open_tables(spark, folder))


def review_by_id(spark: SparkSession, folder: str, id: int = 1) -> DataFrame:
    """Reviews with one id."""
    return queries.review_by_id(open_tables(spark, folder), id=id)


def scan_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """The promotions table as stored."""
    return queries.scan_promotions(open_tables(spark, folder))


# ---------------------------------------------------------------- analytics


def top_selling_books(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k best-selling books by units, ranked."""
    return analytics.top_selling_books(open_tables(spark, folder), k=k)


def buyer_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units, payments, reviews, last order and genre per buyer."""
    return analytics.buyer_activity_summary(open_tables(spark, folder))


def publisher_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Books, units and sales per folded publisher."""
    return analytics.publisher_sales_summary(open_tables(spark, folder))


def author_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per folded author: books, units sold, sales, review count and truncated mean rating."""
    return analytics.author_sales_summary(open_tables(spark, folder))


def preferred_genre_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per preferred genre of the profiles: those buyers' units, and the share in that genre."""
    return analytics.preferred_genre_share(open_tables(spark, folder))


def buyer_genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: the genre with most of their units, its units, all units, and if it is preferred."""
    return analytics.buyer_genre_affinity(open_tables(spark, folder))


def review_sales_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per book: days from first order to first review, and units sold before the first review."""
    return analytics.review_sales_lag(open_tables(spark, folder))


def sales_by_edition_age(spark: SparkSession, folder: str) -> DataFrame:
    """Units, sales, lines and books by the age of the book's latest edition at the order's year."""
    return analytics.sales_by_edition_age(open_tables(spark, folder))


def payment_methods_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, amount and distinct orders paid per month and folded payment method."""
    return analytics.payment_methods_by_month(open_tables(spark, folder))


def monthly_sales_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Units and sales per month and folded genre."""
    return analytics.monthly_sales_by_genre(open_tables(spark, folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each order classified as unpaid, underpaid, paid or overpaid."""
    return analytics.payment_reconciliation(open_tables(spark, folder))


def order_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose total differs from their lines."""
    return analytics.order_total_mismatch(open_tables(spark, folder))


def approx_daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales with a sketched count of distinct orders."""
    return analytics.approx_daily_sales_summary(open_tables(spark, folder))


def approx_top_selling_books(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Estimated best-selling books from merged heavy-hitter summaries."""
    return analytics.approx_top_selling_books(open_tables(spark, folder), k=k)


def buyer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers by month of first order and the share ordering in each later month."""
    return analytics.buyer_cohort_retention(open_tables(spark, folder))


def publisher_promotion_effect(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Per publisher: units of promoted books sold in the days before and after each promotion."""
    return analytics.publisher_promotion_effect(open_tables(spark, folder), days=days)


def reviews_by_month_and_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Review count and truncated mean rating per month and folded genre."""
    return analytics.reviews_by_month_and_genre(open_tables(spark, folder))


def unpaid_orders_by_age(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Unpaid orders per folded status and age bucket at ``as_of`` (default: now)."""
    return analytics.unpaid_orders_by_age(open_tables(spark, folder), as_of=as_of)


def stock_reorder_list(
    spark: SparkSession, folder: str, threshold: int = 10, days: int = 30, as_of: AsOf = None
) -> DataFrame:
    """Books whose stock after ordered units falls below ``threshold``, with recent units."""
    return analytics.stock_reorder_list(
        open_tables(spark, folder), threshold=threshold, days=days, as_of=as_of
    )


# ---------------------------------------------------------------- integrity


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in required columns, all tables."""
    return integrity.check_not_null(open_tables(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or null primary keys, all keyed tables."""
    return integrity.check_primary_keys(open_tables(spark, folder))


def check_unique_titles_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated folded titles and ISBNs."""
    return integrity.check_unique_titles_isbns(open_tables(spark, folder))


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Overlong text and overflowing prices."""
    return integrity.check_column_types(open_tables(spark, folder))


def check_rating_range(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings outside 0 to 10."""
    return integrity.check_rating_range(open_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Broken references over the schema's thirteen foreign keys."""
    return integrity.check_foreign_keys(open_tables(spark, folder))


def audit_store_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """All checks in one job; writes the violation list and returns counts per table and rule."""
    output = f"{job_folder_for(spark, 'audit_store_integrity', folder)}/violations"
    return integrity.audit_store_integrity(open_tables(spark, folder), output=output)


# ---------------------------------------------------------------- loads


def build_store_database(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load all ten raw exports into validated tables and one quarantine under ``output``.

    ``output`` defaults to the job's folder under the shared work folder.
    Returns rows read, accepted and rejected per table.
    """
    output = output or job_folder_for(spark, "build_store_database", folder)
    return loading.build_store_database(spark, folder, output)


def _load(spark: SparkSession, folder: str, name: str, output: str | None) -> DataFrame:
    """Validate the tables ``name`` refers to for their keys, then load and write ``name`` alone."""
    output = output or job_folder_for(spark, f"load_{name}", folder)
    return loading.load_one(spark, folder, output, name)


def import_csv_exports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load a shop's CSV records into validated tables under ``output``.

    Records that can't be read are kept with the reason, rows that break a rule
    are quarantined. Returns records read, unreadable, accepted and rejected per table.
    """
    records = spark.read.schema(csv_import.RECORDS_DDL).parquet(table_path(folder, "csv_records"))
    output = output or job_folder_for(spark, "import_csv_exports", folder)
    return csv_import.import_csv_exports(spark, records, output)


def load_publishers(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validated publishers; the rest quarantined."""
    return _load(spark, folder, "publishers", output)


def load_books(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validated books (after the publishers they name)."""
    return _load(spark, folder, "books", output)


def load_buyers(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validated buyers."""
    return _load(spark, folder, "buyers", output)


def load_buyer_profiles(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validated buyer profiles (after the buyers)."""
    return _load(spark, folder, "buyer_profiles", output)


def load_book_orders(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validated order headers (after the buyers)."""
    return _load(spark, folder, "book_orders", output)


def load_order_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validated, de-duplicated order lines (after orders and books)."""
    return _load(spark, folder, "order_lines", output)


def load_payments(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validated payments with the default book applied (after orders and books)."""
    return _load(spark, folder, "payments", output)


def load_reviews(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validated reviews, one per buyer and book (after buyers and books)."""
    return _load(spark, folder, "reviews", output)


def load_editions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validated editions (after the books)."""
    return _load(spark, folder, "editions", output)


def load_promotions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validated promotions numbered with a new key (after books, publishers, buyers)."""
    return _load(spark, folder, "promotions", output)


# ---------------------------------------------------------------- changes and rules


def update_book_stock(
    spark: SparkSession, folder: str, book_id: int = 1, change: int = -1
) -> DataFrame:
    """Change one book's stock by ``change``; writes the updated books table."""
    books = changes.update_book_stock(open_tables(spark, folder)["books"], book_id, change)
    written = write_table(books, f"{job_folder_for(spark, 'update_book_stock', folder)}/books")
    return written.select("id", "stock")


def delete_sold_out_books(spark: SparkSession, folder: str) -> DataFrame:
    """Remove unreferenced books with zero stock and move their reviews to book 3.

    Writes the remaining books, the repointed reviews and the blocked books
    with the table that refers to each; returns the remaining books.
    """
    out = job_folder_for(spark, "delete_sold_out_books", folder)
    t = open_tables(spark, folder)
    blocked = write_table(changes.blocked_books(t, changes.sold_out_books(t["books"])), f"{out}/blocked")
    remaining, reviews, _ = changes.delete_sold_out_books(t, blocked)
    write_table(reviews, f"{out}/reviews")
    return write_table(remaining, f"{out}/books")


def apply_orders_to_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Subtract ordered units from stock; writes the books with the new stock."""
    t = open_tables(spark, folder)
    books = changes.apply_orders_to_stock(t["books"], t["order_lines"])
    written = write_table(books, f"{job_folder_for(spark, 'apply_orders_to_stock', folder)}/books")
    return written.select("id", "stock")


def apply_column_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Default book 3 and rating 5 filled into omitted payment and review columns."""
    t = open_tables(spark, folder)
    return changes.apply_column_defaults(t["payments"], t["reviews"])


def default_loyalty_points(spark: SparkSession, folder: str, points: int = 0) -> DataFrame:
    """Profiles without loyalty points get ``points``; writes the profiles."""
    profiles = changes.default_loyalty_points(open_tables(spark, folder)["buyer_profiles"], points)
    written = write_table(profiles, f"{job_folder_for(spark, 'default_loyalty_points', folder)}/buyer_profiles")
    return written.select("buyer_id", "loyalty_points")


def reject_duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """One review per buyer and book (lowest id); later duplicates are quarantined."""
    out = job_folder_for(spark, "reject_duplicate_reviews", folder)
    kept, rejected = changes.split_duplicate_reviews(open_tables(spark, folder)["reviews"])
    write_table(rejected, f"{out}/quarantine")
    return write_table(kept, f"{out}/reviews")


def validate_payment_methods(
    spark: SparkSession, folder: str, allowed: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Payments whose method is not in ``allowed``; they are written to a quarantine."""
    invalid = changes.validate_payment_methods(open_tables(spark, folder)["payments"], list(allowed))
    return write_table(invalid, f"{job_folder_for(spark, 'validate_payment_methods', folder)}/quarantine")


PROMOTION_ORDER = ("book_id", "publisher_name", "buyer_id", "promotion_date")


def backfill_promotion_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number every promotion 1 to N, verify the key, write the promotions with it."""
    promotions = open_tables(spark, folder)["promotions"]
    numbered = number_rows(promotions, [F.col(c) for c in PROMOTION_ORDER], "promotion_id")
    numbered = numbered.select("promotion_id", *PROMOTION_ORDER)
    written = write_table(numbered, f"{job_folder_for(spark, 'backfill_promotion_ids', folder)}/promotions")
    verify_dense_key(written, "promotion_id")
    return written


# ---------------------------------------------------------------- streams
#
# The export folder doubles as the landing folder: each stream reads the files
# of its table that have arrived there (``<table>*.parquet``). Progress is kept
# in the job's checkpoint, so a rerun resumes and only picks up new files.
# ``max_files_per_trigger`` or ``max_bytes_per_trigger`` limit a micro-batch.


def ingest_order_lines_incremental(spark: SparkSession, folder: str, **limits: int) -> DataFrame:
    """Append arriving order-line files to the lines table once per line id."""
    out = job_folder_for(spark, "ingest_order_lines_incremental", folder)
    return incremental.ingest_order_lines(spark, folder, f"{out}/order_lines", f"{out}/_checkpoint", **limits)


def stream_stock_from_order_lines(spark: SparkSession, folder: str, **limits: int) -> DataFrame:
    """Book stock kept current from the order-line stream, each line applied once."""
    out = job_folder_for(spark, "stream_stock_from_order_lines", folder)
    books = open_tables(spark, folder)["books"]
    return incremental.stock_from_order_lines(spark, books, folder, out, **limits).select("id", "stock")


def stream_daily_sales(spark: SparkSession, folder: str, **limits: int) -> DataFrame:
    """The daily sales summary maintained from order and order-line streams."""
    out = job_folder_for(spark, "stream_daily_sales", folder)
    return incremental.daily_sales_stream(spark, folder, out, **limits)


def stream_review_intake(spark: SparkSession, folder: str, **limits: int) -> DataFrame:
    """Reviews accepted from a stream: defaults, rating check, one per buyer and book."""
    out = job_folder_for(spark, "stream_review_intake", folder)
    return incremental.review_intake(spark, folder, out, **limits)


def stream_payment_validation(
    spark: SparkSession, folder: str, allowed: list[str] | tuple[str, ...] = (), **limits: int
) -> DataFrame:
    """Payments accepted from a stream by folded method; the others are quarantined."""
    out = job_folder_for(spark, "stream_payment_validation", folder)
    return incremental.payment_validation(spark, folder, out, list(allowed), **limits)


def stream_overdue_orders(
    spark: SparkSession, folder: str, as_of: str = "2026-12-01 00:00:00", days: int = 7, **limits: int
) -> DataFrame:
    """Orders without a payment in time, from streams of orders and payments."""
    out = job_folder_for(spark, "stream_overdue_orders", folder)
    return overdue.overdue_orders(spark, folder, out, as_of, days, **limits)


def apply_supplier_price_list(spark: SparkSession, folder: str, as_of: str = "2026-12-01") -> DataFrame:
    """Update book prices from the supplier's price list in force on ``as_of``; one row per book.

    Writes the updated books, the rejected prices with their reason and the
    ISBNs with conflicting prices.
    """
    out = job_folder_for(spark, "apply_supplier_price_list", folder)
    listed = spark.read.schema(prices.PRICE_LIST_DDL).parquet(table_path(folder, "price_list"))
    done = prices.apply_price_list(open_tables(spark, folder)["books"], listed, as_of)
    write_table(done.books, f"{out}/books")
    write_table(done.rejected, f"{out}/rejected_prices")
    write_table(done.conflicts, f"{out}/conflicts")
    return write_table(done.report, f"{out}/report")


def sales_against_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, what sold books brought in against the list price in force on each order's day."""
    t = open_tables(spark, folder)
    listed = spark.read.schema(prices.PRICE_LIST_DDL).parquet(table_path(folder, "price_list"))
    return prices.sales_against_list_price(t["book_orders"], t["order_lines"], t["books"], listed)


def merge_duplicate_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Publishers listed under several spellings merged into one row each, with what names them.

    Writes the merged publishers, and books and promotions with the names that stay.
    """
    out = job_folder_for(spark, "merge_duplicate_publishers", folder)
    t = open_tables(spark, folder)
    merge = publishers.merge_publishers(t["publishers"], t["books"], t["promotions"])
    written = [write_table(rows, f"{out}/{name}") for name, rows in merge._asdict().items()]
    return publishers.publisher_counts(publishers.PublisherMerge(*written))


def merge_duplicate_books(spark: SparkSession, folder: str) -> DataFrame:
    """Books listed several times merged into one; per book the id that stays and the references moved.

    Writes the merged books and the five tables that name books.
    """
    out = job_folder_for(spark, "merge_duplicate_books", folder)
    return duplicates.merge_duplicate_books(open_tables(spark, folder), out)


def archive_old_orders(
    spark: SparkSession, folder: str, as_of: str = "2026-12-01 00:00:00", years: int = 5
) -> DataFrame:
    """Orders older than ``years`` years moved to an archive by year, with their lines and payments."""
    out = job_folder_for(spark, "archive_old_orders", folder)
    return archive.archive_orders(open_tables(spark, folder), out, as_of, years)


def signup_conversion_by_month(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Per month of account creation, buyers who ordered within ``days`` days, and before signing up."""
    return signups.signup_conversion_by_month(open_tables(spark, folder), days=days)


def reserve_stock_for_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each line of a pending order gets of its book's stock, first come, first served."""
    return reservations.reserve_stock_for_orders(open_tables(spark, folder))


def predict_active_buyers(
    spark: SparkSession, folder: str, as_of: str = "2026-09-01 00:00:00", days: int = 90
) -> DataFrame:
    """For each buyer the probability of an order in the ``days`` days from ``as_of``."""
    return activity.predict_active_buyers(open_tables(spark, folder), as_of, days)


def buyer_order_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and longest days between consecutive orders per repeat buyer."""
    return analytics.buyer_order_intervals(open_tables(spark, folder))


def books_bought_together(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each book the ``k`` books most often found in the same orders."""
    return companions.books_bought_together(open_tables(spark, folder), k=k)


def recommend_books(spark: SparkSession, folder: str, k: int = 5, companions_each: int = 10) -> DataFrame:
    """For each buyer the ``k`` books that most often share orders with theirs and that they don't have."""
    return companions.recommend_books(open_tables(spark, folder), k=k, companions=companions_each)


def forecast_book_demand(spark: SparkSession, folder: str, as_of: str = "2026-11-01") -> DataFrame:
    """Units of each book expected to be ordered in the month that starts at ``as_of``."""
    return forecasting.forecast_book_demand(open_tables(spark, folder), as_of)


def genre_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Books, units and sales per genre and price band."""
    return analytics.genre_price_bands(open_tables(spark, folder))


# ---------------------------------------------------------------- catalog


def register_store_views(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Register the ten tables and eighteen reports as SQL views; list them."""
    return catalog.register_store_views(spark, open_tables(spark, folder), as_of)


def publish_store_reports(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Write the eighteen reports, each to its own folder; return their row counts."""
    out = job_folder_for(spark, "publish_store_reports", folder)
    return catalog.publish_store_reports(spark, open_tables(spark, folder), out, as_of)
