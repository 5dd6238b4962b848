"""Sales, buyer and payment analytics beyond the standing reports.

All of them aggregate the fact tables on their own key first (lines per order
or per book, payments per order, reviews per buyer) and join the small
aggregates to the dimensions, so a hot book or buyer costs one partially
aggregated row per task instead of a skewed join partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.dates import AsOf, as_of_column, days_before
from quire.functions.numeric import truncated_int_mean
from quire.functions.text import fold
from quire.plans.common import (
    dealt_by,
    distinct_lines,
    distinct_lines_by_order,
    lines_per_order,
    payments_per_order,
    units_per_book,
)

Tables = Mapping[str, DataFrame]


def top_selling_books(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` books with the most units sold, ranked 1 to k (ties by id).

    Units are summed per book with partial aggregation, joined to the books,
    and the top k are taken with a bounded ``orderBy().limit()``, which Spark
    runs as a per-task top-k merged once; only those k rows are ranked.
    """
    books = t["books"].select(F.col("id").alias("book_id"), "title")
    ranked = (
        units_per_book(t["order_lines"])
        .filter(F.col("total_sold").isNotNull())
        .join(books, "book_id")
        .orderBy(F.col("total_sold").desc(), F.col("book_id").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("total_sold").desc(), F.col("book_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.col("book_id").alias("id"),
        "title",
        F.col("total_sold").cast("bigint").alias("total_sold"),
    )


TOP_SELLING_BOOKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY s.total_sold DESC, bk.id) AS INTEGER) AS rank,
       bk.id, bk.title, s.total_sold
FROM (
    SELECT book_id, CAST(SUM(quantity) AS BIGINT) AS total_sold
    FROM (SELECT DISTINCT * FROM order_lines) GROUP BY book_id
) s JOIN books bk ON bk.id = s.book_id
WHERE s.total_sold IS NOT NULL
QUALIFY rank <= 10
"""


def buyer_activity_summary(t: Tables) -> DataFrame:
    """One row per buyer: orders, units bought, amount paid, reviews, last order, genre."""
    orders = t["book_orders"].select(F.col("id").alias("order_id"), "buyer_id", "order_date")
    per_order = (
        orders.join(lines_per_order(t["order_lines"]).select("order_id", "units"), "order_id", "left")
        .join(payments_per_order(t["payments"]).select("order_id", "paid"), "order_id", "left")
    )
    per_buyer = per_order.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("units").alias("units_bought"),
        F.sum("paid").alias("amount_paid"),
        F.max("order_date").alias("last_order_date"),
    )
    reviews = t["reviews"].groupBy("buyer_id").agg(F.count(F.lit(1)).alias("review_count"))
    genres = t["buyer_profiles"].select(
        "buyer_id", fold("preferred_genre").alias("preferred_genre")
    )
    buyers = t["buyers"].select(F.col("id").alias("buyer_id"))
    return (
        buyers.join(per_buyer, "buyer_id", "left")
        .join(reviews, "buyer_id", "left")
        .join(genres, "buyer_id", "left")
        .select(
            "buyer_id",
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
            F.coalesce("units_bought", F.lit(0)).cast("bigint").alias("units_bought"),
            F.col("amount_paid").cast("bigint").alias("amount_paid"),
            F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
            "last_order_date",
            "preferred_genre",
        )
    )


BUYER_ACTIVITY_SUMMARY_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
o AS (
    SELECT buyer_id, COUNT(*) AS order_count, MAX(order_date) AS last_order_date
    FROM book_orders GROUP BY buyer_id
),
u AS (
    SELECT o.buyer_id, SUM(l.quantity) AS units
    FROM lines l JOIN book_orders o ON l.order_id = o.id GROUP BY o.buyer_id
),
p AS (
    SELECT o.buyer_id, SUM(p.payment_amount) AS paid
    FROM payments p JOIN book_orders o ON p.order_id = o.id GROUP BY o.buyer_id
),
r AS (SELECT buyer_id, COUNT(*) AS review_count FROM reviews GROUP BY buyer_id)
SELECT b.id AS buyer_id,
       CAST(COALESCE(o.order_count, 0) AS BIGINT) AS order_count,
       CAST(COALESCE(u.units, 0) AS BIGINT) AS units_bought,
       CAST(p.paid AS BIGINT) AS amount_paid,
       CAST(COALESCE(r.review_count, 0) AS BIGINT) AS review_count,
       o.last_order_date,
       lower(rtrim(bp.preferred_genre, ' ')) AS preferred_genre
FROM buyers b
LEFT JOIN o ON o.buyer_id = b.id
LEFT JOIN u ON u.buyer_id = b.id
LEFT JOIN p ON p.buyer_id = b.id
LEFT JOIN r ON r.buyer_id = b.id
LEFT JOIN buyer_profiles bp ON bp.buyer_id = b.id
"""


def publisher_sales_summary(t: Tables) -> DataFrame:
    """Per folded publisher name: its books, units sold and sales from order lines."""
    per_book = units_and_sales_per_book(t["order_lines"])
    books = t["books"].select(F.col("id").alias("book_id"), fold("publisher").alias("publisher"))
    per_publisher = (
        books.join(per_book, "book_id", "left")
        .groupBy("publisher")
        .agg(
            F.count(F.lit(1)).alias("book_count"),
            F.sum("units").alias("units_sold"),
            F.sum("sales").alias("total_sales"),
        )
    )
    names = t["publishers"].select(fold("name").alias("publisher")).distinct()
    return names.join(per_publisher, "publisher", "left").select(
        "publisher",
        F.coalesce("book_count", F.lit(0)).cast("bigint").alias("book_count"),
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("total_sales", F.lit(0)).cast("bigint").alias("total_sales"),
    )


def author_sales_summary(t: Tables) -> DataFrame:
    """Per folded author: their books, units sold, sales, reviews and mean rating.

    A book counts for an author once per distinct (id, folded author) pair,
    so a re-sent book row is not counted twice; books without an id or an
    author are left out. Units and sales come from distinct order lines,
    reviews are counted as given and the mean is the truncated integer mean of
    their non-null ratings. Lines and reviews are aggregated per book first,
    so a prolific author or a best seller is one row per book at the join.
    """
    per_book = units_and_sales_per_book(t["order_lines"])
    reviews = t["reviews"].groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
    )
    authors = (
        t["books"]
        .select(F.col("id").alias("book_id"), fold("author").alias("author"))
        .filter(F.col("book_id").isNotNull() & F.col("author").isNotNull())
        .distinct()
    )
    return (
        authors.join(per_book, "book_id", "left")
        .join(reviews, "book_id", "left")
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("book_count"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_sold"),
            F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("total_sales"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("review_count"),
            F.sum("rating_sum").alias("rating_sum"),
            F.sum("rating_n").alias("rating_n"),
        )
        .select(
            "author",
            "book_count",
            "units_sold",
            "total_sales",
            "review_count",
            truncated_int_mean("rating_sum", "rating_n").alias("average_rating"),
        )
    )


AUTHOR_SALES_SUMMARY_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
per_book AS (
    SELECT book_id, SUM(quantity) AS units, SUM(subtotal) AS sales FROM lines GROUP BY book_id
),
rev AS (
    SELECT book_id, COUNT(*) AS n, SUM(rating) AS rs, COUNT(rating) AS rn
    FROM reviews GROUP BY book_id
),
authors AS (
    SELECT DISTINCT id AS book_id, lower(rtrim(author, ' ')) AS author
    FROM books WHERE id IS NOT NULL AND author IS NOT NULL
)
SELECT a.author,
       CAST(COUNT(*) AS BIGINT) AS book_count,
       CAST(COALESCE(SUM(pb.units), 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(SUM(pb.sales), 0) AS BIGINT) AS total_sales,
       CAST(COALESCE(SUM(r.n), 0) AS BIGINT) AS review_count,
       CAST(trunc(SUM(r.rs)::DOUBLE / NULLIF(SUM(r.rn), 0)) AS INTEGER) AS average_rating
FROM authors a
LEFT JOIN per_book pb ON pb.book_id = a.book_id
LEFT JOIN rev r ON r.book_id = a.book_id
GROUP BY a.author
"""


def units_per_buyer_book(t: Tables) -> DataFrame:
    """``buyer_id, book_id, units``: non-null quantities of distinct lines per buyer and book.

    Lines without a book are left out. Each distinct (order id, buyer) pair
    credits the order's lines to that buyer. Lines are summed per (order,
    book) before the order join, so a huge order is one row per book, and
    then per (buyer, book). Both the per-buyer totals and the per-genre sums
    read this same plan, so Spark shuffles the lines once and reuses it.
    """
    orders = (
        t["book_orders"]
        .select(F.col("id").alias("order_id"), "buyer_id")
        .filter(F.col("order_id").isNotNull() & F.col("buyer_id").isNotNull())
        .distinct()
    )
    per_order_book = (
        distinct_lines_by_order(t["order_lines"])
        .filter(F.col("quantity").isNotNull() & F.col("book_id").isNotNull())
        .groupBy("order_id", "book_id")
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        per_order_book.join(orders, "order_id")
        .groupBy("buyer_id", "book_id")
        .agg(F.sum("units").alias("units"))
    )


def book_genres(t: Tables) -> DataFrame:
    """Distinct ``book_id, genre`` (folded) pairs of the books with an id and a genre."""
    return (
        t["books"]
        .select(F.col("id").alias("book_id"), fold("genre").alias("genre"))
        .filter(F.col("book_id").isNotNull() & F.col("genre").isNotNull())
        .distinct()
    )


def preferred_genres(t: Tables) -> DataFrame:
    """Distinct ``buyer_id, genre`` (folded preferred genre) pairs of the buyer profiles."""
    return (
        t["buyer_profiles"]
        .select("buyer_id", fold("preferred_genre").alias("genre"))
        .filter(F.col("buyer_id").isNotNull() & F.col("genre").isNotNull())
        .distinct()
    )


def preferred_genre_share(t: Tables) -> DataFrame:
    """Per folded preferred genre of the buyer profiles: how much of what those buyers buy is in it.

    A buyer counts once per distinct (buyer, folded preferred genre) pair.
    Units are those of :func:`units_per_buyer_book` (lines naming a book); a line counts in a genre
    when its book's folded genre is that genre. Returns the buyers, those with
    any counted unit, their units, their units in the preferred genre and the
    share (null when they bought no units in total). Units are summed per
    (buyer, book) before the book join, so a reseller buyer is one row per book.
    """
    per_buyer_book = units_per_buyer_book(t)
    totals = per_buyer_book.groupBy("buyer_id").agg(F.sum("units").alias("units_total"))
    per_buyer_genre = (
        per_buyer_book.join(book_genres(t), "book_id")
        .groupBy("buyer_id", "genre")
        .agg(F.sum("units").alias("units_in_genre"))
    )
    return (
        preferred_genres(t)
        .join(totals, "buyer_id", "left")
        .join(per_buyer_genre, ["buyer_id", "genre"], "left")
        .groupBy(F.col("genre").alias("preferred_genre"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("buyers"),
            F.count("units_total").cast("bigint").alias("buyers_ordering"),
            F.coalesce(F.sum("units_total"), F.lit(0)).cast("bigint").alias("units_bought"),
            F.coalesce(F.sum("units_in_genre"), F.lit(0)).cast("bigint").alias("units_in_preferred_genre"),
        )
        .withColumn(
            "preferred_share",
            F.when(
                F.col("units_bought") != 0,
                F.col("units_in_preferred_genre").cast("double") / F.col("units_bought").cast("double"),
            ),
        )
    )


PREFERRED_GENRE_SHARE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
ord AS (
    SELECT DISTINCT id, buyer_id FROM book_orders WHERE id IS NOT NULL AND buyer_id IS NOT NULL
),
bb AS (
    SELECT o.buyer_id, l.book_id, SUM(l.quantity) AS units
    FROM lines l JOIN ord o ON l.order_id = o.id
    WHERE l.quantity IS NOT NULL AND l.book_id IS NOT NULL
    GROUP BY o.buyer_id, l.book_id
),
tot AS (SELECT buyer_id, SUM(units) AS units FROM bb GROUP BY buyer_id),
bg AS (
    SELECT DISTINCT id, lower(rtrim(genre, ' ')) AS genre
    FROM books WHERE id IS NOT NULL AND genre IS NOT NULL
),
gu AS (
    SELECT bb.buyer_id, bg.genre, SUM(bb.units) AS units
    FROM bb JOIN bg ON bg.id = bb.book_id GROUP BY bb.buyer_id, bg.genre
),
pref AS (
    SELECT DISTINCT buyer_id, lower(rtrim(preferred_genre, ' ')) AS genre
    FROM buyer_profiles WHERE buyer_id IS NOT NULL AND preferred_genre IS NOT NULL
),
agg AS (
    SELECT p.genre AS preferred_genre,
           CAST(COUNT(*) AS BIGINT) AS buyers,
           CAST(COUNT(t.units) AS BIGINT) AS buyers_ordering,
           CAST(COALESCE(SUM(t.units), 0) AS BIGINT) AS units_bought,
           CAST(COALESCE(SUM(g.units), 0) AS BIGINT) AS units_in_preferred_genre
    FROM pref p
    LEFT JOIN tot t ON t.buyer_id = p.buyer_id
    LEFT JOIN gu g ON g.buyer_id = p.buyer_id AND g.genre = p.genre
    GROUP BY p.genre
)
SELECT *,
       CASE WHEN units_bought <> 0
            THEN CAST(units_in_preferred_genre AS DOUBLE) / CAST(units_bought AS DOUBLE) END
           AS preferred_share
FROM agg
"""


def buyer_genre_affinity(t: Tables) -> DataFrame:
    """Per buyer: the folded genre holding most of their units, against their stated preference.

    Units are those of :func:`units_per_buyer_book`, on books with a known
    genre; the top genre is the one with the most units, ties going to the
    first genre name. Returns the top genre and its units, all the buyer's
    units (any book) and whether a profile of the buyer prefers the top genre
    (null when the buyer has no profile with a genre). Buyers with no unit in
    a known genre are left out.

    The top genre is a ``min`` over (negated units, genre) per buyer, an
    aggregate that Spark partially aggregates, rather than a ranking window.
    """
    per_buyer_book = units_per_buyer_book(t)
    totals = per_buyer_book.groupBy("buyer_id").agg(F.sum("units").alias("units_bought"))
    top = (
        per_buyer_book.join(book_genres(t), "book_id")
        .groupBy("buyer_id", "genre")
        .agg(F.sum("units").alias("units"))
        .groupBy("buyer_id")
        .agg(F.min(F.struct((-F.col("units")).alias("neg"), F.col("genre"))).alias("_top"))
        .select(
            "buyer_id",
            F.col("_top.genre").alias("top_genre"),
            (-F.col("_top.neg")).alias("top_genre_units"),
        )
    )
    preferences = preferred_genres(t)
    profiled = preferences.select("buyer_id").distinct().withColumn("_profiled", F.lit(True))
    matched = preferences.select(
        "buyer_id", F.col("genre").alias("top_genre"), F.lit(True).alias("_matched")
    )
    return (
        top.join(totals, "buyer_id")
        .join(profiled, "buyer_id", "left")
        .join(matched, ["buyer_id", "top_genre"], "left")
        .select(
            "buyer_id",
            "top_genre",
            F.col("top_genre_units").cast("bigint").alias("top_genre_units"),
            F.col("units_bought").cast("bigint").alias("units_bought"),
            F.when(F.col("_profiled").isNotNull(), F.col("_matched").isNotNull()).alias(
                "prefers_top_genre"
            ),
        )
    )


BUYER_GENRE_AFFINITY_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
ord AS (
    SELECT DISTINCT id, buyer_id FROM book_orders WHERE id IS NOT NULL AND buyer_id IS NOT NULL
),
bb AS (
    SELECT o.buyer_id, l.book_id, SUM(l.quantity) AS units
    FROM lines l JOIN ord o ON l.order_id = o.id
    WHERE l.quantity IS NOT NULL AND l.book_id IS NOT NULL
    GROUP BY o.buyer_id, l.book_id
),
tot AS (SELECT buyer_id, SUM(units) AS units FROM bb GROUP BY buyer_id),
bg AS (
    SELECT DISTINCT id, lower(rtrim(genre, ' ')) AS genre
    FROM books WHERE id IS NOT NULL AND genre IS NOT NULL
),
gu AS (
    SELECT bb.buyer_id, bg.genre, SUM(bb.units) AS units
    FROM bb JOIN bg ON bg.id = bb.book_id GROUP BY bb.buyer_id, bg.genre
),
ranked AS (
    SELECT buyer_id, genre, units,
           row_number() OVER (PARTITION BY buyer_id ORDER BY units DESC, genre) AS rn
    FROM gu
),
pref AS (
    SELECT DISTINCT buyer_id, lower(rtrim(preferred_genre, ' ')) AS genre
    FROM buyer_profiles WHERE buyer_id IS NOT NULL AND preferred_genre IS NOT NULL
)
SELECT r.buyer_id,
       r.genre AS top_genre,
       CAST(r.units AS BIGINT) AS top_genre_units,
       CAST(t.units AS BIGINT) AS units_bought,
       CASE WHEN NOT EXISTS (SELECT 1 FROM pref p0 WHERE p0.buyer_id = r.buyer_id) THEN NULL
            ELSE EXISTS (SELECT 1 FROM pref p WHERE p.buyer_id = r.buyer_id AND p.genre = r.genre)
       END AS prefers_top_genre
FROM ranked r JOIN tot t ON t.buyer_id = r.buyer_id
WHERE r.rn = 1
"""


def review_sales_lag(t: Tables) -> DataFrame:
    """Per book: days from its first order to its first review, and the units sold before it.

    Orders count by the day of their order_date (distinct (order id, date)
    pairs with a date); lines are distinct lines. The first order day is the
    earliest day of any line of the book; the first review day the earliest
    review_date. Units before the first review are the non-null quantities of
    lines ordered on earlier days. Only books with both a dated order line and
    a dated review are listed; the lag is negative when a review came first.

    Lines are summed per (book, order day) before anything else, so a best
    seller is one row per day when it meets its first review date.
    """
    orders = (
        t["book_orders"]
        .select(F.col("id").alias("order_id"), F.to_date("order_date").alias("day"))
        .filter(F.col("order_id").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    per_book_day = (
        distinct_lines_by_order(t["order_lines"])
        .join(orders, "order_id")
        .groupBy("book_id", "day")
        .agg(F.sum("quantity").alias("units"))
    )
    first_review = (
        t["reviews"]
        .filter(F.col("review_date").isNotNull())
        .groupBy("book_id")
        .agg(F.min("review_date").alias("first_review_date"))
    )
    return (
        per_book_day.join(first_review, "book_id")
        .groupBy("book_id", "first_review_date")
        .agg(
            F.min("day").alias("first_order_date"),
            F.sum(F.when(F.col("day") < F.col("first_review_date"), F.col("units"))).alias("before"),
        )
        .select(
            "book_id",
            "first_order_date",
            "first_review_date",
            F.datediff("first_review_date", "first_order_date").alias("lag_days"),
            F.coalesce(F.col("before"), F.lit(0)).cast("bigint").alias("units_before_first_review"),
        )
    )


REVIEW_SALES_LAG_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
ord AS (
    SELECT DISTINCT id, CAST(order_date AS DATE) AS day
    FROM book_orders WHERE id IS NOT NULL AND order_date IS NOT NULL
),
bd AS (
    SELECT l.book_id, o.day, SUM(l.quantity) AS units
    FROM lines l JOIN ord o ON l.order_id = o.id
    GROUP BY l.book_id, o.day
),
fr AS (
    SELECT book_id, MIN(review_date) AS first_review_date
    FROM reviews WHERE review_date IS NOT NULL GROUP BY book_id
)
SELECT bd.book_id,
       MIN(bd.day) AS first_order_date,
       fr.first_review_date,
       CAST(date_diff('day', MIN(bd.day), fr.first_review_date) AS INTEGER) AS lag_days,
       CAST(COALESCE(SUM(CASE WHEN bd.day < fr.first_review_date THEN bd.units END), 0) AS BIGINT)
           AS units_before_first_review
FROM bd JOIN fr ON fr.book_id = bd.book_id
GROUP BY bd.book_id, fr.first_review_date
"""


def sales_by_edition_age(t: Tables) -> DataFrame:
    """Units and sales by the age, in years, of the book's latest edition at the order's year.

    Each distinct line is dated by its order's year (distinct (order id,
    year) pairs with a date). The edition in force is the book's latest
    published_year not after that year; the age is the difference. Lines of
    books with no edition by then fall in the null age. Returns units, sales,
    lines and distinct books per age.

    This is an as-of match. Lines are summed per (book, order year) and
    editions collapsed to distinct (book, year) pairs first, so the
    non-equi join pairs at most (order years x edition years) rows per book,
    however many lines or editions a single book has.
    """
    orders = (
        t["book_orders"]
        .select(F.col("id").alias("order_id"), F.year("order_date").alias("year"))
        .filter(F.col("order_id").isNotNull() & F.col("year").isNotNull())
        .distinct()
    )
    per_book_year = (
        distinct_lines_by_order(t["order_lines"])
        .join(orders, "order_id")
        .groupBy("book_id", "year")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("subtotal").alias("sales"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    edition_years = (
        t["editions"]
        .select(F.col("book_id").alias("e_book"), "published_year")
        .filter(F.col("e_book").isNotNull() & F.col("published_year").isNotNull())
        .distinct()
    )
    # (book, year) is unique in per_book_year, so its measures repeat unchanged
    # over the matched editions and max() returns them; lines are scanned once.
    matched = (
        per_book_year.join(
            edition_years,
            (F.col("book_id") == F.col("e_book")) & (F.col("published_year") <= F.col("year")),
            "left",
        )
        .groupBy("book_id", "year")
        .agg(
            F.max("units").alias("units"),
            F.max("sales").alias("sales"),
            F.max("lines").alias("lines"),
            F.max("published_year").alias("latest"),
        )
    )
    return (
        matched.groupBy((F.col("year") - F.col("latest")).cast("int").alias("edition_age_years"))
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            F.sum("sales").cast("bigint").alias("sales"),
            F.sum("lines").cast("bigint").alias("line_count"),
            F.count_distinct("book_id").cast("bigint").alias("books"),
        )
    )


SALES_BY_EDITION_AGE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
ord AS (
    SELECT DISTINCT id, year(order_date) AS yr
    FROM book_orders WHERE id IS NOT NULL AND order_date IS NOT NULL
),
book_year AS (
    SELECT l.book_id, o.yr, SUM(l.quantity) AS units, SUM(l.subtotal) AS sales, COUNT(*) AS n
    FROM lines l JOIN ord o ON l.order_id = o.id
    GROUP BY l.book_id, o.yr
),
ey AS (
    SELECT DISTINCT book_id, published_year FROM editions
    WHERE book_id IS NOT NULL AND published_year IS NOT NULL
),
lt AS (
    SELECT b.book_id, b.yr, MAX(e.published_year) AS latest
    FROM book_year b JOIN ey e ON e.book_id = b.book_id AND e.published_year <= b.yr
    GROUP BY b.book_id, b.yr
)
SELECT CAST(b.yr - lt.latest AS INTEGER) AS edition_age_years,
       CAST(SUM(b.units) AS BIGINT) AS units,
       CAST(SUM(b.sales) AS BIGINT) AS sales,
       CAST(SUM(b.n) AS BIGINT) AS line_count,
       CAST(COUNT(DISTINCT b.book_id) AS BIGINT) AS books
FROM book_year b LEFT JOIN lt ON lt.book_id = b.book_id AND lt.yr = b.yr
GROUP BY 1
"""


def payment_methods_by_month(t: Tables) -> DataFrame:
    """Payments per calendar month of payment_date and folded payment method.

    Payments are counted as given (as in the payment method report); those
    without a date are left out and a missing method is its own group.
    Returns the number of payments, the amount paid and the distinct orders
    paid. The distinct count runs as a second aggregation level on (month,
    method, order), so one order with many payments collapses map-side.
    """
    return (
        t["payments"]
        .filter(F.col("payment_date").isNotNull())
        .groupBy(
            F.trunc("payment_date", "month").alias("month"),
            fold("payment_method").alias("payment_method"),
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payment_count"),
            F.sum("payment_amount").cast("bigint").alias("amount_paid"),
            F.count_distinct("order_id").cast("bigint").alias("orders_paid"),
        )
    )


PAYMENT_METHODS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
       lower(rtrim(payment_method, ' ')) AS payment_method,
       CAST(COUNT(*) AS BIGINT) AS payment_count,
       CAST(SUM(payment_amount) AS BIGINT) AS amount_paid,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_paid
FROM payments
WHERE payment_date IS NOT NULL
GROUP BY 1, 2
"""


def units_and_sales_per_book(order_lines: DataFrame) -> DataFrame:
    """``book_id, units, sales`` over distinct lines (units: non-null quantities)."""
    return distinct_lines(order_lines).groupBy("book_id").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("sales")
    )


PUBLISHER_SALES_SUMMARY_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
per_book AS (
    SELECT book_id, SUM(quantity) AS units, SUM(subtotal) AS sales FROM lines GROUP BY book_id
),
pubs AS (SELECT DISTINCT lower(rtrim(name, ' ')) AS publisher FROM publishers)
SELECT p.publisher,
       CAST(COUNT(bk.id) AS BIGINT) AS book_count,
       CAST(COALESCE(SUM(pb.units), 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(SUM(pb.sales), 0) AS BIGINT) AS total_sales
FROM pubs p
LEFT JOIN books bk ON lower(rtrim(bk.publisher, ' ')) = p.publisher
LEFT JOIN per_book pb ON pb.book_id = bk.id
GROUP BY p.publisher
"""


def monthly_sales_by_genre(t: Tables) -> DataFrame:
    """Units and sales per calendar month of the order and folded book genre.

    Lines are first summed per (book, month), which collapses the best-selling
    book's lines to one row per month before the book join.
    """
    orders = t["book_orders"].select(
        F.col("id").alias("order_id"), F.trunc("order_date", "month").alias("month")
    )
    per_book_month = (
        distinct_lines_by_order(t["order_lines"])
        .join(orders, "order_id")
        .groupBy("book_id", "month")
        .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("sales"))
    )
    books = t["books"].select(F.col("id").alias("book_id"), fold("genre").alias("genre"))
    return (
        per_book_month.join(books, "book_id")
        .groupBy("month", "genre")
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            F.sum("sales").cast("bigint").alias("sales"),
        )
    )


MONTHLY_SALES_BY_GENRE_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       lower(rtrim(bk.genre, ' ')) AS genre,
       CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.subtotal) AS BIGINT) AS sales
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN book_orders o ON l.order_id = o.id
JOIN books bk ON l.book_id = bk.id
GROUP BY 1, 2
"""


def payment_reconciliation(t: Tables) -> DataFrame:
    """Each order's amount against what was paid: unpaid, underpaid, paid or overpaid."""
    paid = payments_per_order(t["payments"]).select(F.col("order_id").alias("id"), "paid")
    amount = F.col("total_amount")
    paid_col = F.col("paid").cast("decimal(38,0)")
    state = (
        F.when(F.col("paid").isNull(), "unpaid")
        .when(paid_col < amount, "underpaid")
        .when(paid_col == amount, "paid")
        .otherwise("overpaid")
    )
    return (
        t["book_orders"]
        .join(paid, "id", "left")
        .select(
            F.col("id").alias("order_id"),
            "total_amount",
            F.col("paid").cast("bigint").alias("paid"),
            state.alias("state"),
        )
    )


PAYMENT_RECONCILIATION_SQL = """
SELECT o.id AS order_id, o.total_amount, CAST(p.paid AS BIGINT) AS paid,
       CASE WHEN p.paid IS NULL THEN 'unpaid'
            WHEN p.paid < o.total_amount THEN 'underpaid'
            WHEN p.paid = o.total_amount THEN 'paid'
            ELSE 'overpaid' END AS state
FROM book_orders o
LEFT JOIN (SELECT order_id, SUM(payment_amount) AS paid FROM payments GROUP BY order_id) p
  ON p.order_id = o.id
"""


def order_total_mismatch(t: Tables) -> DataFrame:
    """Orders with lines whose stored total differs from the sum of their line subtotals."""
    per_order = lines_per_order(t["order_lines"]).select(
        F.col("order_id").alias("id"), F.col("lines_total").cast("bigint").alias("lines_total")
    )
    return (
        t["book_orders"]
        .join(per_order, "id")
        .filter(F.col("total_amount") != F.col("lines_total").cast("decimal(38,0)"))
        .select(F.col("id").alias("order_id"), "total_amount", "lines_total")
    )


ORDER_TOTAL_MISMATCH_SQL = """
SELECT o.id AS order_id, o.total_amount, CAST(l.lines_total AS BIGINT) AS lines_total
FROM book_orders o
JOIN (SELECT order_id, SUM(subtotal) AS lines_total
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id) l ON l.order_id = o.id
WHERE o.total_amount <> l.lines_total
"""


def approx_daily_sales_summary(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """The daily sales summary with an estimated count of distinct orders per day.

    ``total_sales`` stays exact. The order count is a HyperLogLog sketch
    (DataSketches, 2^lg_config_k buckets, about 0.8% standard error at 14) merged
    across tasks; small days stay in the sketch's exact list mode, so a quiet
    day is not misestimated by bucket collisions.
    """
    orders = t["book_orders"].select(
        F.col("id").alias("order_id"), F.to_date("order_date").alias("sale_date")
    )
    return (
        distinct_lines_by_order(t["order_lines"])
        .select("order_id", "subtotal")
        .join(orders, "order_id")
        .groupBy("sale_date")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k))
            .cast("double")
            .alias("approx_orders_count"),
            F.sum("subtotal").cast("bigint").alias("total_sales"),
        )
    )


def approx_top_selling_books(t: Tables, k: int = 10, rows: int = 8, cells: int = 4096) -> DataFrame:
    """Estimate the ``k`` best-selling books without an exact total per book.

    Units are summed in ``rows`` times ``cells`` hashed cells, a table of fixed
    size however many books there are; each row hashes books anew. A book's
    estimate is the least of its cells, which holds its own units and those of
    the few books that share the cell: about 1 in ``cells`` of all units.
    """

    def hashed(book: str) -> Column:
        return F.array(
            *[
                F.struct(F.lit(row).alias("row"), F.pmod(F.xxhash64(book, F.lit(row)), F.lit(cells)).alias("cell"))
                for row in range(rows)
            ]
        )

    summed = (
        distinct_lines(t["order_lines"])
        .select("quantity", F.explode(hashed("book_id")).alias("at"))
        .groupBy("at.row", "at.cell")
        .agg(F.sum("quantity").alias("units"))
    )
    books = t["books"].select("id", "title", F.explode(hashed("id")).alias("at"))
    return (
        books.select("id", "title", "at.row", "at.cell")
        .join(F.broadcast(summed), ["row", "cell"])
        .groupBy("id")
        .agg(
            F.min(F.coalesce("units", F.lit(0))).cast("double").alias("est_total_sold"),
            F.first("title").alias("title"),
        )
        .orderBy(F.col("est_total_sold").desc(), "id")
        .limit(k)
        .select("id", "title", "est_total_sold")
    )


def reviews_by_month_and_genre(t: Tables) -> DataFrame:
    """Reviews per calendar month of review_date and folded book genre, with their mean rating.

    Reviews without a date, or of books not in the catalogue, are left out;
    ratings are used as given. The mean is the truncated integer mean of the
    non-null ratings. Reviews are summed per (book, month) before the book
    join, so a much-reviewed book is one row per month.
    """
    per_book_month = (
        t["reviews"]
        .filter(F.col("review_date").isNotNull())
        .groupBy("book_id", F.trunc("review_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rating_n"),
        )
    )
    books = t["books"].select(F.col("id").alias("book_id"), fold("genre").alias("genre"))
    return (
        per_book_month.join(books, "book_id")
        .groupBy("month", "genre")
        .agg(
            F.sum("n").alias("review_count"),
            F.sum("rating_sum").alias("rating_sum"),
            F.sum("rating_n").alias("rating_n"),
        )
        .select(
            "month",
            "genre",
            F.col("review_count").cast("bigint").alias("review_count"),
            truncated_int_mean("rating_sum", "rating_n").alias("average_rating"),
        )
    )


REVIEWS_BY_MONTH_AND_GENRE_SQL = """
SELECT CAST(date_trunc('month', r.review_date) AS DATE) AS month,
       lower(rtrim(b.genre, ' ')) AS genre,
       COUNT(*) AS review_count,
       CAST(trunc(SUM(r.rating)::DOUBLE / NULLIF(COUNT(r.rating), 0)) AS INTEGER) AS average_rating
FROM reviews r JOIN books b ON b.id = r.book_id
WHERE r.review_date IS NOT NULL
GROUP BY 1, 2
"""


# Age buckets of unpaid orders, in days since the order date: (label, lowest, highest).
AGE_BUCKETS = (("future", None, -1), ("0-30", 0, 30), ("31-90", 31, 90), ("91-365", 91, 365), ("over 365", 366, None))


def unpaid_orders_by_age(t: Tables, as_of: AsOf = None) -> DataFrame:
    """Unpaid orders (no payment row) per folded status and age at ``as_of``.

    Age is whole days from the order's date to ``as_of``'s date; orders dated
    after ``as_of`` fall in ``future``. Returns the count and total amount.
    """
    age = F.datediff(F.to_date(as_of_column(as_of)), F.to_date("order_date"))
    bucket = F.lit(None).cast("string")
    for label, lo, hi in reversed(AGE_BUCKETS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        bucket = F.when(cond, F.lit(label)).otherwise(bucket)
    paid = t["payments"].select(F.col("order_id").alias("id")).distinct()
    return (
        t["book_orders"]
        .join(paid, "id", "left_anti")
        .groupBy(fold("status").alias("status"), bucket.alias("age_bucket"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").cast("decimal(38,0)").alias("amount"),
        )
    )


UNPAID_ORDERS_BY_AGE_SQL = """
WITH unpaid AS (
    SELECT o.*, date_diff('day', CAST(o.order_date AS DATE), DATE '$as_of_date') AS age
    FROM book_orders o WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.id)
)
SELECT lower(rtrim(status, ' ')) AS status,
       CASE WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' ELSE 'over 365' END AS age_bucket,
       COUNT(*) AS orders, CAST(SUM(total_amount) AS DECIMAL(38,0)) AS amount
FROM unpaid GROUP BY 1, 2
"""


def stock_reorder_list(
    t: Tables, threshold: int = 10, days: int = 30, as_of: AsOf = None
) -> DataFrame:
    """Books whose stock after all ordered units is below ``threshold``, with recent demand.

    ``stock_after`` is the stock minus the units of all distinct order lines
    (as ordering does); books with unknown stock are left out. ``recent_units``
    sums the units of lines whose order is dated within ``days`` days before
    ``as_of`` (or later), 0 if none.
    """
    lines = distinct_lines_by_order(t["order_lines"])
    orders = t["book_orders"].select(F.col("id").alias("order_id"), "order_date")
    recent = F.col("order_date") >= days_before(as_of, days)
    per_book = lines.join(orders, "order_id", "left").groupBy("book_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.when(recent, F.col("quantity"))).alias("recent_units"),
    )
    return (
        t["books"]
        .filter(F.col("stock").isNotNull())
        .join(per_book.withColumnRenamed("book_id", "id"), "id", "left")
        .select(
            "id",
            "title",
            (F.col("stock") - F.coalesce("units", F.lit(0))).cast("bigint").alias("stock_after"),
            F.coalesce("recent_units", F.lit(0)).cast("bigint").alias("recent_units"),
        )
        .filter(F.col("stock_after") < threshold)
    )


STOCK_REORDER_LIST_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
per_book AS (
    SELECT l.book_id, SUM(l.quantity) AS units,
           SUM(CASE WHEN o.order_date >= TIMESTAMP '$as_of' - INTERVAL 30 DAY THEN l.quantity END)
             AS recent_units
    FROM lines l LEFT JOIN book_orders o ON o.id = l.order_id
    GROUP BY l.book_id
)
SELECT b.id, b.title, CAST(b.stock - COALESCE(p.units, 0) AS BIGINT) AS stock_after,
       CAST(COALESCE(p.recent_units, 0) AS BIGINT) AS recent_units
FROM books b LEFT JOIN per_book p ON p.book_id = b.id
WHERE b.stock IS NOT NULL AND b.stock - COALESCE(p.units, 0) < 10
"""


def buyer_cohort_retention(t: Tables) -> DataFrame:
    """Buyers grouped by the month of their first order, and how many order again later.

    One row per cohort month and calendar month (the cohort's own month
    included) in which at least one of its buyers ordered: ``months_since``
    counts months from the cohort month, ``active_buyers`` the cohort's
    buyers ordering that month, ``share`` their fraction of the cohort. Only
    orders of listed buyers count. Orders are first reduced to one row per
    buyer and month, so a reseller's many orders are one row per month. All
    steps by buyer run in one stage; the dealt buyers keep its partitions from
    being merged.
    """
    buyers = dealt_by(t["buyers"].select(F.col("id").alias("buyer_id")), "buyer_id").distinct()
    orders = t["book_orders"].join(buyers, "buyer_id", "left_semi")
    active = orders.select("buyer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = active.groupBy("buyer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "buyer_id")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_buyers"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            F.col("active_buyers").cast("bigint").alias("active_buyers"),
            F.col("cohort_size").cast("bigint").alias("cohort_size"),
            (F.col("active_buyers") / F.col("cohort_size")).alias("share"),
        )
    )


BUYER_COHORT_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT o.buyer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month
    FROM book_orders o WHERE o.buyer_id IN (SELECT id FROM buyers)
),
cohorts AS (SELECT buyer_id, MIN(month) AS cohort_month FROM active GROUP BY buyer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, a.month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       COUNT(*) AS active_buyers, s.cohort_size,
       COUNT(*)::DOUBLE / s.cohort_size AS share
FROM active a JOIN cohorts c ON c.buyer_id = a.buyer_id JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, a.month, s.cohort_size
"""


def publisher_promotion_effect(t: Tables, days: int = 30) -> DataFrame:
    """Per folded publisher: units of its promoted books sold before and after each promotion.

    A promotion event is a distinct (book, folded publisher, promotion day);
    promotion rows without a book, publisher or date are left out, and one
    publisher promoting a book to several buyers on one day is one event. For
    an event on day d, ``units_before`` sums the book's units ordered on days
    d-``days`` to d-1 and ``units_after`` those on days d to d+``days``-1,
    over distinct order lines by the day of their order (orders without a
    date are left out). ``units_change`` is after minus before.

    Lines are summed per (book, day) and events reduced to (book, day) before
    the two meet, so both sides are bounded by books times calendar days
    however many lines or promotions one book has. Promotion days join the
    per-book calendar as rows without units, and two range-frame window sums
    over the day number give each one its before and after totals: no range
    join and no pairs of promotions with lines.
    """
    orders = t["book_orders"].filter(F.col("order_date").isNotNull()).select(
        F.col("id").alias("order_id"), F.unix_date(F.to_date("order_date")).alias("day")
    )
    sold = (
        distinct_lines_by_order(t["order_lines"])
        .filter(F.col("book_id").isNotNull())
        .join(orders, "order_id")
        .groupBy("book_id", "day")
        .agg(F.sum("quantity").alias("units"))
    )
    events = (
        t["promotions"]
        .filter(
            F.col("book_id").isNotNull()
            & F.col("publisher_name").isNotNull()
            & F.col("promotion_date").isNotNull()
        )
        .select(
            "book_id",
            fold("publisher_name").alias("publisher"),
            F.unix_date(F.to_date("promotion_date")).alias("day"),
        )
        .distinct()
    )
    promoted_days = events.select("book_id", "day").distinct()
    calendar = sold.withColumn("promoted", F.lit(False)).unionByName(
        promoted_days.select(
            "book_id", "day", F.lit(None).cast("bigint").alias("units"), F.lit(True).alias("promoted")
        )
    )
    per_book = Window.partitionBy("book_id").orderBy("day")
    effect = calendar.select(
        "book_id",
        "day",
        "promoted",
        F.coalesce(F.sum("units").over(per_book.rangeBetween(-days, -1)), F.lit(0)).alias("before"),
        F.coalesce(F.sum("units").over(per_book.rangeBetween(0, days - 1)), F.lit(0)).alias("after"),
    ).filter("promoted")
    return (
        events.join(effect, ["book_id", "day"])
        .groupBy("publisher")
        .agg(
            F.count(F.lit(1)).alias("promotion_events"),
            F.sum("before").alias("units_before"),
            F.sum("after").alias("units_after"),
        )
        .select(
            "publisher",
            F.col("promotion_events").cast("bigint").alias("promotion_events"),
            F.col("units_before").cast("bigint").alias("units_before"),
            F.col("units_after").cast("bigint").alias("units_after"),
            (F.col("units_after") - F.col("units_before")).cast("bigint").alias("units_change"),
        )
    )


PUBLISHER_PROMOTION_EFFECT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
sold AS (
    SELECT l.book_id, CAST(o.order_date AS DATE) AS day, l.quantity
    FROM lines l JOIN book_orders o ON o.id = l.order_id
    WHERE o.order_date IS NOT NULL AND l.book_id IS NOT NULL
),
events AS (
    SELECT DISTINCT book_id, lower(rtrim(publisher_name, ' ')) AS publisher,
           CAST(promotion_date AS DATE) AS day
    FROM promotions
    WHERE book_id IS NOT NULL AND publisher_name IS NOT NULL AND promotion_date IS NOT NULL
),
effect AS (
    SELECT e.publisher,
           (SELECT COALESCE(SUM(s.quantity), 0) FROM sold s
             WHERE s.book_id = e.book_id AND s.day >= e.day - 30 AND s.day < e.day) AS before,
           (SELECT COALESCE(SUM(s.quantity), 0) FROM sold s
             WHERE s.book_id = e.book_id AND s.day >= e.day AND s.day < e.day + 30) AS after
    FROM events e
)
SELECT publisher, CAST(COUNT(*) AS BIGINT) AS promotion_events,
       CAST(SUM(before) AS BIGINT) AS units_before, CAST(SUM(after) AS BIGINT) AS units_after,
       CAST(SUM(after) - SUM(before) AS BIGINT) AS units_change
FROM effect GROUP BY publisher
"""


def buyer_order_intervals(t: Tables) -> DataFrame:
    """Mean and longest days between consecutive orders of buyers with two or more dated orders.

    Orders count by calendar day; two on one day are 0 days apart. They are
    counted per buyer and day first, so even the busiest reseller has at most
    one row per day to put in order.
    """
    days = (
        t["book_orders"]
        .filter(F.col("order_date").isNotNull())
        .groupBy("buyer_id", F.to_date("order_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    before = F.lag("day").over(Window.partitionBy("buyer_id").orderBy("day"))
    intervals = (
        days.withColumn("gap", F.datediff("day", before))
        .groupBy("buyer_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.datediff(F.max("day"), F.min("day")).alias("span"),
            F.coalesce(F.max("gap"), F.lit(0)).alias("longest_days"),
        )
        .filter(F.col("orders") >= 2)
    )
    return intervals.join(t["buyers"].select(F.col("id").alias("buyer_id")), "buyer_id", "left_semi").select(
        "buyer_id", "orders", (F.col("span") / (F.col("orders") - 1)).alias("mean_days"), "longest_days"
    )


BUYER_ORDER_INTERVALS_SQL = """
WITH gaps AS (
    SELECT buyer_id, CAST(order_date AS DATE)
           - lag(CAST(order_date AS DATE)) OVER (PARTITION BY buyer_id ORDER BY order_date, id) AS gap
    FROM book_orders WHERE order_date IS NOT NULL
)
SELECT buyer_id, count(*) AS orders, avg(gap) AS mean_days, CAST(max(gap) AS INTEGER) AS longest_days
FROM gaps WHERE buyer_id IN (SELECT id FROM buyers)
GROUP BY buyer_id HAVING count(*) >= 2
"""


def genre_price_bands(t: Tables) -> DataFrame:
    """Books, units and sales per folded genre and price band; null genres and prices group too."""
    sold = (
        distinct_lines(t["order_lines"])
        .groupBy(F.col("book_id").alias("id"))
        .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("sales"))
    )
    price = F.col("price")
    band = (
        F.when(price < 10, "under 10").when(price < 20, "10-20").when(price < 50, "20-50").when(price >= 50, "50 and over")
    )
    return (
        t["books"]
        .join(sold, "id", "left")
        .groupBy(fold("genre").alias("genre"), band.alias("price_band"))
        .agg(
            F.count(F.lit(1)).alias("books"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("sales"),
        )
    )


GENRE_PRICE_BANDS_SQL = """
WITH priced AS (
    SELECT id, lower(rtrim(genre, ' ')) AS genre,
           CASE WHEN price < 10 THEN 'under 10' WHEN price < 20 THEN '10-20'
                WHEN price < 50 THEN '20-50' WHEN price IS NOT NULL THEN '50 and over' END AS price_band
    FROM books
)
SELECT genre, price_band, count(DISTINCT b.id) AS books,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(subtotal), 0) AS BIGINT) AS sales
FROM priced b LEFT JOIN (SELECT DISTINCT * FROM order_lines) l ON l.book_id = b.id
GROUP BY genre, price_band
"""
