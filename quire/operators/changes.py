"""Changes to shop tables as transformations from old DataFrames to new ones.

Parquet tables cannot be updated in place, so an insert, update, delete or
merge builds the new table as a plan over the old one (plus a violations
DataFrame where a rule can refuse the change), and the caller writes the
result. Refusals are decided by a small action on the violations
(``isEmpty``), never by collecting table data.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import fold, fold_literal
from quire.operators.integrity import rating_out_of_range
from quire.plans.loading import first_failure, row_rules
from quire.sources.schema import DEFAULT_BOOK_ID, DEFAULT_RATING

Tables = Mapping[str, DataFrame]


class ChangeRefused(Exception):
    """A change breaks a rule of the schema and was not applied."""


def update_rows(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` (expressions over the old row) where ``where`` is true.

    Rows where the predicate is false or unknown keep their values; all
    assignments see the old row, as in one SQL UPDATE statement.
    """
    hit = F.coalesce(where, F.lit(False))
    return df.select(
        *[
            F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
            if c in assignments
            else F.col(c)
            for c in df.columns
        ]
    )


def delete_rows(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where ``where`` is true; unknown keeps the row."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def update_book_stock(books: DataFrame, book_id: int = 1, change: int = -1) -> DataFrame:
    """Add ``change`` to the stock of book ``book_id``; a null stock stays null."""
    return update_rows(
        books, F.col("id") == F.lit(book_id), {"stock": F.col("stock") + F.lit(change)}
    )


# Tables whose book_id blocks deleting the book it names (reviews are repointed instead).
BOOK_REFERENCES = ("order_lines", "payments", "editions", "promotions")


def sold_out_books(books: DataFrame, default_book: int = DEFAULT_BOOK_ID) -> DataFrame:
    """Ids of the books with stock exactly 0, except the default book."""
    return books.filter((F.col("stock") == 0) & (F.col("id") != F.lit(default_book))).select("id")


def blocked_books(t: Tables, candidates: DataFrame) -> DataFrame:
    """Which of ``candidates`` (``id``) can't be removed, each with the tables that refer to it."""
    blocked = [
        candidates.join(t[table].select(F.col("book_id").alias("id")).distinct(), "id", "left_semi").select(
            "id", F.lit(table).alias("referring_table")
        )
        for table in BOOK_REFERENCES
    ]
    return reduce(DataFrame.unionByName, blocked)


def delete_sold_out_books(
    t: Tables, blocked: DataFrame | None = None, default_book: int = DEFAULT_BOOK_ID
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove books with stock exactly 0 that nothing else refers to.

    Returns ``(remaining books, reviews, blocked)``: reviews of removed books
    point to ``default_book``; ``blocked`` lists each kept candidate with the
    table that refers to it. Give ``blocked`` if it is stored already, so that
    it isn't found anew for each result. The default book is never removed.
    """
    candidates = sold_out_books(t["books"], default_book)
    if blocked is None:
        blocked = blocked_books(t, candidates)
    removed = candidates.join(blocked.select("id"), "id", "left_anti")
    remaining = t["books"].join(removed, "id", "left_anti")
    return remaining, repoint_reviews(t["reviews"], removed, default_book), blocked


def repoint_reviews(reviews: DataFrame, deleted: DataFrame, default_book: int) -> DataFrame:
    """Reviews whose book is in ``deleted`` (column ``id``) point to ``default_book``."""
    gone = deleted.select(F.col("id").alias("_gone")).distinct()
    return (
        reviews.join(gone, reviews["book_id"] == gone["_gone"], "left")
        .withColumn(
            "book_id",
            F.when(F.col("_gone").isNotNull(), F.lit(default_book).cast("bigint")).otherwise(
                F.col("book_id")
            ),
        )
        .select(*reviews.columns)
    )


def reassign_reviews(
    reviews: DataFrame, deleted: DataFrame, default_book: int = DEFAULT_BOOK_ID
) -> DataFrame:
    """ON DELETE SET DEFAULT for reviews: reviews of deleted books move to ``default_book``.

    Raises :class:`ChangeRefused` when the default book itself is deleted.
    """
    if not deleted.filter(F.col("id") == F.lit(default_book)).isEmpty():
        raise ChangeRefused(f"book {default_book} is the default book of reviews and cannot go")
    return repoint_reviews(reviews, deleted, default_book)


def cascade_key_changes(
    books: DataFrame, reviews: DataFrame, key_map: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """ON UPDATE CASCADE: give books new ids from ``key_map`` (old_id, new_id) and carry them into reviews.

    Raises :class:`ChangeRefused` if two mapped books get the same new id, or a
    new id equals the id of a book that keeps its id.
    """
    repeated = key_map.groupBy("new_id").count().filter(F.col("count") > 1)
    unchanged = books.select("id").join(
        key_map.select(F.col("old_id").alias("id")), "id", "left_anti"
    )
    taken = key_map.join(unchanged, key_map["new_id"] == unchanged["id"], "left_semi")
    if not repeated.isEmpty() or not taken.isEmpty():
        raise ChangeRefused("the key map gives two books the same id")
    mapping = key_map.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    new_books = (
        books.join(mapping, books["id"] == mapping["_old"], "left")
        .withColumn("id", F.coalesce("_new", "id"))
        .select(*books.columns)
    )
    new_reviews = (
        reviews.join(mapping, reviews["book_id"] == mapping["_old"], "left")
        .withColumn("book_id", F.coalesce("_new", "book_id"))
        .select(*reviews.columns)
    )
    return new_books, new_reviews


def merge_rows(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """Upsert ``source`` into ``target`` by ``key``: matched rows are replaced, new ones inserted.

    Raises :class:`ChangeRefused` if the source holds a key twice.
    """
    if not source.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        raise ChangeRefused(f"the source holds a {key} more than once")
    source = source.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns])
    return target.join(source.select(key), key, "left_anti").unionByName(source)


def changed_columns(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """For keys in both versions, one row per column whose value differs: ``<key>, column_name``.

    Null equals null. Rows present in only one version (inserts, deletes) are
    not changes.
    """
    columns = [c for c in before.columns if c != key]
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in columns])
    a = after.select(key, *[F.col(c).alias(f"_a_{c}") for c in columns])
    flags = F.array(
        *[
            F.when(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c))
            for c in columns
        ]
    )
    return (
        b.join(a, key)
        .select(key, F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("column_name"))
    )


def apply_orders_to_stock(books: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Books with stock reduced by the units of their distinct order lines.

    Lines count whatever their order; zero and negative quantities included.
    A null stock stays null, a book without lines keeps its stock.
    """
    units = (
        order_lines.dropDuplicates(["id"])
        .groupBy("book_id")
        .agg(F.sum("quantity").alias("_units"))
        .withColumnRenamed("book_id", "id")
    )
    return (
        books.join(units, "id", "left")
        .withColumn("stock", (F.col("stock") - F.coalesce("_units", F.lit(0))).cast("int"))
        .select(*books.columns)
    )


def apply_column_defaults(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Defaults filled into omitted (null) required columns of payments and reviews.

    Returns ``table_name, id, book_id, rating`` (rating null for payments).
    """
    book = F.coalesce(F.col("book_id"), F.lit(DEFAULT_BOOK_ID).cast("bigint"))
    p = payments.select(
        F.lit("payments").alias("table_name"),
        "id",
        book.alias("book_id"),
        F.lit(None).cast("int").alias("rating"),
    )
    r = reviews.select(
        F.lit("reviews").alias("table_name"),
        "id",
        book.alias("book_id"),
        F.coalesce(F.col("rating"), F.lit(DEFAULT_RATING)).alias("rating"),
    )
    return p.unionByName(r)


def with_defaults(table: str, df: DataFrame) -> DataFrame:
    """``df`` with the defaulted required columns of ``table`` filled."""
    if table == "payments":
        return df.withColumn("book_id", F.coalesce("book_id", F.lit(DEFAULT_BOOK_ID).cast("bigint")))
    if table == "reviews":
        return df.withColumn(
            "book_id", F.coalesce("book_id", F.lit(DEFAULT_BOOK_ID).cast("bigint"))
        ).withColumn("rating", F.coalesce("rating", F.lit(DEFAULT_RATING)))
    return df


def default_loyalty_points(profiles: DataFrame, points: int = 0) -> DataFrame:
    """Profiles whose loyalty points are null get ``points``; other values stay."""
    return profiles.withColumn(
        "loyalty_points", F.coalesce(F.col("loyalty_points"), F.lit(points)).cast("int")
    )


def split_duplicate_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the lowest id per (buyer_id, book_id); return ``(kept, rejected duplicates)``.

    The lowest id per pair is a partially aggregated ``min``, so even a pair
    holding a large share of all reviews costs one row per task; the winners
    are then matched back on the review id, which is evenly spread.
    """
    winners = reviews.groupBy("buyer_id", "book_id").agg(F.min("id").alias("id")).select("id")
    kept = reviews.join(winners, "id", "left_semi")
    rejected = reviews.join(winners, "id", "left_anti")
    return kept, rejected


def method_allowed(allowed: list[str]) -> Column:
    """True where the folded payment method is one of the folded ``allowed`` methods."""
    folded = sorted({fold_literal(m) for m in allowed})
    return F.coalesce(fold("payment_method").isin(folded), F.lit(False))


def split_payments_by_method(payments: DataFrame, allowed: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(accepted, invalid)`` payments by folded method; null and empty methods are invalid."""
    ok = method_allowed(allowed)
    return payments.filter(ok), payments.filter(~ok)


def validate_payment_methods(payments: DataFrame, allowed: list[str]) -> DataFrame:
    """Payments whose method is not allowed: ``id, payment_method`` as written."""
    return split_payments_by_method(payments, allowed)[1].select("id", "payment_method")


def review_intake_rules(reviews: DataFrame) -> DataFrame:
    """Reviews with defaults applied and ``_rule`` 'rating_range' where the check fails."""
    filled = with_defaults("reviews", reviews)
    return filled.withColumn(
        "_rule", F.when(rating_out_of_range(), F.lit("rating_range")).cast("string")
    )


def _flag(df: DataFrame, hit: Column, rule: str, column: str) -> DataFrame:
    new = F.col("_rule").isNull() & F.coalesce(hit, F.lit(False))
    return df.withColumn("_column", F.when(new, F.lit(column)).otherwise(F.col("_column"))).withColumn(
        "_rule", F.when(new, F.lit(rule)).otherwise(F.col("_rule"))
    )


def _book_keys() -> Column:
    """The values of a book that no other may have, each with its rule; a null counts as one value."""
    keys = (("primary_key", "id", F.col("id").cast("string")), ("unique_title", "title", fold("title")))
    keys += (("unique_isbn", "isbn", fold("isbn")),)
    return F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("place"), F.lit(rule).alias("rule"), F.lit(column).alias("column"), key.alias("value"))
                for i, (rule, column, key) in enumerate(keys)
            ]
        )
    )


def _flag_taken_keys(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Flag the rows that share an id, title or ISBN with another row or with a ``current`` book.

    All three are judged in one pass: ``current`` is read once for the values
    that the batch has, and each row takes the first of its rules that is broken.
    """
    value = ["place", "value"]
    same = lambda a, b: (a["place"] == b["place"]) & a["value"].eqNullSafe(b["value"])
    # numbered before a row is repeated for each of its keys
    tagged = rows.withColumns({"tag": F.monotonically_increasing_id(), "row": F.struct(*rows.columns)})
    keyed = tagged.select("tag", "row", _book_keys().alias("key")).select("tag", "row", "key.*")
    held = keyed.groupBy(*value).agg(F.count(F.lit(1)).alias("rows"))
    stored = current.select(_book_keys().alias("key")).select("key.place", "key.value")
    taken = held.filter("rows > 1").select(*value).unionByName(stored.join(held, same(stored, held), "left_semi"))
    taken = taken.distinct().select(F.col("place").alias("taken_place"), F.col("value").alias("taken_value"))
    hit = (F.col("place") == F.col("taken_place")) & F.col("value").eqNullSafe(F.col("taken_value"))
    broken = F.min(F.when(F.col("taken_place").isNotNull(), F.struct("place", "rule", "column")))
    judged = keyed.join(taken, hit, "left").groupBy("tag").agg(F.first("row").alias("row"), broken.alias("broken"))
    free = F.col("row._rule").isNull()
    return judged.select(
        *[F.col(f"row.{c}") for c in rows.columns if c not in ("_rule", "_column")],
        F.when(free, F.col("broken.rule")).otherwise(F.col("row._rule")).alias("_rule"),
        F.when(free, F.col("broken.column")).otherwise(F.col("row._column")).alias("_column"),
    )


def insert_books(
    current: DataFrame,
    batch: DataFrame,
    publishers: DataFrame,
    on_error: str = "reject",
) -> tuple[DataFrame, DataFrame]:
    """Append ``batch`` to ``current`` books after checking every book rule.

    A batch row is rejected if it breaks a row rule (required columns, widths,
    the decimal(6,2) price), if its id, folded title or folded isbn (null
    counting as one value) is held by a current row or another batch row, or
    if its folded publisher names no publisher. ``on_error='reject'`` appends
    nothing when any batch row fails; ``'quarantine'`` appends the others.
    Returns ``(new books, rejected rows with rule)``; current rows are kept as is.
    """
    if on_error not in ("reject", "quarantine"):
        raise ValueError("on_error must be 'reject' or 'quarantine'")
    columns = current.columns
    rule, column = first_failure(row_rules("books"))
    rows = batch.select(*columns, rule.alias("_rule"), column.alias("_column"))
    rows = _flag_taken_keys(rows, current)
    names = publishers.select(fold("name").alias("_k"))
    known = rows.withColumn("_pk", fold("publisher")).join(
        names.distinct().withColumn("_known", F.lit(True)), F.col("_pk") == F.col("_k"), "left"
    )
    rows = _flag(known, F.col("_known").isNull() & F.col("publisher").isNotNull(), "foreign_key", "publisher")
    rows = rows.drop("_pk", "_k", "_known")
    rejected = rows.filter(F.col("_rule").isNotNull()).select(
        F.lit("books").alias("table_name"),
        F.col("_rule").alias("rule"),
        F.col("id").cast("string").alias("row_key"),
        F.col("_column").alias("column_name"),
    )
    accepted = rows.filter(F.col("_rule").isNull()).select(*columns)
    if on_error == "reject" and not rejected.isEmpty():
        return current, rejected
    return current.unionByName(accepted), rejected


def accept_review_version(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Enforce that reviews are never updated: ``(version to keep, changed rows)``.

    Inserted and deleted reviews are allowed. If any review present in both
    versions differs in a column, the new version is rejected and ``before``
    is kept; the changed (id, column) pairs explain why.
    """
    changed = changed_columns(before, after, "id")
    if changed.isEmpty():
        return after, changed
    return before, changed


# ---------------------------------------------------------------- DuckDB statements

UPDATE_BOOK_STOCK_SQL = """
SELECT id, CASE WHEN id = 1 THEN stock - 1 ELSE stock END AS stock FROM books
"""

DELETE_SOLD_OUT_BOOKS_SQL = """
SELECT * FROM books b
WHERE NOT (
    b.stock = 0 AND b.id <> 3
    AND NOT EXISTS (SELECT 1 FROM order_lines x WHERE x.book_id = b.id)
    AND NOT EXISTS (SELECT 1 FROM payments x WHERE x.book_id = b.id)
    AND NOT EXISTS (SELECT 1 FROM editions x WHERE x.book_id = b.id)
    AND NOT EXISTS (SELECT 1 FROM promotions x WHERE x.book_id = b.id)
) OR b.stock IS NULL
"""

APPLY_ORDERS_TO_STOCK_SQL = """
SELECT b.id, CAST(b.stock - COALESCE(u.units, 0) AS INTEGER) AS stock
FROM books b
LEFT JOIN (SELECT book_id, SUM(quantity) AS units
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY book_id) u ON u.book_id = b.id
"""

APPLY_COLUMN_DEFAULTS_SQL = """
SELECT 'payments' AS table_name, id, COALESCE(book_id, 3) AS book_id, CAST(NULL AS INTEGER) AS rating
FROM payments
UNION ALL
SELECT 'reviews', id, COALESCE(book_id, 3), COALESCE(rating, 5) FROM reviews
"""

DEFAULT_LOYALTY_POINTS_SQL = """
SELECT buyer_id, COALESCE(loyalty_points, 0) AS loyalty_points FROM buyer_profiles
"""

REJECT_DUPLICATE_REVIEWS_SQL = """
SELECT id, buyer_id, book_id, rating, review_text, review_date FROM reviews r
WHERE id = (SELECT MIN(id) FROM reviews x WHERE x.buyer_id = r.buyer_id AND x.book_id = r.book_id)
"""

# $allowed: the accepted methods as a SQL list of folded string literals.
VALIDATE_PAYMENT_METHODS_SQL = """
SELECT id, payment_method FROM payments
WHERE NOT COALESCE(lower(rtrim(payment_method, ' ')) IN ($allowed), FALSE)
"""

BACKFILL_PROMOTION_IDS_SQL = """
SELECT row_number() OVER (ORDER BY book_id NULLS FIRST, publisher_name NULLS FIRST,
                                   buyer_id NULLS FIRST, promotion_date NULLS FIRST) AS promotion_id,
       book_id, publisher_name, buyer_id, promotion_date
FROM promotions
"""
