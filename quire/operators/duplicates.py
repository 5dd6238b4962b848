"""Merging books that are in the catalogue several times."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import fold
from quire.operators.changes import DEFAULT_BOOK_ID
from quire.sources.tables import write_table

#: Tables that name books.
REFERRING = ("order_lines", "payments", "reviews", "editions", "promotions")


def duplicate_books(books: DataFrame, work: str, default_book: int = DEFAULT_BOOK_ID) -> DataFrame:
    """Books that are in ``books`` more than once: ``id``, ``kept_id`` and ``group_rows``.

    Two rows are one book if their titles are equal in lower case without
    trailing spaces, or their ISBNs in lower case without hyphens and spaces;
    null and empty values match nothing. Chains count. The smallest id of a
    group stays, or ``default_book`` if it is among them. Intermediate links
    are written under ``work``.
    """
    isbn = F.lower(F.translate("isbn", "- ", ""))
    links = None
    for key in (fold("title"), isbn):
        keyed = books.select("id", key.alias("key")).where("key <> ''")
        first = keyed.groupBy("key").agg(F.min("id").alias("root"), F.count(F.lit(1)).alias("n")).where("n > 1")
        found = keyed.join(first, "key").where("id <> root").select("id", "root")
        links = found if links is None else links.unionByName(found)
    links = write_table(links.distinct(), f"{work}/links-0")
    for step in count(1):
        links = write_table(_shortened(links), f"{work}/links-{step}")
        if links.where("moved").isEmpty():
            break
    members = links.select("id", "root").unionByName(links.select(F.col("root").alias("id"), "root").distinct())
    groups = members.groupBy("root").agg(
        F.count(F.lit(1)).alias("group_rows"), F.bool_or(F.col("id") == default_book).alias("has_default")
    )
    kept = F.when(F.col("has_default"), F.lit(default_book).cast("long")).otherwise(F.col("root"))
    return members.join(groups, "root").select("id", kept.alias("kept_id"), "group_rows")


def _shortened(links: DataFrame) -> DataFrame:
    """Links to smaller ids, brought closer to the least id of their group; ``moved`` tells which changed.

    Of an id's several roots the others are linked to the least one, and every
    link skips to its root's own root.
    """
    least = links.groupBy("id").agg(F.min("root").alias("least"))
    joined = links.select("id", "root").join(least, "id")
    other = F.col("root") != F.col("least")
    hooked = joined.select(F.when(other, F.col("root")).otherwise(F.col("id")).alias("id"), "least", other.alias("moved"))
    above = least.select(F.col("id").alias("least"), F.col("least").alias("top"))
    return (
        hooked.join(above, "least", "left")
        .groupBy("id", F.coalesce("top", "least").alias("root"))
        .agg(F.bool_or(F.col("moved") | F.col("top").isNotNull()).alias("moved"))
    )


def merge_duplicate_books(t: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Merge the duplicate books of ``t``; one row per book tells what became of it.

    Writes ``books`` without the removed rows, and the tables of ``REFERRING``
    with the ids that stay, under ``output``. An edition whose number is taken
    at the book that stays gets a free one; no table but ``books`` loses rows.
    Returns ``id``, ``kept_id``, ``group_rows`` and ``references_moved``, the
    rows of those tables that named ``id`` and now name another book.
    """
    groups = write_table(duplicate_books(t["books"], f"{output}/work"), f"{output}/work/groups")
    removed = groups.where("id <> kept_id").select(F.col("id").alias("book_id"), "kept_id")
    write_table(t["books"].join(removed.select(F.col("book_id").alias("id")), "id", "left_anti"), f"{output}/books")
    moved = None
    for name in REFERRING:
        rows = t[name]
        counts = rows.join(removed, "book_id", "left_semi").groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
        moved = counts if moved is None else moved.unionByName(counts)
        if name == "editions":
            rows = rows.join(_edition_numbers(rows, groups), ["book_id", "edition_id"], "left").withColumn(
                "edition_id", F.coalesce("number", "edition_id").cast(rows.schema["edition_id"].dataType)
            )
        new = rows.join(removed, "book_id", "left").withColumn("book_id", F.coalesce("kept_id", "book_id"))
        write_table(new.select(*t[name].columns), f"{output}/{name}")
    totals = moved.groupBy(F.col("book_id").alias("id")).agg(F.sum("n").alias("references_moved"))
    return (
        t["books"]
        .select("id")
        .join(groups, "id", "left")
        .join(totals, "id", "left")
        .select(
            "id",
            F.coalesce("kept_id", "id").alias("kept_id"),
            F.coalesce("group_rows", F.lit(1).cast("long")).alias("group_rows"),
            F.coalesce("references_moved", F.lit(0).cast("long")).alias("references_moved"),
        )
    )


def _edition_numbers(editions: DataFrame, groups: DataFrame) -> DataFrame:
    """New numbers of editions whose own is taken in their group: ``book_id``, ``edition_id``, ``number``.

    The book that stays keeps its numbers, then the smaller id; the others get
    the next ones after the group's highest.
    """
    owners = groups.select(F.col("id").alias("book_id"), "kept_id")
    held = editions.select("book_id", "edition_id").distinct().join(owners, "book_id")
    first = Window.partitionBy("kept_id", "edition_id").orderBy(F.col("book_id") != F.col("kept_id"), "book_id")
    highest = held.groupBy("kept_id").agg(F.max("edition_id").alias("highest"))
    taken = held.withColumn("turn", F.row_number().over(first)).where("turn > 1").join(highest, "kept_id")
    after = F.row_number().over(Window.partitionBy("kept_id").orderBy("edition_id", "turn"))
    return taken.select("book_id", "edition_id", (F.col("highest") + after).alias("number"))


MERGE_DUPLICATE_BOOKS_SQL = """
WITH RECURSIVE keyed AS (
    SELECT id, nullif(lower(rtrim(title, ' ')), '') AS title,
           nullif(lower(replace(replace(isbn, '-', ''), ' ', '')), '') AS isbn FROM books
),
links AS (
    SELECT a.id, b.id AS other FROM keyed a JOIN keyed b USING (title)
    UNION SELECT a.id, b.id FROM keyed a JOIN keyed b USING (isbn)
),
reached AS (
    SELECT id, id AS other FROM keyed
    UNION SELECT r.id, l.other FROM reached r JOIN links l ON r.other = l.id
),
merged AS (
    SELECT id, CASE WHEN bool_or(other = 3) THEN 3 ELSE min(other) END AS kept_id, COUNT(*) AS group_rows
    FROM reached GROUP BY id
),
naming AS (
    SELECT book_id FROM order_lines UNION ALL SELECT book_id FROM payments UNION ALL SELECT book_id FROM reviews
    UNION ALL SELECT book_id FROM editions UNION ALL SELECT book_id FROM promotions
),
named AS (SELECT book_id AS id, COUNT(*) AS n FROM naming GROUP BY ALL)
SELECT id, kept_id, group_rows, CASE WHEN id <> kept_id THEN COALESCE(n, 0) ELSE 0 END AS references_moved
FROM merged LEFT JOIN named USING (id)
"""
