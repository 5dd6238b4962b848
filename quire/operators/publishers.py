"""Merging publishers that are listed under several spellings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class PublisherMerge(NamedTuple):
    """The publishers that stay, and the books and promotions that name them."""

    publishers: DataFrame
    books: DataFrame
    promotions: DataFrame


def publisher_key(name: str) -> Column:
    """What all spellings of a publisher share: lower case, without spaces at the ends."""
    return F.lower(F.trim(F.col(name)))


def merge_publishers(publishers: DataFrame, books: DataFrame, promotions: DataFrame) -> PublisherMerge:
    """One row per publisher, and its books and promotions under the name that stays.

    A name in mixed case stays before one in capitals or small letters only,
    then the first in code-point order. Each detail comes from the row of that
    name, or the next that has it. Rows of ``publishers`` have ``publisher``
    (the common spelling) and ``rows_merged`` besides the table's columns.
    Books and promotions that name no listed publisher stay as they are.
    """
    name = F.trim("name")
    plain = (name == F.lower(name)) | (name == F.upper(name))
    ranked = publishers.withColumn("choice", F.struct(plain.alias("plain"), name.alias("name"), "address", "email", "phone"))
    details = [
        F.min(F.when(F.col(c).isNotNull(), F.struct("choice", F.col(c).alias("value"))))["value"].alias(c)
        for c in ("email", "address", "phone")
    ]
    merged = ranked.groupBy(publisher_key("name").alias("publisher")).agg(
        F.min("choice")["name"].alias("name"), *details, F.count(F.lit(1)).alias("rows_merged")
    )
    names = merged.select(F.col("publisher").alias("merged_key"), F.col("name").alias("staying"))

    def renamed(rows: DataFrame, column: str) -> DataFrame:
        joined = rows.join(names, publisher_key(column) == F.col("merged_key"), "left")
        new = F.coalesce("staying", column).alias(column)
        return joined.select(*[new if c == column else F.col(c) for c in rows.columns])

    return PublisherMerge(merged, renamed(books, "publisher"), renamed(promotions, "publisher_name"))


def publisher_counts(merge: PublisherMerge) -> DataFrame:
    """The merged publishers with the number of ``books`` and ``promotions`` that name each."""
    result = merge.publishers
    for rows, column, count in ((merge.books, "publisher", "books"), (merge.promotions, "publisher_name", "promotions")):
        counts = rows.groupBy(publisher_key(column).alias("publisher")).agg(F.count(F.lit(1)).alias(count))
        result = result.join(counts, "publisher", "left").fillna(0, [count])
    return result


MERGE_DUPLICATE_PUBLISHERS_SQL = """
WITH named AS (SELECT *, trim(name, ' ') AS spelling, lower(trim(name, ' ')) AS publisher FROM publishers),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY publisher
        ORDER BY spelling IN (lower(spelling), upper(spelling)), spelling,
                 address NULLS FIRST, email NULLS FIRST, phone NULLS FIRST
    ) AS choice FROM named
)
SELECT publisher, arg_min(spelling, choice) AS name, arg_min(email, choice) FILTER (email IS NOT NULL) AS email,
       arg_min(address, choice) FILTER (address IS NOT NULL) AS address,
       arg_min(phone, choice) FILTER (phone IS NOT NULL) AS phone, COUNT(*) AS rows_merged,
       (SELECT COUNT(*) FROM books b WHERE lower(trim(b.publisher, ' ')) = r.publisher) AS books,
       (SELECT COUNT(*) FROM promotions p WHERE lower(trim(p.publisher_name, ' ')) = r.publisher) AS promotions
FROM ranked r GROUP BY publisher
"""
