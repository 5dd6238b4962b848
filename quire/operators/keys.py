"""Giving rows of the parent tables new keys, unless other tables still hold the old ones."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import fold
from quire.sources.schema import FOREIGN_KEYS
from quire.sources.tables import write_table

#: The one reference that follows a changed key instead of blocking it.
FOLLOWING = ("reviews", "book_id")


def judge_key_changes(t: Mapping[str, DataFrame], table: str, changes: DataFrame) -> DataFrame:
    """``changes`` (``old_key``, ``new_key``) of a parent table with ``blocked_by``.

    That column names the tables that forbid a change, in alphabetical order:
    those with a row that holds the old key, and ``table`` itself where another
    of its rows has the new key or is to get it. It is null where the change is
    allowed. All changes are judged by the tables as given.
    """
    references = [f for f in FOREIGN_KEYS if f.parent == table and (f.child, f.column) != FOLLOWING]
    column, same = references[0].parent_column, fold if references[0].folded else F.col
    judged = changes.withColumns({"old": same("old_key"), "new": same("new_key")})
    # each value once per table, so that a key held by very many rows stays small
    holding = reduce(
        DataFrame.unionByName,
        [t[f.child].select(same(f.column).alias("old"), F.lit(f.child).alias("child")).distinct() for f in references],
    )
    blocking = holding.where("old is not null").groupBy("old").agg(F.collect_set("child").alias("children"))
    owners = t[table].select(same(column).alias("new")).groupBy("new").agg(F.count(F.lit(1)).alias("owners"))
    wanted = judged.groupBy("new").agg(F.count(F.lit(1)).alias("wanted"))
    others = F.coalesce("owners", F.lit(0)) - F.when(F.col("old") == F.col("new"), 1).otherwise(0)
    own = F.when((others > 0) | (F.col("wanted") > 1), F.array(F.lit(table))).otherwise(F.array().cast("array<string>"))
    blockers = F.array_sort(F.concat(F.coalesce("children", F.array().cast("array<string>")), own))
    return (
        judged.join(blocking, "old", "left")
        .join(owners, "new", "left")
        .join(wanted, "new", "left")
        .select("old_key", "new_key", F.when(F.size(blockers) > 0, F.array_join(blockers, ",")).alias("blocked_by"))
    )


def change_parent_keys(t: Mapping[str, DataFrame], changes: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Apply the allowed ones of ``changes``, a table of ``old_key`` and ``new_key`` per parent table.

    Writes each parent table with its new keys, and ``reviews`` with the new ids
    of their books, under ``output``; refused rows stay as they are. Returns one
    row per change: ``table_name``, both keys as text, ``blocked_by`` and
    ``reviews_moved``, the reviews that follow it.
    """
    reports = []
    for table, wanted in changes.items():
        column = next(f.parent_column for f in FOREIGN_KEYS if f.parent == table)
        judged = write_table(judge_key_changes(t, table, wanted), f"{output}/judged/{table}")
        allowed = judged.where("blocked_by is null").select("old_key", "new_key")
        write_table(_rekeyed(t[table], column, allowed), f"{output}/{table}")
        moved = F.lit(0).cast("long")
        if table == "books":
            write_table(_rekeyed(t["reviews"], "book_id", allowed), f"{output}/reviews")
            counts = t["reviews"].groupBy(F.col("book_id").alias("old_key")).agg(F.count(F.lit(1)).alias("reviews"))
            judged = judged.join(counts, "old_key", "left")
            moved = F.when(F.col("blocked_by").isNull(), F.coalesce("reviews", moved)).otherwise(moved)
        keys = [F.col(c).cast("string").alias(c) for c in ("old_key", "new_key")]
        reports.append(judged.select(F.lit(table).alias("table_name"), *keys, "blocked_by", moved.alias("reviews_moved")))
    return reduce(DataFrame.unionByName, reports)


def _rekeyed(rows: DataFrame, column: str, allowed: DataFrame) -> DataFrame:
    joined = rows.join(allowed, F.col(column) == F.col("old_key"), "left")
    return joined.withColumn(column, F.coalesce("new_key", column)).select(*rows.columns)
