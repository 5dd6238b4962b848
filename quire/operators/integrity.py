"""Integrity checks of the shop schema as set-based Spark jobs.

Parquet tables enforce no keys, checks or references, so each rule is a
distributed query that returns its violations: row-local rules are one
projection per table (all columns checked in the same pass), keys and
uniqueness are a ``groupBy`` on the key, and references are anti joins of the
non-null child values against the parent keys. The result of every check can
audit stored data or gate a write.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import fold, text_length
from quire.plans.common import dealt_by
from quire.sources.schema import (
    FOREIGN_KEYS,
    PRICE_LIMIT,
    RATING_MAX,
    RATING_MIN,
    SPECS,
    ForeignKey,
)

Tables = Mapping[str, DataFrame]

# Shares into which the rows naming one parent are dealt: one bit each of a bigint.
SHARES = 64

# Tables checked by each audit, in load order.
NOT_NULL_TABLES = (
    "publishers",
    "books",
    "buyers",
    "buyer_profiles",
    "book_orders",
    "order_lines",
    "payments",
    "reviews",
    "editions",
)
KEYED_TABLES = NOT_NULL_TABLES
TYPED_TABLES = (
    "publishers",
    "books",
    "buyers",
    "buyer_profiles",
    "book_orders",
    "payments",
    "reviews",
    "editions",
    "promotions",
)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_key(table: str) -> Column:
    """The row's key as text: the name as written for publishers,
    ``edition_id|book_id`` for editions, null for promotions or a null key."""
    spec = SPECS[table]
    if not spec.key:
        return F.lit(None).cast("string")
    if len(spec.key) == 1:
        return F.col(spec.key[0]).cast("string")
    parts: list[Column] = []
    for i, c in enumerate(spec.key):
        if i:
            parts.append(F.lit("|"))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)


def key_value(table: str) -> Column:
    """The primary key value compared for uniqueness (folded name for publishers)."""
    spec = SPECS[table]
    if spec.key_folded:
        return fold(spec.key[0])
    return row_key(table)


def _exploded(df: DataFrame, table: str, flags: list[tuple[str, Column]], extra: dict[str, Column]):
    """One output row per (row, flagged column name) from a single projection."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags])
    failing = F.filter(names, lambda x: x.isNotNull())
    return (
        df.select(row_key(table).alias("row_key"), failing.alias("_failing"), *extra.values())
        .select(
            F.lit(table).alias("table_name"),
            F.explode("_failing").alias("column_name"),
            "row_key",
            *extra.keys(),
        )
    )


def null_required(table: str) -> list[tuple[str, Column]]:
    """(column, is-null condition) for each required column without a default."""
    return [(c, F.col(c).isNull()) for c in SPECS[table].required]


def check_not_null(t: Tables, tables: tuple[str, ...] = NOT_NULL_TABLES) -> DataFrame:
    """Rows whose required columns are null: ``table_name, column_name, row_key``.

    Columns with defaults are not required here; every required column of a
    table is tested in one pass over it.
    """
    return union_all([_exploded(t[name], name, null_required(name), {}) for name in tables])


def repeated_keys(rows: DataFrame) -> DataFrame:
    """The distinct rows of ``rows`` that occur twice or more or hold a null, with their number ``held``.

    Nearly every row has a key of its own, so counting them where they are read
    would hold all keys of a file split in memory. The keys are dealt to the
    session's shuffle partitions first; rows with a null by where they were read.
    """
    names = rows.columns
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in names])
    dealt = dealt_by(rows.withColumn("read_by", F.when(incomplete, F.spark_partition_id())), *names, "read_by")
    return (
        dealt.groupBy(*names, "read_by")
        .agg(F.count(F.lit(1)).alias("held"))
        .filter((F.col("held") > 1) | incomplete)
        .groupBy(*names)
        .agg(F.sum("held").alias("held"))
    )


def check_primary_keys(t: Tables, tables: tuple[str, ...] = KEYED_TABLES) -> DataFrame:
    """Key values held by two or more rows, and null keys: ``table_name, row_key, row_count``."""
    frames = []
    for name in tables:
        spec = SPECS[name]
        keys = [fold(c) if spec.key_folded else F.col(c) for c in spec.key]
        names = [f"key_{i}" for i in range(len(keys))]
        # keys are counted as they are stored; only those in violation become text
        text = F.concat(*[part for c in names for part in (F.lit("|"), F.col(c).cast("string"))][1:])
        frames.append(
            repeated_keys(t[name].select(*[key.alias(c) for key, c in zip(keys, names, strict=True)]))
            .groupBy(text.alias("row_key"))
            .agg(F.sum("held").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_key", "row_count")
        )
    return union_all(frames)


def check_unique_titles_isbns(t: Tables) -> DataFrame:
    """Folded titles and ISBNs of two or more books; null counts as one value.

    Returns ``column_name, value, row_count``.
    """
    books = t["books"]
    frames = [
        books.groupBy(fold(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit(c).alias("column_name"), "value", "row_count")
        for c in ("title", "isbn")
    ]
    return union_all(frames)


def width_failures(table: str) -> list[tuple[str, Column]]:
    """(column, too-long condition) for each text column of ``table``."""
    spec = SPECS[table]
    return [(c, text_length(c) > spec.width(c)) for c in spec.text_columns]


def price_overflow() -> Column:
    """True where a book price does not fit decimal(6,2)."""
    return F.abs(F.col("price")) > F.lit(PRICE_LIMIT).cast("decimal(8,2)")


def check_column_types(t: Tables, tables: tuple[str, ...] = TYPED_TABLES) -> DataFrame:
    """Values that do not fit their column: ``table_name, column_name, row_key, rule``.

    ``too_long`` for text beyond its width (trailing spaces not counted),
    ``overflow`` for prices beyond decimal(6,2). One pass per table.
    """
    frames = []
    for name in tables:
        flags = [(f"too_long:{c}", cond) for c, cond in width_failures(name)]
        if name == "books":
            flags.append(("overflow:price", price_overflow()))
        frames.append(
            _exploded(t[name], name, flags, {})
            .withColumn("rule", F.split_part("column_name", F.lit(":"), F.lit(1)))
            .withColumn("column_name", F.split_part("column_name", F.lit(":"), F.lit(2)))
            .select("table_name", "column_name", "row_key", "rule")
        )
    return union_all(frames)


def rating_out_of_range() -> Column:
    """True where a known rating breaks the 0-to-10 check; null ratings pass."""
    r = F.col("rating")
    return r.isNotNull() & ((r < RATING_MIN) | (r > RATING_MAX))


def check_rating_range(t: Tables) -> DataFrame:
    """Reviews whose rating is outside 0 to 10: ``id, rating``."""
    return t["reviews"].filter(rating_out_of_range()).select("id", "rating")


def parent_keys(t: Tables, fk: ForeignKey) -> DataFrame:
    """The parent's key values, folded for text references, as column ``_ref``."""
    col = F.col(fk.parent_column)
    return t[fk.parent].select((fold(col) if fk.folded else col).alias("_ref"))


def row_share(table: str, columns: list[str]) -> Column:
    """One of :data:`SHARES` numbers per row, by its key (by all ``columns`` where the table has none)."""
    return F.pmod(F.xxhash64(*(SPECS[table].key or columns)), F.lit(SHARES)).cast("int")


def share_bits(share: str) -> Column:
    """The numbers of column ``share`` in a group, one bit each."""
    return F.bit_or(F.expr(f"shiftleft(1L, {share})"))


def shares_in(bits: str) -> Column:
    """The numbers whose bits :func:`share_bits` has set."""
    return F.filter(F.sequence(F.lit(0), F.lit(SHARES - 1)), lambda n: F.getbit(bits, n) == 1)


def missing_references(child: DataFrame, parents: DataFrame, ref: Column, share: Column) -> DataFrame:
    """``_ref, _share``: the values of ``ref`` that ``parents._ref`` lacks, once per share of rows naming them.

    The anti join runs on the distinct reference values (a partial aggregate
    collapses a hot value, such as the default book, inside each task). Rows
    meet the missing values by value and share, so that the rows of a hot value
    are spread over many tasks even if Spark has to shuffle them. A value
    carries its shares as bits and is repeated only for those.
    """
    values = (
        child.select(ref.alias("_ref"), share.alias("_share"))
        .filter(F.col("_ref").isNotNull())
        .groupBy("_ref")
        .agg(share_bits("_share").alias("_shares"))
    )
    missing = values.join(parents, "_ref", "left_anti")
    return missing.select("_ref", F.explode(shares_in("_shares")).alias("_share"))


def broken_references(child: DataFrame, parents: DataFrame, fk: ForeignKey) -> DataFrame:
    """Rows of ``child`` whose non-null ``fk.column`` matches no value of ``parents._ref``.

    The child rows are picked by a semi join with the missing values, which
    are few, so Spark broadcasts them after its runtime size check.
    """
    col = F.col(fk.column)
    ref = fold(col) if fk.folded else col
    share = row_share(fk.child, child.columns)
    missing = missing_references(child, parents, ref, share)
    same = (ref == missing["_ref"]) & (share == missing["_share"])
    return child.filter(col.isNotNull()).join(missing, same, "left_semi")


def check_foreign_keys(t: Tables, references: tuple[ForeignKey, ...] = FOREIGN_KEYS) -> DataFrame:
    """Child rows whose reference matches no parent, over the schema's thirteen references.

    Returns ``table_name, column_name, row_key, missing_value`` (as written).
    Each reference is an anti join, which Spark plans as a broadcast when the
    parent keys are small and as a skew-aware sort-merge join otherwise.
    """
    frames = []
    for fk in references:
        child = t[fk.child]
        frames.append(
            broken_references(child, parent_keys(t, fk), fk).select(
                F.lit(fk.child).alias("table_name"),
                F.lit(fk.column).alias("column_name"),
                row_key(fk.child).alias("row_key"),
                F.col(fk.column).cast("string").alias("missing_value"),
            )
        )
    return union_all(frames)


def books_sharing(t: Tables, column: str) -> DataFrame:
    """A violation row for each book whose folded ``column`` another book has too; null is one value."""
    repeated = check_unique_titles_isbns(t).filter(F.col("column_name") == column).select("value")
    return (
        t["books"]
        .join(repeated, fold(column).eqNullSafe(F.col("value")), "left_semi")
        .select(
            F.lit("books").alias("table_name"),
            F.lit(f"unique_{column}").alias("rule"),
            F.col("id").cast("string").alias("row_key"),
            F.lit(1).cast("bigint").alias("weight"),
        )
    )


def integrity_violations(t: Tables) -> DataFrame:
    """Every violation of every check: ``table_name, rule, row_key, weight``.

    ``weight`` is the number of rows a violation row stands for (the row count
    of a repeated key or value, otherwise 1).
    """
    one = F.lit(1).cast("bigint")
    frames = [
        check_not_null(t).select("table_name", F.lit("not_null").alias("rule"), "row_key", one.alias("weight")),
        check_primary_keys(t).select(
            "table_name", F.lit("primary_key").alias("rule"), "row_key", F.col("row_count").alias("weight")
        ),
        *[books_sharing(t, column) for column in ("title", "isbn")],
        check_column_types(t).select("table_name", "rule", "row_key", one.alias("weight")),
        check_rating_range(t).select(
            F.lit("reviews").alias("table_name"),
            F.lit("rating_range").alias("rule"),
            F.col("id").cast("string").alias("row_key"),
            one.alias("weight"),
        ),
        check_foreign_keys(t).select(
            "table_name", F.lit("foreign_key").alias("rule"), "row_key", one.alias("weight")
        ),
    ]
    return union_all(frames)


def violation_counts(violations: DataFrame) -> DataFrame:
    """Violations per table and rule: ``table_name, rule, violations``."""
    return violations.groupBy("table_name", "rule").agg(
        F.sum("weight").cast("bigint").alias("violations")
    )


def audit_store_integrity(t: Tables, output: str | None = None) -> DataFrame:
    """Run every check over all tables; count violations per table and rule.

    With ``output``, the full violation list (table, rule, row key) is written
    there first and the counts are taken from the written list, so the checks
    run once.
    """
    violations = integrity_violations(t)
    if output is not None:
        violations.write.mode("overwrite").parquet(output)
        violations = violations.sparkSession.read.schema(violations.schema).parquet(output)
    return violation_counts(violations)


# ---------------------------------------------------------------- DuckDB statements


def _sql_row_key(table: str) -> str:
    spec = SPECS[table]
    if not spec.key:
        return "CAST(NULL AS VARCHAR)"
    return " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in spec.key)


def _sql_key_value(table: str) -> str:
    spec = SPECS[table]
    return f"lower(rtrim({spec.key[0]}, ' '))" if spec.key_folded else _sql_row_key(table)


def _sql_fold(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_row_key(t)} AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t in NOT_NULL_TABLES
    for c in SPECS[t].required
)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, k AS row_key, COUNT(*) AS row_count FROM "
    f"(SELECT CASE WHEN {' AND '.join(f'{c} IS NOT NULL' for c in SPECS[t].key)} "
    f"THEN {_sql_key_value(t)} END AS k FROM {t}) "
    f"GROUP BY k HAVING COUNT(*) > 1 OR k IS NULL"
    for t in KEYED_TABLES
)

CHECK_UNIQUE_TITLES_ISBNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_sql_fold(c)} AS value, COUNT(*) AS row_count "
    f"FROM books GROUP BY 2 HAVING COUNT(*) > 1"
    for c in ("title", "isbn")
)

CHECK_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_row_key(t)} AS row_key, "
        f"'too_long' AS rule FROM {t} WHERE length(rtrim({c}, ' ')) > {SPECS[t].width(c)}"
        for t in TYPED_TABLES
        for c in SPECS[t].text_columns
    ]
    + [
        "SELECT 'books', 'price', CAST(id AS VARCHAR), 'overflow' FROM books "
        f"WHERE abs(price) > {PRICE_LIMIT}"
    ]
)

CHECK_RATING_RANGE_SQL = f"""
SELECT id, rating FROM reviews WHERE rating < {RATING_MIN} OR rating > {RATING_MAX}
"""

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fk.child}' AS table_name, '{fk.column}' AS column_name, "
    f"{_sql_row_key(fk.child)} AS row_key, CAST({fk.column} AS VARCHAR) AS missing_value "
    f"FROM {fk.child} c WHERE {fk.column} IS NOT NULL AND NOT EXISTS ("
    f"SELECT 1 FROM {fk.parent} p WHERE "
    + (
        f"{_sql_fold('p.' + fk.parent_column)} = {_sql_fold('c.' + fk.column)})"
        if fk.folded
        else f"p.{fk.parent_column} = c.{fk.column})"
    )
    for fk in FOREIGN_KEYS
)

AUDIT_STORE_INTEGRITY_SQL = f"""
SELECT table_name, rule, CAST(SUM(weight) AS BIGINT) AS violations FROM (
    SELECT table_name, 'not_null' AS rule, 1 AS weight FROM ({CHECK_NOT_NULL_SQL})
    UNION ALL
    SELECT table_name, 'primary_key', row_count FROM ({CHECK_PRIMARY_KEYS_SQL})
    UNION ALL
    SELECT 'books', 'unique_' || column_name, row_count FROM ({CHECK_UNIQUE_TITLES_ISBNS_SQL})
    UNION ALL
    SELECT table_name, rule, 1 FROM ({CHECK_COLUMN_TYPES_SQL})
    UNION ALL
    SELECT 'reviews', 'rating_range', 1 FROM ({CHECK_RATING_RANGE_SQL})
    UNION ALL
    SELECT table_name, 'foreign_key', 1 FROM ({CHECK_FOREIGN_KEYS_SQL})
) GROUP BY table_name, rule
"""
