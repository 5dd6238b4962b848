"""Loading the raw exports into validated shop tables.

Every table goes through the same plan:

1. read with the declared schema and fill omitted defaults;
2. row rules (required columns, widths, price range, rating check) mark a
   rejection rule per raw row in one projection;
3. exact repeated rows collapse into one (except promotions, where each row
   is a separate promotion); only rows whose key is repeated are compared;
4. rows sharing a key (or a unique value) with a different row are all
   rejected;
5. references are checked against the parents' *accepted* keys (the
   written parent tables in a full build, stored key columns when one table is
   loaded alone);
6. reviews keep the lowest id per (buyer, book); promotions are numbered.

Steps 3 to 6 first find the repeated or missing values, from the columns
concerned alone, and store them. As a rule they are few: Spark then broadcasts
them to the rows, and whole rows are shuffled only where they are many.

The classified rows are stored once, then split into the accepted table and
the quarantine (table, rule, row key, column), so the plan runs once.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import fold, text_length
from quire.operators.integrity import (
    missing_references,
    rating_out_of_range,
    repeated_keys,
    row_key,
    row_share,
    share_bits,
    shares_in,
)
from quire.operators.numbering import number_rows, verify_dense_key
from quire.sources.schema import (
    DEFAULT_BOOK_ID,
    DEFAULT_RATING,
    FOREIGN_KEYS,
    LOAD_ORDER,
    SPECS,
    ForeignKey,
    TableSpec,
    references_from,
)
from quire.sources.tables import read_table, set_aside

QUARANTINE_DDL = (
    "table_name string, rule string, row_key string, column_name string, row_values string"
)

# Columns whose null means "omitted" and takes the schema default during a load.
LOAD_DEFAULTS: dict[str, dict[str, object]] = {
    "payments": {"book_id": DEFAULT_BOOK_ID},
    "reviews": {"book_id": DEFAULT_BOOK_ID, "rating": DEFAULT_RATING},
}


@dataclass
class LoadResult:
    """The outcome of loading one table."""

    name: str
    raw: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def apply_load_defaults(df: DataFrame, name: str) -> DataFrame:
    """Replace nulls in defaulted required columns by the schema default."""
    for column, value in LOAD_DEFAULTS.get(name, {}).items():
        df = df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(df.schema[column].dataType)))
    return df


def row_rules(table: str | TableSpec) -> list[tuple[str, str, Column]]:
    """(rule, column, failing condition) for the row-local rules of a table, in order.

    Required columns, text widths (trailing spaces not counted), decimals that
    do not fit the stored type, and the table's named checks.
    """
    spec = SPECS[table] if isinstance(table, str) else table
    rules = [("not_null", c, F.col(c).isNull()) for c in spec.required]
    rules += [("too_long", c, text_length(c) > spec.width(c)) for c in spec.text_columns]
    for column, kind in spec.stored.items():
        if kind.startswith("decimal"):
            rules.append(("overflow", column, decimal_overflow(column, kind)))
    if "rating_range" in spec.checks:
        rules.append(("rating_range", "rating", rating_out_of_range()))
    return rules


def decimal_overflow(column: str, kind: str) -> Column:
    """True where the value, rounded to the stored scale, has too many integer digits."""
    precision, scale = (int(x) for x in kind[kind.index("(") + 1 : -1].split(","))
    limit = F.lit(10 ** (precision - scale)).cast("decimal(38,0)")
    return F.abs(F.round(F.col(column), scale)) >= limit


def first_failure(rules: list[tuple[str, str, Column]]) -> tuple[Column, Column]:
    rule = F.coalesce(*[F.when(cond, F.lit(r)) for r, _, cond in rules], F.lit(None).cast("string"))
    column = F.coalesce(*[F.when(cond, F.lit(c)) for _, c, cond in rules], F.lit(None).cast("string"))
    return rule, column


def _repeated_values(df: DataFrame, key: Column) -> DataFrame:
    """``_rk``, stored: the values of ``key`` held by two or more rows; null counts as one value."""
    held = repeated_keys(df.select(key.alias("_rk")))
    return set_aside(held.filter(F.col("held") > 1).select("_rk"), "repeated")


def _flag_repeated(df: DataFrame, key: Column, rule: str, column: str) -> DataFrame:
    """Mark with ``rule`` the unmarked rows whose ``key`` value is held by two or more rows.

    Every row of ``df`` counts, including rows already marked by another key,
    and a null key value counts as one value, so two rows with a null key clash.
    """
    repeated = _repeated_values(df, key).withColumn("_hit", F.lit(True))
    joined = df.join(repeated, key.eqNullSafe(repeated["_rk"]), "left")
    return _marked(df, joined, F.col("_hit").isNotNull(), rule, column)


def _marked(df: DataFrame, joined: DataFrame, failing: Column, rule: str, column: str) -> DataFrame:
    """The columns of ``df`` from ``joined``, with ``rule`` on unmarked rows that are ``failing``."""
    hit = F.col("_rule").isNull() & failing
    return joined.select(
        *[F.col(c) for c in df.columns if c not in ("_rule", "_column")],
        F.when(hit, F.lit(rule)).otherwise(F.col("_rule")).alias("_rule"),
        F.when(hit, F.lit(column)).otherwise(F.col("_column")).alias("_column"),
    )


def _distinct_by_key(df: DataFrame, key: Column, column: str) -> DataFrame:
    """``df`` with exact copies collapsed, and rows marked that share their ``key`` with a different row.

    A row whose key no other row has is distinct already and stays where it is.
    """
    repeated = _repeated_values(df, key)
    same = key.eqNullSafe(repeated["_rk"])
    alone = df.join(repeated, same, "left_anti")
    together = set_aside(df.join(repeated, same, "left_semi").distinct(), "together")
    return alone.unionByName(_flag_repeated(together, key, "primary_key", column))


def _flag_missing_parent(df: DataFrame, fk: ForeignKey, parent: DataFrame, rows: DataFrame) -> DataFrame:
    """Mark ``foreign_key`` on unmarked rows whose non-null reference has no accepted parent.

    The missing values (see :func:`missing_references`) are looked for in
    ``rows``, from which ``df`` was made, and joined back to ``df``.
    """
    ref = fold(fk.column) if fk.folded else F.col(fk.column)
    pcol = F.col(fk.parent_column)
    keys = parent.select((fold(pcol) if fk.folded else pcol).alias("_ref"))
    share = row_share(fk.child, SPECS[fk.child].columns)
    absent = set_aside(missing_references(rows, keys, ref, share), "missing").withColumn("_absent", F.lit(True))
    joined = df.join(absent, (ref == absent["_ref"]) & (share == absent["_share"]), "left")
    return _marked(df, joined, F.col("_absent").isNotNull(), "foreign_key", fk.column)


def _flag_duplicate_reviews(df: DataFrame) -> DataFrame:
    """Of the unmarked reviews of one (buyer, book), all but the lowest id are duplicates.

    Pairs with several reviews are joined back by pair and share of their
    reviews, which spreads the reviews of one pair over many tasks.
    """
    share = row_share("reviews", df.columns)
    pairs = set_aside(
        df.filter(F.col("_rule").isNull())
        .select("buyer_id", "book_id", "id", share.alias("_share"))
        .groupBy(F.col("buyer_id").alias("_buyer"), F.col("book_id").alias("_book"))
        .agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_c"), share_bits("_share").alias("_shares"))
        .filter(F.col("_c") > 1)
        .select("_buyer", "_book", "_first", F.explode(shares_in("_shares")).alias("_share")),
        "reviewed",
    )
    same = (df["buyer_id"] == pairs["_buyer"]) & (df["book_id"] == pairs["_book"]) & (share == pairs["_share"])
    later = F.coalesce(F.col("id") > F.col("_first"), F.lit(False))
    return _marked(df, df.join(pairs, same, "left"), later, "duplicate_review", "buyer_id|book_id")


def classify(name: str, raw: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Every candidate row of table ``name`` with ``_rule`` (null when accepted) and ``_column``.

    Row-rule failures keep every raw row; the rest is collapsed to distinct rows
    first (promotions, which have no key, keep all rows).
    """
    spec = SPECS[name]
    df = apply_load_defaults(raw, name)
    rule, column = first_failure(row_rules(name))
    df = df.select(*spec.columns, rule.alias("_rule"), column.alias("_column"))
    failed = df.filter(F.col("_rule").isNotNull())
    passed = rows = df.filter(F.col("_rule").isNull())
    if spec.key:
        if spec.key_folded:
            key = fold(spec.key[0])
        elif len(spec.key) == 1:
            key = F.col(spec.key[0])
        else:
            key = F.struct(*[F.col(c) for c in spec.key])
        passed = _distinct_by_key(passed, key, ",".join(spec.key))
    if name == "books":
        passed = _flag_repeated(passed, fold("title"), "unique_title", "title")
        passed = _flag_repeated(passed, fold("isbn"), "unique_isbn", "isbn")
    for fk in references_from(name):
        passed = _flag_missing_parent(passed, fk, parents[fk.parent], rows)
    if name == "reviews":
        passed = _flag_duplicate_reviews(passed)
    return failed.unionByName(passed)


def accepted_rows(name: str, classified: DataFrame) -> DataFrame:
    """The accepted rows in the table's declared columns (books' price as decimal(6,2))."""
    spec = SPECS[name]
    rows = classified.filter(F.col("_rule").isNull()).select(*spec.columns)
    if name == "books":
        rows = rows.withColumn("price", F.col("price").cast("decimal(6,2)"))
    return rows


def rejected_rows(name: str, classified: DataFrame) -> DataFrame:
    """The quarantine rows: table, rule, row key, failing column and the row's values as JSON."""
    values = F.struct(*SPECS[name].columns)
    return classified.filter(F.col("_rule").isNotNull()).select(
        F.lit(name).alias("table_name"),
        F.col("_rule").alias("rule"),
        row_key(name).alias("row_key"),
        F.col("_column").alias("column_name"),
        F.to_json(values, {"ignoreNullFields": "false"}).alias("row_values"),
    )


def load_table(
    spark: SparkSession,
    name: str,
    raw: DataFrame,
    parents: Mapping[str, DataFrame],
    output: str,
) -> LoadResult:
    """Validate one raw table, write its accepted rows and its quarantine rows.

    Accepted rows go to ``<output>/<name>``; rejected rows to the partition
    folder ``<output>/quarantine/table_name=<name>``, replacing only that
    table's part of the quarantine (tables can be loaded concurrently).
    Returns the written tables, read back.
    """
    classified = set_aside(classify(name, raw, parents), name)
    accepted = accepted_rows(name, classified)
    if name == "promotions":
        accepted = number_rows(
            accepted,
            [F.col(c) for c in ("book_id", "publisher_name", "buyer_id", "promotion_date")],
            "promotion_id",
        ).select("promotion_id", "book_id", "publisher_name", "buyer_id", "promotion_date")
    table_path = f"{output}/{name}"
    accepted.write.mode("overwrite").parquet(table_path)
    accepted = spark.read.schema(accepted.schema).parquet(table_path)
    if name == "promotions":
        verify_dense_key(accepted, "promotion_id")
    quarantine_path = f"{output}/quarantine"
    (
        rejected_rows(name, classified)
        .drop("table_name")
        .write.mode("overwrite")
        .parquet(f"{quarantine_path}/table_name={name}")
    )
    rejected = (
        spark.read.schema(QUARANTINE_DDL)
        .parquet(quarantine_path)
        .filter(F.col("table_name") == name)
    )
    return LoadResult(name, raw, accepted, rejected)


def required_tables(name: str) -> list[str]:
    """``name`` and every table it depends on, in load order."""
    needed = {name}
    changed = True
    while changed:
        changed = False
        for table in list(needed):
            for fk in references_from(table):
                if fk.parent not in needed:
                    needed.add(fk.parent)
                    changed = True
    return [t for t in LOAD_ORDER if t in needed]


def build_store(
    spark: SparkSession,
    input_folder: str,
    output: str,
    tables: tuple[str, ...] | list[str] = LOAD_ORDER,
) -> dict[str, LoadResult]:
    """Load the raw exports of ``input_folder``; see :func:`load_tables`."""
    return load_tables({name: read_table(spark, input_folder, name) for name in tables}, output)


def load_tables(raw: Mapping[str, DataFrame], output: str) -> dict[str, LoadResult]:
    """Load ``raw`` tables in dependency order; tables of one level are loaded concurrently.

    A level holds the tables whose parents are all in earlier levels (for
    example order lines, payments, reviews, editions and promotions once
    books and orders are in), so their Spark jobs share the cluster.
    """
    results: dict[str, LoadResult] = {}
    accepted: dict[str, DataFrame] = {}
    for level in dependency_levels([t for t in LOAD_ORDER if t in raw]):

        def load(name: str) -> LoadResult:
            return load_table(raw[name].sparkSession, name, raw[name], accepted, output)

        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            for name, result in zip(level, pool.map(load, level)):
                results[name] = result
        for name in level:
            accepted[name] = results[name].accepted
    return {name: results[name] for name in LOAD_ORDER if name in results}


def dependency_levels(tables: list[str]) -> list[list[str]]:
    """``tables`` grouped so that every table comes after all tables it refers to."""
    level: dict[str, int] = {}
    for name in LOAD_ORDER:
        if name in tables:
            parents = [fk.parent for fk in references_from(name) if fk.parent in tables]
            level[name] = 1 + max((level[p] for p in parents), default=-1)
    depth = max(level.values(), default=-1) + 1
    return [[t for t in LOAD_ORDER if level.get(t) == d] for d in range(depth)]


def load_counts(results: Mapping[str, LoadResult]) -> DataFrame:
    """``table_name, rows_read, rows_accepted, rows_rejected`` per loaded table."""
    frames = []
    for name, r in results.items():
        counts = {
            alias: df.select(F.count(F.lit(1))).scalar().alias(alias)
            for alias, df in (
                ("rows_read", r.raw),
                ("rows_accepted", r.accepted),
                ("rows_rejected", r.rejected),
            )
        }
        one_row = r.raw.sparkSession.range(1)
        frames.append(one_row.select(F.lit(name).alias("table_name"), *counts.values()))
    return reduce(lambda a, b: a.unionByName(b), frames)


def build_store_database(spark: SparkSession, input_folder: str, output: str) -> DataFrame:
    """Load all ten raw exports in dependency order; write accepted tables and one quarantine.

    Returns the counts per table. A rerun on the same input replaces the
    earlier output.
    """
    return load_counts(build_store(spark, input_folder, output))


def referenced_column(parent: str) -> str:
    """The column of ``parent`` that other tables refer to (its key)."""
    return next(fk.parent_column for fk in FOREIGN_KEYS if fk.parent == parent)


def accepted_keys(
    spark: SparkSession, input_folder: str, tables: list[str]
) -> dict[str, DataFrame]:
    """The accepted key column of each of ``tables``, classified in dependency order.

    A table's references are checked against its parents' keys from earlier
    levels. Only the referenced key column of each table is stored, so ancestors
    of a single loaded table are validated without writing their whole rows.
    """
    keys: dict[str, DataFrame] = {}
    for level in dependency_levels(tables):

        def classify_keys(name: str) -> DataFrame:
            classified = classify(name, read_table(spark, input_folder, name), keys)
            return set_aside(accepted_rows(name, classified).select(referenced_column(name)), name)

        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            keys.update(zip(level, pool.map(classify_keys, level)))
    return keys


def load_one(spark: SparkSession, input_folder: str, output: str, name: str) -> DataFrame:
    """Load table ``name`` against the accepted keys of the tables it refers to.

    The parents are validated with the same rules as in a full build, but only
    ``name`` is written (with its part of the quarantine). Returns its
    accepted rows.
    """
    parents = accepted_keys(spark, input_folder, [t for t in required_tables(name) if t != name])
    raw = read_table(spark, input_folder, name)
    return load_table(spark, name, raw, parents, output).accepted


# ---------------------------------------------------------------- DuckDB statements


def _sql_fold(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


def _sql_row_failures(name: str) -> list[str]:
    spec = SPECS[name]
    fails = [f"{c} IS NULL" for c in spec.required]
    fails += [f"COALESCE(length(rtrim({c}, ' ')) > {spec.width(c)}, FALSE)" for c in spec.text_columns]
    if name == "books":
        fails.append("COALESCE(abs(price) > 9999.99, FALSE)")
    if name == "reviews":
        fails.append("COALESCE(rating < 0 OR rating > 10, FALSE)")
    return fails


def _sql_defaulted(name: str) -> str:
    spec = SPECS[name]
    defaults = LOAD_DEFAULTS.get(name, {})
    return ", ".join(
        f"COALESCE({c}, {defaults[c]}) AS {c}" if c in defaults else c for c in spec.columns
    )


def _sql_key(name: str) -> str:
    spec = SPECS[name]
    if spec.key_folded:
        return _sql_fold(spec.key[0])
    return ", ".join(spec.key)


def _sql_table_ctes(name: str) -> list[str]:
    """CTEs ``<name>_in`` (defaulted raw rows), ``<name>_ok`` and ``<name>_acc``."""
    spec = SPECS[name]
    fails = " OR ".join(_sql_row_failures(name)) or "FALSE"
    distinct = "" if name == "promotions" else "DISTINCT "
    ctes = [
        f"{name}_in AS (SELECT {_sql_defaulted(name)} FROM {name})",
        f"{name}_ok AS (SELECT {distinct}* FROM {name}_in WHERE NOT ({fails}))",
    ]
    unique = []
    if spec.key:
        unique.append(_sql_key(name))
    if name == "books":
        unique += [_sql_fold("title"), _sql_fold("isbn")]
    counts = ", ".join(f"COUNT(*) OVER (PARTITION BY {u}) AS _c{i}" for i, u in enumerate(unique))
    keep = " AND ".join(f"_c{i} = 1" for i in range(len(unique))) or "TRUE"
    cols = ", ".join(spec.columns)
    if unique:
        ctes.append(
            f"{name}_k AS (SELECT {cols} FROM (SELECT *, {counts} FROM {name}_ok) WHERE {keep})"
        )
    else:
        ctes.append(f"{name}_k AS (SELECT * FROM {name}_ok)")
    refs = []
    for fk in references_from(name):
        if fk.folded:
            match = f"{_sql_fold('p.' + fk.parent_column)} = {_sql_fold('c.' + fk.column)}"
        else:
            match = f"p.{fk.parent_column} = c.{fk.column}"
        refs.append(
            f"(c.{fk.column} IS NULL OR EXISTS (SELECT 1 FROM {fk.parent}_acc p WHERE {match}))"
        )
    where = " AND ".join(refs) or "TRUE"
    if name == "reviews":
        ctes.append(f"{name}_f AS (SELECT c.* FROM {name}_k c WHERE {where})")
        ctes.append(
            f"{name}_acc AS (SELECT {cols} FROM (SELECT *, MIN(id) OVER "
            f"(PARTITION BY buyer_id, book_id) AS _lowest FROM {name}_f) WHERE id = _lowest)"
        )
    elif name == "books":
        ctes.append(
            f"{name}_acc AS (SELECT id, title, author, genre, CAST(price AS DECIMAL(6,2)) AS price, "
            f"stock, isbn, publisher FROM {name}_k c WHERE {where})"
        )
    else:
        ctes.append(f"{name}_acc AS (SELECT c.* FROM {name}_k c WHERE {where})")
    return ctes


def load_sql(name: str) -> str:
    """DuckDB statement of the accepted rows of ``name``, after its parents' loads."""
    ctes = [cte for t in required_tables(name) for cte in _sql_table_ctes(t)]
    if name == "promotions":
        select = (
            "SELECT row_number() OVER (ORDER BY book_id NULLS FIRST, publisher_name NULLS FIRST, "
            "buyer_id NULLS FIRST, promotion_date NULLS FIRST) AS promotion_id, "
            "book_id, publisher_name, buyer_id, promotion_date FROM promotions_acc"
        )
    else:
        select = f"SELECT * FROM {name}_acc"
    return "WITH " + ",\n".join(ctes) + "\n" + select


def _sql_counts() -> str:
    ctes = [cte for t in LOAD_ORDER for cte in _sql_table_ctes(t)]
    rows = []
    for t in LOAD_ORDER:
        rows.append(
            f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_read, "
            f"(SELECT COUNT(*) FROM {t}_acc) AS rows_accepted, "
            f"(SELECT COUNT(*) FROM {t}_in) - (SELECT COUNT(*) FROM {t}_in WHERE NOT ("
            f"{' OR '.join(_sql_row_failures(t)) or 'FALSE'}))"
            f" + (SELECT COUNT(*) FROM {t}_ok) - (SELECT COUNT(*) FROM {t}_acc) AS rows_rejected"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(rows)


LOAD_PUBLISHERS_SQL = load_sql("publishers")
LOAD_BUYERS_SQL = load_sql("buyers")
LOAD_BOOKS_SQL = load_sql("books")
LOAD_BUYER_PROFILES_SQL = load_sql("buyer_profiles")
LOAD_BOOK_ORDERS_SQL = load_sql("book_orders")
LOAD_ORDER_LINES_SQL = load_sql("order_lines")
LOAD_PAYMENTS_SQL = load_sql("payments")
LOAD_REVIEWS_SQL = load_sql("reviews")
LOAD_EDITIONS_SQL = load_sql("editions")
LOAD_PROMOTIONS_SQL = load_sql("promotions")
BUILD_STORE_DATABASE_SQL = _sql_counts()
