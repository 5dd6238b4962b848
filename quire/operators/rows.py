"""Generic row operators over any table spec: typed inserts, joined updates, new columns.

These mirror the database statements the shop used (INSERT with or without a
column list, UPDATE ... FROM, ALTER TABLE ADD) as transformations: each
returns the new table plus the violations that would have rejected the
statement, and an insert is all-or-nothing unless quarantining is asked for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import fold
from quire.operators.changes import ChangeRefused
from quire.operators.integrity import row_key
from quire.plans.loading import first_failure, row_rules
from quire.sources.schema import ForeignKey, TableSpec, references_from

VIOLATION_DDL = "table_name string, rule string, row_key string, column_name string"


def add_column(df: DataFrame, name: str, kind: str) -> DataFrame:
    """A new nullable column ``name`` of type ``kind``, null in every existing row."""
    if name in df.columns:
        raise ChangeRefused(f"column {name} exists")
    return df.withColumn(name, F.lit(None).cast(kind))


def apply_defaults(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Fill columns the rows omit: the column default, else null. Explicit nulls stay null."""
    unknown = [c for c in rows.columns if c not in spec.columns]
    if unknown:
        raise ChangeRefused(f"unknown columns for {spec.name}: {', '.join(unknown)}")
    filled = []
    for column, kind in spec.fields:
        if column in rows.columns:
            filled.append(F.col(column))
        elif column in spec.defaults:
            filled.append(F.lit(spec.defaults[column]).cast(kind).alias(column))
        else:
            filled.append(F.lit(None).cast(kind).alias(column))
    return rows.select(*filled)


def typed_rows(spec: TableSpec, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast every column to its declared type; ``(typed rows, unparsable values)``.

    A non-null value that does not convert (text that is no date, a number
    out of range) is a violation instead of a failed job; the typed row keeps
    a null there.
    """
    casts = {c: F.col(c).try_cast(kind) for c, kind in spec.fields}
    flags = [F.when(F.col(c).isNotNull() & casts[c].isNull(), F.lit(c)) for c in spec.columns]
    typed = rows.select(
        *[casts[c].alias(c) for c in spec.columns],
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("_unparsable"),
    )
    unparsable = typed.select(
        F.lit(spec.name).alias("table_name"),
        F.lit("unparsable").alias("rule"),
        row_key(spec.name).alias("row_key"),
        F.explode("_unparsable").alias("column_name"),
    )
    clean = typed.filter(F.size("_unparsable") == 0).drop("_unparsable")
    return clean, unparsable


def stored_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
    """``df`` in the types the table stores (decimals rounded to their stored scale)."""
    return df.select(*[F.col(c).cast(spec.stored_type(c)).alias(c) for c in spec.columns])


def insert_rows(
    spec: TableSpec,
    current: DataFrame,
    rows: DataFrame | Sequence[tuple],
    *,
    by_position: bool = False,
    parents: Mapping[str, DataFrame] | None = None,
    references: Sequence[ForeignKey] | None = None,
    on_error: str = "reject",
) -> tuple[DataFrame, DataFrame]:
    """INSERT into ``current``: ``(new table, violations)``.

    ``by_position`` rows must give a value for every column, in table order
    (a wrong count refuses the statement); named rows may omit columns, which
    take their defaults. Existing rows stay as they are. New values are typed with ``try_cast``, checked against
    the row rules, the key (against current rows and the batch), the unique
    columns (folded; null counts as one value) and the references to the
    given ``parents``. ``on_error='reject'`` appends nothing when a row fails;
    ``'quarantine'`` appends the others.
    """
    spark = current.sparkSession
    if not isinstance(rows, DataFrame):
        rows = list(rows)
        width = {len(r) for r in rows}
        if by_position and width and width != {len(spec.columns)}:
            raise ChangeRefused(
                f"{spec.name} has {len(spec.columns)} columns; the values give {sorted(width)}"
            )
        names = spec.columns if by_position else None
        if names is None:
            raise ChangeRefused("rows without column names need by_position=True")
        rows = spark.createDataFrame(
            [tuple(None if v is None else str(v) for v in r) for r in rows],
            ", ".join(f"{c} string" for c in names),
        )
    elif by_position:
        if len(rows.columns) != len(spec.columns):
            raise ChangeRefused(
                f"{spec.name} has {len(spec.columns)} columns; the rows give {len(rows.columns)}"
            )
        rows = rows.toDF(*spec.columns)
    typed, unparsable = typed_rows(spec, apply_defaults(spec, rows))
    rule, column = first_failure(row_rules(spec))
    checked = typed.withColumn("_rule", rule).withColumn("_column", column)
    keys = [(list(spec.key), "primary_key")] if spec.key else []
    keys += [([c], f"unique_{c}") for c in spec.unique]
    for cols, name in keys:
        def value(df, cols=cols):
            if len(cols) == 1 and (cols[0] in spec.unique or spec.key_folded):
                return fold(cols[0])
            return F.struct(*[F.col(c) for c in cols])

        in_batch = checked.groupBy(value(checked).alias("_k")).count().filter(F.col("count") > 1).select("_k")
        taken = in_batch.unionByName(current.select(value(current).alias("_k"))).distinct()
        taken = taken.withColumn("_taken", F.lit(True))
        joined = checked.join(taken, value(checked).eqNullSafe(taken["_k"]), "left")
        hit = F.col("_rule").isNull() & F.col("_taken").isNotNull()
        checked = joined.select(
            *[F.col(c) for c in spec.columns],
            F.when(hit, F.lit(name)).otherwise(F.col("_rule")).alias("_rule"),
            F.when(hit, F.lit(",".join(cols))).otherwise(F.col("_column")).alias("_column"),
        )
    for fk in references if references is not None else references_from(spec.name):
        if not parents or fk.parent not in parents:
            continue
        pcol = F.col(fk.parent_column)
        parent_keys = parents[fk.parent].select((fold(pcol) if fk.folded else pcol).alias("_pk")).distinct()
        ref = fold(fk.column) if fk.folded else F.col(fk.column)
        joined = checked.join(parent_keys.withColumn("_found", F.lit(True)), ref == F.col("_pk"), "left")
        hit = F.col("_rule").isNull() & F.col(fk.column).isNotNull() & F.col("_found").isNull()
        checked = joined.select(
            *[F.col(c) for c in spec.columns],
            F.when(hit, F.lit("foreign_key")).otherwise(F.col("_rule")).alias("_rule"),
            F.when(hit, F.lit(fk.column)).otherwise(F.col("_column")).alias("_column"),
        )
    violations = unparsable.unionByName(
        checked.filter(F.col("_rule").isNotNull()).select(
            F.lit(spec.name).alias("table_name"),
            F.col("_rule").alias("rule"),
            row_key(spec.name).alias("row_key"),
            F.col("_column").alias("column_name"),
        )
    )
    accepted = stored_rows(spec, checked.filter(F.col("_rule").isNull()))
    if on_error == "reject" and not violations.isEmpty():
        return current.select(*spec.columns), violations
    return current.select(*spec.columns).unionByName(accepted), violations


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, str],
) -> DataFrame:
    """UPDATE target FROM source: matched rows take ``assignments`` (target column -> source column).

    Unmatched rows are unchanged. A target row matched by two source rows is
    ambiguous and refuses the update. Join keys match with null-safe
    equality, so rows with null keys match each other.
    """
    on = list(on)
    counted = source.groupBy(*on).count().filter(F.col("count") > 1).select(*on)
    cond = [target[c].eqNullSafe(counted[c]) for c in on]
    if not target.join(counted, cond, "left_semi").isEmpty():
        raise ChangeRefused("a target row matches more than one source row")
    renamed = source.select(
        *[F.col(c).alias(f"_on_{c}") for c in on],
        *[F.col(s).alias(f"_set_{t}") for t, s in assignments.items()],
        F.lit(True).alias("_matched"),
    )
    joined = target.join(renamed, [target[c].eqNullSafe(renamed[f"_on_{c}"]) for c in on], "left")
    return joined.select(
        *[
            F.when(F.col("_matched"), F.col(f"_set_{c}")).otherwise(target[c]).cast(target.schema[c].dataType).alias(c)
            if c in assignments
            else target[c]
            for c in target.columns
        ]
    )
