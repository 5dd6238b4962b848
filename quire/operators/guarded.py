"""One validated change across several shop tables.

A change set holds, per table, rows to insert, an update (predicate and
assignments) and rows to delete (a predicate or a DataFrame of keys). It is
applied as one unit, like a database transaction:

1. every candidate table is built as a plan over the old table;
2. reference actions run: reviews of deleted books move to the default book
   (ON DELETE SET DEFAULT) and follow a book whose id changes; any other row
   still naming a deleted or re-keyed row blocks the change (no action);
3. the changed rows are validated: row rules, keys, titles and ISBNs unique in
   the candidate table, references resolving in the candidate parents; reviews may be
   inserted or deleted but never updated;
4. if nothing is violated the caller writes every changed table; otherwise
   the old tables stay and the violations say why.

Only changed rows are checked, so rows that were already in the tables are
neither re-validated nor rejected.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import fold
from quire.operators.changes import delete_rows, repoint_reviews, update_rows, with_defaults
from quire.operators.integrity import row_key
from quire.plans.loading import first_failure, row_rules
from quire.sources.schema import DEFAULT_BOOK_ID, FOREIGN_KEYS, SPECS

VIOLATION_DDL = "table_name string, rule string, row_key string, detail string"


@dataclass
class ChangeSet:
    """Inserts, updates and deletes per table name."""

    inserts: dict[str, DataFrame] = field(default_factory=dict)
    updates: dict[str, tuple[Column, dict[str, Column]]] = field(default_factory=dict)
    deletes: dict[str, Column | DataFrame] = field(default_factory=dict)

    def tables(self) -> set[str]:
        return set(self.inserts) | set(self.updates) | set(self.deletes)


@dataclass
class ChangeOutcome:
    """Candidate tables, the rows they changed, and the violations found.

    ``tables`` also holds the children checked for references to deleted
    rows; ``modified`` names the tables whose rows the change alters.
    """

    tables: dict[str, DataFrame]
    changed: dict[str, tuple[DataFrame, set[str] | None]]
    deleted: dict[str, DataFrame]
    violations: DataFrame
    modified: set[str] = field(default_factory=set)


def _key_cols(table: str) -> list[str]:
    return list(SPECS[table].key)


def _violation(df: DataFrame, table: str, rule: str, detail: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        row_key(table).alias("row_key"),
        detail.cast("string").alias("detail"),
    )


def _apply_delete(df: DataFrame, table: str, spec: Column | DataFrame) -> tuple[DataFrame, DataFrame]:
    if isinstance(spec, DataFrame):
        keys = spec.select(*_key_cols(table)).distinct()
        return df.join(keys, _key_cols(table), "left_anti"), df.join(keys, _key_cols(table), "left_semi")
    hit = F.coalesce(spec, F.lit(False))
    return delete_rows(df, spec), df.filter(hit)


def apply_change_set(
    t: Mapping[str, DataFrame], change: ChangeSet, allow_fk_actions: bool = True
) -> ChangeOutcome:
    """Build the candidate tables of ``change`` and every violation it would cause."""
    tables = {name: t[name] for name in SPECS if name in change.tables() or _is_child_of(name, change)}
    changed: dict[str, tuple[DataFrame, set[str] | None]] = {}
    deleted: dict[str, DataFrame] = {}
    violations: list[DataFrame] = []
    moved: dict[str, DataFrame] = {}
    for name in sorted(change.tables()):
        df = t[name]
        if name in change.deletes:
            df, gone = _apply_delete(df, name, change.deletes[name])
            deleted[name] = gone
        if name in change.updates:
            where, assignments = change.updates[name]
            if name == "reviews":
                hit = df.filter(F.coalesce(where, F.lit(False)))
                violations.append(_violation(hit, name, "no_update", F.lit("reviews are never updated")))
            else:
                hit_flag = F.coalesce(where, F.lit(False))
                updated = update_rows(df.filter(hit_flag), F.lit(True), assignments)
                changed[f"{name}:update"] = (updated, set(assignments))
                for column in {fk.parent_column for fk in FOREIGN_KEYS if fk.parent == name} & set(assignments):
                    keys = df.filter(hit_flag).select(F.col(column).alias("_old"), assignments[column].alias("_new"))
                    moved[name] = keys.filter(~F.col("_old").eqNullSafe(F.col("_new")))
                df = update_rows(df, where, assignments)
        if name in change.inserts:
            rows = with_defaults(name, change.inserts[name].select(*df.columns))
            changed[f"{name}:insert"] = (rows, None)
            df = df.unionByName(rows)
        tables[name] = df
    # Reference actions for deleted parents.
    repointed = False
    for fk in FOREIGN_KEYS:
        if fk.parent not in deleted:
            continue
        gone = deleted[fk.parent].select(F.col(fk.parent_column).alias("id"))
        child = tables.get(fk.child, t[fk.child])
        if fk.child == "reviews" and fk.column == "book_id" and allow_fk_actions:
            tables["reviews"] = repoint_reviews(child, gone, DEFAULT_BOOK_ID)
            repointed = True
            default_gone = gone.filter(F.col("id") == DEFAULT_BOOK_ID)
            violations.append(
                default_gone.select(
                    F.lit("books").alias("table_name"),
                    F.lit("default_book_deleted").alias("rule"),
                    F.col("id").cast("string").alias("row_key"),
                    F.lit("reviews fall back to this book").alias("detail"),
                )
            )
            continue
        ref = fold(fk.column) if fk.folded else F.col(fk.column)
        keys = gone.select((fold("id") if fk.folded else F.col("id")).alias("_gone"))
        still = child.join(keys, ref == F.col("_gone"), "left_semi")
        violations.append(_violation(still, fk.child, "foreign_key", F.col(fk.column)))
    # Changed parent keys: reviews follow their book, other rows block the change.
    for fk in FOREIGN_KEYS:
        if fk.parent not in moved:
            continue
        child = tables.get(fk.child, t[fk.child])
        if fk.child == "reviews" and fk.column == "book_id" and allow_fk_actions:
            follow = child.join(moved[fk.parent], F.col("book_id") == F.col("_old"), "left")
            tables["reviews"] = follow.withColumn("book_id", F.coalesce("_new", "book_id")).select(*child.columns)
            repointed = True
            continue
        key = (lambda c: fold(c)) if fk.folded else F.col
        present = tables[fk.parent].select(key(fk.parent_column).alias("_gone"))
        lost = moved[fk.parent].select(key("_old").alias("_gone")).distinct().join(present, "_gone", "left_anti")
        still = child.join(lost, key(fk.column) == F.col("_gone"), "left_semi")
        violations.append(_violation(still, fk.child, "foreign_key", F.col(fk.column)))
    # Validate the changed rows against the candidate tables: inserted rows on
    # every rule, updated rows on the rules of the columns they assign.
    for label, (rows, assigned) in changed.items():
        name = label.split(":")[0]
        rules = [r for r in row_rules(name) if assigned is None or r[1] in assigned]
        if not rules:
            rules = [("none", "", F.lit(False))]
        rule, column = first_failure(rules)
        bad = rows.withColumn("_rule", rule).withColumn("_col", column).filter(F.col("_rule").isNotNull())
        violations.append(
            bad.select(
                F.lit(name).alias("table_name"),
                F.col("_rule").alias("rule"),
                row_key(name).alias("row_key"),
                F.col("_col").alias("detail"),
            )
        )
        keys = _key_cols(name)
        if keys and (assigned is None or set(keys) & assigned):
            # Only the changed keys can clash: the candidate table is narrowed
            # to them (a semi join, broadcast when the change is small) before
            # counting, instead of grouping the whole table.
            touched = rows.select(*keys).distinct()
            repeated = (
                tables[name]
                .select(*keys)
                .join(touched, keys, "left_semi")
                .groupBy(*keys)
                .count()
                .filter(F.col("count") > 1)
                .select(*keys)
            )
            clash = rows.join(repeated, keys, "left_semi")
            violations.append(_violation(clash, name, "primary_key", F.lit(",".join(keys))))
        for column in SPECS[name].unique:
            if assigned is not None and column not in assigned:
                continue
            # folded; all nulls are one value
            value = F.coalesce(F.concat(F.lit("="), fold(column)), F.lit("")).alias("_value")
            repeated = (
                tables[name]
                .select(value)
                .join(rows.select(value).distinct(), "_value", "left_semi")
                .groupBy("_value")
                .count()
                .filter(F.col("count") > 1)
            )
            clash = rows.select("*", value).join(repeated, "_value", "left_semi")
            violations.append(_violation(clash, name, f"unique_{column}", F.col(column)))
        for fk in FOREIGN_KEYS:
            if fk.child != name or (assigned is not None and fk.column not in assigned):
                continue
            parent = tables.get(fk.parent, t[fk.parent])
            pcol = F.col(fk.parent_column)
            parent_keys = parent.select((fold(pcol) if fk.folded else pcol).alias("_pk"))
            ref = fold(fk.column) if fk.folded else F.col(fk.column)
            orphan = (
                rows.filter(F.col(fk.column).isNotNull())
                .join(parent_keys, ref == F.col("_pk"), "left_anti")
            )
            violations.append(_violation(orphan, name, "foreign_key", F.col(fk.column)))
    empty = t["books"].sparkSession.createDataFrame([], VIOLATION_DDL)
    all_violations = reduce(lambda a, b: a.unionByName(b), violations, empty)
    modified = change.tables() | ({"reviews"} if repointed else set())
    return ChangeOutcome(tables, changed, deleted, all_violations, modified)


def _is_child_of(name: str, change: ChangeSet) -> bool:
    return any(fk.child == name and fk.parent in change.deletes for fk in FOREIGN_KEYS)


def change_summary(t: Mapping[str, DataFrame], outcome: ChangeOutcome, applied: bool) -> DataFrame:
    """Per touched table: rows before and after, violations, and whether the change applied."""
    frames = []
    counts = outcome.violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    for name, df in sorted(outcome.tables.items()):
        before = t[name].select(F.count(F.lit(1))).scalar().alias("rows_before")
        after = (df if applied else t[name]).select(F.count(F.lit(1))).scalar().alias("rows_after")
        one_row = t[name].sparkSession.range(1)
        frames.append(one_row.select(F.lit(name).alias("table_name"), before, after))
    summary = reduce(lambda a, b: a.unionByName(b), frames)
    return summary.join(counts, "table_name", "left").select(
        "table_name",
        "rows_before",
        "rows_after",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        F.lit(applied).alias("applied"),
    )


def apply_guarded_changes(
    t: Mapping[str, DataFrame],
    change: ChangeSet,
    output: str,
    allow_fk_actions: bool = True,
) -> DataFrame:
    """Apply ``change`` as one unit: write every modified table under ``output`` if valid.

    The violations are written to ``<output>/violations`` either way; when
    there are any, no table is written. Child tables that were only checked
    for references are not rewritten. Returns the per-table summary.
    """
    outcome = apply_change_set(t, change, allow_fk_actions)
    spark = t["books"].sparkSession
    outcome.violations.write.mode("overwrite").parquet(f"{output}/violations")
    violations = spark.read.schema(VIOLATION_DDL).parquet(f"{output}/violations")
    applied = violations.isEmpty()
    if applied:

        def write(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
            name, df = item
            df.write.mode("overwrite").parquet(f"{output}/{name}")
            return name, spark.read.schema(df.schema).parquet(f"{output}/{name}")

        changed = [(n, df) for n, df in outcome.tables.items() if n in outcome.modified]
        with ThreadPoolExecutor(max_workers=4) as pool:
            outcome.tables.update(pool.map(write, changed))
    outcome.violations = violations
    return change_summary(t, outcome, applied)
