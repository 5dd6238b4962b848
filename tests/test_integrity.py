"""Integrity checks against DuckDB statements and hand-made violations."""

from __future__ import annotations

import decimal

import pytest

from quire.operators import integrity as I
from tests.conftest import assert_same_rows

CASES = [
    ("check_not_null", I.check_not_null, I.CHECK_NOT_NULL_SQL),
    ("check_primary_keys", I.check_primary_keys, I.CHECK_PRIMARY_KEYS_SQL),
    ("check_unique_titles_isbns", I.check_unique_titles_isbns, I.CHECK_UNIQUE_TITLES_ISBNS_SQL),
    ("check_column_types", I.check_column_types, I.CHECK_COLUMN_TYPES_SQL),
    ("check_rating_range", I.check_rating_range, I.CHECK_RATING_RANGE_SQL),
    ("check_foreign_keys", I.check_foreign_keys, I.CHECK_FOREIGN_KEYS_SQL),
    ("audit_store_integrity", I.audit_store_integrity, I.AUDIT_STORE_INTEGRITY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(tables, folder, name, fn, sql):
    assert_same_rows(fn(tables), folder, sql)


def review(i, rating, book_id=1):
    return (i, 1, book_id, rating, "text", None)


def test_keys_are_counted_in_the_sessions_shuffle_partitions(tables):
    """Merged partitions, or whole file splits, would hold very many keys in one task."""
    plan = I.check_primary_keys(tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == len(I.KEYED_TABLES)


def test_missing_keys_read_by_several_tasks_are_one_violation(spark):
    rows = spark.range(0, 8, 1, 4).selectExpr("if(id < 6, null, 6L) AS id", "1L AS part")
    got = {(r.id, r.part, r.held) for r in I.repeated_keys(rows).collect()}
    assert got == {(None, 1, 6), (6, 1, 2)}
