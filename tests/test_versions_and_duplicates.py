"""The catalogue's history and merged duplicate books, by hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from quire import jobs
from quire.operators import duplicates, history
from quire.sources.tables import open_tables
from tests.conftest import assert_same_rows
from tests.test_companions import shop

ROW = "id long, title string, stock int"


def night(day):
    return dt.date(2026, 1, day)


def versions(spark, folder):
    rows = history.all_versions(spark, folder, spark.createDataFrame([], ROW).schema).collect()
    found = [(*r[:3], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in rows]
    assert len(set(found)) == len(found)
    return set(found)


def test_versions_start_and_end_with_their_values(spark, tmp_path):
    folder = str(tmp_path / "history")

    def apply(day, *rows):
        history.apply_export(folder, spark.createDataFrame(rows, ROW), night(day))

    apply(1, (1, "a", None), (2, "b", 5), (3, "c", 1))
    apply(2, (1, "a", None), (2, "b ", 5))
    apply(4, (1, "a", 7), (2, "b ", 5), (3, "c", 1), (3, "c", 1))
    ended = {(2, "b", 5, 1, 2), (3, "c", 1, 1, 2)}
    want = ended | {(1, "a", 7, 4, None), (1, "a", None, 1, 4), (2, "b ", 5, 2, None), (3, "c", 1, 4, None)}
    assert versions(spark, folder) == want
    apply(4, (1, "a", 7), (2, "b ", 5), (3, "c", 1))
    assert versions(spark, folder) == want
    # a corrected export of the same night replaces the first one
    apply(4, (1, "a", None), (2, "b ", 5))
    assert versions(spark, folder) == ended | {(1, "a", None, 1, None), (2, "b ", 5, 2, None)}
    with pytest.raises(ValueError, match="later than"):
        apply(3, (1, "a", 7))
    with pytest.raises(ValueError, match="empty"):
        apply(5)


def test_no_history_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="no export"):
        history.all_versions(spark, str(tmp_path / "none"), spark.createDataFrame([], ROW).schema)


def test_duplicates_are_found_along_chains(spark, tmp_path):
    book = lambda i, title, isbn: (i, title, "a", None, None, 1, isbn, None)
    chain = [book(100 + i, f"T{i // 2}", f"9-{(i + 1) // 2}") for i in range(20)]
    books = [
        book(1, "One", "1-2"), book(3, "ONE  ", None), book(5, "Five", "12"), book(6, "", "-"), book(7, " ", " "),
        book(8, None, None), book(9, "one ", "x"), book(10, " one", "y"), *chain[::-1],
    ]
    t = shop(spark, books=books)
    found = {r["id"]: (r["kept_id"], r["group_rows"]) for r in duplicates.duplicate_books(t["books"], str(tmp_path)).collect()}
    assert found == {i: (3, 4) for i in (1, 3, 5, 9)} | {100 + i: (100, 20) for i in range(20)}


def test_references_follow_the_book_that_stays(spark, tmp_path):
    book = lambda i, title: (i, title, "a", None, None, 1, None, None)
    t = shop(
        spark,
        books=[book(1, "A"), book(2, "a"), book(4, "a "), book(6, "b")],
        order_lines=[(10, 1, 2, 1, 1), (10, 1, 2, 1, 1), (11, 1, 6, 1, 1), (12, 1, 99, 1, 1)],
    )
    editions = spark.createDataFrame(
        [(1, 1), (2, 1), (2, 1), (4, 1), (4, 2), (2, 3), (6, 1)], "book_id long, edition_id int"
    )
    columns = t["editions"].columns
    t = t.replace(editions=t["editions"].limit(0).unionByName(editions, allowMissingColumns=True).select(columns))
    report = {r["id"]: tuple(r)[1:] for r in duplicates.merge_duplicate_books(t, str(tmp_path)).collect()}
    assert report == {1: (1, 3, 0), 2: (1, 3, 5), 4: (1, 3, 2), 6: (6, 1, 0)}
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    assert sorted(r["id"] for r in read("books").collect()) == [1, 6]
    assert sorted((r["id"], r["book_id"]) for r in read("order_lines").collect()) == [(10, 1), (10, 1), (11, 6), (12, 99)]
    # number 1 is taken at book 1: the copies from book 2 get 4, that of book 4 gets 5
    moved = sorted((r["book_id"], r["edition_id"]) for r in read("editions").collect())
    assert moved == [(1, 1), (1, 2), (1, 3), (1, 4), (1, 4), (1, 5), (6, 1)]


def test_merged_books_match_sql_and_merge_once(spark, folder, tmp_path):
    assert_same_rows(jobs.merge_duplicate_books(spark, folder), folder, duplicates.MERGE_DUPLICATE_BOOKS_SQL)
    t = open_tables(spark, folder)
    duplicates.merge_duplicate_books(t, str(tmp_path))
    merged = {n: spark.read.schema(t[n].schema).parquet(f"{tmp_path}/{n}") for n in ("books", *duplicates.REFERRING)}
    for name in duplicates.REFERRING:
        assert merged[name].count() == t[name].count()
    assert duplicates.duplicate_books(merged["books"], str(tmp_path / "again")).isEmpty()
