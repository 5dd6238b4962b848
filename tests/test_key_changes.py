"""New keys for parent rows, by hand-made rows."""

from __future__ import annotations

from quire.operators import keys
from tests.test_companions import shop


def test_changes_are_refused_while_the_old_key_is_held(spark, tmp_path):
    book = lambda i, publisher=None: (i, "t", "a", None, None, 1, None, publisher)
    t = shop(
        spark,
        books=[book(1, "ACME "), book(2), book(3), book(4), book(5), book(6)],
        order_lines=[(10, 1, 2, 1, 1), (11, 1, 2, 1, 1)],
        reviews=[(1, 1, 1, 5, None, None), (2, 2, 1, 5, None, None), (3, 2, 2, 5, None, None), (4, 2, 6, 5, None, None)],
        publishers=[("Acme", None, None, None), ("Blue", None, None, None), ("Red", None, None, None)],
    )
    ids = spark.createDataFrame([(1, 101), (2, 3), (3, 103), (4, 104), (5, 104), (99, 199)], "old_key long, new_key long")
    names = spark.createDataFrame([("Acme", "Apex"), ("Blue", "BLUE"), ("Red", "blue ")], "old_key string, new_key string")
    report = keys.change_parent_keys(t, {"books": ids, "publishers": names}, str(tmp_path)).collect()
    assert {(r["table_name"], r["old_key"]): (r["new_key"], r["blocked_by"], r["reviews_moved"]) for r in report} == {
        ("books", "1"): ("101", None, 2),
        ("books", "2"): ("3", "books,order_lines", 0),  # 3 is judged as given, though it moves on
        ("books", "3"): ("103", None, 0),
        ("books", "4"): ("104", "books", 0),
        ("books", "5"): ("104", "books", 0),
        ("books", "99"): ("199", None, 0),
        ("publishers", "Acme"): ("Apex", "books", 0),
        ("publishers", "Blue"): ("BLUE", "publishers", 0),
        ("publishers", "Red"): ("blue ", "publishers", 0),
    }
    read = lambda name, column: sorted(r[column] for r in spark.read.parquet(f"{tmp_path}/{name}").collect())
    assert read("books", "id") == [2, 4, 5, 6, 101, 103]
    assert read("reviews", "book_id") == [2, 6, 101, 101]
    assert read("publishers", "name") == ["Acme", "Blue", "Red"]
