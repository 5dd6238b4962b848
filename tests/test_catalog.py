"""View registration and report publishing."""

from __future__ import annotations

import tempfile

from quire.plans import catalog as K
from quire.plans import reports as R
from tests.conftest import AS_OF, assert_same_rows


def test_register_views_twice_and_query_by_name(spark, tables, folder):
    first = K.register_store_views(spark, tables, as_of=AS_OF)
    again = K.register_store_views(spark, tables, as_of=AS_OF)
    assert first.count() == again.count() == 28
    assert_same_rows(again, folder, K.REGISTER_STORE_VIEWS_SQL)
    via_sql = spark.sql("SELECT * FROM payment_summary")
    assert_same_rows(via_sql, folder, R.PAYMENT_SUMMARY_SQL)


def test_publish_counts_match_sql_and_rerun_replaces(spark, tables, folder):
    out = tempfile.mkdtemp(prefix="run-")
    counts = K.publish_store_reports(spark, tables, out, as_of=AS_OF)
    assert_same_rows(counts, folder, K.PUBLISH_STORE_REPORTS_SQL, as_of=AS_OF)
    again = K.publish_store_reports(spark, tables, out, as_of=AS_OF)
    assert sorted(again.collect()) == sorted(counts.collect())
