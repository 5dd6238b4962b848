"""Column helpers against exact Python arithmetic and string handling; session sizing."""

from __future__ import annotations

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.functions.numeric import truncated_decimal_mean, truncated_int_mean
from quire.functions.text import fold, fold_literal, text_length
from quire.session import shuffle_partitions_for


def exact_truncated(total: int, count: int, scale: int = 6) -> decimal.Decimal:
    unit = 10**scale
    scaled = abs(total) * unit // count
    sign = -1 if total < 0 else 1
    return (decimal.Decimal(sign * scaled) / unit).quantize(decimal.Decimal(1).scaleb(-scale))


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**6)), min_size=1, max_size=20
    )
)
def test_truncated_means_match_exact_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "total long, n long").withColumn(
        "total", F.col("total").cast("decimal(28,0)")
    )
    got = df.select(truncated_decimal_mean("total", "n").alias("dec")).collect()
    for (total, n), row in zip(pairs, got):
        assert row.dec == exact_truncated(total, n)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-(10**6), 10**6), st.integers(1, 1000)), min_size=1, max_size=20))
def test_truncated_int_mean_rounds_toward_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "total long, n long")
    got = df.select(truncated_int_mean("total", "n").alias("m")).collect()
    for (total, n), row in zip(pairs, got):
        assert row.m == (abs(total) // n) * (1 if total >= 0 else -1)


def test_mean_of_no_rows_is_null(spark):
    df = spark.createDataFrame([(5, 0)], "total long, n long")
    row = df.select(truncated_decimal_mean("total", "n"), truncated_int_mean("total", "n")).first()
    assert row[0] is None and row[1] is None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="aBc \tZé", max_size=8), min_size=1, max_size=20))
def test_fold_and_length_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(fold("s").alias("f"), text_length("s").alias("n")).collect()
    for v, row in zip(values, got):
        assert row.f == fold_literal(v)
        assert row.n == len(v.rstrip(" "))


def test_shuffle_partitions_grow_with_the_shuffle_and_cover_the_cores():
    mib = 1024**2
    assert shuffle_partitions_for(0, cores=8) == 16
    assert shuffle_partitions_for(256 * mib * 1000, cores=8) == 1000
    assert shuffle_partitions_for(256 * mib * 1000 + 1, cores=8) == 1001
    assert shuffle_partitions_for(20 * 1024**4, cores=8000) == 81920
