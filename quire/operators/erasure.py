"""Removing the personal data of buyers who ask to be forgotten."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a forgotten buyer's row holds instead; the schema requires a name and an address.
ERASED = {"name": "erased", "address": "erased", "email": None, "phone": None}


def erase_buyers(t: Mapping[str, DataFrame], forgotten: DataFrame) -> dict[str, DataFrame]:
    """The four tables with personal data, without that of the ``forgotten`` buyers (``buyer_id``).

    Their rows in ``buyers`` stay, so that orders keep their buyer, but hold
    ``ERASED``; profiles and reviews go; promotions no longer name them. Only
    ids in ``buyers`` count.
    """
    ids = _known(t, forgotten)
    marked = ids.select(F.col("buyer_id").alias("gone"))

    def mark(rows: DataFrame, column: str) -> DataFrame:
        return rows.join(marked, F.col(column) == F.col("gone"), "left")

    erased = {c: F.when(F.col("gone").isNull(), F.col(c)).otherwise(F.lit(value)) for c, value in ERASED.items()}
    unnamed = F.when(F.col("gone").isNull(), F.col("buyer_id"))
    return {
        "buyers": mark(t["buyers"], "id").withColumns(erased).drop("gone"),
        "buyer_profiles": t["buyer_profiles"].join(ids, "buyer_id", "left_anti").select(t["buyer_profiles"].columns),
        "reviews": t["reviews"].join(ids, "buyer_id", "left_anti").select(t["reviews"].columns),
        "promotions": mark(t["promotions"], "buyer_id").withColumn("buyer_id", unnamed).drop("gone"),
    }


def erasure_report(t: Mapping[str, DataFrame], forgotten: DataFrame) -> DataFrame:
    """Per forgotten buyer, the rows of ``t`` that are deleted, cleared or kept."""
    report = _known(t, forgotten)
    counted = {
        "profiles_deleted": "buyer_profiles",
        "reviews_deleted": "reviews",
        "promotions_cleared": "promotions",
        "orders_kept": "book_orders",
    }
    for name, table in counted.items():
        counts = t[table].groupBy("buyer_id").agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "buyer_id", "left").fillna(0, [name])
    return report


def _known(t: Mapping[str, DataFrame], forgotten: DataFrame) -> DataFrame:
    return t["buyers"].select(F.col("id").alias("buyer_id")).join(forgotten, "buyer_id", "left_semi").distinct()
