"""Keeping every version of a table's rows from nightly full exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructType

from quire.streaming.incremental import read_if_stored


def apply_export(history: str, export: DataFrame, night: dt.date) -> None:
    """Bring the history stored under ``history`` up to ``night`` with that night's full export.

    The night gets a folder of its own with the versions then current, each with
    the night it started (``valid_from``), and those that ended. It is worked out
    from the night before, so an export may be delivered again, also corrected,
    until the next one is applied. A version is a run of exports with equal
    values, nulls being equal. An empty export is refused, since it would end
    every version; so is one older than the latest night.
    """
    if export.isEmpty():
        raise ValueError(f"the export of {night} is empty")
    stored = _stored(export.sparkSession, history, export.schema)
    found = export.withColumns({"valid_from": F.lit(night), "listed": F.lit(True)})
    if stored is not None:
        earlier = F.max(F.when(F.col("night") < night, F.col("night")))
        nights = stored.agg(F.max("night").alias("latest"), earlier.alias("before")).first()
        if nights["latest"] and nights["latest"] > night:
            raise ValueError(f"the history already holds {nights['latest']}, later than {night}")
        held = stored.where((F.col("night") == F.lit(nights["before"])) & ~F.col("ended"))
        found = found.unionByName(held.drop("night", "ended").withColumn("listed", F.lit(False)))
    versions = found.groupBy(*export.columns).agg(
        F.min("valid_from").alias("valid_from"), (~F.bool_or("listed")).alias("ended")
    )
    versions.write.mode("overwrite").partitionBy("ended").parquet(f"{history}/night={night}")


def all_versions(spark: SparkSession, history: str, row: StructType) -> DataFrame:
    """Every version of every row: ``row``'s columns, ``valid_from`` and ``valid_to``.

    ``valid_to`` is the first night without the version, null while it is current.
    """
    stored = _stored(spark, history, row)
    if stored is None:
        raise ValueError(f"no export has been applied to {history}")
    latest = stored.agg(F.max("night")).first()[0]
    return stored.where(F.col("ended") | (F.col("night") == F.lit(latest))).select(
        *row.names, "valid_from", F.when(F.col("ended"), F.col("night")).alias("valid_to")
    )


def _stored(spark: SparkSession, history: str, row: StructType) -> DataFrame | None:
    schema = StructType([*row.fields]).add("valid_from", DateType())
    return read_if_stored(spark.read.schema(schema.add("night", DateType()).add("ended", BooleanType())), history)
