"""Dense, gap-free numbering of a whole table without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the table is range-partitioned and sorted by Spark, checkpointed so the
partition boundaries are fixed for both passes, and numbered as
``offset(partition) + position in partition``: the per-partition counts form
a table with one row per partition (its size is bounded by the partition
count, so it is broadcast), and the position comes from
``monotonically_increasing_id``, which encodes it for a fixed partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.sources.tables import work_root

_POSITION_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (ascending, nulls first).

    Rows equal in every ordering column get consecutive numbers in any order.
    A unique row tag ends the sort key, so even a value shared by a large part
    of the table is spread over several range partitions instead of one task.
    """
    work_root(df.sparkSession)
    tagged = df.withColumn("_tag", F.monotonically_increasing_id())
    ordered = (
        tagged.orderBy(*[c.asc_nulls_first() for c in order], F.col("_tag"))
        .drop("_tag")
        .checkpoint(eager=True)
    )
    placed = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_pid", "_offset")
    )
    position = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS)
    return (
        placed.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + position + F.lit(start)).cast("bigint"))
        .drop("_pid", "_mono", "_offset")
    )


class KeyViolation(Exception):
    """A generated key is null, repeated or has gaps."""


def verify_dense_key(df: DataFrame, name: str, start: int = 1) -> None:
    """Raise :class:`KeyViolation` unless ``name`` is never null, unique and gap-free."""
    summary = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(name).alias("non_null"),
        F.min(name).alias("lo"),
        F.max(name).alias("hi"),
    ).first()
    repeated = not df.groupBy(name).count().filter(F.col("count") > 1).isEmpty()
    n = summary["n"]
    if summary["non_null"] != n or repeated:
        raise KeyViolation(f"{name} has nulls or repeated values")
    if n and (summary["lo"] != start or summary["hi"] != start + n - 1):
        raise KeyViolation(f"{name} is not numbered {start} to {start + n - 1}")
