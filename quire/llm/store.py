"""Corpus tables, intermediate tables on the shared folder, and size-checked joins."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.tables import job_folder, table_path

#: Rows of a table that may be sent to every executor: a few tens of MB of narrow rows.
BROADCAST_ROWS = 500_000

#: Bitmaps of 4 KB that may be sent to every executor: 64 MB.
BROADCAST_BITMAPS = 16_384


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``pages``, ...) of a folder."""
    return spark.read.parquet(table_path(folder, name))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, under the session's shared work folder."""
    return f"{job_folder(spark, 'corpus')}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the files, so nothing is computed twice and a lost
    executor costs only the tasks that it was running.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(small: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` (a stored table) marked for broadcast if it has at most ``rows`` rows.

    A larger table is returned as it is, and Spark shuffles the join.
    """
    return F.broadcast(small) if small.count() <= rows else small


def only_rows(numbered: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``numbered`` whose number ``row`` is among those of ``chosen``.

    The chosen numbers become bitmaps of 32,768 bits, so that even those of hundreds of
    millions of rows can be sent to every executor, and the rows themselves stay where they are.
    """
    bits = chosen.groupBy(F.bitmap_bucket_number("row").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("bits")
    )
    at = F.bitmap_bit_position("row")
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = (F.bitmap_bucket_number("row") == F.col("bucket")) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return numbered.join(sized(stored(bits, "chosen-rows"), BROADCAST_BITMAPS), held, "left_semi")


def in_order(docs: DataFrame) -> DataFrame:
    """``docs`` as ``place``, ``text`` and ``rest``, a struct of all other columns.

    ``place`` numbers the rows in order of ``doc_id``. Where every row has an id
    of its own, that id is its place, and nothing is shuffled. Otherwise the rows
    are sorted by id, rows without one last, and by text where ids are shared; the
    sorted table is stored, so that every row keeps its number.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    rest = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text"))
    rows = docs.select(doc_id.alias("place"), text.alias("text"), rest.alias("rest"))
    if rows.groupBy("place").count().where("place is null or count > 1").isEmpty():
        return rows
    # the last key spreads copies that share an id over several ranges
    order = [F.col("place").asc_nulls_last(), F.xxhash64("text"), F.col("dealt")]
    dealt = rows.withColumn("dealt", F.monotonically_increasing_id())
    ordered = dealt.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.select(F.monotonically_increasing_id().alias("place"), "text", "rest"), "in-order")


def as_before(rows: DataFrame, docs: DataFrame, *made: str) -> DataFrame:
    """Rows of ``in_order`` with the columns of ``docs`` again, and the columns ``made``."""
    names = (F.col("text") if name == "text" else F.col(f"rest.`{name}`") for name in docs.columns)
    return rows.select(*names, *made)
