"""Incremental jobs on Structured Streaming with exactly-once table outputs.

Arriving files of a table are read as a file stream with the declared schema.
Each micro-batch is handled in ``foreachBatch`` and written to stores laid out
as ``<store>/batch_id=<n>`` (stores checked for repeated ids add a level per
block of ids: ``<store>/id_block=<k>/batch_id=<n>``): a replayed batch (after
a stop between the write and the checkpoint commit) overwrites its own
folders, and every rule that looks at earlier data reads only
``batch_id < n``, so a replay sees exactly what the first attempt saw.
Together with the stream checkpoint this makes each job resumable without
loss or duplication.

Jobs run with ``trigger(availableNow=True)``: they process everything that
has arrived and stop; run again to pick up new files. All files that have
arrived form one micro-batch unless the caller sets a limit per batch in files
or bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quire.operators.changes import review_intake_rules, split_payments_by_method
from quire.sources.schema import RAW_DDL


def arriving(
    spark: SparkSession,
    folder: str,
    name: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the files of table ``name`` arriving in ``folder`` (``<name>*.parquet``)."""
    reader = spark.readStream.schema(RAW_DDL[name]).option(
        "pathGlobFilter", pattern or f"{name}*.parquet"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def run_available(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process everything that has arrived with ``handle(batch, batch_id)``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, store: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<store>/batch_id=<batch_id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")


def read_if_stored(reader: DataFrameReader, path: str) -> DataFrame | None:
    """What is stored at ``path``; None if nothing has been written there. Other errors are raised."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_store(
    spark: SparkSession, store: str, ddl: str, before: int | None = None
) -> DataFrame | None:
    """Rows of ``store`` (with ``batch_id``), only batches before ``before`` if given; None if empty."""
    df = read_if_stored(spark.read.schema(f"{ddl}, batch_id bigint"), store)
    if df is not None and before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def store_rows(spark: SparkSession, store: str, ddl: str) -> DataFrame:
    """All rows of ``store`` without the batch column (empty if nothing was written)."""
    df = read_store(spark, store, ddl)
    if df is None:
        return spark.createDataFrame([], ddl)
    return df.drop("batch_id")


# Ids per block of the id stores: one folder level per 2^24 consecutive ids.
ID_BLOCK = 1 << 24


def id_block(key: str = "id", block: int = ID_BLOCK) -> Column:
    """The block of ``key`` in an id store (rounded down, negative ids too)."""
    return F.floor(F.col(key) / F.lit(block)).cast("bigint")


def write_id_batch(
    df: DataFrame, store: str, batch_id: int, key: str = "id", block: int = ID_BLOCK
) -> None:
    """Write one micro-batch's rows to ``<store>/id_block=<k>/batch_id=<batch_id>``.

    Rows are spread over tasks by ranges of ``key``, so each task writes to few
    blocks. Only the folders of this batch are replaced (dynamic partition
    overwrite), so a replayed batch overwrites exactly what its first
    attempt wrote.
    """
    (
        df.repartitionByRange(key)
        .withColumn("id_block", id_block(key, block))
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("id_block", "batch_id")
        .parquet(store)
    )


def id_store_rows(spark: SparkSession, store: str, ddl: str) -> DataFrame:
    """All rows of an id store in ``ddl``'s columns (empty if nothing was written)."""
    empty = spark.createDataFrame([], ddl)
    rows = read_if_stored(spark.read.schema(ddl).option("basePath", store), f"{store}/id_block=*")
    return empty if rows is None else rows.select(*empty.columns)


def unseen_ids(
    batch: DataFrame, spark: SparkSession, store: str, ddl: str, batch_id: int, key: str = "id"
) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is new: one row per key, none stored by earlier batches.

    One small aggregate gives the batch's key range. The store is read once,
    limited to the id blocks and ids of that range: Spark prunes the other
    blocks' folders, and Parquet statistics skip row groups within them.
    """
    fresh = batch.dropDuplicates([key])
    least, most = fresh.agg(F.min(key), F.max(key)).first()
    if least is None:
        return fresh
    stored = read_if_stored(spark.read.schema(f"{ddl}, id_block bigint, batch_id bigint"), store)
    if stored is None:
        return fresh
    seen = stored.filter(
        F.col("id_block").between(least // ID_BLOCK, most // ID_BLOCK)
        & (F.col("batch_id") < batch_id)
        & F.col(key).between(least, most)
    )
    return fresh.join(seen.select(key), key, "left_anti")


# ---------------------------------------------------------------- order lines


def ingest_order_lines(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Append arriving order-line files to ``target`` once per line id.

    A line whose id is already in the target, or arrived earlier in the same
    batch, is skipped as a re-sent copy. Returns the target table.
    """
    ddl = RAW_DDL["order_lines"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_ids(batch, batch.sparkSession, target, ddl, batch_id)
        write_id_batch(fresh, target, batch_id)

    run_available(
        arriving(
            spark,
            landing,
            "order_lines",
            max_files_per_trigger=max_files_per_trigger,
            max_bytes_per_trigger=max_bytes_per_trigger,
        ),
        handle,
        checkpoint,
    )
    return id_store_rows(spark, target, ddl)


def stock_from_order_lines(
    spark: SparkSession,
    books: DataFrame,
    landing: str,
    output: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Keep book stock current as order lines arrive, each line id applied once.

    Every batch stores the ids of its new lines and their units per book (a
    partial aggregate, so a best seller is one row per batch). Stock is the
    starting stock minus all stored units; the books table with the current
    stock is written to ``<output>/books`` after the stream has caught up.
    """
    lines_ddl = RAW_DDL["order_lines"]
    applied, deltas = f"{output}/applied_lines", f"{output}/stock_deltas"
    delta_ddl = "book_id bigint, units bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_id_batch(unseen_ids(batch, spark, applied, lines_ddl, batch_id), applied, batch_id)
        stored = read_if_stored(spark.read.schema(lines_ddl), f"{applied}/id_block=*/batch_id={batch_id}")
        if stored is None:
            stored = spark.createDataFrame([], lines_ddl)
        units = stored.groupBy("book_id").agg(F.sum("quantity").cast("bigint").alias("units"))
        write_batch(units, deltas, batch_id)

    run_available(
        arriving(
            spark,
            landing,
            "order_lines",
            max_files_per_trigger=max_files_per_trigger,
            max_bytes_per_trigger=max_bytes_per_trigger,
        ),
        handle,
        f"{output}/_checkpoint",
    )
    total = store_rows(spark, deltas, delta_ddl).groupBy("book_id").agg(
        F.sum("units").alias("_units")
    )
    current = (
        books.join(total, books["id"] == total["book_id"], "left")
        .withColumn("stock", (F.col("stock") - F.coalesce("_units", F.lit(0))).cast("int"))
        .select(*books.columns)
    )
    current.write.mode("overwrite").parquet(f"{output}/books")
    return spark.read.schema(books.schema).parquet(f"{output}/books")


# ---------------------------------------------------------------- daily sales



def _arrivals(spark: SparkSession, landing: str, files: int | None, size: int | None) -> DataFrame:
    limits = {"max_files_per_trigger": files, "max_bytes_per_trigger": size}
    orders = arriving(spark, landing, "book_orders", **limits)
    lines = arriving(spark, landing, "order_lines", **limits)
    return orders.select(
        F.lit("order").alias("kind"),
        "id",
        F.col("id").alias("order_id"),
        "order_date",
        F.lit(None).cast("int").alias("subtotal"),
    ).unionByName(
        lines.select(
            F.lit("line").alias("kind"),
            "id",
            "order_id",
            F.lit(None).cast("timestamp_ntz").alias("order_date"),
            "subtotal",
        )
    )


_ORDER_VERSION = "order_id bigint, order_date timestamp_ntz, lines_total bigint, line_count int"


def daily_sales_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the daily sales summary while orders and lines arrive, in any order.

    A line may arrive before its order and an order long after its date; no
    row is dropped for lateness. Orders and lines form one stream, aggregated
    by order id in Spark's state store: the order date and the set of
    (line id, subtotal) pairs seen, so a re-sent copy adds nothing. Each
    micro-batch (update mode) appends the new totals of the orders it touched
    to ``<output>/order_totals/batch_id=<n>``, work in proportion to the batch.
    The summary takes each order's latest totals and sums them per day; it is
    written to ``<output>/daily_sales`` once the stream has caught up. Lines of
    orders that never arrive stay out of it.
    """
    versions = f"{output}/order_totals"
    arrivals = _arrivals(spark, landing, max_files_per_trigger, max_bytes_per_trigger)
    line = F.when(
        F.col("kind") == "line",
        F.struct(F.col("id").alias("line_id"), F.col("subtotal").alias("subtotal")),
    )
    per_order = arrivals.groupBy("order_id").agg(
        F.max("order_date").alias("order_date"), F.collect_set(line).alias("lines")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals = batch.select(
            "order_id",
            "order_date",
            F.aggregate(
                "lines", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["subtotal"], F.lit(0))
            ).alias("lines_total"),
            F.size("lines").alias("line_count"),
        )
        write_batch(totals, versions, batch_id)

    query = (
        per_order.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = _latest_order_totals(spark, versions)
    summary = (
        latest.filter(F.col("order_date").isNotNull() & (F.col("line_count") > 0))
        .groupBy(F.to_date("order_date").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("lines_total").cast("bigint").alias("total_sales"),
        )
    )
    summary.write.mode("overwrite").parquet(f"{output}/daily_sales")
    return spark.read.schema("sale_date date, orders_count bigint, total_sales bigint").parquet(
        f"{output}/daily_sales"
    )


def _latest_order_totals(spark: SparkSession, versions: str) -> DataFrame:
    """Each order's totals from the last batch that touched it."""
    stored = read_store(spark, versions, _ORDER_VERSION)
    if stored is None:
        return spark.createDataFrame([], _ORDER_VERSION)
    latest = stored.groupBy("order_id").agg(
        F.max_by(F.struct("order_date", "lines_total", "line_count"), "batch_id").alias("v")
    )
    return latest.select("order_id", "v.order_date", "v.lines_total", "v.line_count")


# ---------------------------------------------------------------- reviews and payments


def review_intake(
    spark: SparkSession,
    landing: str,
    output: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Accept arriving reviews: defaults, the rating check, one review per buyer and book.

    Batches store candidates (rows passing the rating check) and quarantine
    the rest with reason ``rating_range``. Which review of a (buyer, book)
    wins depends on later arrivals (the lowest id wins whatever the arrival
    order), so the accepted table ``<output>/reviews`` is resolved from all
    candidates once the stream has caught up, and the losers are quarantined
    as ``duplicate_review``.
    """
    ddl = RAW_DDL["reviews"]
    candidates, quarantine = f"{output}/candidates", f"{output}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        ruled = review_intake_rules(batch)
        write_batch(ruled.filter(F.col("_rule").isNull()).drop("_rule"), candidates, batch_id)
        write_batch(
            ruled.filter(F.col("_rule").isNotNull()).select(
                F.col("id").cast("string").alias("row_key"), F.col("_rule").alias("reason")
            ),
            quarantine,
            batch_id,
        )

    run_available(
        arriving(
            spark,
            landing,
            "reviews",
            max_files_per_trigger=max_files_per_trigger,
            max_bytes_per_trigger=max_bytes_per_trigger,
        ),
        handle,
        f"{output}/_checkpoint",
    )
    rows = store_rows(spark, candidates, ddl).dropDuplicates(["id"])
    lowest = rows.groupBy("buyer_id", "book_id").agg(F.min("id").alias("id"))
    accepted = rows.join(lowest.select("id"), "id", "left_semi").select(*rows.columns)
    losers = rows.join(lowest.select("id"), "id", "left_anti").select(
        F.col("id").cast("string").alias("row_key"), F.lit("duplicate_review").alias("reason")
    )
    losers.write.mode("overwrite").parquet(f"{output}/quarantine_duplicates")
    accepted.write.mode("overwrite").parquet(f"{output}/reviews")
    return spark.read.schema(ddl).parquet(f"{output}/reviews")


def payment_validation(
    spark: SparkSession,
    landing: str,
    output: str,
    allowed: list[str],
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Split arriving payments into accepted and quarantined by folded payment method."""
    ddl = RAW_DDL["payments"]
    accepted, quarantine = f"{output}/accepted", f"{output}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_payments_by_method(batch, allowed)
        write_batch(good, accepted, batch_id)
        write_batch(bad, quarantine, batch_id)

    run_available(
        arriving(
            spark,
            landing,
            "payments",
            max_files_per_trigger=max_files_per_trigger,
            max_bytes_per_trigger=max_bytes_per_trigger,
        ),
        handle,
        f"{output}/_checkpoint",
    )
    return store_rows(spark, accepted, ddl)


# ---------------------------------------------------------------- DuckDB statements

INGEST_ORDER_LINES_SQL = """
SELECT DISTINCT id, order_id, book_id, quantity, subtotal FROM order_lines
"""

REVIEW_INTAKE_SQL = """
WITH filled AS (
    SELECT id, buyer_id, COALESCE(book_id, 3) AS book_id, COALESCE(rating, 5) AS rating,
           review_text, review_date
    FROM reviews
), valid AS (SELECT * FROM filled WHERE rating BETWEEN 0 AND 10)
SELECT * FROM valid v
WHERE id = (SELECT MIN(id) FROM valid x WHERE x.buyer_id = v.buyer_id AND x.book_id = v.book_id)
"""

# $allowed: the accepted methods as a SQL list of folded string literals.
PAYMENT_VALIDATION_SQL = """
SELECT * FROM payments WHERE lower(rtrim(payment_method, ' ')) IN ($allowed)
"""
