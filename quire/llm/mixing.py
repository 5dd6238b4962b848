"""Mixing sources to target weights.

Every source gets a share of the corpus by weight, but no more than a few
passes over its own text. Documents stand in hash-random order within their
source; prefix sums of their sizes say where each source's budget ends. Only
narrow rows (source, order key, id, size) are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.store import sized, stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, passes: int = 3) -> DataFrame:
    """The size to take from each source: ``totals`` with a double column ``target``.

    ``totals`` has one row per ``source`` with its ``source_size``. Sources in
    code-point order, null last, weigh 1, 2, 3, 1, 2, 3, ...; together they
    take the size of the whole corpus. A target stops at ``passes`` times its
    source's size, and the excess goes to the others by weight. In order of
    size per weight, the capped sources come first, so the fair share per
    weight follows from running sums over the sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * F.lit(passes)
    weighed = totals.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()
    shares = (
        weighed.withColumn("ratio", cap / F.col("weight"))
        .withColumn("capped", F.coalesce(F.sum(cap).over(before), F.lit(0)))
        .withColumn("capped_weight", F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn(
            "share",
            (F.sum("source_size").over(everything) - F.col("capped"))
            / (F.sum("weight").over(everything) - F.col("capped_weight")),
        )
        # the first source that can take its share fixes that of all after it; later shares are lower
        .withColumn(
            "fair", F.max(F.when(F.col("share") <= F.col("ratio"), F.col("share"))).over(everything)
        )
    )
    return shares.select(
        "source",
        "source_size",
        F.least(cap.cast("double"), F.col("fair") * F.col("weight")).alias("target"),
    )


def mix_plan(sizes: DataFrame, passes: int = 3) -> DataFrame:
    """Where the mix ends in each source, one row per source.

    ``sizes`` has one row per document: ``mix_row``, a number of its own,
    ``doc_id``, ``source``, ``size`` and ``key``, its place in the random order. A source whose target exceeds its
    size is taken in whole ``epochs`` first; ``cut_key``, ``cut_id`` and
    ``cut_row`` name the document in which the rest of the budget ends and ``cut_words`` the
    words taken from it. Keys are spread evenly, so equal ranges of keys hold
    about equally many documents however large the source is. A source of n
    documents has the square root of n ranges: their totals give each range its
    offset, and only the rows of the range in which the budget ends are sorted.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    totals = stored(totals, "mix-sources")
    targets = source_targets(totals, passes)
    budgets = (
        totals.select("source", "documents")
        .withColumnRenamed("source", "name")
        .join(targets, F.col("name").eqNullSafe(F.col("source")))
        .drop("name")
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn(
            "epochs",
            F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size")))
            .otherwise(0)
            .cast("long"),
        )
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size"))
        .withColumn("ranges", F.ceil(F.sqrt("documents")).cast("long"))
    )
    budgets = stored(budgets, "mix-budgets")

    ranged = sizes.withColumnRenamed("source", "name").join(
        sized(budgets.select("source", "ranges", "rest")),
        F.col("name").eqNullSafe(F.col("source")),
    )
    ranged = ranged.withColumn("range", F.floor(F.col("key") * F.col("ranges")).cast("long"))
    earlier = (
        Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranged.groupBy("source", "range", "rest")
        .agg(F.sum("size").alias("range_size"))
        .withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        # the one range in which the rest of the budget ends
        .where("rest > offset and rest <= offset + range_size")
        .select(F.col("source").alias("cut_source"), F.col("range").alias("cut_range"), "offset")
    )
    offsets = stored(offsets, "mix-offsets")
    within = (
        Window.partitionBy("source")
        .orderBy("key", "doc_id", "mix_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cuts = (
        ranged.join(
            sized(offsets),
            F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("range") == F.col("cut_range")),
        )
        .withColumn("before", F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .where("rest > before and rest <= before + size")
        .select(
            "cut_source",
            F.col("key").alias("cut_key"),
            F.col("doc_id").alias("cut_id"),
            F.col("mix_row").alias("cut_row"),
            (F.col("rest") - F.col("before")).alias("cut_words"),
        )
    )
    return stored(
        budgets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
            "source", "source_size", "target", "epochs", "cut_key", "cut_id", "cut_row", "cut_words"
        ),
        "mix-plan",
    )


def mix_sources(docs: DataFrame, passes: int = 3) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` words per document.

    ``taken`` counts repeats: a document taken in two epochs counts twice. Each
    source takes its target to the word; the document in which the budget ends
    is taken in part. Null and empty texts have size 0 and take nothing; rows
    of a null source form a source of their own, the last. Rows that share a
    ``doc_id``, or have none, are ordered by their texts and taken one by one.
    A corpus without words takes nothing. Columns of those four names are
    replaced.
    """
    made = ["size", "source_size", "target", "taken"]
    return _mixed(docs.drop(*made), passes).select("doc.*", *made)


def mixed_documents(docs: DataFrame, passes: int = 3) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, whole each time.

    The document in which a source's budget ends is kept whole, so a source
    may exceed its target by less than one document. Documents without words
    cost nothing and stay once.
    """
    copies = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.col("size")))
    return (
        _mixed(docs, passes)
        .select("doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select("doc.*")
    )


def _mixed(docs: DataFrame, passes: int) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with its size and what the mix takes of it."""
    # stored, so that every row keeps its number
    placed = stored(_placed(docs), "mix-documents")
    return _taken(placed, mix_plan(placed.select("mix_row", "doc_id", "source", "size", "key"), passes))


def _placed(docs: DataFrame) -> DataFrame:
    """Documents as ``doc``, with a number, their size and their place (0 to 1) in the random order."""
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(float(1 << 53))
    return docs.select(
        F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"),
        "doc_id",
        "source",
        word_count("text").alias("size"),
        key.alias("key"),
        F.monotonically_increasing_id().alias("mix_row"),
    )


def _taken(placed: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "plan_source")
    joined = placed.join(sized(plan), F.col("source").eqNullSafe(F.col("plan_source")), "left")
    place, cut = F.struct("key", "doc_id", "mix_row"), F.struct("cut_key", "cut_id", "cut_row")
    last = (
        F.when(F.col("cut_key").isNull(), 0)
        .when(F.col("mix_row") == F.col("cut_row"), F.col("cut_words"))
        .when(place < cut, F.col("size"))
        .otherwise(0)
    )
    return joined.withColumn("taken", (F.col("epochs") * F.col("size") + last).cast("long"))
