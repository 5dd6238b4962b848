"""Connected components of links, and groups cut into blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.store import sized, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``edges`` (``a``, ``b``).

    Each round, every id moves to the least id within two links under a bit mask
    of the round, and links are drawn between the new places, until none is
    left. Two links take a star in one round, whatever its centre; the masks
    change which id is least, so chains shrink by a constant factor a round. Links with a null end are ignored; an id
    linked only with itself is absent. No ids are collected.
    """
    edges = stored(_between(edges.select("a", "b")), "links")
    places = None
    masks = np.random.default_rng(7)
    for _ in count():
        if edges.isEmpty():
            break
        mask = F.lit(int(masks.integers(0, 1 << 62)))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        beside = (
            both.groupBy("a")
            .agg(F.min(F.col("b").bitwiseXOR(mask)).alias("least"))
            .select(F.col("a").alias("b"), F.least("least", F.col("a").bitwiseXOR(mask)).alias("least"))
        )
        moves = stored(
            both.join(beside, "b")
            .groupBy(F.col("a").alias("old"))
            .agg(F.min("least").bitwiseXOR(mask).alias("new")),
            "moves",
        )
        if places is None:
            places = moves.select(F.col("old").alias("id"), F.col("new").alias("place"))
        else:
            places = stored(
                places.join(moves, places.place == moves.old, "left").select(
                    "id", F.coalesce("new", "place").alias("place")
                ),
                "places",
            )
        left = moves.select(F.col("old").alias("a"), F.col("new").alias("from"))
        right = moves.select(F.col("old").alias("b"), F.col("new").alias("to"))
        moved = edges.join(left, "a").join(right, "b")
        edges = stored(_between(moved.select(F.col("from").alias("a"), F.col("to").alias("b"))), "links")
    if places is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    names = stored(places.groupBy("place").agg(F.min("id").alias("component")), "components")
    return places.join(names, "place").select("id", "component")


def _between(edges: DataFrame) -> DataFrame:
    """Links between different ids, each once."""
    return (
        edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def in_blocks(
    rows: DataFrame, group: list[str], member: str, most: int, weight: Column | None = None
) -> DataFrame:
    """``rows`` dealt into units in which all members of a ``group`` meet, none too large.

    A group of up to ``most`` rows, or rows of that ``weight``, is one unit. A larger one is cut into
    blocks, and there is a unit for each pair of blocks, so its rows are
    repeated once per block. Adds ``block`` (a row's own), ``low`` and ``high``
    (the unit's pair); pairs within a block are only to be compared where
    ``low = high``.
    """
    names = [f"large_{name}" for name in group]
    large = (
        rows.groupBy(*group)
        .agg(F.sum(F.lit(1) if weight is None else weight).alias("members"))
        .where(F.col("members") > most)
        .select(
            *(F.col(a).alias(b) for a, b in zip(group, names, strict=True)),
            F.ceil(F.col("members") / most).alias("blocks"),
        )
    )
    same = F.lit(True)
    for a, b in zip(group, names, strict=True):
        same = same & (F.col(a) == F.col(b))
    blocks = F.coalesce("blocks", F.lit(1))
    return (
        rows.join(sized(stored(large, "large-groups")), same, "left")
        .withColumn("block", F.pmod(F.xxhash64(member), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop(*names, "blocks", "other")
    )


def spanning_links(
    block: np.ndarray,
    near: Callable[[int, np.ndarray], np.ndarray],
    linked: Callable[[int, int], bool],
) -> Iterator[tuple[int, int]]:
    """Links that connect all that is linked among the members of a unit, at most one per member.

    ``near(i, others)`` picks the members that may link with ``i``, and
    ``linked(i, j)`` decides; it is only asked about members not connected yet.
    ``block`` is each member's block; in a unit of two blocks only pairs across
    them are compared.
    """
    place = np.arange(len(block))
    crossing = len(block) > 0 and block.min() != block.max()
    for i in range(len(block)):
        others = place[i + 1 :] != place[i]
        if crossing:
            others &= block[i + 1 :] != block[i]
        for j in near(i, np.flatnonzero(others) + i + 1):
            if place[j] != place[i] and linked(i, int(j)):
                place[place == place[j]] = place[i]
                yield i, int(j)
