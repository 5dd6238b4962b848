"""Linking embeddings that point nearly the same way.

Vectors are rotated at random, and the signs of the rotated components make a
binary code. Stored with each code is how well it matches its own vector; with
that factor, the product of a code and another rotated vector estimates the
cosine without bias, within known bounds. Only pairs whose bounds reach the
threshold are computed exactly. Pairs are looked for in buckets of equal code
pieces, over as many tables as it takes to miss a link at the threshold no
more than once in ten thousand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.links import connected_components, in_blocks, spanning_links
from quire.llm.store import stored
from quire.llm.vectors import from_binary, has_direction, matrix, rows_of, usable

#: Vectors that share a bucket by chance, on average, and vectors compared in one task.
BUCKET_VECTORS, BLOCK_VECTORS = 32, 2048

#: Chance to miss a pair exactly at the threshold.
MISS = 1e-4

#: Standard errors within which an estimate is trusted.
ERRORS = 5.0


def link_near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): its links and component.

    Two vectors link when their cosine in double precision is at least
    ``least``. ``n_links`` counts the vectors linked directly, ``component_id``
    is the smallest ``vec_id`` reachable by links, and ``kept`` marks the
    vector that its component is named for. Null and zero vectors, and those
    with null or non-finite components, link with nothing; vectors of different
    lengths never link. Rows that share an id count as one vector each. Equal
    vectors are compared once, whatever their number.
    """
    named = usable(vectors).withColumn("length", F.size("embedding"))
    values = F.transform("embedding", lambda x: x + F.lit(0.0))  # no negative zeros
    # equal vectors have equal digests of their exact components
    digest = F.sha1(F.concat_ws(",", F.transform(values, lambda x: x.cast("string"))).cast("binary"))
    named = stored(named.withColumn("digest", digest), "vectors")
    distinct = stored(
        named.groupBy("digest").agg(F.min("vec_id").alias("name"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    single = named.dropDuplicates(["digest"]).join(distinct, "digest").drop("vec_id")
    bits = max(1, math.ceil(math.log2(max(2, distinct.count() / BUCKET_VECTORS))))
    agree = (1 - math.acos(least) / math.pi) ** bits
    tables = math.ceil(math.log(MISS) / math.log1p(-agree))
    coded = single.mapInArrow(
        lambda batches: _encode(batches, bits, tables),
        "name long, copies long, length int, unit binary, rotated binary, fit double, buckets binary",
    )
    dealt = stored(coded, "vector-codes").withColumn(
        "table", F.explode(F.sequence(F.lit(0), F.lit(tables - 1)))
    )
    dealt = dealt.withColumn(
        "bucket", F.hex(F.substring("buckets", F.col("table") * 4 + 1, F.lit(4)))
    )
    groups = ["length", "table", "bucket"]
    units = in_blocks(dealt, groups, "name", BLOCK_VECTORS)
    found = stored(
        units.groupBy(*groups, "low", "high").applyInArrow(
            lambda table: _compare(table, least), "name long, links long, other long"
        ),
        "vector-links",
    )
    components = connected_components(
        found.where("other is not null").select(F.col("name").alias("a"), F.col("other").alias("b"))
    )
    counts = found.groupBy("name").agg(F.sum("links").alias("links"))
    facts = stored(
        distinct.join(counts, "name", "left")
        .join(components, F.col("name") == F.col("id"), "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "name").alias("component_id"),
        ),
        "vector-components",
    )
    linked = named.join(facts, "digest").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~has_direction())
    return linked.unionByName(
        alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def rotations(length: int, bits: int) -> np.ndarray:
    """Random orthogonal matrices side by side, with at least ``bits`` columns."""
    random = np.random.default_rng(length)
    return np.hstack(
        [np.linalg.qr(random.standard_normal((length, length)))[0] for _ in range(-(-bits // length))]
    )


def _encode(batches: Iterator[pa.RecordBatch], bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Unit vectors, their rotation, how well its signs fit, and a bucket for each table."""
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            values = matrix(part.column("embedding"))
            values = values / np.abs(values).max(axis=1, keepdims=True)
            unit = values / np.linalg.norm(values, axis=1, keepdims=True)
            turned = unit @ rotations(int(length), bits * tables)
            signs = (turned[:, : bits * tables] > 0).reshape(len(unit), tables, bits)
            buckets = signs @ (1 << np.arange(bits, dtype=np.uint32))
            rotated = turned[:, :length]
            yield pa.record_batch(
                {
                    "name": part.column("name"),
                    "copies": part.column("copies"),
                    "length": part.column("length"),
                    "unit": rows_of(unit),
                    "rotated": rows_of(rotated.astype(np.float32)),
                    "fit": np.abs(rotated).sum(axis=1) / math.sqrt(length),
                    "buckets": rows_of(buckets.astype(np.uint32)),
                }
            )


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Per vector of a unit, how many link with it, and links that connect all linked ones.

    A pair that also meets in an earlier table is counted there.
    """
    names, copies = table.column("name").to_numpy(), table.column("copies").to_numpy()
    block, fit = table.column("block").to_numpy(), table.column("fit").to_numpy()
    rotated = from_binary(table.column("rotated"), np.float32)
    codes = np.where(rotated > 0, 1, -1).astype(np.float32) / math.sqrt(rotated.shape[1])
    spread = np.sqrt((1 - np.minimum(fit, 1) ** 2) / max(1, rotated.shape[1] - 1)) / fit
    estimate = codes @ rotated.T / fit[:, None]
    crossing = block.min() != block.max()
    close = np.triu(estimate + ERRORS * spread[:, None] >= least, 1)
    if crossing:
        close &= block[:, None] != block
    a, b = np.nonzero(close)
    unit = from_binary(table.column("unit"), np.float64)
    linked = np.concatenate(
        [
            np.einsum("ij,ij->i", unit[a[i : i + 65536]], unit[b[i : i + 65536]]) >= least
            for i in range(0, len(a), 65536)
        ]
        or [np.empty(0, bool)]
    )
    a, b = a[linked], b[linked]
    buckets = from_binary(table.column("buckets"), np.uint32)
    new = np.ones(len(a), bool)
    for earlier in range(table.column("table")[0].as_py()):
        new &= buckets[a, earlier] != buckets[b, earlier]
    a, b = a[new], b[new]
    links = np.bincount(a, copies[b], len(names)) + np.bincount(b, copies[a], len(names))
    members = np.unique(np.r_[a, b])
    a, b = np.searchsorted(members, a), np.searchsorted(members, b)
    ends = np.searchsorted(a, np.arange(len(members) + 1))
    pairs = [
        *spanning_links(
            np.zeros(len(members)), lambda i, others: b[ends[i] : ends[i + 1]], lambda i, j: True
        )
    ]
    first, second = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "name": np.r_[names[members], names[members[first]]],
            "links": np.r_[links[members].astype(np.int64), np.zeros(len(first), np.int64)],
            "other": pa.concat_arrays(
                [pa.nulls(len(members), pa.int64()), pa.array(names[members[second]], pa.int64())]
            ),
        }
    )
