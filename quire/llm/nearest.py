"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, so a pair of centroids
names a cell, and few centroids make many cells. A query visits cells in order
of their summed distance until they hold a given share of the index; what lies
in them is ranked by exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.store import stored
from quire.llm.vectors import from_binary, matrix, rows_of, usable

#: Vectors to which centroids are fitted, at most; every vector is indexed.
FIT_VECTORS = 20_000

#: Indexed vectors and queries compared in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, centroids: int = 64, share: float = 0.5
) -> DataFrame:
    """For each query the ``k`` vectors found with the largest inner products, best first.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; a query is
    never its own neighbour. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the inner product in double precision; ties go to the
    smaller ``vec_id``, and where fewer than ``k`` vectors exist, all come
    back. ``share`` is the part of the index that a query looks at: more finds
    more. Vectors that are null or zero, hold null or non-finite components or
    have another length than most take no part; rows that share an id count as
    one vector each.
    """
    usual = (
        usable(vectors).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    )
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits = F.size("embedding") == usual["n"]
    indexed, asked = usable(vectors).where(fits), usable(queries).where(fits)
    # of a large table only the rows with the least hashes, about twice as many as needed, are sorted
    few = indexed.where(F.xxhash64("vec_id") <= min((FIT_VECTORS << 65) // usual["count"], (1 << 64) - 1) - (1 << 63))
    sample = _sample(few) or _sample(indexed)  # none are found if all rows share a few ids
    books = _fit(matrix(sample.column("embedding")), centroids)

    entries = stored(
        indexed.mapInArrow(
            lambda batches: _assign(batches, books), "vec_id long, first int, second int, vector binary"
        ),
        "index",
    )
    held = np.zeros((len(books[0]), len(books[1])), np.int64)
    for row in entries.groupBy("first", "second").count().collect():  # at most centroids squared
        held[row["first"], row["second"]] = row["count"]
    blocks = -(-held.sum(axis=1) // BLOCK_VECTORS)
    # a query looks at k vectors besides itself at least, and at all if there are no more
    wanted = max(int(share * held.sum()), 50 * k)
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    visits = asked.mapInArrow(
        lambda batches: _visit(batches, books, held, wanted),
        "query_id long, first int, cells binary, query binary",
    )
    per_first = F.element_at(F.array(*[F.lit(int(n)) for n in blocks]), F.col("first") + 1)
    visits = visits.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), per_first - 1))
    )
    dealt = entries.withColumn("block", F.pmod(F.xxhash64("vec_id"), per_first).cast("int")).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))
    )
    unit = ["first", "block", "query_block"]
    found = (
        dealt.groupBy(*unit)
        .cogroup(visits.groupBy(*unit))
        .applyInArrow(lambda a, b: _rank(a, b, k), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _sample(vectors: DataFrame) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).select("embedding").toArrow()


def _halves(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = -(-values.shape[1] // 2)
    return values[:, :middle], values[:, middle:]


def _closest(values: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book**2).sum(axis=1) - 2 * values @ book.T, axis=1)


def _fit(sample: np.ndarray, centroids: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of both halves by k-means, started from distinct sample vectors."""
    books = []
    for half in _halves(sample):
        start = np.unique(half, axis=0)
        random = np.random.default_rng(3)
        book = start[random.permutation(len(start))[:centroids]]
        for _ in range(rounds):
            owner = _closest(half, book)
            sizes = np.bincount(owner, minlength=len(book))
            sums = np.zeros_like(book)
            np.add.at(sums, owner, half)
            book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
        books.append(book)
    return books[0], books[1]


def _assign(batches: Iterator[pa.RecordBatch], books: tuple) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        values = matrix(batch.column("embedding"))
        first, second = (
            _closest(half, book).astype(np.int32) for half, book in zip(_halves(values), books, strict=True)
        )
        yield pa.record_batch(
            [batch.column("vec_id"), pa.array(first), pa.array(second), rows_of(values)],
            ["vec_id", "first", "second", "vector"],
        )


def nearest_cells(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: int) -> np.ndarray:
    """Cells in order of summed distance until they hold ``wanted`` vectors, as a mask.

    ``first`` and ``second`` are a query's distances to the centroids of each
    half. A pair enters the heap when its predecessor in either order has been
    visited, so the heap stays small.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[rows].tolist(), second[columns].tolist()
    size = held[np.ix_(rows, columns)].tolist()
    visited = np.zeros(held.shape, bool)
    reached = [0] * len(a)  # how far each row has been visited
    heap = [(a[0] + b[0], 0, 0)]
    while heap and wanted > 0:
        _, i, j = heapq.heappop(heap)
        visited[i, j] = True
        reached[i] = j + 1
        wanted -= size[i][j]
        if i + 1 < len(a) and reached[i + 1] == j:
            heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
        if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
    mask = np.zeros(held.shape, bool)
    mask[np.ix_(rows, columns)] = visited
    return mask


def _visit(
    batches: Iterator[pa.RecordBatch], books: tuple, held: np.ndarray, wanted: int
) -> Iterator[pa.RecordBatch]:
    """Per query and centroid of the first half, the centroids of the second to look at."""
    for batch in batches:
        if not len(batch):
            continue
        values = matrix(batch.column("embedding"))
        # what an inner product loses with distance: centroids further along the query come first
        away = [-half @ book.T for half, book in zip(_halves(values), books, strict=True)]
        query, first, cells = [], [], []
        for i in range(len(values)):
            mask = nearest_cells(away[0][i], away[1][i], held, wanted) & (held > 0)
            seen = np.flatnonzero(mask.any(axis=1))
            query += [i] * len(seen)
            first += seen.tolist()
            cells += [row.tobytes() for row in mask[seen]]
        query = pa.array(query, pa.int64())
        yield pa.record_batch(
            [
                batch.column("vec_id").take(query),
                pa.array(first, pa.int32()),
                pa.array(cells, pa.binary()),
                rows_of(values).take(query),
            ],
            ["query_id", "first", "cells", "query"],
        )


def _rank(entries: pa.Table, visits: pa.Table, k: int) -> pa.Table:
    """The best ``k`` entries of one unit for each query that visits it."""
    out: list[tuple[np.ndarray, ...]] = []
    if len(entries) and len(visits):
        entries = entries.sort_by("vec_id")
        ids, vectors = entries.column("vec_id").to_numpy(), from_binary(entries.column("vector"), np.float64)
        cell = entries.column("second").to_numpy()
        asked, queries = visits.column("query_id").to_numpy(), from_binary(visits.column("query"), np.float64)
        cells = from_binary(visits.column("cells"), np.bool_)
        for start in range(0, len(asked), 256):
            part = slice(start, start + 256)
            rough = queries[part] @ vectors.T
            rough[~cells[part][:, cell] | (asked[part, None] == ids)] = -np.inf
            most = min(k, len(ids))
            floor = -np.partition(-rough, most - 1, axis=1)[:, most - 1]
            for i, row in enumerate(rough):
                # sums in one order for every pair, so that equal vectors tie
                near = np.flatnonzero((row >= floor[i] - 1e-9 * (1 + abs(floor[i]))) & (row > -np.inf)) if floor[i] > -np.inf else np.flatnonzero(row > -np.inf)
                score = (vectors[near] * queries[start + i]).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                out.append((np.full(len(best), asked[start + i]), ids[near][best], score[best]))
    query, vector, score = (np.concatenate(c) for c in zip(*out, strict=True)) if out else ([], [], [])
    return pa.table(
        {
            "query_id": pa.array(query, pa.int64()),
            "vec_id": pa.array(vector, pa.int64()),
            "score": pa.array(score, pa.float64()),
        }
    )
