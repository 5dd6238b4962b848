"""A count-min sketch of keys that occur in texts, built by all tasks and merged.

A key's estimate is never below its true count, so what the sketch calls unique
is unique. Up to a fixed amount of text the sketch is a dense table of bits
that every executor holds. A larger corpus keeps its cells as rows of a
distributed table, and each document is told which of its keys may repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.store import stored
from quire.llm.words import mixed

#: Cells in each of the dense sketch's two rows, as a power of two: one for every 2 to 4 bytes of
#: text. Only a bit per cell is sent to the executors, at most 128 MB.
MIN_CELL_BITS, MAX_CELL_BITS = 20, 29

#: Bytes of text up to which the dense sketch is used: at most 16 for each cell.
DENSE_BYTES = 16 << MAX_CELL_BITS

#: Cells merged together, as a power of two. A larger sketch has more such slices, not larger ones.
SLICE_BITS = 20


def with_repeats(
    rows: DataFrame, keys: Callable[[bytes], np.ndarray], dense_bytes: int = DENSE_BYTES
) -> tuple[DataFrame, Broadcast | None]:
    """``rows`` with a column ``repeated`` and a sketch; ``may_repeat`` takes either.

    ``rows`` has a number ``place`` of its own for each row, and ``text``;
    ``keys`` gives a text's 64-bit keys, each as often as it counts. In a corpus
    of more than ``dense_bytes`` there is no sketch to broadcast, and
    ``repeated`` lists those of the row's keys that may occur elsewhere.
    """
    texts = rows.select("place", F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= dense_bytes:
        bits = min(MAX_CELL_BITS, max(MIN_CELL_BITS, (size // 4).bit_length()))
        return rows.withColumn("repeated", F.lit(None).cast("array<long>")), _dense(texts, keys, bits)
    cells = texts.mapInArrow(lambda batches: _own_cells(batches, keys), "place long, cell long, times long")
    full = cells.groupBy("cell").agg(F.sum("times").alias("times")).where("times > 1").select("cell")
    repeated = cells.join(full, "cell", "left_semi").groupBy("place").agg(F.collect_list("cell").alias("repeated"))
    return rows.join(stored(repeated, "repeated-keys"), "place", "left"), None


def may_repeat(sketch: Broadcast | None, repeated: pa.ListScalar, keys: np.ndarray) -> np.ndarray:
    """Which keys of a row have an estimate of two or more."""
    if sketch is None:
        own = repeated.values
        return np.isin(keys.view(np.int64), own.to_numpy() if own is not None else [])
    found = np.ones(len(keys), bool)
    bits = (sketch.value.shape[1] * 8).bit_length() - 1
    for row, cells in enumerate(_cells(keys, bits)):
        found &= (sketch.value[row, cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    return found


def _own_cells(batches: Iterator[pa.RecordBatch], keys: Callable[[bytes], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each row's distinct keys, and how often they count."""
    for batch in batches:
        for place, text in zip(batch.column("place"), batch.column("text"), strict=True):
            cells, times = np.unique(keys(text.as_py() or b""), return_counts=True)
            if len(cells):
                columns = [pa.repeat(place, len(cells)), pa.array(cells.view(np.int64)), pa.array(times)]
                yield pa.record_batch(columns, ["place", "cell", "times"])


def _dense(texts: DataFrame, keys: Callable[[bytes], np.ndarray], bits: int) -> Broadcast:
    """For both rows of the sketch, a bit per cell: whether two keys or more fell into it."""
    parts = texts.select("text").mapInArrow(
        lambda batches: _partition_sketch(batches, keys, bits), "slice int, cells binary"
    )
    merged = parts.groupBy("slice").applyInArrow(_merge, "slice int, repeated binary")
    rows = np.zeros((2 << (bits - SLICE_BITS), (1 << SLICE_BITS) // 8), np.uint8)
    for row in merged.toLocalIterator():
        rows[row["slice"]] = np.frombuffer(row["repeated"], np.uint8)
    return texts.sparkSession.sparkContext.broadcast(rows.reshape(2, -1))


def _cells(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each key in both rows."""
    return [(mixed(keys, row) >> np.uint64(64 - bits)).astype(np.int64) for row in (1, 2)]


def _partition_sketch(
    batches: Iterator[pa.RecordBatch], keys: Callable[[bytes], np.ndarray], bits: int
) -> Iterator[pa.RecordBatch]:
    """The cells that this task's keys fall into, by slice."""
    width, count = 1 << SLICE_BITS, 1 << (bits - SLICE_BITS)
    for batch in batches:
        found = [keys(text) for text in batch.column("text").to_pylist() if text]
        if not found:
            continue
        for row, cells in enumerate(_cells(np.concatenate(found), bits)):
            cells.sort()
            cuts = np.searchsorted(cells, np.arange(count + 1) * width)
            parts = [
                (cells[a:b] - i * width).astype(np.uint32).tobytes()
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            ]
            slices = np.arange(count, dtype=np.int32) + row * count
            yield pa.record_batch([pa.array(slices), pa.array(parts, pa.binary())], ["slice", "cells"])


def _merge(key: tuple, table: pa.Table) -> pa.Table:
    """One slice of all partial sketches: which cells hold two keys or more."""
    once = np.zeros(1 << SLICE_BITS, bool)
    more = once.copy()
    for part in table.column("cells").to_pylist():
        cells = np.frombuffer(part, np.uint32)
        more[cells[once[cells]]] = True
        more[cells[1:][cells[1:] == cells[:-1]]] = True
        once[cells] = True
    repeated = [np.packbits(more).tobytes()]
    return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "repeated": pa.array(repeated, pa.binary())})
