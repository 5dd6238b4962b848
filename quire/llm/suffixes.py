"""Removing every stretch of bytes that occurs more than once, by sorting suffixes.

Every window of text is filed under one suffix: that which starts with the
window's least phrase by hash. Equal windows have equal phrases, and neighbours
with the same one travel together as a segment. Sampled splitters partition
these suffixes into ranges of their leading bytes. Within a range, windows are
sorted by one token of bytes after the other, and only those still equal go on
to the next token. A phrase with very many segments, such as a common line,
would fill a range by itself: its windows are dealt out one by one instead, by
all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.sketch import DENSE_BYTES, may_repeat, with_repeats
from quire.llm.store import as_before, in_order, sized, stored
from quire.llm.words import byte_windows, covered, mixed, window_minima

#: Bytes in the phrases that assign windows to buckets, and in a token when sorting.
PHRASE, TOKEN = 32, 40

#: Different segments of one phrase that are sorted together, at most: a few MB.
CROWD = 4096


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, dense_bytes: int = DENSE_BYTES, crowd: int = CROWD
) -> DataFrame:
    """``docs`` with the bytes left after all repeated ones are gone, and the removed spans.

    A byte goes if it lies in a string of ``window`` bytes that also starts
    anywhere else, in the same document or another; strings are judged on the
    input and do not cross documents. ``kept`` (binary) holds the other bytes of
    the text in UTF-8, ``n_bytes`` the text's length and ``removed`` the removed
    spans (``start``, ``end``) in order. A null text counts as empty; texts
    shorter than a window stay whole. Every row is a document of its own, also
    where rows share an id or have none. ``window`` must be a multiple of
    ``TOKEN``. Columns of those names are replaced. A corpus of more than
    ``dense_bytes`` keeps its sketch in a distributed table, and a phrase with
    more than ``crowd`` different segments is split up.
    """
    base = docs.drop("kept", "n_bytes", "removed")
    rows, sketch = with_repeats(in_order(base), lambda text: _counted(text, window), dense_bytes)
    segments = rows.select("place", F.col("text").cast("binary").alias("text"), "repeated").mapInArrow(
        lambda batches: _segments(batches, sketch, window),
        "phrase long, lead int, segment binary, place long, start long",
    )
    # copies of a segment count as one; nothing in it is unique
    distinct = stored(
        segments.groupBy("phrase", "lead", "segment").agg(
            F.count("*").alias("copies"), F.min("place").alias("place"), F.min("start").alias("start")
        ),
        "segments",
    )
    crowded = sized(stored(distinct.groupBy("phrase").count().where(F.col("count") > crowd), "crowded-phrases"))
    suffix = F.substring("segment", F.col("lead") + 1, F.lit(PHRASE))
    sorted_out = (
        distinct.join(crowded, "phrase", "left_anti")
        .withColumn("suffix", suffix)
        .repartitionByRange("suffix")
        .sortWithinPartitions("suffix")
        .drop("suffix", "lead")
        .mapInArrow(lambda batches: _unique(batches, window), "place long, first long, last long")
    )
    dealt_out = (
        distinct.join(crowded, "phrase", "left_semi")
        .mapInArrow(lambda batches: _each_window(batches, window), "high long, low long, copies long, place long, first long")
        .groupBy("high", "low")
        .agg(F.sum("copies").alias("copies"), F.min("place").alias("place"), F.min("first").alias("first"))
        .where("copies = 1")
        .select("place", "first", F.col("first").alias("last"))
    )
    unique = (
        sorted_out.unionByName(dealt_out)
        .groupBy("place")
        .agg(F.collect_list(F.struct("first", "last")).alias("unique"))
    )
    spans = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end")))
    made = {"kept": F.lit(b""), "n_bytes": F.lit(0).cast("long"), "removed": spans}
    schema = rows.select("rest", "text", *(column.alias(name) for name, column in made.items())).schema
    kept = rows.join(unique, "place", "left").mapInArrow(lambda batches: _without(batches, sketch, window), schema)
    return as_before(kept, base, *made)


def _runs(text: bytes, window: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with the same phrase: first and last window, phrase, times it occurs, where first.

    Which phrase of a window is least is decided by the upper half of its hash,
    then by place; occurrences are counted up to where the stretch ends.
    """
    if len(text) < window:
        none = np.empty(0, np.int64)
        return none, none, np.empty(0, np.uint64), none, none
    hashes, low = byte_windows(text, PHRASE), np.uint64(0xFFFFFFFF)
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    place = (window_minima(ranked, window - PHRASE + 1) & low).astype(np.int64)
    moves = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    phrase = hashes[place[moves]]
    first = np.flatnonzero(np.r_[True, phrase[1:] != phrase[:-1]])
    starts = moves[first]
    times = np.diff(np.r_[first, len(moves)])
    return starts, np.r_[starts[1:], len(place)] - 1, phrase[first], times, place[starts]


def _counted(text: bytes, window: int) -> np.ndarray:
    """The phrases that decide buckets, each once per stretch and twice if it recurs within one."""
    _, _, phrase, times, _ = _runs(text, window)
    return np.r_[phrase, phrase[times > 1]]


def _segments(batches: Iterator[pa.RecordBatch], sketch: Broadcast | None, window: int) -> Iterator[pa.RecordBatch]:
    """The text under each stretch of windows whose phrase may occur elsewhere."""
    for batch in batches:
        phrases, leads, parts, places, starts = [], [], [], [], []
        for place, text, repeated in zip(*map(batch.column, ("place", "text", "repeated")), strict=True):
            place, text = place.as_py(), text.as_py() or b""
            first, last, phrase, _, lead = _runs(text, window)
            for i in np.flatnonzero(may_repeat(sketch, repeated, phrase)):
                parts.append(text[first[i] : last[i] + window])
                phrases.append(phrase[i])
                leads.append(lead[i] - first[i])
                starts.append(first[i])
                places.append(place)
        yield pa.record_batch(
            [
                pa.array(np.array(phrases, np.uint64).view(np.int64)),
                pa.array(np.array(leads, np.int32)),
                pa.array(parts, pa.binary()),
                pa.array(places, pa.int64()),
                pa.array(np.array(starts, np.int64)),
            ],
            ["phrase", "lead", "segment", "place", "start"],
        )


def equal_suffixes(text: bytes, starts: np.ndarray, group: np.ndarray, window: int) -> np.ndarray:
    """Which suffixes share their first ``window`` bytes with another one of their group.

    A multikey sort: suffixes are sorted by group and first token; those whose
    token no other has are done, the rest are sorted by the next one.
    """
    tokens = byte_windows(text, TOKEN)
    equal, alive, tied = np.zeros(len(starts), bool), np.arange(len(starts)), group
    for depth in range(0, window, TOKEN):
        if not len(alive):
            break
        keys = mixed(tied + tokens[starts[alive] + depth])
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        kept = order[np.r_[same, False] | np.r_[False, same]]
        alive, tied = alive[kept], keys[kept]
    equal[alive] = True
    return equal


def _each_window(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every window of the segments by itself, under 128 bits of hash."""
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("segment", "copies", "place", "start")]
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for segment, copies, place, start in zip(*columns, strict=True):
            low, tokens = byte_windows(segment, window), byte_windows(segment, TOKEN)
            high = np.zeros(len(low), np.uint64)
            for depth in range(0, window, TOKEN):
                high = mixed(high + tokens[depth : depth + len(low)])
            same = np.full((2, len(low)), [[copies], [place]])
            held.append((high.view(np.int64), low.view(np.int64), *same, start + np.arange(len(low))))
            size += len(low)
            if size > 500_000:
                yield _windows_of(held)
                held, size = [], 0
        if held:
            yield _windows_of(held)


def _windows_of(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate(column)) for column in zip(*held, strict=True)]
    return pa.record_batch(columns, ["high", "low", "copies", "place", "first"])


def _unique(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Windows that occur once only, as ranges of starts in their document."""
    held: list[pa.Table] = []
    size = 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += batch.column("segment").nbytes
        if size < 4_000_000:
            continue
        table = pa.concat_tables(held)
        phrase = table.column("phrase").to_numpy()
        others = np.flatnonzero(phrase != phrase[-1])
        whole = int(others[-1]) + 1 if len(others) else 0  # the last phrase may go on in the next batch
        if whole:
            yield _unique_in(table[:whole], window)
            held = [table[whole:].combine_chunks()]
            size = len(held[0]) * size // len(table)
    if held:
        yield _unique_in(pa.concat_tables(held), window)


def _unique_in(table: pa.Table, window: int) -> pa.RecordBatch:
    phrase, copies = table.column("phrase").to_numpy(), table.column("copies").to_numpy()
    # where every segment has copies there is nothing to find
    bounds = np.flatnonzero(np.r_[True, phrase[1:] != phrase[:-1]])
    sizes = np.diff(np.r_[bounds, len(phrase)])
    keep = np.repeat(np.minimum.reduceat(copies, bounds) == 1, sizes) if len(phrase) else np.zeros(0, bool)
    table, phrase, copies = table.filter(pa.array(keep)), phrase[keep], copies[keep]
    parts = table.column("segment").to_pylist()
    length = np.array([len(p) for p in parts], np.int64)
    windows = length - window + 1
    owner = np.repeat(np.arange(len(parts)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = np.repeat(np.cumsum(length) - length, windows) + place
    alone = ~equal_suffixes(b"".join(parts), starts, phrase.view(np.uint64)[owner], window) & (copies[owner] == 1)
    marked = np.flatnonzero(alone)
    breaks = np.flatnonzero(np.diff(marked) > 1)
    breaks = np.union1d(breaks, np.flatnonzero(np.diff(owner[marked])))
    first, last = marked[np.r_[0, breaks + 1]] if len(marked) else marked, marked[np.r_[breaks, -1]] if len(marked) else marked
    begin = table.column("start").to_numpy()[owner[first]]
    return pa.record_batch(
        [
            table.column("place").combine_chunks().take(pa.array(owner[first])),
            pa.array(begin + place[first]),
            pa.array(begin + place[last]),
        ],
        ["place", "first", "last"],
    )


def _without(batches: Iterator[pa.RecordBatch], sketch: Broadcast | None, window: int) -> Iterator[pa.RecordBatch]:
    """Documents without the bytes of windows that may repeat and were not found unique."""
    for batch in batches:
        kept, totals, spans = [], [], []
        repeated, unique = batch.column("repeated"), batch.column("unique")
        for i, text in enumerate(batch.column("text").to_pylist()):
            text = (text or "").encode()
            first, last, phrase, _, _ = _runs(text, window)
            change = np.zeros(len(text) + 2, np.int32)
            maybe = may_repeat(sketch, repeated[i], phrase)
            np.add.at(change, first[maybe], 1)
            np.add.at(change, last[maybe] + 1, -1)
            marked = np.cumsum(change[: max(0, len(text) - window + 1)]) > 0
            for span in unique[i].as_py() or ():
                marked[span["first"] : span["last"] + 1] = False
            gone = covered(marked, window, len(text)) if marked.any() else np.zeros(len(text), bool)
            edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8))).reshape(-1, 2)
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            totals.append(len(text))
            spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        made = [pa.array(kept, pa.binary()), pa.array(totals, pa.int64()), pa.array(spans, span)]
        yield pa.record_batch(
            [batch.column("rest"), batch.column("text"), *made], ["rest", "text", "kept", "n_bytes", "removed"]
        )
