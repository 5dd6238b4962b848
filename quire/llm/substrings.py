"""Removing passages that repeat across a corpus, by windows of words.

A first pass counts windows roughly: every task sketches its documents, the
sketches are merged, and what they say of a window's count is never too low.
Only windows that may repeat take part in the exact grouping of the second
pass, so unique text, the bulk of a corpus, is never shuffled window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.sketch import DENSE_BYTES, may_repeat, with_repeats
from quire.llm.store import as_before, in_order
from quire.llm.words import covered, window_minima, word_edges, word_hashes, word_windows

#: Words in the phrases that stand for a window in the sketch.
PHRASE = 8


def remove_repeated_passages(docs: DataFrame, window: int = 20, dense_bytes: int = DENSE_BYTES) -> DataFrame:
    """``docs`` without the words of passages that occur earlier in the corpus.

    A word goes if it lies in a run of ``window`` words whose sequence also
    starts earlier: in a document with a smaller ``doc_id``, or further up in
    the same one. Windows are judged on the input. Each run of such words is cut
    out of ``text`` from its first word to its last; line breaks and spaces
    around it stay, and so do texts without such words. ``n_words`` and
    ``n_removed`` are added (or replaced), and every other column stays.

    Null and empty texts have no words, and texts shorter than a window stay
    whole. Every row is a document: rows that share an id stand in the order of
    their texts' hashes, and rows without one come last. ``window`` must be at
    least ``PHRASE``. A corpus of more than ``dense_bytes`` keeps its sketch in
    a distributed table.
    """
    base = docs.drop("n_words", "n_removed")
    rows, sketch = with_repeats(
        in_order(base), lambda text: np.unique(_phrases(word_hashes(text), window)), dense_bytes
    )
    candidates = rows.select("place", F.col("text").cast("binary").alias("text"), "repeated").mapInArrow(
        lambda batches: _candidates(batches, sketch, window), "place long, first long, second int"
    )
    firsts = (
        candidates.groupBy("first", "second")
        .agg(F.min("place").alias("place"))
        .groupBy("place")
        .agg(F.collect_list("first").alias("firsts"))
    )
    zero = F.lit(0).cast("long")
    schema = rows.select("rest", "text", zero.alias("n_words"), zero.alias("n_removed")).schema
    kept = rows.join(firsts, "place", "left").mapInArrow(lambda batches: _without(batches, sketch, window), schema)
    return as_before(kept, base, "n_words", "n_removed")


def _phrases(words: np.ndarray, window: int) -> np.ndarray:
    """For each window the least hash of its phrases: equal windows have equal ones."""
    return window_minima(word_windows(words, PHRASE), window - PHRASE + 1)


def _windows(text: bytes, sketch: Broadcast | None, repeated: pa.ListScalar, window: int) -> tuple[np.ndarray, ...]:
    """Word hashes, window hashes, which windows may repeat, and each one's first place in the text."""
    words = word_hashes(text)
    hashes = word_windows(words, window)
    if not len(hashes):
        return words, hashes, np.zeros(0, bool), np.zeros(0, np.int64)
    phrases = _phrases(words, window)
    changes = np.flatnonzero(np.r_[True, phrases[1:] != phrases[:-1]])
    maybe = np.repeat(may_repeat(sketch, repeated, phrases[changes]), np.diff(np.r_[changes, len(phrases)]))
    _, first, where, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    return words, hashes, maybe | (count > 1)[where], first[where]


def _candidates(
    batches: Iterator[pa.RecordBatch], sketch: Broadcast | None, window: int
) -> Iterator[pa.RecordBatch]:
    """Every window that may repeat, once per document, under 96 bits of hash."""
    for batch in batches:
        places, firsts, seconds = [], [], []
        for place, text, repeated in zip(*map(batch.column, ("place", "text", "repeated")), strict=True):
            words, hashes, maybe, first = _windows(text.as_py() or b"", sketch, repeated, window)
            own = np.flatnonzero(maybe & (first == np.arange(len(first))))
            if len(own):
                places.append(pa.repeat(place, len(own)))
                firsts.append(hashes[own])
                seconds.append((word_windows(words, window, 3)[own] >> np.uint64(32)).astype(np.uint32))
        if places:
            yield pa.record_batch(
                [
                    pa.concat_arrays(places),
                    pa.array(np.concatenate(firsts).view(np.int64)),
                    pa.array(np.concatenate(seconds).view(np.int32)),
                ],
                ["place", "first", "second"],
            )


def _cut(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the runs of words marked in ``gone``."""
    starts, ends = word_edges(text)
    turns = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    kept_from = [0, *ends[turns[1::2] - 1].tolist()]
    kept_to = [*starts[turns[::2]].tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(kept_from, kept_to, strict=True))


def _without(
    batches: Iterator[pa.RecordBatch], sketch: Broadcast | None, window: int
) -> Iterator[pa.RecordBatch]:
    """Documents without the windows that are not the first of their kind."""
    for batch in batches:
        texts, totals, removed = [], [], []
        repeated, firsts = batch.column("repeated"), batch.column("firsts")
        for i, text in enumerate(batch.column("text").to_pylist()):
            data = (text or "").encode()
            words, hashes, maybe, first = _windows(data, sketch, repeated[i], window)
            kept = firsts[i].values
            if kept is not None and maybe.any():
                is_first = np.isin(hashes, kept.to_numpy(zero_copy_only=False).view(np.uint64))
                maybe &= ~(is_first & (first == np.arange(len(first))))
            gone = covered(maybe, window, len(words)) if maybe.any() else np.zeros(len(words), bool)
            texts.append(_cut(data, gone).decode() if gone.any() else text)
            totals.append(len(words))
            removed.append(int(gone.sum()))
        columns = [batch.column("rest"), pa.array(texts, pa.string()), pa.array(totals, pa.int64())]
        yield pa.record_batch([*columns, pa.array(removed, pa.int64())], ["rest", "text", "n_words", "n_removed"])
