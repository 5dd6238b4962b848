"""Scoring the quality of texts by their nearest labelled neighbours.

Every text becomes a vector of how often its terms occur: hashed character
trigrams, trigrams of character classes, and words that came shortly before. A
truncated singular value decomposition of the labelled texts gives the latent
dimensions, and a text's score is the vote of the labelled texts with the most
similar latent vectors, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.store import stored
from quire.llm.words import word_hashes

#: Hashed character trigrams, and classes of bytes: lower and upper case, digits, white space,
#: sentence marks, other ASCII, and UTF-8's leading and following bytes.
TRIGRAMS, CLASSES = 1024, 8
_CLASS = np.full(256, 5, np.uint32)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n\v\f", b".,;:?'")):
    _CLASS[list(_bytes)] = _kind
_CLASS[0xC0:], _CLASS[0x80:0xC0] = 6, 7

#: How many words back a repeated word is looked for: next to it, and within a phrase.
REPEATS = (1, 8)
TERMS = TRIGRAMS + CLASSES**3 + 2 * len(REPEATS)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    labelled: int = 8000,
    dimensions: int = 64,
    neighbours: int = 15,
) -> DataFrame:
    """``docs`` with ``score``, 0 to 1: how likely a text is labelled 1.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other rows are ignored).
    At most ``labelled`` labelled documents, picked by a hash of their ids, are
    what the model is fitted to and votes with; every text is scored whole, and
    none votes for itself.
    Ids, sources and languages are not looked at. Null and empty texts have no
    terms and, like all texts if nothing is labelled, get the mean label, or
    0.5 without labels. A column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    known = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").alias("label_id"))
        .agg(F.min("quality").alias("quality"))
    )
    chosen = (
        docs.select("doc_id")
        .join(known, F.col("doc_id") == F.col("label_id"))
        .dropDuplicates(["doc_id"])
        .select("label_id", "quality")
        .orderBy(F.xxhash64("label_id"), "label_id")
        .limit(labelled)
    )
    chosen = stored(chosen, "labelled")
    sample = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id"))
        .select("doc_id", "quality", "text")
        .mapInArrow(_with_terms, "doc_id long, quality int, terms binary")
        .toArrow()
        .sort_by("doc_id")
    )
    model = docs.sparkSession.sparkContext.broadcast(_fit(sample, dimensions))
    schema = docs.withColumn("score", F.lit(0.0)).schema
    return docs.mapInArrow(lambda batches: _score(batches, model.value, neighbours), schema)


def term_vector(text: bytes) -> np.ndarray:
    """Square roots of the shares of each kind of term, so that frequent ones don't rule."""
    counts = np.zeros(TERMS, np.float32)
    if len(text) < 3:
        return counts
    data = np.frombuffer(text, np.uint8)
    wide, kind = data.astype(np.uint32), _CLASS[data]
    grams = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1) >> np.uint32(22)
    shapes = (kind[:-2] * CLASSES + kind[1:-1]) * CLASSES + kind[2:]
    counts[:TRIGRAMS] = np.bincount(grams, minlength=TRIGRAMS) / (2 * len(grams))
    counts[TRIGRAMS : -2 * len(REPEATS)] = np.bincount(shapes, minlength=CLASSES**3) / len(shapes)
    words = word_hashes(text)
    for i, back in enumerate(REPEATS):
        again = np.zeros(len(words), bool)
        for step in range(1, min(back, len(words) - 1) + 1):
            again[step:] |= words[step:] == words[:-step]
        share = again.mean() if len(words) else 0
        counts[-2 * i - 2 :][:2] = share, 1 - share
    return np.sqrt(counts)


def _with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [term_vector(text or b"").tobytes() for text in batch.column("text").to_pylist()]
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "terms", pa.array(terms, pa.binary()))


def _latent(terms: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Unit latent vectors; rows without terms stay zero."""
    latent = (terms - mean) @ axes * terms.any(axis=1, keepdims=True)
    return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)


def _fit(sample: pa.Table, dimensions: int) -> tuple[np.ndarray, ...]:
    """Mean and latent axes of the labelled texts, their latent vectors, labels and ids (ascending)."""
    if not len(sample):
        none = np.zeros(0)
        return np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1)), none, none
    terms = np.frombuffer(b"".join(sample.column("terms").to_pylist()), np.float32).reshape(-1, TERMS)
    mean = terms.mean(axis=0)
    centred = terms - mean
    # randomised range finder: a few products with the matrix find its leading directions
    axes = np.random.default_rng(5).standard_normal((TERMS, dimensions + 8)).astype(np.float32)
    for _ in range(4):
        axes = np.linalg.qr(centred.T @ (centred @ axes))[0]
    turn = np.linalg.svd(centred @ axes, full_matrices=False)[2].T
    axes = (axes @ turn)[:, :dimensions]
    quality = sample.column("quality").to_numpy().astype(np.float32)
    return mean, axes, _latent(terms, mean, axes), quality, sample.column("doc_id").to_numpy()


def _votes(
    latent: np.ndarray, known: np.ndarray, quality: np.ndarray, own: np.ndarray, neighbours: int
) -> np.ndarray:
    """Weighted share of neighbours labelled 1, from exact cosines with all labelled vectors.

    ``own`` marks the labelled vectors that are a text's own and have no vote on it.
    """
    others = (~own).sum(axis=1)
    mean = np.where(others > 0, (~own @ quality) / np.maximum(others, 1), 0.5)
    if not len(known):
        return mean
    most = min(neighbours, len(known))
    cosine = np.where(own, -1, latent @ known.T)
    near = np.argpartition(-cosine, most - 1, axis=1)[:, :most]
    weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(np.float64) ** 4
    total = weight.sum(axis=1)
    share = (weight * quality[near]).sum(axis=1) / np.where(total > 0, total, 1)
    return np.clip(np.where(total > 0, share, mean), 0, 1)


def _score(batches: Iterator[pa.RecordBatch], model: tuple, neighbours: int) -> Iterator[pa.RecordBatch]:
    mean, axes, known, quality, ids = model
    for batch in batches:
        scores = [np.empty(0)]
        texts, docs = batch.column("text"), batch.column("doc_id")
        for start in range(0, len(texts), 512):
            block = texts[start : start + 512].to_pylist()
            terms = np.stack([term_vector((text or "").encode()) for text in block])
            own = np.zeros((len(block), len(known)), bool)
            for row, doc in enumerate(docs[start : start + 512].to_pylist()):
                if doc is not None:
                    own[row, np.searchsorted(ids, doc) : np.searchsorted(ids, doc, "right")] = True
            scores.append(_votes(_latent(terms, mean, axes), known, quality, own, neighbours))
        yield batch.append_column("score", pa.array(np.concatenate(scores), pa.float64()))
