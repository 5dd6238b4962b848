"""Packing documents into training sequences, related documents together.

All documents are put in one order in which texts that share rare terms stand
close to each other, and the order is cut into shards of bounded size. Each
shard has an inverted index with BM25 weights of the whole corpus; the document
that opens a sequence asks it for the most similar documents not used yet, and
those fill the sequence. Documents are cut where a sequence ends, so nothing is
padded.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.store import sized, stored
from quire.llm.vectors import from_binary
from quire.operators.numbering import number_rows

#: The split pattern of the rank files' vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's one special token; its id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"

#: Usual BM25 parameters, and how many of a document's strongest terms it searches with.
K1, B, QUERY_TERMS = 1.2, 0.75, 24

#: Dimensions of a document's direction, how many documents the tree of directions is fitted
#: to, how many of them a leaf holds, and the planes that divide a leaf further.
DIMENSIONS, FIT_DOCUMENTS, LEAF_DOCUMENTS, PLANES = 64, 1 << 16, 8, 16

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def default_ranks() -> str:
    """The byte-level BPE rank file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(
    docs: DataFrame,
    ranks: str | None = None,
    end_id: int = 1,
    size: int = 2048,
    shard_documents: int = 1000,
) -> DataFrame:
    """Pieces of all documents, laid into sequences of at most ``size`` tokens.

    A document is its token ids (rank file ``ranks``; only ``END_OF_TEXT`` in a
    text is a special token) followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Copies of a document share a sequence only where nothing
    else is left to fill it. ``ids``
    holds a piece's ids as little-endian 32-bit integers, ``start`` the
    document's ids before it and ``offset`` the sequence's. All sequences of a
    shard are full but the last few, whose lengths are powers of two. Every
    row is packed, also rows that repeat an id or have none; an empty table
    gives no pieces. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    ranks = ranks or default_ranks()
    encoded = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encode(batches, ranks, end_id), "doc_id long, tokens long, ids binary"
    )
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded-documents")
    documents, tokens = encoded.agg(F.count("*"), F.sum("tokens")).first()
    held = (
        encoded.select("tokens", "ids")
        .mapInArrow(_documents_with_term, "term long, documents long")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()  # at most the vocabulary
    )
    idf = _idf(held.column("term").to_numpy(), held.column("documents").to_numpy(), documents)
    corpus = encoded.sparkSession.sparkContext.broadcast((idf, (tokens or 0) / max(1, documents)))
    shards = _shards(encoded, corpus, documents, shard_documents)
    return (
        encoded.join(shards, "row")
        .groupBy("shard")
        .applyInArrow(lambda key, table: _pack(key, table, corpus.value, size), PIECES)
    )


def _shards(encoded: DataFrame, corpus: Broadcast, documents: int, shard_documents: int) -> DataFrame:
    """The shard of every ``row``: equal stretches of the order in which related documents are close."""
    shards = -(-documents // shard_documents)
    if shards <= 1:
        return encoded.select("row", F.lit(0).cast("long").alias("shard"))
    directed = stored(
        encoded.mapInArrow(
            lambda batches: _direct(batches, corpus.value), "row long, doc_id long, content long, direction binary"
        ),
        "document-directions",
    )
    # contents are hashes, so a bound on them leaves each task a small part of the sample to send
    bound = (2**64 - 1) * min(documents, 2 * FIT_DOCUMENTS) // documents - 2**63
    sample = (
        directed.where(F.col("content") <= bound)
        .groupBy("content")
        .agg(F.first("direction").alias("direction"))
        .orderBy("content")
        .limit(FIT_DOCUMENTS)
        .toArrow()
    )
    tree = encoded.sparkSession.sparkContext.broadcast(fit_tree(from_binary(sample.column("direction"), np.float32)))
    places = directed.mapInArrow(
        lambda batches: _place(batches, tree.value), "row long, doc_id long, content long, place long"
    )
    order = [F.col("place"), F.col("content"), F.col("doc_id")]
    numbered = number_rows(places, order, "number", start=0)
    shard = F.floor(F.col("number") * shards / documents).cast("long")
    return sized(stored(numbered.select("row", shard.alias("shard")), "document-shards"))


def _encode(batches: Iterator[pa.RecordBatch], ranks: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Token ids of each document, in 16 bits each where they fit."""
    encode = encoding(ranks)
    for batch in batches:
        lengths, packed = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            ids = encode.encode(text, allowed_special="all") if END_OF_TEXT in text else encode.encode_ordinary(text)
            ids = np.array([*ids, end_id], np.uint32)
            lengths.append(len(ids))
            packed.append(ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes())
        yield pa.record_batch(
            [batch.column("doc_id").cast(pa.int64()), pa.array(lengths, pa.int64()), pa.array(packed, pa.binary())],
            ["doc_id", "tokens", "ids"],
        )


def _documents(table: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    """The token ids that ``_encode`` packed."""
    for tokens, ids in zip(table.column("tokens").to_pylist(), table.column("ids").to_pylist(), strict=True):
        yield np.frombuffer(ids, f"<u{len(ids) // tokens}")


def term_counts(ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of a document and their counts; ``places`` is scratch space for every term."""
    order = np.arange(len(ids))
    places[ids] = order
    last = places[ids]
    own = np.flatnonzero(last == order)
    return ids[own].astype(np.int64), np.bincount(last, minlength=len(ids))[own]


def _documents_with_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents hold each term."""
    held, places = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for ids in _documents(batch):
            if (top := int(ids.max())) >= len(held):
                held = np.r_[held, np.zeros(top + 1 - len(held), np.int64)]
                places = np.zeros(len(held), np.int64)
            held[term_counts(ids, places)[0]] += 1
    terms = np.flatnonzero(held)
    yield pa.record_batch([pa.array(terms), pa.array(held[terms])], ["term", "documents"])


def _idf(terms: np.ndarray, held: np.ndarray, documents: int) -> np.ndarray:
    """The BM25 weight of each term by the documents that hold it."""
    idf = np.zeros(int(terms.max(initial=-1)) + 1)
    idf[terms] = np.log1p((documents - held + 0.5) / (held + 0.5))
    return idf


@lru_cache(maxsize=1)
def _term_directions(terms: int) -> np.ndarray:
    return np.random.default_rng(5).standard_normal((terms, DIMENSIONS), np.float32)


def _direct(batches: Iterator[pa.RecordBatch], corpus: tuple[np.ndarray, float]) -> Iterator[pa.RecordBatch]:
    """Directions of documents: the more weight two have in common terms, the smaller their angle."""
    idf, mean_length = corpus
    of_terms, places = _term_directions(len(idf)), np.zeros(len(idf), np.int64)
    for batch in batches:
        directions, contents = [], []
        for ids in _documents(batch):
            terms, count = term_counts(ids, places)
            length = len(ids) / mean_length
            weight = idf[terms] * count * (K1 + 1) / (count + K1 * (1 - B + B * length))
            direction = weight.astype(np.float32) @ of_terms[terms]
            directions.append((direction / max(np.linalg.norm(direction), 1e-9)).astype(np.float32).tobytes())
            contents.append(int.from_bytes(blake2b(ids.tobytes(), digest_size=8).digest(), "little", signed=True))
        yield pa.record_batch(
            {
                "row": batch.column("row"),
                "doc_id": batch.column("doc_id"),
                "content": pa.array(contents, pa.int64()),
                "direction": pa.array(directions, pa.binary()),
            }
        )


def fit_tree(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A binary tree over directions: per node an axis and where it is cut, per leaf the middle.

    A node is cut across the axis along which its documents differ most, at the
    widest gap among the middle half of them, so that groups stay whole.
    """
    depth = max(0, (len(sample) // LEAF_DOCUMENTS).bit_length() - 1)
    axes, cuts = np.zeros((2**depth, DIMENSIONS), np.float32), np.zeros(2**depth, np.float32)
    middles = np.zeros((2**depth, DIMENSIONS), np.float32)
    parts = {1: sample}
    for node in range(1, 2**depth):
        part = parts.pop(node)
        if len(part) > 1:
            centred = part - part.mean(axis=0)
            axis = centred[np.argmax((centred**2).sum(axis=1))]
            for _ in range(8):
                axis = centred.T @ (centred @ axis)
                axis = axis / max(np.linalg.norm(axis), 1e-9)
            along = np.sort(part @ axis)
            low, high = len(along) // 4, max(len(along) * 3 // 4, len(along) // 4 + 1)
            gap = low + int(np.argmax(np.diff(along[low : high + 1])))
            axes[node], cuts[node] = axis, (along[gap] + along[gap + 1]) / 2
        above = part @ axes[node] > cuts[node]
        parts[2 * node], parts[2 * node + 1] = part[~above], part[above]
    for node, part in parts.items():
        if len(part):
            middles[node - 2**depth] = part.mean(axis=0)
    return axes, cuts, middles


def places_in(tree: tuple[np.ndarray, np.ndarray, np.ndarray], directions: np.ndarray) -> np.ndarray:
    """Each direction's leaf, and within it the sides of ``PLANES`` planes through its middle."""
    axes, cuts, middles = tree
    node = np.ones(len(directions), np.int64)
    while len(node) and node[0] < len(axes):
        node = 2 * node + ((directions * axes[node]).sum(axis=1) > cuts[node])
    leaf = node - len(axes)
    planes = np.random.default_rng(6).standard_normal((DIMENSIONS, PLANES), np.float32)
    sides = (directions - middles[leaf]) @ planes > 0
    return (leaf << PLANES) + sides @ (1 << np.arange(PLANES)[::-1])


def _place(batches: Iterator[pa.RecordBatch], tree: tuple) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = places_in(tree, from_binary(batch.column("direction"), np.float32))
        yield batch.drop_columns(["direction"]).append_column("place", pa.array(places, pa.int64()))


@lru_cache(maxsize=2)
def encoding(ranks: str) -> tiktoken.Encoding:
    with open(ranks, "rb") as file:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


class Bm25Index:
    """An inverted index of one shard: per term the documents that hold it, with weights.

    ``corpus`` has the weight of each term and the mean length of documents;
    without it, the shard is the corpus.
    """

    def __init__(self, documents: list[np.ndarray], corpus: tuple[np.ndarray, float] | None = None):
        places = np.zeros(max(int(ids.max()) for ids in documents) + 1, np.int64)
        found = [term_counts(ids, places) for ids in documents]
        doc = np.repeat(np.arange(len(found)), [len(terms) for terms, _ in found])
        terms = np.concatenate([terms for terms, _ in found])
        count = np.concatenate([counts for _, counts in found])
        length = np.array([len(ids) for ids in documents], float)
        held = np.bincount(terms)
        idf, mean_length = corpus or (_idf(np.arange(len(held)), held, len(found)), length.mean())
        weight = idf[terms] * count * (K1 + 1)
        weight /= count + K1 * (1 - B + B * length / mean_length)[doc]
        # each document searches with its strongest terms
        order = np.lexsort((terms, -weight, doc))
        starts = np.searchsorted(doc, np.arange(len(found) + 1))
        self.queries = [terms[order[a : min(b, a + QUERY_TERMS)]] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        by_term = np.argsort(terms, kind="stable")
        self.docs, self.weights = doc[by_term], weight[by_term]
        self.starts = np.r_[0, np.cumsum(held)]
        self.size = len(found)

    def neighbours(self, doc: int) -> np.ndarray:
        """All documents of the shard, most similar to ``doc`` first, ties in order."""
        stretches = [slice(self.starts[t], self.starts[t + 1]) for t in self.queries[doc]]
        score = np.bincount(
            np.concatenate([self.docs[s] for s in stretches]),
            np.concatenate([self.weights[s] for s in stretches]),
            self.size,
        )
        return np.argsort(-score, kind="stable")


def _order(documents: list[np.ndarray], corpus: tuple[np.ndarray, float], size: int) -> list[int]:
    """Documents in packing order: the one that opens a sequence, then its unused neighbours.

    Copies of what a sequence holds wait until all other documents are used.
    """
    index, used = Bm25Index(documents, corpus), np.zeros(len(documents), bool)
    contents = [ids.tobytes() for ids in documents]
    order: list[int] = []
    tokens = 0
    for following in range(len(documents)):
        if used[following]:
            continue
        opener = following
        while opener is not None:
            if not used[opener]:
                used[opener] = True
                order.append(opener)
                tokens += len(documents[opener])
            room, last = -tokens % size, None
            if room:
                near = index.neighbours(opener)
                for doc in _copies_last(near[~used[near]].tolist(), contents, contents[opener]):
                    used[doc] = True
                    order.append(doc)
                    tokens += len(documents[doc])
                    room -= len(documents[doc])
                    if room <= 0:
                        # what is left of this document opens the next sequence
                        last = doc if room else None
                        break
            opener = last
    return order


def _copies_last(near: list[int], contents: list[bytes], opener: bytes) -> Iterator[int]:
    """``near`` in order, but documents equal to the opener or to an earlier one at the end."""
    held, waiting = {opener}, []
    for doc in near:
        if contents[doc] in held:
            waiting.append(doc)
        else:
            held.add(contents[doc])
            yield doc
    yield from waiting


def sequence_starts(total: int, size: int) -> np.ndarray:
    """Where sequences start in ``total`` tokens: full ones, then ones of falling powers of two."""
    full, rest = divmod(total, size)
    lengths = [size] * full + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]
    return np.r_[0, np.cumsum(lengths)].astype(np.int64)


def _pack(key: tuple, table: pa.Table, corpus: tuple[np.ndarray, float], size: int) -> pa.Table:
    table = table.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    documents = [*_documents(table)]
    order = np.array(_order(documents, corpus, size))
    lengths = np.array([len(d) for d in documents])[order]
    doc_starts = np.r_[0, np.cumsum(lengths)]
    sequences = sequence_starts(int(doc_starts[-1]), size)
    cuts = np.unique(np.r_[doc_starts, sequences])
    begin, end = cuts[:-1], cuts[1:]
    doc = np.searchsorted(doc_starts, begin, "right") - 1
    sequence = np.searchsorted(sequences, begin, "right") - 1
    ids = np.concatenate([documents[i] for i in order]).astype("<u4").tobytes()
    return pa.table(
        {
            "doc_id": table.column("doc_id").take(pa.array(order[doc])),
            "start": begin - doc_starts[doc],
            "length": end - begin,
            "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(begin, end, strict=True)], pa.binary()),
            "doc_tokens": lengths[doc],
            "sequence_id": (key[0].as_py() << 32) + sequence,
            "offset": begin - sequences[sequence],
        }
    )
