"""Linking documents whose sets of word n-grams overlap strongly.

Signatures follow PartEnum: the n-gram hashes are split into partitions, so
many that sets similar enough must nearly agree on one of them; each partition
is split again, and every subset of its parts that leaves one out gives a
signature. Similar sets therefore share a signature, whatever they differ in.
Within a band of set sizes, documents that share signatures, directly or through
others, form a family, and only within a family are sets compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.links import connected_components, in_blocks, spanning_links
from quire.llm.store import only_rows, sized, stored
from quire.llm.words import mixed, word_hashes, word_windows

#: Parts of a partition; a signature covers all but one.
PARTS = 3

#: Where bands of set sizes start: 1, 2, 3, ... and then a quarter larger each.
SIZE_BANDS = np.unique(np.ceil(1.25 ** np.arange(0, 190)).astype(np.int64))

#: Elements of a family's sets that make a block; a task compares two blocks at most. Small
#: sets count as ``SMALL_SET`` elements, which bounds the documents of a block.
BLOCK_ELEMENTS, SMALL_SET = 4_000_000, 500

#: Elements of all sets for each slice of the signatures, of which there are about as many; a
#: task compares a slice at once. A larger corpus has more slices, up to ``MOST_SLICES``.
SLICE_ELEMENTS, MOST_SLICES = 500_000, 1 << 24

#: Signatures that a task packs together.
PACKED = 2_000_000


def link_similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the size of each set and the component of documents linked with it.

    A text's A-Z are lower-cased, and its set holds the distinct sequences of
    ``words`` consecutive words; a shorter text is one sequence. Two documents
    link when at least ``percent`` in 100 of their sets' union is common.
    ``n_shingles`` is the set's size and ``component_id`` the smallest
    ``doc_id`` reachable by links. Texts without words have size 0 and link
    with nothing. Every row is judged by its own text, also where rows share
    an id; a row without an id has no component. Columns of those names are
    replaced.
    """
    described, firsts = _linked(docs.drop("n_shingles", "component_id"), words, percent)
    return described.join(sized(firsts), ["set_a", "set_b"], "left").select(
        "doc.*",
        "n_shingles",
        F.when(F.col("doc.doc_id").isNotNull(), F.coalesce("first_id", "doc.doc_id")).alias("component_id"),
    )


def distinct_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each component that ``link_similar_documents`` finds, and all texts without words.

    The row with the smallest ``doc_id`` stays; rows without an id take part
    like others, but stay only where no linked row has one.
    """
    described, firsts = _linked(docs, words, percent)
    judged = described.select("row", "set_a", "set_b").join(sized(firsts), ["set_a", "set_b"], "left")
    return only_rows(described, judged.where("first_row is null or row = first_row")).select("doc.*")


def _linked(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each row of ``docs`` as ``doc`` with its number and set, and the first row of each set's component.

    The texts are never shuffled as a whole: only those of families are, once those are known.
    """
    whole = docs.select(F.struct("*").alias("doc"), F.col("text").cast("binary").alias("text"))
    facts = whole.select("doc", *(F.lit(0).cast("long").alias(name) for name in ("n_shingles", "set_a", "set_b")))
    # stored, so that every row keeps its number
    described = stored(
        whole.mapInArrow(lambda batches: _describe(batches, words), facts.schema)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("content", F.xxhash64("doc.text")),
        "documents-described",
    )
    texts = described.select("row", F.col("doc.text").cast("binary").alias("text"))
    doc_id = F.col("doc.doc_id").cast("long")
    place = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "content", "row")
    sets = stored(
        described.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min(place).alias("first"), F.min("n_shingles").alias("size"))
        .withColumn("named", F.col("first.row")),
        "sets",
    )
    elements = sets.agg(F.sum("size")).first()[0] or 0
    slices = min(MOST_SLICES, 1 + elements // SLICE_ELEMENTS)
    # equal sets are signed once; signatures outnumber documents by far, so they are packed and never stored
    meetings = (
        only_rows(texts, sets.select(F.col("named").alias("row")))
        .mapInArrow(
            lambda batches: _sign(batches, words, percent, slices), "slice long, signatures binary, signed binary"
        )
        .groupBy("slice")
        .applyInArrow(_meet, "a long, b long")
    )
    entries = sets.select("named", "size").mapInArrow(
        lambda batches: _enter(batches, percent), "member long, size long, entry long, own boolean"
    )
    families = stored(
        connected_components(meetings)
        .join(entries, F.col("id") == F.col("entry"))
        .select("member", "size", "own", F.col("component").alias("family")),
        "families",
    )
    # where no member is of the band itself, there is nothing to compare
    compared = families.join(families.where("own").select("family").distinct(), "family", "left_semi")
    units = in_blocks(
        compared, ["family"], "member", BLOCK_ELEMENTS, F.greatest("size", F.lit(SMALL_SET))
    ).select("member", "own", "family", "block", "low", "high")
    units = stored(units, "family-units")
    links = (
        only_rows(texts, units.select(F.col("member").alias("row")))
        .join(sized(units), F.col("row") == F.col("member"))
        .groupBy("family", "low", "high")
        .applyInArrow(lambda table: _link(table, words, percent), "a long, b long")
    )
    components = stored(connected_components(links), "linked-documents")
    grouped = stored(
        sets.join(components, F.col("named") == F.col("id"), "left").select(
            "set_a", "set_b", "first", F.coalesce("component", "named").alias("component")
        ),
        "set-components",
    )
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    return described, stored(
        grouped.drop("first")
        .join(firsts, "component")
        .select("set_a", "set_b", F.col("first.row").alias("first_row"), F.col("first.doc_id").alias("first_id")),
        "first-rows",
    )


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """The sorted hashes of the distinct sequences of ``words`` words, A-Z lower-cased."""
    hashes = word_hashes((text or b"").lower())
    return np.unique(word_windows(hashes, min(words, len(hashes)) or 1))


def most_different(total: int, percent: int) -> int:
    """The most elements in one set only, if two sets of ``total`` elements together link."""
    return (100 - percent) * total // (100 + percent)


def bands(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The band of each set size, and that of the largest set it may link with."""
    largest = np.maximum(sizes, 100 * sizes // percent)
    return np.searchsorted(SIZE_BANDS, sizes, "right"), np.searchsorted(SIZE_BANDS, largest, "right")


def signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of which sets of similar sizes share one if they link, and the band of each.

    A set is signed for its own band of sizes and for those up to the largest
    set it may link with, so two sets that link meet in the larger one's band.
    In a band whose sets differ in at most k elements, no more than k // 2
    partitions hold two differences or more; in each of the others at least
    ``PARTS`` - 1 parts agree. Subsets of parts without any element say
    nothing, so a few spare partitions are added and empty subsets are only
    used by sets that have more of them than spares.
    """
    found, of_band = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    low, high = bands(np.array(len(shingles)), percent)
    for band in range(low, high + 1) if len(shingles) else ():
        differ = most_different(2 * (int(SIZE_BANDS[band]) - 1), percent)
        if differ == 0:
            continue  # only equal sets link
        spare = differ // 16
        partitions = differ // 2 + 1 + spare
        dealt = mixed(shingles, 11)
        part = (dealt % np.uint64(partitions * PARTS)).astype(np.int64)
        sums = np.zeros(partitions * PARTS, np.uint64)
        np.add.at(sums, part, mixed(shingles, 12))
        sums = sums.reshape(partitions, PARTS)
        held = np.bincount(part, minlength=partitions * PARTS).reshape(partitions, PARTS)
        subsets = sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums
        empty = held.sum(axis=1, keepdims=True) == held
        place = np.arange(band << 40, (band << 40) + partitions * PARTS, dtype=np.uint64)
        signed = mixed(subsets.ravel() + mixed(place, 13))
        if np.count_nonzero(empty.any(axis=1)) <= spare:
            signed = signed[~empty.ravel()]
        found.append(signed)
        of_band.append(np.full(len(signed), band))
    return np.concatenate(found), np.concatenate(of_band)


def _entries(ids: np.ndarray, of_band: np.ndarray) -> np.ndarray:
    """Names for documents in bands; should two be equal, a family is only larger than need be."""
    return mixed(ids.astype(np.int64).view(np.uint64) + mixed(of_band.astype(np.uint64), 14)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The size of each document's set, and 128 bits that tell it from other sets."""
    for batch in batches:
        facts = np.zeros((len(batch), 3), np.uint64)
        for i, text in enumerate(batch.column("text").to_pylist()):
            shingles = shingle_set(text, words)
            facts[i] = len(shingles), *(mixed(shingles, seed).sum(dtype=np.uint64) for seed in (1, 2))
        columns = [pa.array(column) for column in facts.view(np.int64).T.copy()]
        yield pa.record_batch([batch.column("doc"), *columns], ["doc", "n_shingles", "set_a", "set_b"])


def _sign(
    batches: Iterator[pa.RecordBatch], words: int, percent: int, slices: int
) -> Iterator[pa.RecordBatch]:
    """The signatures of all documents by slice, packed, with the document and band of each."""
    for batch in batches:
        signed, rows, held = [], [], 0
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
            signed.append(signatures(shingle_set(text.as_py(), words), percent))
            rows.append(row)
            held += len(signed[-1][0])
            if held >= PACKED:
                yield _pack(rows, signed, slices)
                signed, rows, held = [], [], 0
        if held:
            yield _pack(rows, signed, slices)


def _pack(rows: list[int], signed: list[tuple[np.ndarray, np.ndarray]], slices: int) -> pa.RecordBatch:
    """One record per slice: five bytes of each signature, and its document and band, compressed.

    The slice comes from the other three bytes. Where signatures agree by chance in all that is left
    of them, a family is only larger than need be.
    """
    hashes, of_band = (np.concatenate(column) for column in zip(*signed, strict=True))
    of_row = np.repeat(np.array(rows, np.int64), [len(s) for s, _ in signed])
    of_slice = (hashes >> np.uint64(40)).astype(np.int64) % slices
    order = np.argsort(of_slice, kind="stable")
    found, starts = np.unique(of_slice[order], return_index=True)
    short = hashes[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
    packed, names = [], []
    for part, at in zip(np.split(short, starts[1:]), np.split(order, starts[1:]), strict=True):
        # documents come in order, so their steps are small numbers
        steps = np.diff(of_row[at], prepend=0)
        packed.append(part.tobytes())
        names.append(pa.compress(steps.tobytes() + of_band[at].astype(np.uint8).tobytes(), "zstd", asbytes=True))
    return pa.record_batch(
        [pa.array(found), pa.array(packed, pa.binary()), pa.array(names, pa.binary())],
        ["slice", "signatures", "signed"],
    )


def _meet(table: pa.Table) -> pa.Table:
    """Links between documents in bands that share a signature of one slice, each with the first to have it."""
    short, entries = [], []
    for packed, names in zip(table.column("signatures"), table.column("signed"), strict=True):
        part = np.frombuffer(packed.as_py(), np.uint8).reshape(-1, 5)
        n = len(part)
        signed = pa.decompress(names.as_py(), 9 * n, "zstd", asbytes=True)
        rows = np.cumsum(np.frombuffer(signed, np.int64, n))
        entries.append(_entries(rows, np.frombuffer(signed, np.uint8, offset=8 * n)))
        wide = np.zeros((n, 8), np.uint8)
        wide[:, :5] = part
        short.append(wide.view("<u8").ravel())
    hashes, names = np.concatenate(short), np.concatenate(entries)
    order = np.argsort(hashes, kind="stable")
    hashes, names = hashes[order], names[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    first = names[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    links = np.unique(np.stack([names, first], axis=1)[names != first], axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _enter(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Every document under its names in the bands it is signed for; ``own`` marks that of its size."""
    for batch in batches:
        ids, size = batch.column("named").to_numpy(), batch.column("size").to_numpy()
        low, high = bands(size, percent)
        row = np.repeat(np.arange(len(ids)), high - low + 1)
        above = np.arange(len(row)) - np.searchsorted(row, row)
        yield pa.record_batch(
            {
                "member": ids[row],
                "size": size[row],
                "entry": _entries(ids[row], low[row] + above),
                "own": above == 0,
            }
        )


def _link(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Enough links to connect what is linked in one unit of a family.

    Two documents of a lower band are left to the family they form there.

    Sketches of the parity of elements per cell come first: they differ in no
    more cells than the sets differ in elements, so they only rule out pairs
    that can't link. The others are counted exactly.
    """
    ids = table.column("row").to_numpy()
    own = table.column("own").to_numpy()
    sets = [shingle_set(text.as_py(), words) for text in table.column("text")]
    size = np.array([len(s) for s in sets])
    cells = 64 << max(0, (most_different(2 * int(size.max()), percent) // 16).bit_length())
    parity = np.stack(
        [np.packbits(np.bincount((s % np.uint64(cells)).astype(np.int64), minlength=cells) & 1 == 1) for s in sets]
    ).view(np.uint64)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        others = others if own[i] else others[own[others]]
        most = (100 - percent) * (size[i] + size[others]) // (100 + percent)
        others, most = (x[np.abs(size[others] - size[i]) <= most] for x in (others, most))
        apart = np.bitwise_count(parity[others] ^ parity[i]).sum(axis=1, dtype=np.int64)
        return others[apart <= most]

    def linked(i: int, j: int) -> bool:
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * common >= percent * (size[i] + size[j] - common)

    found = [*spanning_links(table.column("block").to_numpy(), near, linked)]
    links = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})
