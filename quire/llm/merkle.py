"""A manifest of hash trees that proves which documents a dataset holds.

Every document's digest is a leaf. The leaves of a group (a source) form a tree
in which runs of ``FANOUT`` nodes are hashed into one, and the roots of all
groups form another, whose root stands for the dataset.

A builder takes ``SPAN`` consecutive leaves and appends nodes to its log in the
order in which they are completed, children before parents. Where a node lies
in the log follows from the sizes of the subtrees before it, so nothing but
digests is stored, and a proof's siblings are read at computed places. The last
node of every log is a leaf of the next tier, until one log holds the root. No
task sees more than ``SPAN`` leaves of a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.store import sized, stored
from quire.operators.numbering import number_rows

#: Nodes hashed into their parent.
FANOUT = 16
#: Leaves of one builder: two levels of full runs.
SPAN = FANOUT**2
#: Bytes of a digest written in hexadecimal.
HEX = 64


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, ``:`` and the value, or ``-`` for null."""
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256
    )


@dataclass
class Manifest:
    """The stored trees of a dataset.

    ``leaves`` are the documents' rows with their ``tree`` and ``place``; ``trees`` has one
    row per group with its ``subroot``; ``logs`` and ``top`` hold the nodes of
    the groups' trees and of the tree above them, tier by tier.
    """

    leaves: DataFrame
    trees: DataFrame
    logs: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def build_manifest(docs: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> Manifest:
    """Hash trees over ``docs``: one per ``group``, null first, and one over their roots.

    Leaves (hexadecimal digests in column ``leaf``) ascend by ``order``, null
    first, ties by digest. A group of one document has its leaf as root. An
    empty table has no root. ``docs`` may have any other columns; keep them
    few, since rows are sorted.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.col(group).alias("name"),
        F.col(order).alias("rank"),
        F.unhex(leaf).alias("digest"),
    )
    numbered = number_rows(rows, [F.col("name"), F.col("rank"), F.col("digest")], "number", start=0)
    groups = numbered.groupBy(F.col("name").alias("group")).agg(
        F.min("number").alias("first"), F.count("*").alias("size")
    )
    groups = stored(number_rows(groups, [F.col("group")], "tree", start=0), "manifest-groups")
    leaves = numbered.join(sized(groups), F.col("name").eqNullSafe(F.col("group"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", "digest", "row"
    )
    leaves = stored(leaves, "manifest-leaves")
    logs = _logs(leaves.drop("row"))
    trees = stored(_roots(logs), "manifest-roots")
    top = _logs(
        trees.select(
            F.lit(0).cast("long").alias("tree"),
            F.col("tree").alias("place"),
            F.lit(trees.count()).cast("long").alias("size"),
            "digest",
        )
    )
    root = _roots(top).first()
    return Manifest(
        leaves,
        trees.select("tree", F.lower(F.hex("digest")).alias("subroot")),
        logs,
        top,
        root and bytes(root["digest"]).hex(),
    )


def check_documents(manifest: Manifest, digest: str) -> DataFrame:
    """All documents of ``manifest`` with what their proofs say of the digests in column ``digest``.

    Adds ``subroot`` and ``root`` of the manifest; ``proof_sha256``, the digest
    of all siblings from the leaf's run up to the root's; ``folded_root``, the
    root that follows from ``digest`` and those siblings; and ``verified``,
    whether it is the manifest's. Columns of those names are replaced.
    """
    start = manifest.top[-1].select("tree", F.array().cast("array<binary>").alias("path"))
    above = _leaf_paths(_with_paths(manifest.top, start)).select(F.col("place").alias("tree"), "path")
    paths = _with_paths(manifest.logs, above)
    rows = manifest.leaves.groupBy("tree", _segment().alias("segment")).agg(
        F.collect_list(F.struct("place", F.col(f"row.{digest}").alias("found"), "row")).alias("rows")
    )
    schema = manifest.leaves.select("tree", "row", F.lit("").alias("proof"), F.lit("").alias("folded")).schema
    folded = paths.join(rows, ["tree", "segment"]).mapInArrow(_fold, schema)
    made = {
        "subroot": F.col("subroot"),
        "root": F.lit(manifest.root).cast("string"),
        "proof_sha256": F.col("proof"),
        "folded_root": F.col("folded"),
        "verified": F.col("folded") == F.lit(manifest.root),
    }
    kept = [name for name in manifest.leaves.schema["row"].dataType.names if name not in made]
    return folded.join(sized(manifest.trees), "tree").select(
        *(F.col(f"row.{name}") for name in kept), *(column.alias(name) for name, column in made.items())
    )


def _segment() -> Column:
    return F.floor(F.col("place") / SPAN).cast("long")


def _logs(nodes: DataFrame) -> list[DataFrame]:
    """The stored logs over ``nodes`` (``tree``, ``place``, ``size`` of the tree, ``digest``), tier by tier."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    tiers = []
    while True:
        runs = nodes.groupBy("tree", _segment().alias("segment")).agg(
            F.min("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes")
        )
        runs = runs.select("tree", "segment", "size", F.col("nodes.digest").alias("nodes"))
        tiers.append(stored(runs.mapInArrow(_append, "tree long, segment long, size long, log binary"), "manifest-log"))
        if largest <= SPAN:
            return tiers
        largest = -(-largest // SPAN)
        nodes = tiers[-1].where(F.col("size") > SPAN).select(
            "tree", F.col("segment").alias("place"), F.ceil(F.col("size") / SPAN).alias("size"), _last().alias("digest")
        )


def _last() -> Column:
    return F.substring("log", -HEX // 2, HEX // 2)


def _roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the last node of every tree."""
    ends = [tier.where(F.col("size") <= SPAN).select("tree", _last().alias("digest")) for tier in tiers]
    roots = ends[0]
    for end in ends[1:]:
        roots = roots.unionByName(end)
    return roots


def _height(size: int) -> int:
    """Levels above the leaves of a log in a tree of ``size`` leaves; a small tree ends at its root."""
    return 0 if size == 1 else 1 if size <= FANOUT else 2


def _leaves(size: int, segment: int) -> int:
    return min(SPAN, size - segment * SPAN)


def _append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Logs of runs of leaves: each node follows the last of its children."""
    for batch in batches:
        logs = []
        for size, leaves in zip(batch["size"].to_pylist(), batch["nodes"].to_pylist(), strict=True):
            height = _height(size)
            log, waiting = [], [[] for _ in range(height + 1)]
            for place, leaf in enumerate(leaves, 1):
                log.append(leaf)
                waiting[0].append(leaf.hex())
                for level in range(height):
                    run = waiting[level]
                    # a run ends when it is full, and the last one of each level with the leaves
                    if len(run) < FANOUT and place < len(leaves):
                        break
                    log.append(sha256("".join(run).encode()).digest())
                    waiting[level + 1].append(log[-1].hex())
                    waiting[level] = []
            logs.append(b"".join(log))
        yield pa.record_batch(
            [batch["tree"], batch["segment"], batch["size"], pa.array(logs, pa.binary())],
            ["tree", "segment", "size", "log"],
        )


@lru_cache(maxsize=1024)
def log_places(leaves: int, height: int) -> list[np.ndarray]:
    """Where the nodes of each level lie in a log of ``leaves`` leaves.

    Before a node come all nodes of its own and lower levels up to its last
    leaf, and those of higher levels that ended before its first.
    """
    levels = []
    for level in range(height + 1):
        first = np.arange(0, leaves, FANOUT**level)
        end = np.minimum(first + FANOUT**level, leaves)
        below = sum(-(-end // FANOUT**i) for i in range(level + 1))
        levels.append(below + sum(first // FANOUT**i for i in range(level + 1, height + 1)) - 1)
    return levels


def _siblings(log: bytes, size: int, segment: int) -> list[list[tuple[bytes, bytes]]]:
    """For each level of a log, every node's siblings: those before it and those after it."""
    leaves = _leaves(size, segment)
    text = log.hex().encode()
    run = FANOUT * HEX
    levels = []
    for places in log_places(leaves, _height(size))[:-1]:
        nodes = b"".join(text[p * HEX : (p + 1) * HEX] for p in places.tolist())
        levels.append(
            [(nodes[at - at % run : at], nodes[at + HEX : at - at % run + run]) for at in range(0, len(nodes), HEX)]
        )
    return levels


def _with_paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The logs of the lowest tier with ``path``: the siblings on the way from each log's last node to the root.

    ``above`` gives the path of every ``tree``'s root. A path alternates
    between the siblings before and after, level by level.
    """
    above = sized(stored(above, "manifest-paths"))
    upper = None
    for tier in reversed(tiers):
        here = tier.where(F.col("size") <= SPAN).join(above, "tree")
        if upper is not None:
            inner = tier.where(F.col("size") > SPAN).join(
                upper.select("tree", F.col("place").alias("segment"), "path"), ["tree", "segment"]
            )
            here = here.unionByName(inner)
        upper = _leaf_paths(here)
    return here


def _leaf_paths(logs: DataFrame) -> DataFrame:
    """``tree``, ``place`` and ``path`` of every leaf of ``logs``."""
    return logs.select("tree", "segment", "size", "log", "path").mapInArrow(
        _paths, "tree long, place long, path array<binary>"
    )


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            levels = _siblings(row["log"], row["size"], row["segment"])
            leaves = _leaves(row["size"], row["segment"])
            paths = [[s for i, level in enumerate(levels) for s in level[n // FANOUT**i]] for n in range(leaves)]
            first = row["segment"] * SPAN
            yield pa.record_batch(
                [
                    pa.array([row["tree"]] * leaves, pa.int64()),
                    pa.array(range(first, first + leaves), pa.int64()),
                    pa.array([path + row["path"] for path in paths], pa.list_(pa.binary())),
                ],
                ["tree", "place", "path"],
            )


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row of the logs' leaves with the digest of its proof and the root that it leads to."""
    for batch in batches:
        counts = batch["rows"].value_lengths().to_pylist()
        rows = batch["rows"].flatten()
        places, found = rows.field("place").to_pylist(), rows.field("found").to_pylist()
        proofs, roots = [], []
        for log, count in zip(batch.select(["log", "size", "segment", "path"]).to_pylist(), counts, strict=True):
            levels = _siblings(log["log"], log["size"], log["segment"])
            for at in range(len(roots), len(roots) + count):
                own = [s for i, level in enumerate(levels) for s in level[places[at] % SPAN // FANOUT**i]]
                own += log["path"]
                proofs.append(sha256(b"".join(own)).hexdigest())
                node = found[at]
                for before, after in zip(own[::2], own[1::2], strict=True):
                    node = sha256(b"".join((before, node.encode(), after))).hexdigest()
                roots.append(node)
        trees = pa.array(np.repeat(batch["tree"].to_numpy(), counts), pa.int64())
        yield pa.record_batch(
            [trees, rows.field("row"), pa.array(proofs, pa.string()), pa.array(roots, pa.string())],
            ["tree", "row", "proof", "folded"],
        )
