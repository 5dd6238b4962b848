"""The hash tree manifest against a plain recomputation. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quire.llm import merkle


def digest(*values):
    text = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    return sha256(text.encode()).hexdigest()


def parent(run):
    return sha256("".join(run).encode()).hexdigest()


def plain_tree(leaves):
    """The root over ``leaves`` and each leaf's siblings as (before, after) per level."""
    proofs, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for leaf, node in enumerate(at):
            run = node - node % 16
            proofs[leaf].append((level[run:node], level[node + 1 : run + 16]))
        level = [parent(level[i : i + 16]) for i in range(0, len(level), 16)]
        at = [node // 16 for node in at]
    return level[0], proofs


def test_log_places_follow_completion_order():
    for leaves in (1, 2, 15, 16, 17, 32, 33, 255, 256):
        height = merkle._height(leaves)
        order = []
        for leaf in range(leaves):
            order.append((0, leaf))
            for level in range(1, height + 1):
                if (leaf + 1) % 16**level and leaf + 1 < leaves:
                    break
                order.append((level, leaf // 16**level))
        places = merkle.log_places(leaves, height)
        assert [int(places[level][node]) for level, node in order] == list(range(len(order)))


def test_manifest_matches_plain_trees(spark):
    # one large group, groups of one and of just over a run, a group without a name, shared and missing ids
    sizes = {None: 3, "": 1, "a": 4200, "b": 17, "é": 257, "日本": 16}
    rows = []
    for source, size in sizes.items():
        rows += [(len(rows) + i if i else None, source, f"Text {i}" if i % 5 else None) for i in range(size)]
    rows += [(5000, "b", "Twice")] * 3
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    frame = frame.withColumn("leaf", merkle.row_digest("doc_id", "source", "text"))
    frame = frame.withColumn("found", merkle.row_digest("doc_id", "source", F.lower("text")))
    frame = frame.withColumns({"first": F.lit("x"), "segment": F.lit(1), "path": F.lit(2.5)})
    groups = {}
    for doc, source, text in rows:
        groups.setdefault(source, []).append((doc is not None, doc or 0, digest(doc, source, text), doc, source, text))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([row[2] for row in sorted(groups[name])]) for name in names}
    root, tops = plain_tree([trees[name][0] for name in names])
    want = []
    for name, top in zip(names, tops, strict=True):
        for (_, _, leaf, doc, source, text), proof in zip(sorted(groups[name]), trees[name][1], strict=True):
            siblings = "".join("".join(before + after) for before, after in proof + top)
            node = digest(doc, source, text and text.lower())
            for before, after in proof + top:
                node = parent([*before, node, *after])
            want.append((leaf, trees[name][0], root, sha256(siblings.encode()).hexdigest(), node, node == root))
    manifest = merkle.build_manifest(frame)
    assert manifest.root == root and len(manifest.logs) == 2
    result = merkle.check_documents(manifest, "found")
    assert result.columns == [*frame.columns, "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = result.select("leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert {row[-1] for row in want} == {True, False}


def test_manifest_of_nothing_and_of_one_document(spark):
    schema = "doc_id long, source string, leaf string"
    empty = merkle.build_manifest(spark.createDataFrame([], schema))
    assert empty.root is None and merkle.check_documents(empty, "leaf").count() == 0
    leaf = digest(1)
    alone = merkle.build_manifest(spark.createDataFrame([(1, None, leaf)], schema))
    row = merkle.check_documents(alone, "leaf").first()
    assert row["root"] == row["subroot"] == row["folded_root"] == leaf and row["verified"]
    assert row["proof_sha256"] == sha256(b"").hexdigest()


def test_row_digest_tells_null_from_empty_and_keeps_columns_apart(spark):
    rows = [(None, ""), ("", None), ("a", "bc"), ("ab", "c"), ("é", "x")]
    got = spark.createDataFrame(rows, "a string, b string").select(merkle.row_digest("a", "b")).collect()
    assert [r[0] for r in got] == [digest(*row) for row in rows]
    assert len({r[0] for r in got}) == len(rows)


@pytest.mark.parametrize("size", [16, 17, 256, 257])
def test_single_group_sizes(spark, size):
    leaves = [digest(i) for i in range(size)]
    frame = spark.createDataFrame([(i, "s", leaf) for i, leaf in enumerate(leaves)], "doc_id long, source string, leaf string")
    assert merkle.build_manifest(frame).root == plain_tree(leaves)[0]
