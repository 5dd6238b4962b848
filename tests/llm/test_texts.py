"""Operators on documents against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm import jaccard, mixing, packing, quality, sketch, substrings, suffixes

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def made_up_documents(count=60, seed=1):
    """Random texts with exact copies, near copies, shared passages, repeats and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["É", "日本", "x" * 300]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(count)]
    passage = " ".join(rng.choices(words, k=70))
    for i in range(0, count, 5):
        texts[i] += "\n" + passage + "\t" + texts[i][:40]
    near = texts[3].split()
    near[len(near) // 2] = "changed"
    texts += [texts[1], texts[1], " ".join(near), texts[3].upper(), "be " * 500, "be " * 300, "ab" * 400]
    texts += ["one<|endoftext|> two", None, "", "   ", "one", "One", "two words", passage, "  no break"]
    return [(i * 3, text, f"s{i % 4}" if i % 7 else None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # columns whose names an operator might use itself
    names = ["first", "phrase", "first_id", "first_windows", "unique_id", "unique", "place", "rest", "repeated", "doc"]
    names += ["key", "mix_row", "copy", "epochs", "cut_key", "a.b"]
    return frame.withColumns({name: F.lit(i) for i, name in enumerate(names)}).repartition(3)


def found(frame, *names):
    return {row["doc_id"]: tuple(row[n] for n in names) for row in frame.collect()}


#: Text that a dense sketch may cover: all of it, and none.
SKETCHES = pytest.mark.parametrize("dense_bytes", [1 << 20, 0])


@SKETCHES
def test_passages_match_brute_force(docs, rows, dense_bytes):
    seen, want = set(), {}
    for doc, text, _ in rows:
        words = WORDS.findall((text or "").encode())
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        spans = [m.span() for m in WORDS.finditer((text or "").encode())]
        kept, end, last = b"", 0, False
        for (a, b), g in zip(spans, gone, strict=True):
            # white space before a word goes only inside a removed run
            kept += b"" if g and last else text.encode()[end:a]
            kept += b"" if g else text.encode()[a:b]
            end, last = b, g
        kept = (kept + text.encode()[end:]).decode() if text else text
        want[doc] = (kept, len(words), sum(gone))
    result = substrings.remove_repeated_passages(docs, dense_bytes=dense_bytes)
    assert result.columns == [*docs.columns, "n_words", "n_removed"]
    assert found(result, "text", "n_words", "n_removed") == want
    assert sum(w[2] for w in want.values()) > 1000


def test_texts_keep_their_lines_and_indentation(spark):
    # made-up texts: a clean one, and one that repeats a passage of it
    passage = " ".join(f"w{i}" for i in range(30))
    clean = f"def f():\n    return 1\n\n  {passage}\n"
    rows = [(1, clean), (2, f"One\n\n\t{passage}\n\n  two\n"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(substrings.remove_repeated_passages(docs), "text") == {
        1: (clean,), 2: ("One\n\n\t\n\n  two\n",), 3: (None,),
    }


def test_passages_go_from_rows_without_ids(spark):
    # made-up texts that share a passage, under no id or a shared one; two rows are equal
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(None, f"a {passage}"), (None, f"b {passage}"), (4, passage), (4, passage), (4, f"c {passage}"), (9, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = substrings.remove_repeated_passages(docs).collect()
    assert len(kept) == 6 and sum(passage in r["text"] for r in kept) == 1
    assert {r["text"] for r in kept if r["doc_id"] is None} == {"a ", "b "}
    cut = suffixes.remove_repeated_bytes(docs, 80).collect()
    assert sorted(bytes(r["kept"]) for r in cut) == [b"", b"", b"a", b"b", b"c", b"d"]


def test_slices_of_the_sketch_stay_the_same_size():
    keys = lambda text: np.frombuffer(text, np.uint64)
    text = np.random.default_rng(2).integers(0, 1 << 62, 100_000).astype(np.uint64).tobytes()
    batch = pa.record_batch([pa.array([text], pa.binary())], ["text"])
    for bits in (20, 24):
        parts = sketch._partition_sketch(iter([batch]), keys, bits)
        cells = [np.frombuffer(c, np.uint32) for part in parts for c in part.column("cells").to_pylist()]
        assert len(cells) == 2 << (bits - 20) and sum(map(len, cells)) == 200_000
        assert max(c.max() for c in cells) < 1 << 20


@SKETCHES
@pytest.mark.parametrize("crowd", [suffixes.CROWD, 1, 0])
def test_bytes_match_brute_force(docs, rows, dense_bytes, crowd):
    texts = {doc: (text or "").encode() for doc, text, _ in rows}
    count = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    want = {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if count[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        spans = [m.span() for m in re.finditer(b"\1+", gone)]
        want[doc] = (bytes(c for c, g in zip(text, gone, strict=True) if not g), len(text), spans)
    result = suffixes.remove_repeated_bytes(docs, dense_bytes=dense_bytes, crowd=crowd)
    assert result.columns == [*docs.columns, "kept", "n_bytes", "removed"]
    got = found(result, "kept", "n_bytes", "removed")
    assert {d: (bytes(k), n, [tuple(s) for s in spans]) for d, (k, n, spans) in got.items()} == want


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_linked_documents_match_brute_force(docs, rows, words, percent):
    sets = {}
    for doc, text, _ in rows:
        found_words = [w.lower() for w in WORDS.findall((text or "").encode())]
        n = min(words, len(found_words))
        sets[doc] = {tuple(found_words[i : i + n]) for i in range(len(found_words) - n + 1)} if n else set()
    place = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= percent * len(sets[a] | sets[b]) and common:
                low, high = sorted((place[a], place[b]))
                place = {doc: low if p == high else p for doc, p in place.items()}
    result = jaccard.link_similar_documents(docs, words, percent)
    assert found(result, "n_shingles", "component_id") == {d: (len(sets[d]), place[d]) for d in sets}


def test_one_row_of_each_group_stays(spark):
    # made-up rows: repeated ones, copies without ids, and different texts under one id
    text = lambda seed: " ".join(random.Random(seed).choices([f"w{i}" for i in range(300)], k=80))
    rows = [(1, text(1))] * 3 + [(None, text(2))] * 4 + [(None, text(1))] * 2 + [(None, text(3) + " end")]
    rows += [(5, text(4)), (5, text(5)), (4, text(4) + " end"), (None, text(3)), (None, None), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in jaccard.distinct_documents(docs).collect()]
    third = [r for r in kept if r[1] and r[1].startswith(text(3))]
    assert len(third) == 1
    rest = Counter(r for r in kept if r not in third)
    assert rest == Counter(
        [(1, text(1)), (None, text(2)), (4, text(4) + " end"), (5, text(5)), (None, None), (None, None), (8, "")]
    )


def test_texts_stay_in_place_in_a_large_corpus(spark, monkeypatch):
    """Where documents are too many to broadcast facts about each, their texts are still not shuffled."""
    monkeypatch.setattr(jaccard, "sized", lambda small: small.hint("merge"))
    rows = [(i, f"made up text {i % 7} of a large corpus") for i in range(40)]
    kept = jaccard.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.doc_id for r in kept.collect()) == list(range(7))


def test_signatures_are_shared_by_all_sets_that_link():
    rng = np.random.default_rng(0)
    for percent in (80, 90):
        for size in (1, 4, 9, 17, 30, 66, 150, 900):
            for _ in range(40):
                base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
                differ = jaccard.most_different(2 * size, percent)
                other = base.copy()
                other[: differ // 2] = rng.integers(0, 1 << 63, differ // 2, dtype=np.uint64)
                base, other = np.unique(base), np.unique(other)
                if differ >= 2:
                    assert np.isin(jaccard.signatures(base, percent)[0], jaccard.signatures(other, percent)[0]).any()


def test_mix_takes_each_target(docs, rows):
    result = [r.asDict() for r in mixing.mix_sources(docs).collect()]
    sizes = {doc: len(WORDS.findall((text or "").encode())) for doc, text, _ in rows}
    assert {r["doc_id"]: r["size"] for r in result} == sizes
    by_source = {}
    for r in result:
        assert 0 <= r["taken"] <= 3 * r["size"]
        by_source.setdefault(r["source"], []).append(r)
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(by_source, key=lambda s: (s is None, s or "")))}
    total, target, open_ = sum(sizes.values()), {}, dict(weights)
    cap = {s: 3 * sum(r["size"] for r in group) for s, group in by_source.items()}
    while open_:
        share = (total - sum(target.values())) / sum(open_.values())
        full = [s for s in open_ if share * open_[s] > cap[s]]
        target |= {s: cap[s] for s in full} or {s: share * w for s, w in open_.items()}
        open_ = {s: w for s, w in open_.items() if s not in target}
    for source, group in by_source.items():
        assert group[0]["target"] == pytest.approx(target[source])
        assert abs(sum(r["taken"] for r in group) - target[source]) <= 1
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in result}


def test_mix_takes_its_target_from_rows_without_ids(spark):
    # made-up rows: copies and different texts under no id or a shared one
    rows = [(None, "a b c d e f g", "x")] * 40 + [(None, "k " * i, "x") for i in range(30)]
    rows += [(7, "one two three", "y")] * 50 + [(i, "w " * 40, "z") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    result = mixing.mix_sources(docs).collect()
    assert len(result) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in result)
    for source in "xyz":
        taken = [(r["taken"], r["target"]) for r in result if r["source"] == source]
        assert abs(sum(t for t, _ in taken) - taken[0][1]) <= 1


def test_mixed_documents_repeat_whole_texts(docs):
    taken = found(mixing.mix_sources(docs), "size", "taken")
    columns = [name for name in docs.columns if name not in ("doc_id", "text", "source")]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r)[3:] for r in mixed.collect()} == {tuple(range(len(columns)))}
    copies = Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    for doc, (size, words) in taken.items():
        assert copies[doc] == (-(-words // size) if size else 1)


def test_packing_is_an_exact_round_trip(docs, rows):
    pieces = packing.pack_documents(docs, shard_documents=30).collect()
    tokenizer = Tokenizer.from_file(packing.default_ranks().replace(".tiktoken", ".json"))
    want = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t, _ in rows}
    got = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0 and p["start"] == len(got.get(p["doc_id"], []))
        assert p["doc_tokens"] == len(want[p["doc_id"]])
        got.setdefault(p["doc_id"], []).extend(ids)
    assert got == want
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in ends.values())


def test_index_finds_related_documents():
    topics = [np.arange(t * 50, t * 50 + 40) for t in range(5)]
    documents = [np.r_[topics[i % 5], 900 + i].astype(np.uint32) for i in range(20)]
    index = packing.Bm25Index(documents)
    assert {int(d) % 5 for d in index.neighbours(7)[:4]} == {2}


def test_related_documents_share_sequences_in_a_corpus_of_many_shards(spark):
    # made-up texts on 60 topics, ten on each, in 12 shards
    rng = random.Random(8)
    topic = lambda t: " ".join(f"{w}{t * 37 % 61}" for w in rng.choices(["river", "stone", "lamp", "cloud", "fern"], k=40))
    filler = lambda: " ".join(rng.choices(["and", "the", "of", "it", "was"], k=40))
    rows = [(i, f"{topic(i % 60)} {filler()}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    pieces = packing.pack_documents(docs, size=1024, shard_documents=50).collect()
    assert {p["doc_id"] for p in pieces} == set(range(600))
    held = {}
    for p in pieces:
        held.setdefault(p["sequence_id"], set()).add(p["doc_id"])
    pairs = [(a % 60, b % 60) for docs in held.values() for a in docs for b in docs if a < b]
    # dealt at random, about one pair in twenty would be of one topic
    assert sum(a == b for a, b in pairs) > 0.4 * len(pairs)


def test_copies_are_kept_out_of_each_others_sequence(spark):
    # made-up texts, each three times, that fill a third of a sequence
    rng = random.Random(9)
    rows = [(i, " ".join(f"w{rng.randrange(200)}" for _ in range(100))) for i in range(40)] * 3
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), size=1024).collect()
    assert sum(p["length"] for p in pieces if p["start"] == 0) and len({p["doc_id"] for p in pieces}) == 40
    starts = Counter((p["sequence_id"], p["doc_id"]) for p in pieces if p["start"] == 0)
    assert starts.total() == 120 and sum(n > 1 for n in starts.values()) <= 1


def test_votes_match_plain_neighbours():
    rng = np.random.default_rng(3)
    unit = lambda n: (lambda x: x / np.linalg.norm(x, axis=1, keepdims=True))(rng.standard_normal((n, 5)))
    known, texts, labels = unit(40), unit(12), rng.integers(0, 2, 40).astype(float)
    texts[0] = known[7]
    own = np.zeros((12, 40), bool)
    own[0, 7] = True
    want = []
    for i, text in enumerate(texts):
        near = sorted(((text @ known[j], labels[j]) for j in range(40) if not own[i, j]), reverse=True)[:6]
        weights = [max(cosine, 0) ** 4 for cosine, _ in near]
        want.append(sum(w * label for w, (_, label) in zip(weights, near, strict=True)) / sum(weights))
    assert quality._votes(texts, known, labels, own, 6) == pytest.approx(want)


def test_own_label_does_not_count(spark):
    # made-up texts; the label of one is turned round
    rows = [(i, f"{'good words here' if i % 2 else 'BAD!!! $$$'} {i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = lambda turned: spark.createDataFrame([(i, i % 2 ^ (i == turned)) for i in range(40)], "doc_id long, quality int")
    one, other = (found(quality.score_quality(docs, labels(turned)), "score") for turned in (None, 7))
    assert one[7] == pytest.approx(other[7])


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(4)
    words = ["river", "stone", "walks", "under", "a", "the", "light", "over", "green", "and"]
    good = lambda: " ".join(rng.choices(words, k=rng.randint(20, 90))).capitalize() + "."
    junk = lambda: " ".join(w.upper() + rng.choice("!#$") * 3 for w in rng.choices(words, k=40))
    texts = [good() if i % 3 else junk() for i in range(300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = [(i, int(i % 3 > 0)) for i in range(200)] + [(5, None), (None, 1), (9999, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    scores = found(quality.score_quality(docs, labels), "score")
    assert all((scores[i][0] >= 0.7) == (i % 3 > 0) for i in range(200, 300))
    assert all(0 <= s <= 1 for (s,) in scores.values()) and len(scores) == 302
    alone = quality.score_quality(docs, labels.where("false"))
    assert {r["score"] for r in alone.collect()} == {0.5}


def test_suffixes_that_part_early_are_not_equal():
    text = bytes(range(256)) * 2
    starts = np.array([0, 1, 256, 300])
    group = np.zeros(4, np.uint64)
    assert suffixes.equal_suffixes(text, starts, group, 200).tolist() == [True, False, True, False]
    assert not suffixes.equal_suffixes(text, starts[:2], group[:2], 200).any()
    assert not len(suffixes.equal_suffixes(text, starts[:0], group[:0], 200))


def test_empty_table(docs):
    none = docs.where("false")
    assert substrings.remove_repeated_passages(none).count() == 0
    assert suffixes.remove_repeated_bytes(none).count() == 0
    assert jaccard.link_similar_documents(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert packing.pack_documents(none).count() == 0


def test_checksums_of_ids(docs):
    row = packing.pack_documents(docs).withColumn("sum", F.crc32("ids")).first()
    assert row["sum"] == zlib.crc32(row["ids"])
