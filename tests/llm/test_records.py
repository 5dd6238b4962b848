"""Archives, embeddings and chats against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
from itertools import product

import numpy as np
import pytest

from quire.llm import chat, near_vectors, nearest, warc
from quire.llm.links import connected_components
from quire.llm.store import new_folder


def test_archive_round_trip(spark):
    long = "<p>é</p>\r\n\r\n" * 200
    rows = [(1, "http://a.example/", long), (2, None, long), (3, "http://b.example/x y\n", long)]
    rows += [(4, "", "short"), (5, "u", "short"), (6, "u", None), (7, "u", ""), (8, "u", "WARC/1.1\r\n\r\n" * 90)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r["page_id"]: r for r in warc.archive_pages(pages).collect()}
    assert len(got) == len(rows)
    for page, url, html in rows:
        payload = (html or "").encode()
        assert got[page]["payload_bytes"] == len(payload)
        assert got[page]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert got[page]["record_type"] == ("revisit" if page in (1, 2) else "response")
        assert got[page]["refers_to"] == (3 if page in (1, 2) else None)
    assert got[2]["url"] is None and got[3]["url"] == "http://b.example/x%20y%0A"
    assert warc.archive_pages(pages.where("false")).count() == 0


def test_chosen_records_come_back_whole(spark):
    rows = [(i, f"u{i}", f"page {i} " * (i * 40)) for i in range(1, 40)]
    path = new_folder(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    index = warc.index_archive(spark, path).where("record_id % 7 = 0")
    got = {r["record_id"]: bytes(r["payload"]).decode() for r in warc.read_records(index).collect()}
    assert got == {i: html for i, _, html in rows if i % 7 == 0}


def vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((500, 16))
    points[100:180] = points[0] + rng.standard_normal((80, 16)) * 0.25
    points[180:190] = points[5]
    points[190] = points[5] * 3
    rows = [(i * 2, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0]]
    rows += [(5000 + i, v) for i, v in enumerate(odd)]
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_near_vectors_match_brute_force(spark):
    points, frame = vectors(spark)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    place = np.arange(len(unit))
    for a, b in zip(*np.nonzero(linked), strict=True):
        low, high = sorted((place[a], place[b]))
        place[place == high] = low
    got = {r["vec_id"]: r for r in near_vectors.link_near_vectors(frame).collect()}
    assert len(got) == 507
    for i in range(len(unit)):
        assert (got[2 * i]["n_links"], got[2 * i]["component_id"]) == (linked[i].sum() - 1, 2 * place[i])
        assert got[2 * i]["kept"] == (place[i] == i)
    assert all(got[5000 + i]["n_links"] == 0 and got[5000 + i]["kept"] for i in range(7))


def test_rows_that_share_an_id_all_come_back(spark):
    rows = [(1, [1.0, 0.0]), (1, None), (2, [1.0, 0.01]), (2, [0.0, 0.0]), (None, [1.0, 0.0]), (None, None)]
    got = near_vectors.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0) for r in got.collect()) == [
        (0, 0, 0), (0, 0, 0), (1, 0, 1), (1, 1, 1), (2, 0, 2), (2, 1, 1)
    ]


@pytest.mark.parametrize("one_id", [False, True])
def test_centroids_come_from_a_sample_of_a_large_table(spark, monkeypatch, one_id):
    monkeypatch.setattr(nearest, "FIT_VECTORS", 8)
    values = np.random.default_rng(4).standard_normal((300, 4)).tolist()
    rows = [(7 if one_id else i, v) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    query = spark.createDataFrame([(1000, values[5])], frame.schema)
    best = nearest.nearest_vectors(frame, query, k=3, centroids=4, share=1.0).collect()
    scores = sorted((np.array(values) @ np.array(values[5])).tolist(), reverse=True)[:3]
    assert [r["rank"] for r in best] == [1, 2, 3] and np.allclose([r["score"] for r in best], scores)


def test_nearest_vectors_recall_and_order(spark):
    points, frame = vectors(spark)
    result = nearest.nearest_vectors(frame, frame.where("vec_id % 20 = 0"), k=10, centroids=8, share=0.9)
    got = {}
    for r in sorted(result.collect(), key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    hits = 0
    for query, near in got.items():
        score = (points * points[query // 2]).sum(axis=1)
        score[query // 2] = -np.inf
        best = np.lexsort((np.arange(len(score)), -score))[:10] * 2
        hits += len({*best.tolist()} & {v for v, _ in near})
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and len(near) == 10
        assert all(s == pytest.approx(score[v // 2], abs=1e-12) for v, s in near)
    assert len(got) == 50 and hits >= 0.9 * 500


def test_cells_are_visited_in_order_of_summed_distance():
    rng = np.random.default_rng(1)
    first, second = rng.random(7), rng.random(9)
    held = np.ones((7, 9), int)
    order = np.argsort((first[:, None] + second).ravel())
    for wanted in (1, 5, 40, 63, 100):
        mask = nearest.nearest_cells(first, second, held, wanted)
        assert set(np.flatnonzero(mask.ravel())) == set(order[:wanted])


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, 300 + i) for i in range(50)] + [(7, 7), (None, 3), (301, 200)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    want = {i: 0 for i in range(101)} | {200: 200} | {300 + i: 200 for i in range(50)}
    assert {r["id"]: r["component"] for r in got.collect()} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def render(spark, rows):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return sorted(chat.render_conversations(frame).collect(), key=lambda r: (r["conv_id"], r["turn"], r["place"]))


def test_chat_repairs(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "Assistant ", "yes"), (1, 3, None, None)]
    rows += [(2, 0, "assistant", "hello<|im_end|>")]
    got = render(spark, rows)
    assert [(r["new_role"], r["repair"]) for r in got] == [
        ("user", None), ("user", "merge"), ("assistant", None), ("user", "relabel"), ("assistant", "insert"),
    ]
    text = "".join(r["rendered"] for r in got if r["conv_id"] == 1)
    assert text == (
        "<|im_start|>user\nhi\nthere<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    assert got[-1]["rendered"] == (
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nhello<| im_end|><|im_end|>\n"
    )


def test_rows_without_conversation_or_turn_are_cut_into_chunks(spark):
    # made-up turns: one number for many rows, with and without an id
    rows = [(None, 0, "user", f"t{i:04}") for i in range(2500)] + [(4, None, "user", f"t{i:04}") for i in range(2500)]
    rows += [(None, 1, "assistant", "yes"), (5, 0, "user", "hi")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    chunks = chat.in_chunks(frame).groupBy("conv_id", "chunk").count().collect()
    assert max(r["count"] for r in chunks) <= chat.CHUNK_ROWS and sum(r["count"] for r in chunks) == len(rows)
    got = {(r["conv_id"], r["turn"], r["place"]): r for r in chat.render_conversations(frame).collect()}
    assert len(got) == len(rows)
    for key in ((None, 0), (4, None)):
        assert [got[*key, i]["text"] for i in range(2500)] == [f"t{i:04}" for i in range(2500)]
        assert got[*key, 0]["repair"] is None and all(got[*key, i]["repair"] == "merge" for i in range(1, 2500))
    assert got[None, 1, 0]["rendered"] == "<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"


def test_repairs_cost_least():
    roles = ["system", "user", "assistant", "tool"]
    for turns in product(roles, repeat=4):
        least = {0: 0}
        for role in turns:
            reached = {}
            for state, cost in least.items():
                for new, (step, _, _) in chat.steps(role, state).items():
                    reached.setdefault(new, []).append(cost + step)
            least = {new: min(costs) for new, costs in reached.items()}
        assert min(chat.cheapest(list(turns), 0)[0]) == min(least.values())


def test_long_conversation_is_repaired_as_if_whole(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(1, i, str(rng.choice(["user", "assistant", "system", "?"])), f"t{i}") for i in range(4000)]
    path = chat.cheapest([r[2] for r in rows], 0)[1][1:]
    got = render(spark, rows)
    cost = lambda states: sum(
        chat.steps(r[2], a)[b][0] for r, a, b in zip(rows, [0, *states[:-1]], states, strict=True)
    )
    states = [chat.ROLES.index(r["new_role"]) for r in got]
    assert cost(states) == cost(path)
    text = "".join(r["rendered"] for r in got)
    assert text.count(chat.OPEN) == text.count(chat.CLOSE) and text.endswith(chat.CLOSE + "\n")
