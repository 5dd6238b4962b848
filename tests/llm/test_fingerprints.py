"""Fingerprints and spelling variants against brute force. All texts and words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quire.llm import spelling, winnowing
from quire.llm.store import stored
from quire.llm.winnowing import GRAM, WINDOW

WORD = re.compile(winnowing.WORD)


def made_up_texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["É", "日本", "😀", "x" * 40]
    texts = [" ".join(rng.choices(words, k=n)) for n in (1, 2, 3, 4, 9, 10, 11, 40, 700)]
    return [*texts, "be " * 90, "be be\tbe\n", "文" * 500, "", "  \n", None, texts[7] + "\n" + texts[8]]


def test_kept_hashes_match_brute_force(spark):
    texts = made_up_texts()
    frame = spark.createDataFrame(enumerate(texts), "id long, text string")
    got = frame.select("id", winnowing.fingerprint(F.col("text")).alias("kept")).select(
        "id", winnowing.positions(F.col("kept")).alias("positions"), winnowing.written(F.col("kept")).alias("written")
    )
    got = {r["id"]: r for r in got.collect()}
    grams = []
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        for at in range(max(len(words) - GRAM + 1, min(len(words), 1))):
            gram = words[at : at + GRAM]
            grams.append((i, at, *gram, *[None] * (GRAM - len(gram))))
    hashed = spark.createDataFrame(grams, "id long, at long, a string, b string, c string").withColumn(
        "hash", F.shiftrightunsigned(F.shiftleft(F.xxhash64("a", "b", "c"), 31), 31)
    )
    by_text = {}
    for r in hashed.collect():
        # as signed numbers of 33 bits, in which order they are compared
        value = r["hash"] - (1 << 33) if r["hash"] >> 32 else r["hash"]
        by_text.setdefault(r["id"], {})[r["at"]] = value
    for i in range(len(texts)):
        values = [v for _, v in sorted(by_text.get(i, {}).items())]
        kept = []
        for start in range(max(len(values) - WINDOW + 1, min(len(values), 1))):
            least = min(range(start, min(start + WINDOW, len(values))), key=lambda at: (values[at], -at))
            if not kept or kept[-1] != least:
                kept.append(least)
        assert got[i]["positions"] == kept
        assert got[i]["written"] == " ".join(f"{values[at] % (1 << 33):09x}@{at}" for at in kept)


def test_shared_passage_is_found_wherever_it_stands(spark):
    rng = random.Random(5)
    new = lambda n: " ".join(f"v{rng.randrange(10**9)}" for _ in range(n))
    rows = []
    for _ in range(60):
        passage = new(GRAM + WINDOW - 1)
        rows.append((f"{new(rng.randrange(30))} {passage} {new(5)}", f"{new(rng.randrange(30))}\n{passage}"))
    rows += [("", None), ("", "one"), (passage, passage), (new(50), new(50))]
    a, b = winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b"))
    frame = spark.createDataFrame(rows, "a string, b string").select(a.alias("a"), b.alias("b"))
    got = [r[0] for r in frame.select(winnowing.likeness(F.col("a"), F.col("b"))).collect()]
    assert all(0 < x < 1 for x in got[:60])
    assert got[60:] == [1, 0, 1, 0]


def one_letter_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


@pytest.fixture(scope="module")
def counted():
    rng = random.Random(6)
    letters = "abcdeé"
    words = {"".join(rng.choices(letters, k=rng.choice((6, 7, 7, 8, 13)))) for _ in range(150)}
    for word in sorted(words)[:120]:
        at = rng.randrange(len(word))
        changed = [word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:], word[:at] + "ÿ" + word[at + 1 :]]
        words |= {*changed, word[1:] + word[0]}
    counts = Counter({word: rng.choice((4, 5, 6, 30, 31, 160, 900)) for word in sorted(words)})
    return counts + Counter({"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "aaaaaaaab": 625, "short": 99})


def test_variants_match_brute_force(spark, counted):
    rows = spark.createDataFrame(list(counted.items()), "word string, times int")
    words = rows.select("word", F.explode(F.array_repeat(F.lit(1), F.col("times"))).alias("n")).unionByName(
        spark.createDataFrame([(None, 1)] * 9, "word string, n int")
    )
    n = {word: times for word, times in counted.items() if len(word) >= 6 and times >= 5}
    near = {word: [other for other in n if one_letter_apart(word, other)] for word in n}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        if best and n[best] >= 5 * n[word]:
            forms[word] = best
    want = set()
    for word in n:
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        want.add((word, form, root, n[word], len(near[word]), n.get(form)))
    got = [tuple(r) for r in spelling.group_variants(words).collect()]
    assert len(got) == len(want) and set(got) == want
    assert len(forms) > 50 and any(root != form for _, form, root, *_ in want if form)


def test_signatures_are_not_sent_to_every_executor(spark):
    """A small table of words has many signatures, of which Spark's estimate knows nothing."""
    counts = stored(spark.range(50).select(F.concat(F.lit("madeup"), "id").alias("word"), F.col("id").alias("n")), "few-words")
    assert "Broadcast" not in spelling.near_words(counts)._jdf.queryExecution().executedPlan().toString()


def test_words_keep_the_case_of_accented_letters(spark):
    rows = [(1, "Éa B1c×D\n"), (2, None), (3, "12 ."), (None, "Ab")]
    got = spelling.words_of(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, "Éa"), (1, "b"), (1, "c×d"), (None, "ab")]
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
