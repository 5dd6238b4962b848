"""Grouping spelling variants: rare words that differ by one letter from a far more common one.

Two words are near if one letter is inserted, deleted or replaced between them.
Their letters, taken as sets with repetition, then differ in at most two
places. The alphabet is dealt into ``PARTS`` parts, and every way to leave out
two of them gives a signature of the letters in the others: near words agree in
at least one. One letter also leaves half of a word as it is, so a signature
includes a half, which keeps the groups of words that share one small. Words
that share a signature are joined and compared; no pair is missed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.store import stored

#: Parts of the alphabet; signatures leave out every two of them.
PARTS = 4
UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
#: Letters of a word: ASCII, and U+00C0 to U+00FF, which keep their case.
LETTERS = UPPER.lower() + "".join(map(chr, range(0xC0, 0x100)))


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in ``text``, with A to Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{UPPER}{LETTERS}]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii("word"))


def lower_ascii(column: str) -> Column:
    """A text column with A to Z in lower case and all else as it is."""
    return F.translate(column, UPPER, UPPER.lower())


def group_variants(words: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """The distinct words of column ``word`` and the more common form that each is a variant of.

    Only words of at least ``letters`` letters that occur ``least`` times count;
    a null is no word. ``n`` is a word's number of occurrences and ``n_near``
    that of its near words. ``form`` is the near word that occurs most often,
    the first in code-point order among equals, if it occurs ``times`` as often
    as the word, and ``form_n`` its number; both are null otherwise. ``root``
    follows the forms to the last one, and is the word itself if it has no form.
    """
    counts = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts.where(F.col("n") >= least), "spelling-words")
    pairs = near_words(counts)
    best = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form")))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = F.col("best.order") <= -F.col("n") * times
    forms = counts.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n"),
    )
    forms = stored(forms, "spelling-forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def near_words(counts: DataFrame) -> DataFrame:
    """Every two near words of ``counts`` (``word``, ``n``), both ways round, with the ``other``'s ``other_n``."""
    keyed = counts.select("word", "n", F.explode(_signatures()).alias("key"))
    keyed = keyed.select("word", "n", "key.signature", "key.shorter")
    # Spark takes the signatures for as small as the words, and would send all of them to every executor
    left, right = keyed.alias("a"), keyed.hint("merge").alias("b")
    # two words of equal length meet in the signatures of the longer, where each is found once
    meet = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.shorter") + F.col("b.shorter") <= 1)
    one_way = F.when(F.col("a.shorter") == F.col("b.shorter"), F.col("a.word") < F.col("b.word")).otherwise(
        F.col("a.shorter") > F.col("b.shorter")
    )
    pairs = (
        left.join(right, meet & one_way & (F.levenshtein("a.word", "b.word", 1) == 1))
        .select(
            F.struct("a.word", "a.n").alias("one"),
            F.struct("b.word", "b.n").alias("two"),
        )
        .distinct()
    )
    both = F.explode(F.array(F.struct("one", "two"), F.struct(F.col("two").alias("one"), F.col("one").alias("two"))))
    return pairs.select(both.alias("pair")).select(
        F.col("pair.one.word").alias("word"),
        F.col("pair.two.word").alias("other"),
        F.col("pair.two.n").alias("other_n"),
    )


def _signatures() -> Column:
    """All signatures of ``word``, each with 1 if the word is to meet longer ones there, else 0.

    Of two near words, let the longer have m + 1 letters. What they share at
    the start and at the end adds up to m letters, so they share the first
    half of m, or more than the other half at the end.
    """
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    parts = [F.regexp_replace(letters, f"[^{LETTERS[i::PARTS]}]", "") for i in range(PARTS)]
    signatures = []
    for shorter in (0, 1):
        shared = F.length("word") - 1 + shorter
        head = F.ceil(shared / 2).cast("int")
        tail = shared - head + 1
        halves = [F.substring("word", F.lit(1), head), F.substring("word", -tail, tail)]
        for end, half in enumerate(halves):
            for out in combinations(range(PARTS), 2):
                kept = [part for i, part in enumerate(parts) if i not in out]
                names = F.lit(f"{end}{out}")
                signatures.append(
                    F.struct(
                        F.xxhash64(names, shared, half, *kept).alias("signature"), F.lit(shorter).alias("shorter")
                    )
                )
    return F.array(*signatures)


def _roots(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by following ``links`` (``word``, ``root``).

    Every round doubles the steps taken. A form is several times as common as
    its variants, so chains are short and have an end.
    """
    while True:
        links = stored(links, "spelling-roots")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(onward, "root")
        if moved.isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
