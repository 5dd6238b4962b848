"""Document fingerprints by winnowing.

Every ``GRAM`` words in a row are hashed, and of every ``WINDOW`` hashes in a
row the least is kept, the rightmost of equals, with its position. Texts that
share a passage of ``GRAM + WINDOW - 1`` words therefore share a kept hash,
wherever the passage stands, while most hashes are dropped.

A kept hash is one number: 33 bits of hash above 31 bits that fall as the
position rises, so the least number is also the rightmost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words hashed together.
GRAM = 3
#: Hashes of which one is kept; a power of two.
WINDOW = 8
#: A word, cut after 12 characters so that text without spaces has many.
WORD = r"[^\x20\x09-\x0D]{1,12}"
_LAST = (1 << 31) - 1


def fingerprint(text: Column) -> Column:
    """The kept hashes of a text, in order of position, as an array of numbers.

    Null counts as empty, and a text without words has none. A text shorter
    than a window keeps the least of its hashes, and one of fewer than
    ``GRAM`` words is hashed whole.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return F.transform(F.array(words), _kept)[0]


def positions(print_: Column) -> Column:
    """The number of the word, from 0, at which each kept hash starts."""
    return F.transform(print_, lambda kept: F.lit(_LAST) - kept.bitwiseAND(F.lit(_LAST)))


def hashes(print_: Column) -> Column:
    """The distinct kept hashes, without their positions."""
    return F.array_distinct(F.transform(print_, lambda kept: F.shiftrightunsigned(kept, 31)))


def written(print_: Column) -> Column:
    """A fingerprint as text: ``hash@position`` in hexadecimal and decimal, separated by spaces."""
    one = lambda kept: F.concat(
        F.lpad(F.lower(F.hex(F.shiftrightunsigned(kept, 31))), 9, "0"),
        F.lit("@"),
        (F.lit(_LAST) - kept.bitwiseAND(F.lit(_LAST))).cast("string"),
    )
    return F.array_join(F.transform(print_, one), " ")


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes of two fingerprints among all of theirs, 0 to 1; two empty ones are alike."""
    a, b = hashes(one), hashes(other)
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def _kept(words: Column) -> Column:
    grams = F.transform(words, _numbered(words))
    whole = F.slice(grams, 1, F.greatest(F.size(words) - GRAM + 1, F.least(F.size(words), F.lit(1))))
    return F.transform(F.array(whole), lambda grams: F.array_distinct(_minima(grams)))[0]


def _numbered(words: Column):
    """The hash of the words from a place on, above the falling position."""

    def number(word: Column, place: Column) -> Column:
        following = [F.get(words, place + i) for i in range(1, GRAM)]
        high = F.shiftleft(F.xxhash64(word, *following), 31)
        return high.bitwiseOR(F.lit(_LAST) - place)

    return number


def _minima(grams: Column) -> Column:
    """The least of every ``WINDOW`` numbers in a row, by windows of twice the size each time."""
    steps = F.array(*[F.lit(1 << i) for i in range(WINDOW.bit_length() - 1)])
    least = F.aggregate(
        steps,
        grams,
        lambda minima, step: F.zip_with(
            minima, F.slice(minima, step + 1, F.size(minima)), lambda one, other: F.least(one, other)
        ),
    )
    return F.slice(least, 1, F.greatest(F.size(grams) - WINDOW + 1, F.lit(1)))
