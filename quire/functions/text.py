"""Text comparison as the shop database performed it.

The shop database compared text case-insensitively and ignored trailing
spaces. Spark compares bytes, so every comparison, join and grouping on text
goes through :func:`fold`. Leading spaces stay significant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Lower case with trailing spaces removed; null stays null."""
    return F.lower(F.rtrim(_col(c)))


def fold_literal(value: str) -> str:
    """The folded form of a Python string, as :func:`fold` computes it."""
    return value.rstrip(" ").lower()


def text_length(c: Column | str) -> Column:
    """Length in characters, trailing spaces not counted."""
    return F.char_length(F.rtrim(_col(c)))
