"""Text expressions: folding names for grouping, trimming suffixes, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: Column) -> Column:
    """Grouping key that ignores letter case and trailing spaces.

    ``'KFTD Bemota  '`` and ``'kftd bemota'`` fold to the same key; null stays
    null. Groups built on this key show ``min`` of the original spelling, which
    is the smallest spelling in code-point order.
    """
    return F.lower(F.rtrim(text))


def strip_suffix(text: Column, n: int = 7) -> Column:
    """Drop trailing spaces, then the last ``n`` characters, whatever they are.

    Exactly ``n`` characters give the empty string, fewer give null, null stays
    null. Characters are Unicode code points.
    """
    t = F.rtrim(text)
    return F.when(F.length(t) >= n, F.substring(t, F.lit(1), F.length(t) - n))


def first_token(text: Column) -> Column:
    """Text before the first space; the whole text when there is none.

    A text starting with a space gives the empty string; null stays null.
    """
    return F.substring_index(text, " ", 1)


def zero_pad(number: Column, width: int) -> Column:
    """The number written with at least ``width`` digits, never cut; null stays null."""
    long_enough = number >= 10 ** (width - 1)  # most numbers of a large table, and much faster than formatting
    return F.when(long_enough, number.cast("string")).when(number.isNotNull(), F.format_string(f"%0{width}d", number))


def formatted_key(prefix: str, number: Column, width: int) -> Column:
    """A stored key such as ``SalesEtn_00042``: prefix plus the padded number."""
    return F.concat(F.lit(prefix), zero_pad(number, width))


def contains_ignoring_case(text: Column, needle: Column) -> Column:
    """True when ``text`` contains ``needle`` literally, ignoring letter case.

    Characters such as ``%``, ``_`` and ``[`` match only themselves.
    """
    return F.lower(text).contains(F.lower(needle))


def longer_than(text: Column, limit: int) -> Column:
    """True when the text has more than ``limit`` characters; false for null."""
    return F.coalesce(F.length(text) > limit, F.lit(False))
