"""Text column expressions: splitting into words and taking the first item of a list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: the 29 code points Python's str.split() treats as blanks.
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F, U+3000.
WHITESPACE = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(c: str | Column) -> Column:
    """Array of the words of a text: maximal runs of non-blank characters, in order.

    Case, punctuation and exact code points are kept; Chinese is not segmented.  A NULL, empty
    or all-blank text gives an empty array.  One regular-expression pass splits the text; the
    empty pieces that leading or trailing blanks leave are filtered out in the JVM.
    """
    pieces = F.filter(F.split(_col(c), f"{WHITESPACE}+"), lambda w: w != "")
    return F.coalesce(pieces, F.array().cast("array<string>"))


def first_item(c: str | Column, sep: str = "/") -> Column:
    """The text up to the first ``sep``, untrimmed: ``''`` and ``'/x'`` give ``''``; NULL stays."""
    return F.substring_index(_col(c), sep, 1)


def non_empty(c: str | Column) -> Column:
    """Predicate: neither NULL nor the empty string (blanks-only text counts as non-empty)."""
    c = _col(c)
    return c.isNotNull() & (c != "")
