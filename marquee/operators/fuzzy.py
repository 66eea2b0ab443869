"""Pairs of texts that differ by few edits, found without comparing every text with every other.

Two texts match if one edit or less falls on every four code points of the longer one.  The longer text is
cut into one piece more than the edits it allows, so at least one piece stands unchanged in the shorter
text.  Spark joins on these pieces; only texts that share one are compared.

* A piece is looked for only where edits can have moved it.  Among the unchanged pieces, one always has no
  more edits before it than pieces before it, and no more edits behind it than pieces behind it.
  The longer text's length, the piece's number and its text form the join key, which keeps groups small.
* From ``LONG`` code points on, those places would grow with the cube of the length.  Such texts are few,
  so they join on the piece alone, and the keys grow only in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Code points of the longer text for each edit allowed.
PER_EDIT = 4
# Texts of this length or more are looked up by their pieces alone.
LONG = 32


def _cuts(length: int) -> list[int]:
    """Where a text is cut into one piece more than the edits it allows."""
    pieces = length // PER_EDIT + 1
    return [i * length // pieces for i in range(pieces + 1)]


def piece_keys(text: str) -> Iterator[str]:
    """The keys of a text as the longer one of a pair: its pieces."""
    for i, (start, end) in enumerate(pairwise(_cuts(len(text)))):
        yield f"{len(text)}:{i}:{text[start:end]}" if len(text) < LONG else f"::{text[start:end]}"


def place_keys(text: str) -> Iterator[str]:
    """The keys of a text as the shorter one of a pair: wherever a piece of a longer text can stand in it."""
    longer = len(text)
    while longer < LONG and longer - longer // PER_EDIT <= len(text):
        cuts = _cuts(longer)
        moved = len(text) - longer
        for i, (start, end) in enumerate(pairwise(cuts)):
            behind = len(cuts) - 2 - i
            first = max(start - i, start + moved - behind, 0)
            last = min(start + i, start + moved + behind, len(text) - (end - start))
            for at in range(first, last + 1):
                yield f"{longer}:{i}:{text[at : at + end - start]}"
        longer += 1
    if max(longer, LONG) - max(longer, LONG) // PER_EDIT <= len(text):
        # Pieces of long texts have one of two lengths.
        for size in (PER_EDIT - 1, PER_EDIT):
            yield from (f"::{text[at : at + size]}" for at in range(len(text) - size + 1))


@F.pandas_udf(ArrayType(StringType()))
def _left_keys(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: list({"<" + k for k in piece_keys(t)} | {">" + k for k in place_keys(t)}))


@F.pandas_udf(ArrayType(StringType()))
def _right_keys(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: list({">" + k for k in piece_keys(t)} | {"<" + k for k in place_keys(t)}))


def similar_texts(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """All pairs of different or equal texts, one from each side's ``column``, within the allowed edits.

    Returns ``left_text``, ``right_text`` and ``edit_distance``, each pair once however often its texts
    repeat.  NULL and empty texts match nothing.
    """

    def keyed(rows: DataFrame, keys, name: str) -> DataFrame:
        texts = rows.select(F.col(column).alias(name)).where(F.col(name) != "").distinct()
        exploded = texts.select(name, F.explode(keys(name)).alias("key"))
        # Texts that meet by an equal hash alone drop out when their edits are counted.
        return exploded.select(name, F.xxhash64("key").alias("key"))

    # A text has dozens of keys, which the size of its table does not show; the hint keeps them from being broadcast.
    right_keys = keyed(right, _right_keys, "right_text").hint("merge")
    candidates = keyed(left, _left_keys, "left_text").join(right_keys, "key")
    longer = F.greatest(F.length("left_text"), F.length("right_text"))
    return (
        candidates.select("left_text", "right_text", F.levenshtein("left_text", "right_text").alias("edit_distance"))
        .where(F.col("edit_distance") * PER_EDIT <= longer)
        .distinct()
    )
