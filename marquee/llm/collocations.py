"""Phrases whose words occur together far more often than by chance, per language.

Counts grow level by level: a phrase can only be frequent if the phrases one word shorter at its start and
its end are.  Those are remembered in a bitmap of bounded size; it may let others pass, never stop one, and
exact counts decide.  So rare phrases, by far the most, are neither written nor sorted.

The counts are then read in two orders.  In prefix order a phrase stands beside its first words, in suffix
order beside its last ones, and merge joins walk both streams in lockstep to collect the counts of all parts
and of all phrases one word longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.sorting import spread
from marquee.llm.tables import join_crowded, save
from marquee.llm.words import RollingHash, mix, slices, text_bytes

_COUNTS = "lang string, phrase string, count long"
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
# Bits of the largest bitmap (32 MB).
_MOST_BITS = 28

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_BLANK = _BREAK | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))


def collocations(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    most_words: int = 5,
    least_count: int = 100,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of two to ``most_words`` words in each language, by how strongly they cohere.

    Texts are split at punctuation ``.,;:!?`` and line breaks into pieces, those at spaces and tabs into
    words; A to Z count as lower case.  Returns ``lang, rank, phrase, a, l, r, n, score``: ``a`` counts the
    phrase, at least ``least_count``, ``l`` and ``r`` its two parts and ``n`` all words of the language.
    The score is 1000 a n / (l r), rounded down, at the cut where it is lowest; among equal ones, at the
    first.  Phrases that occur only as part of one longer phrase are left out.  Ties in score go to the
    greater ``a``, then to the smaller phrase.  A null language counts as ``und``; null texts have no words.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    levels, bitmap = [], None
    for size in range(1, most_words + 1):
        known = spark.sparkContext.broadcast(bitmap)
        counts = (
            texts.mapInArrow(lambda batches, size=size, known=known: _count(batches, size, known.value), _COUNTS)
            .groupBy("lang", "phrase")
            .agg(F.sum("count").alias("count"))
        )
        if size == 1:
            words = save(spark, counts, "word-counts")
            totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
            counts = words
        levels.append(save(spark, counts.filter(F.col("count") >= least_count), "phrase-counts"))
        found = levels[-1].count()
        if not found:
            break
        if size < most_words:
            bitmap = _bitmap(levels[-1], size, min(_MOST_BITS, max(16, (16 * found).bit_length())))

    key = F.struct("lang", "phrase").alias("key")
    phrases = levels[0].select(key, "count", F.lit(1).alias("size"))
    for size, level in enumerate(levels[1:], 2):
        phrases = phrases.unionByName(level.select(key, "count", F.lit(size).alias("size")))
    phrases = phrases.withColumn("words", F.split("key.phrase", " "))

    def part(first: int | Column, length: Column) -> Column:
        return F.struct("key.lang", F.array_join(F.slice("words", first, length), " ").alias("phrase"))

    counted = phrases.select("key", "count")
    longer = phrases.filter("size > 2")
    longest = (
        longer.select(part(1, F.col("size") - 1).alias("key"), "count")
        .unionByName(longer.select(part(2, F.col("size") - 1).alias("key"), "count"))
        .groupBy("key")
        .agg(F.max("count").alias("longer"))
    )
    candidates = (
        phrases.filter("size > 1").join(longest.hint("merge"), "key", "left").filter("longer is null or longer < count")
    )
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "key", "count", "cut", part(1, F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right")
    )
    for side in ("left", "right"):
        cuts = join_crowded(
            cuts, counted.select(F.col("key").alias(side), F.col("count").alias(f"{side}_count")).hint("merge"), side
        )
    a, l, r, n = (F.col(c).cast("decimal(19,0)") for c in ("count", "left_count", "right_count", "n"))
    score = F.call_function("div", a * n * F.lit(1000), l * r)
    best = (
        cuts.select("*", "key.lang")
        .join(F.broadcast(totals) if totals.count() < 100_000 else totals, "lang")
        .groupBy("key", F.col("count").alias("a"), "n")
        .agg(F.min(F.struct(score.alias("score"), "cut", F.col("left_count").alias("l"), F.col("right_count").alias("r"))).alias("best"))
        .select("key.lang", "key.phrase", "a", "best.l", "best.r", "n", "best.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        best.withColumn("rank", F.row_number().over(order).cast("long"))
        .filter(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


class _Words:
    """The words of a batch of texts, in lower case, and which of them follow each other in a piece."""

    def __init__(self, batch: pa.RecordBatch, column: str):
        data, bounds = text_bytes(batch.column(column))
        self.data = _LOWER[data]
        solid = np.append(~_BLANK[data], False)
        opens, closes = solid[:-1].copy(), solid[:-1] & ~solid[1:]
        opens[1:] &= ~solid[:-2]
        first, last = bounds[:-1][bounds[:-1] < len(data)], bounds[1:][bounds[1:] > 0] - 1
        opens[first], closes[last] = solid[first], solid[last]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.row = np.searchsorted(bounds, self.starts, side="right") - 1
        breaks = np.append(0, np.cumsum(_BREAK[data]))
        self.linked = (self.row[1:] == self.row[:-1]) & (breaks[self.starts[1:]] == breaks[self.ends[:-1]])
        langs = batch.column("lang").dictionary_encode()
        seeds = np.array([xxhash.xxh64_intdigest(v) for v in langs.dictionary.to_pylist()], dtype=np.uint64)
        self.lang = langs.indices.to_numpy()[self.row]
        self._seed = seeds[self.lang] if len(seeds) else np.zeros(0, np.uint64)
        self._hashes = RollingHash(RollingHash(_BYTE_VALUES[self.data]).runs(self.starts, self.ends))

    def runs(self, size: int) -> np.ndarray:
        """Where ``size`` words in a row begin that are all in one piece."""
        whole = np.ones(max(0, len(self.starts) - size + 1), dtype=bool)
        for k in range(size - 1):
            whole &= self.linked[k : k + len(whole)]
        return np.flatnonzero(whole)

    def hashes(self, runs: np.ndarray, size: int) -> np.ndarray:
        """A hash of each run of words and its language."""
        return mix(self._hashes.runs(runs, runs + size) ^ self._seed[runs])

    def phrases(self, runs: np.ndarray, size: int) -> pa.Array:
        """The words of each run, with one space between."""
        parts = []
        for k in range(size):
            starts, lengths = self.starts[runs + k], (self.ends - self.starts)[runs + k]
            offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[spread(starts, lengths)])]
            parts.append(pa.StringArray.from_buffers(len(runs), *buffers[1:]))
        return pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]


def _count(batches: Iterator[pa.RecordBatch], size: int, bitmap: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Count the phrases of ``size`` words whose first and last words but one the bitmap lets pass."""
    for batch in (part for whole in batches for part in slices(whole, "text", 4 << 20)):
        words = _Words(batch, "text")
        runs = words.runs(size)
        if bitmap is not None:
            passed = np.zeros(len(words.starts) + 1, dtype=bool)
            shorter = words.runs(size - 1)
            passed[shorter] = _listed(bitmap, words.hashes(shorter, size - 1))
            runs = runs[passed[runs] & passed[runs + 1]]
        _, first, counts = np.unique(words.hashes(runs, size), return_index=True, return_counts=True)
        runs = runs[first]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("lang").dictionary_encode().dictionary.take(pa.array(words.lang[runs])),
                words.phrases(runs, size),
                pa.array(counts),
            ],
            names=["lang", "phrase", "count"],
        )


def _listed(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bitmap(phrases: DataFrame, size: int, bits: int) -> np.ndarray:
    """A bitmap of ``2 ** bits`` bits in which the hash of each phrase is set."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _Words(batch, "phrase")
            hashes = words.hashes(words.runs(size), size) & np.uint64((1 << bits) - 1)
            slot, bit = hashes >> np.uint64(6), np.uint64(1) << (hashes & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in (slot, bit)], names=["slot", "bit"])

    rows = phrases.mapInArrow(places, "slot long, bit long").groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), dtype=np.int64)
    bitmap[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy()
    return bitmap.view(np.uint8)
