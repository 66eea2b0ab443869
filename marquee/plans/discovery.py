"""Finding words in Chinese comments, which are written without blanks.

A string is a word if its characters hold together (they meet far more often than chance would have it) and
if it occurs in varied surroundings.  The comments are read twice: first all short strings are counted, which
tells the ones that hold together; then the characters beside those few are counted.

A string of up to four characters is handled as one number, its UTF-16 text.  Tasks count what they read and send
the counts in buckets, one row for thousands of strings; another task adds up each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import WHITESPACE

# A number has room for four characters.
LONGEST_WORD = 4
MIN_COUNT = 5
MIN_COHESION = 3.0
MIN_FREEDOM = 1.0
# The characters that Chinese words are written with.
_HAN = r"[\x{4E00}-\x{9FFF}]"
# Characters that are counted at a time, and bits of the largest bitmap (32 MB).
_AT_ONCE = 1 << 23
_MOST_BITS = 28

# Comments for each bucket, about a million characters.
_PER_BUCKET = 20_000

_SOLID = np.array([not chr(c).isspace() for c in range(1 << 16)])


def _characters(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The characters of many comments in a row, without white space; 0 stands for all that ends a string."""
    held, size = [], 0
    for batch in batches:
        text = b"\0".join([b"", *batch.column("text").cast(pa.binary()).to_pylist(), b""]).decode("utf-8", "replace")
        chars = np.frombuffer(text.encode("utf-16-le"), dtype=np.uint16)
        chars = chars[_SOLID[chars]]
        held.append(np.where((chars >= 0x4E00) & (chars <= 0x9FFF), chars, 0).astype(np.uint64))
        size += len(chars)
        if size >= _AT_ONCE:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def _ahead(chars: np.ndarray, size: int) -> np.ndarray:
    """The next ``size`` characters from each place on, as one number; zeros follow the end of a string."""
    padded, inside = np.append(chars, np.zeros(size, np.uint64)), np.ones(len(chars), dtype=bool)
    ahead = np.zeros(len(chars), np.uint64)
    for k in range(size):
        char = padded[k : k + len(chars)]
        inside &= char > 0
        ahead = ahead << np.uint64(16) | char * inside
    return ahead


def _places(strings: np.ndarray, bits: int) -> np.ndarray:
    """The place of each string among ``2 ** bits``, by its hash."""
    return strings * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)


def _bucketed(strings: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket with the numbers of its strings; a string is in the same bucket everywhere."""
    bucket = (_places(strings, 32) % np.uint64(buckets)).astype(np.uint16)
    order, bounds = np.argsort(bucket, kind="stable"), np.append(0, np.cumsum(np.bincount(bucket, minlength=buckets)))
    offsets = pa.py_buffer((8 * bounds).astype(np.int32))
    columns = {"string": strings, **columns}
    packed = [pa.Array.from_buffers(pa.binary(), buckets, [None, offsets, pa.py_buffer(c[order])]) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), *packed], ["bucket", *columns])


def _unpacked(table: pa.Table) -> Iterator[np.ndarray]:
    """The numbers in each column of a bucket."""
    for name in table.column_names[1:]:
        yield np.frombuffer(b"".join(table[name].to_pylist()), dtype=np.int64 if name == "n" else np.uint64)


def _first(ordered: np.ndarray) -> np.ndarray:
    """Where each value begins in an ordered array."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = _first(keys)
    return keys[first], np.add.reduceat(n[order], first) if len(n) else n


def _count_strings(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for chars in _characters(batches):
        ahead, found, counts = np.sort(_ahead(chars, LONGEST_WORD)), [], []
        for size in range(1, LONGEST_WORD + 1):
            # The beginnings of sorted strings are sorted too.
            strings = ahead >> np.uint64(16 * (LONGEST_WORD - size))
            strings = strings[strings & np.uint64(0xFFFF) > 0]
            first = _first(strings)
            found.append(strings[first])
            counts.append(np.diff(np.append(first, len(strings))))
        yield _bucketed(np.concatenate(found), buckets, n=np.concatenate(counts))


def _add_counts(table: pa.Table) -> pa.Table:
    strings, n = _summed(*_unpacked(table))
    kept = (n >= MIN_COUNT) | (strings <= 0xFFFF)
    return pa.table({"string": strings[kept].view(np.int64), "n": n[kept]})


def _texts(comments: DataFrame) -> DataFrame:
    """The texts of the comments; copies of a comment count once."""
    return comments.select("comment_id", "text").where(F.col("text").isNotNull()).distinct().select("text")


def _buckets(comments: DataFrame) -> int:
    return min(1 << 16, max(64, comments.count() // _PER_BUCKET))


def string_counts(comments: DataFrame) -> DataFrame:
    """``(string, n)``: the Chinese strings of up to four characters that occur at least ``MIN_COUNT`` times.

    White space is ignored and any other character ends a string.  Single characters are all there.
    """
    buckets = _buckets(comments)
    return (
        _texts(comments)
        .mapInArrow(lambda batches: _count_strings(batches, buckets), "bucket int, string binary, n binary")
        .groupBy("bucket")
        .applyInArrow(_add_counts, "string long, n long")
    )


def cohesive_strings(counts: DataFrame) -> DataFrame:
    """``(string, word_count, cohesion)`` of the strings of two characters or more that hold together.

    ``cohesion`` is the smallest logarithm of how much more often the two sides of any cut meet than chance
    would have it.
    """
    total = counts.where(F.col("string").between(1, 0xFFFF)).agg(F.sum("n").cast("double")).scalar()
    # Four hexadecimal digits a character.
    size = (F.length(F.hex("string")) / 4).cast("int")
    cuts = counts.where((F.col("n") >= MIN_COUNT) & (size > 1)).select(
        "string", "n", F.explode(F.sequence(F.lit(16), 16 * (size - 1), F.lit(16))).alias("bits")
    )
    sides = cuts.select(
        "string",
        "n",
        F.call_function("shiftrightunsigned", "string", "bits").alias("head"),
        F.col("string").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), "bits") - 1).alias("tail"),
    )
    # A part occurs at least as often as the whole, so the frequent strings hold all parts.
    heads = counts.select(F.col("string").alias("head"), F.col("n").cast("double").alias("head_n"))
    tails = counts.select(F.col("string").alias("tail"), F.col("n").cast("double").alias("tail_n"))
    met = F.ln(total * F.col("n") / (F.col("head_n") * F.col("tail_n")))
    return (
        sides.join(heads, "head")
        .join(tails, "tail")
        .groupBy("string", F.col("n").alias("word_count"))
        .agg(F.min(met).alias("cohesion"))
        .where(F.col("cohesion") >= MIN_COHESION)
    )


def _bitmap(strings: DataFrame) -> np.ndarray:
    """A bitmap of bounded size that tells most other strings from ``strings``."""
    bits = min(_MOST_BITS, max(16, (256 * strings.count()).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _places(batch.column("string").to_numpy().view(np.uint64), bits)
            slot, bit = at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in (slot, bit)], ["slot", "bit"])

    rows = strings.select("string").mapInArrow(places, "slot long, bit long").groupBy("slot").agg(F.bit_or("bit").alias("bits"))
    table, bitmap = rows.toArrow(), np.zeros(1 << (bits - 6), dtype=np.int64)
    bitmap[table["slot"].to_numpy()] = table["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _count_neighbours(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Count the characters before and after the strings that the bitmap lets pass; 17th bit: after."""
    bits = len(bitmap).bit_length() + 5
    for chars in _characters(batches):
        for size in range(2, LONGEST_WORD + 1):
            strings = _ahead(chars, size)
            place = _places(strings, bits)
            listed = bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)
            at = np.flatnonzero((listed > 0) & (strings & np.uint64(0xFFFF) > 0))
            found, number = np.unique(strings[at], return_inverse=True)
            for side, beside in enumerate((chars[at - 1], chars[at + size])):
                pairs = (number.astype(np.uint64) << np.uint64(16) | beside)[beside > 0]
                pairs, n = np.unique(pairs, return_counts=True)
                beside = pairs & np.uint64(0xFFFF) | np.uint64(side << 16)
                yield _bucketed(found[pairs >> np.uint64(16)], buckets, beside=beside, n=n)


def _add_neighbours(table: pa.Table) -> pa.Table:
    """The smaller entropy of the characters before and after each string; none on a side have entropy 0."""
    strings, beside, n = _unpacked(table)
    found, number = np.unique(strings, return_inverse=True)
    pairs, n = _summed(number.astype(np.uint64) << np.uint64(17) | beside, n)
    sides, variety = pairs >> np.uint64(16), np.zeros(2 * len(found))
    if len(n):
        first = _first(sides)
        total = np.add.reduceat(n, first)
        variety[sides[first]] = np.log(total) - np.add.reduceat(n * np.log(n), first) / total
    freedom = variety.reshape(-1, 2).min(axis=1)
    free = freedom >= MIN_FREEDOM
    return pa.table({"string": found[free].view(np.int64), "freedom": freedom[free]})


def _free_strings(comments: DataFrame, strings: DataFrame) -> DataFrame:
    """``(string, freedom)`` of those ``strings``, and perhaps some others, that occur in varied surroundings."""
    bitmap, buckets = comments.sparkSession.sparkContext.broadcast(_bitmap(strings)), _buckets(comments)
    return (
        _texts(comments)
        .mapInArrow(
            lambda batches: _count_neighbours(batches, bitmap.value, buckets),
            "bucket int, string binary, beside binary, n binary",
        )
        .groupBy("bucket")
        .applyInArrow(_add_neighbours, "string long, freedom double")
    )


def discovered_words(comments: DataFrame, path: str) -> DataFrame:
    """Strings of two to four characters that behave like words, with their measures.

    ``cohesion`` is that of :func:`cohesive_strings`; ``freedom`` is the smaller entropy of the characters
    before and after the string.  ``path`` is a new folder for the counts in between.
    """

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{name}")

    held = stored(cohesive_strings(stored(string_counts(comments), "counts")), "cohesive")
    word = F.decode(F.unhex(F.hex("string")), "UTF-16BE")
    return (
        held.join(_free_strings(comments, held), "string")
        .select(word.alias("word"), "word_count", "cohesion", "freedom")
    )


# Reference SQL (DuckDB) over a table named ``film_comments``.
_BLANKS = WHITESPACE.replace("0085", "85").replace("00A0", "A0")
DISCOVERED_WORDS_SQL = f"""WITH texts AS (
    SELECT DISTINCT comment_id, regexp_replace(text, '{_BLANKS}', '', 'g') AS text FROM film_comments),
pieces AS (SELECT UNNEST(regexp_extract_all(text, '{_HAN}+')) AS piece FROM texts),
places AS (SELECT piece, UNNEST(range(1, length(piece) + 1)) AS i FROM pieces),
strings AS (SELECT substr(piece, i, k) AS s FROM places, range(1, 6) AS r(k) WHERE i + k - 1 <= length(piece)),
counts AS MATERIALIZED (SELECT s, COUNT(*)::DOUBLE AS n FROM strings GROUP BY s),
total AS (SELECT SUM(n) AS t FROM counts WHERE length(s) = 1),
before AS (SELECT substr(s, 2) AS s, -SUM(n / m * ln(n / m)) AS h FROM (
    SELECT s, n, SUM(n) OVER (PARTITION BY substr(s, 2)) AS m FROM counts WHERE length(s) > 1) GROUP BY 1),
after AS (SELECT left(s, length(s) - 1) AS s, -SUM(n / m * ln(n / m)) AS h FROM (
    SELECT s, n, SUM(n) OVER (PARTITION BY left(s, length(s) - 1)) AS m FROM counts WHERE length(s) > 1) GROUP BY 1),
cohesion AS (
    SELECT w.s, MIN(ln(t * w.n / (a.n * b.n))) AS c FROM counts w, total, range(1, 4) AS r(k), counts a, counts b
    WHERE length(w.s) BETWEEN 2 AND {LONGEST_WORD} AND w.n >= {MIN_COUNT} AND k < length(w.s)
      AND a.s = left(w.s, k) AND b.s = substr(w.s, k + 1) GROUP BY w.s)
SELECT s AS word, n::BIGINT AS word_count, c AS cohesion, LEAST(before.h, after.h) AS freedom
FROM cohesion JOIN counts USING (s) JOIN before USING (s) JOIN after USING (s)
WHERE c >= {MIN_COHESION} AND LEAST(before.h, after.h) >= {MIN_FREEDOM}"""
