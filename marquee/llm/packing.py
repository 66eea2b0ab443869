"""Pack tokenized documents into training sequences of a fixed length.

Documents become token ids; those longer than a sequence are cut.  Full pieces are sequences by
themselves.  The others are dealt into large groups, and each group is packed best-fit decreasing: a
segment tree over the remaining capacities finds the tightest open sequence in logarithmic time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import save

_GROUP = 32768
# The usual split of byte-level BPE, with possessive quantifiers to spare the matcher backtracking.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class Vocabulary(NamedTuple):
    """Ordinary pieces in the order of their ids, which is that of merges, and special tokens with theirs."""

    pieces: tuple[str, ...]
    special: tuple[tuple[str, int], ...]


@cache
def byte_level_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """A fast encoder for a byte-level BPE vocabulary.

    Such vocabularies write each byte as a printable character: printable Latin-1 characters stand for
    themselves, the other bytes for the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for i, token in enumerate(vocabulary.pieces)}
    return tiktoken.Encoding(
        "byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=dict(vocabulary.special)
    )


def read_vocabulary(tokenizer_file: str) -> Vocabulary:
    """The vocabulary of a ``tokenizers`` JSON file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ids = {i: token for token, i in content["model"]["vocab"].items() if token not in special}
    if sorted(ids) != list(range(len(ids))):
        raise ValueError(f"{tokenizer_file}: ids of ordinary tokens must run from 0 without gaps")
    return Vocabulary(tuple(ids[i] for i in range(len(ids))), tuple(special.items()))


class OpenSequences:
    """Sequences with room left, by remaining capacity, under a segment tree of counts."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._counts[node] += change
            node //= 2

    def put(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room that still holds ``size``, and its room."""
        node = size + self._leaves
        if not self._counts[node]:
            while node > 1 and (node % 2 or not self._counts[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node *= 2
                node += not self._counts[node]
        room = node - self._leaves
        self._count(room, -1)
        return self._open[room].pop(), room


def best_fit_decreasing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset in it for each size."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    opened, rooms = 0, OpenSequences(length)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = rooms.take_tightest(size)
        if found is None:
            found = opened, length
            opened += 1
        sequence[i], offset[i] = found[0], length - found[1]
        if found[1] > size:
            rooms.put(found[0], found[1] - size)
    return sequence, offset


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    id_col: str = "doc_id",
    length: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Place every document in sequences of at most ``length`` tokens.

    Each document is its token ids followed by ``end_id``.  The name of a special token inside a text
    becomes that token, as in the ``tokenizers`` library; a null text is empty.  A longer document is cut so that all its pieces but the
    first are full.  One row per piece: id, ``piece`` from 0, ``start`` (tokens of the document before
    it), ``length``, ``token_ids`` (little-endian unsigned 32-bit numbers), ``sequence_id`` and its
    ``offset`` there.  Repeated rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    vocabulary = read_vocabulary(tokenizer_file)
    schema = documents.select(F.col(id_col).alias("id")).schema
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("token_ids", "binary")):
        schema = schema.add(name, kind)
    pieces = save(
        spark,
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            lambda batches: _pieces(batches, vocabulary, length, end_id), schema
        ),
        "token-pieces",
    )
    full = pieces.filter(F.col("length") == length).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest = pieces.filter(F.col("length") < length)
    groups = -(-rest.count() // _GROUP) or 1
    packed = (
        rest.withColumn("group", F.pmod(F.xxhash64("id", "length", F.crc32("token_ids")), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(lambda table: _pack_group(table, length), full.schema)
    )
    return full.unionByName(packed).withColumnRenamed("id", id_col)


def _pieces(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoding = byte_level_encoding(vocabulary)
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch.slice(at, 512)
            rows, numbers, starts, sizes, tokens = [], [], [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                first = len(ids) % length or length
                cuts = [0, *range(first, len(ids) + 1, length)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    numbers.append(piece)
                    starts.append(a)
                    sizes.append(b - a)
                    tokens.append(ids[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(rows, pa.int64())),
                    pa.array(numbers, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(tokens, pa.binary()),
                ],
                names=["id", "piece", "start", "length", "token_ids"],
            )


def _pack_group(table: pa.Table, length: int) -> pa.Table:
    group = table.column("group")[0].as_py()
    sequence, offset = best_fit_decreasing(table.column("length").to_numpy(), length)
    return (
        table.drop_columns("group")
        .append_column("sequence_id", pa.array(sequence + (group << 32)))
        .append_column("offset", pa.array(offset))
    )
