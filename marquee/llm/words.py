"""Word positions and rolling hashes over whole batches of texts, computed on Arrow's own buffers.

A batch of texts is one run of UTF-8 bytes.  Words are maximal runs of bytes other than the ASCII
blanks (space and 0x09-0x0D), so any text in UTF-8 splits the same way as on characters.  Hashes
are polynomials modulo 2**64 over a table of random byte values, so the hash of any run of words
follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_ODD = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD[0]))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next batch of the task."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


class RollingHash:
    """Hashes of any runs of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, seed: int = 0):
        base = _ODD[seed]
        inverse = pow(base, -1, 1 << 64)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers(base, len(values)), out=self._sums[1:])
        self._shift = _powers(inverse, len(values) + 1)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each run ``[start, end)``: equal runs have equal hashes wherever they are."""
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column in a row, and where each text begins; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


class WordBatch:
    """The words of a batch of texts.

    ``starts`` and ``ends`` are the words' byte positions in ``data``; the words of text ``i`` are
    those from ``first[i]`` to ``first[i + 1]``.  A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        n = len(texts)
        bounds = np.frombuffer(offsets, dtype=np.int64, count=texts.offset + n + 1)[texts.offset :]
        size = int(bounds[-1] - bounds[0])
        self.data = (
            np.frombuffer(data, dtype=np.uint8, count=int(bounds[-1]))[int(bounds[0]) :]
            if size
            else np.zeros(0, np.uint8)
        )
        bounds = bounds - bounds[0]
        solid = np.zeros(size + 1, dtype=bool)
        np.logical_not(_BLANK[self.data], out=solid[:size])
        opens = solid[:size].copy()
        opens[1:] &= ~solid[: size - 1] if size else solid[:0]
        edges = bounds[:-1][bounds[:-1] < size]
        opens[edges] = solid[edges]
        self.starts = np.flatnonzero(opens)
        closes = solid[:size] & ~solid[1:]
        last = bounds[1:][bounds[1:] > 0] - 1
        closes[last] = solid[last]
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, bounds)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        rolling = RollingHash(_BYTE_VALUES[self.data])
        return rolling.runs(self.starts, self.ends)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most_bytes``; a longer text stays whole."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
