"""Work on sorted rows and lists inside a task, with whole Arrow columns at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of every run of ``span`` values."""
    have = 1
    while have < span:
        step = min(have, span - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def neighbours(
    batches: Iterator[pa.RecordBatch], columns: list[str]
) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]], tuple[bool, bool]]]:
    """Each batch of sorted rows with, per column, whether a row equals the one before and after it.

    Neighbours are found across batches; the flags tell whether the batch opens or closes the task.
    """
    before, batch = None, None
    for after in chain((b for b in batches if len(b)), [None]):
        if batch is not None:
            equal = []
            for c in columns:
                values = batch.column(c).to_numpy(zero_copy_only=False)
                same = np.zeros(len(values) + 1, dtype=bool)
                same[1:-1] = values[1:] == values[:-1]
                same[0] = before is not None and before[c] == values[0]
                same[-1] = after is not None and after.column(c)[0].as_py() == values[-1]
                equal.append((same[:-1], same[1:]))
            yield batch, equal, (before is None, after is None)
            before = {c: batch.column(c)[len(batch) - 1].as_py() for c in columns}
        batch = after


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as often as its count says."""
    total = int(counts.sum())
    ends = np.cumsum(counts)
    return np.arange(total) - np.repeat(ends - counts - starts, counts)


def listed(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row number of every item of a list column, and the items."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), lengths), column.flatten()
