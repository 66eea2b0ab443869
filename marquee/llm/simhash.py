"""Near-duplicate documents by SimHash and an index over Gray-ordered fingerprints.

Each text becomes 64 bits.  Two fingerprints within ``distance`` bits agree in full on at least some
of any ``distance + 1`` or more blocks of bits, so every fingerprint visits one cell per choice of
blocks and meets all its partners in one of them.  Inside a cell the fingerprints are sorted by Gray
rank, which puts similar ones side by side, and halved again and again into a tree.  A node knows the
bits that all of its fingerprints share; the bits in which the patterns of two nodes differ are a
lower bound for all pairs below them, so whole groups are pruned at once.  Groups already linked to
each other are skipped too, and a cell returns one link per fingerprint instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.tables import join_crowded, save

_CELL = 8192
_ROWS = 65536
_PAIRS = 1 << 20


def simhash(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        count = len(words) - shingle + 1
    else:
        shingles, count = iter([b" ".join(words)]), 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for done in range(0, count, _ROWS):
        n = min(_ROWS, count - done)
        hashes = np.fromiter((digest(s, 42) for _, s in zip(range(n), shingles)), dtype=np.uint64, count=n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def with_fingerprint(documents: DataFrame, text_col: str = "text", shingle: int = 4) -> DataFrame:
    """Add the column ``fingerprint``, a signed 64-bit SimHash."""

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return documents.withColumn("fingerprint", F.pandas_udf(fingerprints, "long")(text_col))


def near_duplicate_groups(
    documents: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``(id, fingerprint, component_id)`` per document; linked documents share a component.

    Documents link when their fingerprints differ in at most ``distance`` bits; the component is named
    by the smallest id that can be reached.  Texts without words, null ones included, have fingerprint
    zero and link like any other.  Rows without an id belong to their component but never name it.
    """
    spark = documents.sparkSession
    prints = save(
        spark, with_fingerprint(documents.select(id_col, text_col), text_col, shingle).drop(text_col), "fingerprints"
    )
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("lowest"))
    links = save(spark, link_fingerprints(distinct.select("fingerprint"), distance), "fingerprint-links")
    roots = connected_components(links)
    named = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root")
    )
    named = save(spark, named, "rooted-fingerprints")
    names = named.groupBy("root").agg(F.min("lowest").alias("component_id"))
    # One component may hold a third of all fingerprints, and one fingerprint a third of all documents.
    components = join_crowded(named.select("fingerprint", "root"), names, "root").select("fingerprint", "component_id")
    return join_crowded(prints, components, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Rows that share that id all stay, as do the rows of a group that has no id at all.
    """
    groups = near_duplicate_groups(documents, text_col, id_col, shingle, distance)
    kept = groups.filter(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept")).distinct()
    return documents.join(kept, documents[id_col].eqNullSafe(kept["_kept"]), "left_semi")


def _block_masks(distance: int, count: int) -> list[int]:
    """Bit masks such that two values within ``distance`` bits agree on all bits of one of them.

    More and smaller blocks make cells smaller but more numerous; as many are used as keep the
    expected cell at a few hundred of the ``count`` fingerprints.
    """
    for blocks in range(distance + 1, distance + 5):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
        masks = [sum(some) for some in combinations(parts, blocks - distance)]
        if count >> min(m.bit_count() for m in masks) < 256:
            break
    return masks


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits of each other."""
    masks = _block_masks(distance, prints.count())
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    cells = prints.select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias(
            "choice", "shared"
        ),
    )
    crowded = (
        cells.groupBy("choice", "shared")
        .count()
        .filter(F.col("count") > _CELL)
        .select("choice", "shared", F.ceil(F.col("count") / _CELL).cast("int").alias("parts"))
    )
    # A crowded cell is cut into parts, and each pair of parts is a cell of its own.
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    cells = (
        cells.join(crowded, ["choice", "shared"], "left")
        .select("choice", "shared", "fingerprint", F.coalesce(part, F.lit(0)).alias("part"), other.alias("other"))
        .select("choice", "shared", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "fingerprint")
    )
    keys = ["choice", "shared", "low", "high"]
    return (
        cells.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(lambda batches: _link_cells(batches, keys, distance), "a long, b long")
        .distinct()
    )


def _link_cells(batches: Iterator[pa.RecordBatch], keys: list[str], distance: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of whole cells, many cells at a time."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.stack([batch.column(c).to_numpy().astype(np.int64) for c in [*keys, "fingerprint"]]))
        if sum(h.shape[1] for h in held) < _ROWS:
            continue
        rows = np.concatenate(held, axis=1)
        last = np.flatnonzero((rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0))
        cut = last[-1] + 1 if len(last) else 0
        held = [rows[:, cut:]]
        if cut:
            yield _links(rows[:, :cut], distance)
    if held:
        yield _links(np.concatenate(held, axis=1), distance)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The position of each 64-bit value in Gray-code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def _links(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    cell = np.zeros(rows.shape[1], dtype=np.int64)
    cell[1:] = np.cumsum((rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0))
    prints = rows[-1].view(np.uint64)
    order = np.lexsort((gray_rank(prints), cell))
    prints, cell = prints[order], cell[order]
    root = _join_tree(prints, np.flatnonzero(np.diff(cell, prepend=-1)), distance)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays(
        [pa.array(prints[linked].view(np.int64)), pa.array(prints[root[linked]].view(np.int64))], names=["a", "b"]
    )


def _join_tree(prints: np.ndarray, heads: np.ndarray, distance: int) -> np.ndarray:
    """For each Gray-sorted fingerprint, the first one of its cell that it is linked to.

    ``heads`` are the cells' first positions.  Level by level every node splits in two.
    """
    n = len(prints)
    levels = [(heads, np.append(heads[1:], n))]
    while (levels[-1][1] - levels[-1][0]).max() > 1:
        low, high = levels[-1]
        middle = low + (high - low + 1) // 2
        levels.append((np.stack([low, middle], 1).ravel(), np.stack([middle, high], 1).ravel()))
    patterns = []
    for low, high in levels:
        full = np.flatnonzero(high > low)
        ones, zeros = np.zeros(len(low), np.uint64), np.zeros(len(low), np.uint64)
        ones[full] = np.bitwise_and.reduceat(prints, low[full])
        zeros[full] = np.bitwise_and.reduceat(~prints, low[full])
        patterns.append((ones, zeros, full))
    root = np.arange(n)
    nodes = np.arange(len(heads))
    waiting = [(0, nodes, nodes)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > _PAIRS:
            half = len(a) // 2
            waiting += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        if level == len(levels) - 1:
            low = levels[level][0]
            _unite(root, low[a], low[b])
            continue
        # Children of each pair; a node paired with itself gives three pairs, not four.
        own = a == b
        a, b = (
            np.concatenate([2 * a, 2 * a + 1, 2 * a, (2 * a + 1)[~own]]),
            np.concatenate([2 * b, 2 * b + 1, 2 * b + 1, (2 * b)[~own]]),
        )
        level += 1
        ones, zeros, full = patterns[level]
        low, high = levels[level]
        differ = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b]))
        first, final = np.full(len(low), -1), np.full(len(low), -2)
        first[full] = np.minimum.reduceat(root, low[full])
        final[full] = np.maximum.reduceat(root, low[full])
        settled = (first[a] == final[a]) & (first[b] == final[b]) & (first[a] == first[b])
        keep = (differ <= distance) & ~settled & (high[a] > low[a]) & (high[b] > low[b])
        waiting.append((level, a[keep], b[keep]))
    return root


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair; ``root`` names every member's smallest position, before and after."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        if not apart.any():
            return
        np.minimum.at(root, high[apart], low[apart])
        while True:
            above = root[root]
            if (above == root).all():
                break
            root[:] = above
