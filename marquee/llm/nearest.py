"""Exact search for the vectors with the highest inner products.

Queries and vectors meet block by block.  A block keeps its vectors in vertical layout, one row per
dimension, and the inner products grow a few dimensions at a time.  What the remaining dimensions can
still add is bounded by the product of the remaining norms (Cauchy-Schwarz), so vectors that cannot
reach the best ``k`` any more are dropped and the survivors compacted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = 8192
_DIMENSIONS = 16


def _finite(vector: Column | str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def quantized(vector: Column, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down; null if a component is null or not finite.

    Rounding gives whole numbers, which would hide such components from later checks.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return F.when(_finite(vector), whole)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query, itself left out.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a query with fewer than
    ``k`` partners gets them all.  Components must be whole numbers.  Rows whose id or vector is null,
    or whose vector holds a null or non-finite component, take no part.  Shorter vectors count as
    filled up with zeros.  Scores beyond 64 bits are cut to the largest long.
    """
    finite = _finite(vector_col)
    sides = [
        rows.filter(F.col(id_col).isNotNull() & finite).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        for rows in (queries, vectors)
    ]
    blocks = [-(-rows.count() // _BLOCK) or 1 for rows in sides]
    own = [F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int") for n in blocks]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    asked = sides[0].select("id", "vector", own[0].alias("q"), every[1].alias("v")).groupBy("q", "v")
    stored = sides[1].select("id", "vector", every[0].alias("q"), own[1].alias("v")).groupBy("q", "v")
    found = asked.cogroup(stored).applyInArrow(
        lambda left, right: _search(left, right, k), "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    """One row per vector, filled up with zeros."""
    column = table.column("vector").combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[rows, places] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(queries) and len(vectors):
        longest = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (queries, vectors))
        wanted, stored = _matrix(queries, longest), _matrix(vectors, longest).T.copy()
        query_ids, ids = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
        starts = range(0, longest, _DIMENSIONS)
        left_over = [np.sqrt((stored[s:] ** 2).sum(axis=0)) for s in starts]
        exact = max(left_over[0].max(initial=0) if left_over else 0, 1) * np.sqrt((wanted**2).sum(axis=1)).max() < 2**52
        for query, query_id in zip(wanted, query_ids):
            alive = np.flatnonzero(ids != query_id)
            scores = np.zeros(len(alive))
            if not exact:
                whole = np.array([int(x) for x in query], dtype=object)
                totals = [sum(whole * [int(x) for x in stored[:, i]]) for i in alive]
                scores = np.array([min(max(t, -(2**63)), 2**63 - 1) for t in totals], dtype=np.int64)
            for s, mass in zip(starts if exact else (), left_over):
                reach = mass[alive] * np.sqrt((query[s:] ** 2).sum()) + 1
                if len(alive) > k:
                    sure = np.partition(scores - reach, len(alive) - k)[len(alive) - k]
                    stay = scores + reach >= sure
                    alive, scores = alive[stay], scores[stay]
                scores = scores + query[s : s + _DIMENSIONS] @ stored[s : s + _DIMENSIONS, alive]
            scores = scores.astype(np.int64)
            best = np.lexsort((ids[alive], ~scores))[:k]
            found.append((np.full(len(best), query_id), ids[alive][best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns))))
