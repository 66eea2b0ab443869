"""Ordering, ranking and top-k.

``top_n_per_group`` filters a ``row_number`` window to its first ranks; Spark turns this into a
partial limit that keeps the top ranks of every key on the map side before the shuffle, so a
key holding a third of the rows still sends only ``n`` rows per task.  ``top_k`` compiles to a
take-ordered plan that never sorts the whole table.  ``sort_positions`` numbers a globally
sorted table without moving it into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.workspace import work_root


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    name: str = "rank",
    n: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... within each partition in ``order_by`` order; keep ranks <= ``n``."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    out = df.withColumn(name, F.row_number().over(w))
    if n is not None:
        out = out.where(F.col(name) <= F.lit(n))
    return out


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    n: int = 3,
    name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each partition under ``order_by``, with their rank."""
    return rank_within(df, partition_by, order_by, name, n)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows under ``order_by``."""
    return df.orderBy(*order_by).limit(k)


def sort_positions(df: DataFrame, order_by: Sequence[Column], name: str = "sort_position") -> DataFrame:
    """Sort ``df`` globally and number the rows 1..n in that order, as bigint.

    The sort is a range-partitioned distributed sort.  Each row's position is the number of rows
    in earlier sorted partitions plus its index within its own partition.  The sorted rows are
    checkpointed to the shared work folder first, so both the per-partition counts and the
    numbering read one fixed sorted copy, and a lost executor recomputes from that copy rather
    than from a fresh sort.  The table of partition offsets has one row per partition.
    """
    work_root(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order_by)
        .withColumn("__row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition index in the bits above 33.
    with_part = sorted_rows.withColumn("__part", F.shiftright("__row_id", 33))
    sizes = with_part.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (
            F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("__offset"),
    ).fillna(0, ["__offset"])
    local_index = F.col("__row_id") - F.shiftleft(F.col("__part"), 33)
    return (
        with_part.join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__offset") + local_index + F.lit(1))
        .drop("__row_id", "__part", "__offset")
    )
