"""Grouped statistics: row counts, exact rounded means, plain means and a minimum group size.

Every statistic is a decomposable aggregate (count, sum, average), so Spark combines rows on
the map side before the shuffle.  A key that holds a third of all rows therefore sends one
partial row per task through the shuffle, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import exact_mean, nan_to_null, rounded_mean


def group_stats(
    df: DataFrame,
    keys: Sequence[str | Column],
    count_name: str = "movie_count",
    rounded_means: Mapping[str, tuple[str, int]] | None = None,
    plain_means: Mapping[str, str] | None = None,
    order_means: Mapping[str, str] | None = None,
    count_of: str | None = None,
    min_count: int | None = None,
) -> DataFrame:
    """Group ``df`` on ``keys`` and compute per-group statistics.

    * ``count_name``: rows in the group, or non-missing values of ``count_of`` if given
      (NaN counts as missing there).
    * ``rounded_means``: ``{output: (column, places)}``, the exact mean of the non-NULL,
      non-NaN values rounded half up.
    * ``plain_means``: ``{output: column}``, the unrounded double mean of non-NULL, non-NaN values.
    * ``order_means``: ``{output: column}``, the exact mean as a high-precision decimal, for ranking.
    * ``min_count``: keep only groups with at least that many rows (applied after grouping).
    """
    if count_of is None:
        count = F.count(F.lit(1))
    else:
        count = F.count(nan_to_null(F.col(count_of)))
    aggs = [count.alias(count_name)]
    for name, (column, places) in (rounded_means or {}).items():
        aggs.append(rounded_mean(column, places).alias(name))
    for name, column in (plain_means or {}).items():
        aggs.append(F.avg(nan_to_null(F.col(column))).alias(name))
    for name, column in (order_means or {}).items():
        aggs.append(exact_mean(column).alias(name))
    out = df.groupBy(*keys).agg(*aggs)
    if min_count is not None:
        out = out.where(F.col(count_name) >= F.lit(min_count))
    return out
