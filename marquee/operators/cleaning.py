"""Cleaning: dropping rows without a required value and filling missing values with a mean.

The fill value is never fetched to the driver: it is a scalar subquery that Spark evaluates
once, before the rows that use it, so the whole cleaning step stays one lazy plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import nan_to_null


def drop_missing(df: DataFrame, columns: Sequence[str], nan_is_missing: bool = False) -> DataFrame:
    """Keep rows where every column in ``columns`` has a value.

    By default only SQL NULL is missing, so NaN rows stay; with ``nan_is_missing`` NaN is dropped
    as well.
    """
    cond = F.lit(True)
    for c in columns:
        present = F.col(c).isNotNull()
        if nan_is_missing:
            present = present & ~F.isnan(F.col(c))
        cond = cond & present
    return df.where(cond)


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is NULL, unchanged."""
    return df.where(F.col(column).isNull())


def column_mean(df: DataFrame, column: str) -> DataFrame:
    """One row: ``mean`` of the non-NULL values of ``column`` (NULL if there are none)."""
    return df.agg(F.avg(F.col(column).cast("double")).alias("mean"))


def impute_mean(
    df: DataFrame,
    columns: Sequence[str],
    stats_from: DataFrame | None = None,
    nan_is_missing: bool = False,
) -> DataFrame:
    """Fill NULLs in ``columns`` with the column's mean, keeping the column's type.

    The mean is taken over ``stats_from`` (for example the raw table before rows were dropped)
    or, by default, over ``df`` itself.  With ``nan_is_missing`` NaN is filled too and is left
    out of the mean.  A column without any value stays unfilled.
    """
    source = df if stats_from is None else stats_from
    out = df
    for c in columns:
        value = F.col(c)
        stat_input = nan_to_null(value) if nan_is_missing else value
        mean = source.agg(F.avg(stat_input.cast("double"))).scalar()
        missing = value.isNull() | (F.isnan(value) if nan_is_missing else F.lit(False))
        dtype = df.schema[c].dataType.simpleString()
        out = out.withColumn(c, F.when(missing, mean.cast(dtype)).otherwise(value))
    return out


def cleaning_audit(raw: DataFrame, required: str, impute: str) -> DataFrame:
    """What dropping rows without ``required`` and filling ``impute`` from the raw mean changes.

    One row, from a single pass over ``raw``: ``rows_before``, ``rows_after`` (``required`` not
    NULL), ``rows_dropped``, ``values_filled`` (kept rows whose ``impute`` is NULL, or 0 when
    there is no fill value) and ``fill_value`` (mean of the non-NULL ``impute`` values).
    """
    return audit_row(raw.agg(*audit_counts(required, impute)))


def audit_counts(required: str, impute: str) -> list[Column]:
    """The aggregates behind :func:`cleaning_audit`, to compute together with others in one scan."""
    kept = F.col(required).isNotNull()
    return [
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(kept).alias("rows_after"),
        F.count_if(kept & F.col(impute).isNull()).alias("__to_fill"),
        F.avg(F.col(impute).cast("double")).alias("fill_value"),
    ]


def audit_row(counts: DataFrame) -> DataFrame:
    """The row of :func:`cleaning_audit` from the one row of :func:`audit_counts`."""
    return counts.select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"),
        F.when(F.col("fill_value").isNull(), F.lit(0).cast("bigint"))
        .otherwise(F.col("__to_fill"))
        .alias("values_filled"),
        "fill_value",
    )
