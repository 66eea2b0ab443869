"""Profiling: schema, row count, missing values and numeric summaries.

Each profile is one aggregate over the input, so a table is scanned once however many columns
it has; the per-column rows are produced afterwards from that single result row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import rounded_ratio


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: ``position`` (1-based), ``column_name``, ``data_type``, ``nullable``.

    Comes from the schema alone; no data is read.
    """
    rows = [
        (i, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, every row counted."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def _unpivot_struct_rows(agg_row: DataFrame, fields: list[str], struct_of) -> DataFrame:
    array = F.array(*[struct_of(i, name) for i, name in enumerate(fields)])
    return agg_row.select(F.inline(array))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column, in table order: ``column_name``, ``null_count`` and ``null_pct``.

    Only SQL NULL is missing: NaN, empty and blank strings are values.  ``null_pct`` is
    ``100 * null_count / rows`` rounded half up to 2 places, NULL for a table without rows.
    """
    cols = list(columns) if columns is not None else df.columns
    return null_shares(df.agg(*null_counts(cols)), cols)


def null_counts(columns: Sequence[str]) -> list[Column]:
    """The aggregates behind :func:`null_profile`, to compute together with others in one scan."""
    return [
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)],
    ]


def null_shares(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of :func:`null_profile` from the one row of :func:`null_counts`."""

    def as_row(i: int, name: str):
        n = F.col(f"__n{i}")
        return F.struct(
            F.lit(name).alias("column_name"),
            n.alias("null_count"),
            rounded_ratio(n * F.lit(100), F.col("__rows"), 2).alias("null_pct"),
        )

    return _unpivot_struct_rows(counts, list(columns), as_row)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, in the given order: ``n``, ``mean``, sample ``stddev``, ``min`` and ``max``.

    Values are taken as double.  ``n`` counts non-NULL values (NaN included).  NaN orders above
    every number, so any NaN makes ``mean``, ``stddev`` and ``max`` NaN while ``min`` stays the
    least number.  ``stddev`` is NULL below two values; everything is NULL without values.
    """
    cols = list(columns)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"__n{i}"),
            F.avg(v).alias(f"__mean{i}"),
            F.stddev_samp(v).alias(f"__sd{i}"),
            F.min(v).alias(f"__min{i}"),
            F.max(v).alias(f"__max{i}"),
        ]
    stats = df.agg(*aggs)

    def as_row(i: int, name: str):
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"__n{i}").alias("n"),
            F.col(f"__mean{i}").alias("mean"),
            F.col(f"__sd{i}").alias("stddev"),
            F.col(f"__min{i}").alias("min"),
            F.col(f"__max{i}").alias("max"),
        )

    return _unpivot_struct_rows(stats, cols, as_row)
