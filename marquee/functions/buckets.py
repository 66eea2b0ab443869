"""Decade buckets of a numeric year.

Two conventions exist and both are kept, because they differ below zero and in type:
flooring (-1 gives -10, bigint) and truncation toward zero (-1 gives 0, int).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decade_floor(c: str | Column, width: int = 10) -> Column:
    """Start of the bucket, rounding down: ``floor(c / width) * width`` as bigint."""
    return F.floor(_col(c) / F.lit(width)) * F.lit(width)


def decade_trunc(c: str | Column, width: int = 10) -> Column:
    """Start of the bucket, rounding toward zero, as int; NULL for NULL or NaN."""
    return (_col(c) / F.lit(width)).try_cast("int") * F.lit(width)


def decade_label(c: str | Column, width: int = 10, suffix: str = "s") -> Column:
    """Text label of the floored bucket, such as ``'1990s'`` or ``'-10s'``; NULL stays NULL."""
    return F.concat(decade_floor(c, width).cast("string"), F.lit(suffix))
