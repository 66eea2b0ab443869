"""Plain text lines as a source of words.

A text file is split into lines at a line feed, a carriage return followed by a line feed,
or a lone carriage return; the terminator is not part of the line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, column: str | Column, path: str) -> str:
    """Write the non-NULL values of ``column`` as UTF-8 text files, each followed by a line feed."""
    c = F.col(column) if isinstance(column, str) else column
    df.select(c.alias("value")).where(F.col("value").isNotNull()).write.mode(
        "errorifexists"
    ).text(path)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, in a column ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def from_lines(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """A small DataFrame of text lines held by the caller, in a column ``text``."""
    return spark.createDataFrame([(line,) for line in lines], "text string")
