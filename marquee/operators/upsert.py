"""Keeping the winning row per key across repeated loads.

A table is a Parquet folder.  Merging a load writes the table anew into another folder, so readers of the
old one are not disturbed and a job that dies half way changes nothing; whoever owns the table points its
readers at the new folder.  The winner of a key is chosen by a total order on the rows, so loading the same
rows again changes nothing, nor does the order in which loads arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from marquee.operators.ranking import top_n_per_group


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row under ``order_by`` (for example newest crawl first).

    The ranking keeps one row per key in each task before the shuffle, so a key repeated in a
    third of the rows sends one row per task.
    """
    return top_n_per_group(df, [key], order_by, n=1, name="__rank").drop("__rank")


def upsert_latest(
    table: DataFrame | None, load: DataFrame, key: str, order_by: Sequence[Column], path: str
) -> DataFrame:
    """Merge ``load`` into ``table`` and write the result to the new folder ``path``; returns it.

    The first row per key under ``order_by`` stays.  Without a table the load becomes one.
    """
    rows = load if table is None else table.unionByName(load)
    latest_per_key(rows, key, order_by).write.parquet(path)
    return load.sparkSession.read.schema(rows.schema).parquet(path)
