"""Intermediate tables and row keys shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.workspace import fresh_dir


def save(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows once and read them back: their lineage ends there, and a lost executor costs nothing."""
    path = fresh_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Mark counted rows for a broadcast join when they are few; otherwise Spark shuffles both sides."""
    return F.broadcast(rows) if rows.count() <= most_rows else rows


def join_crowded(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined to ``lookup``, which has one row per ``key``, however unevenly ``rows`` use it.

    Keys that hold more than a thousandth of all rows are dealt over several tasks, and their one row of
    ``lookup`` is copied to each.  There are fewer than a thousand such keys, so their list is broadcast.
    """
    most = rows.count() // 1000 + 1
    crowded = rows.groupBy(key).count().filter(F.col("count") > most)
    crowded = F.broadcast(crowded.select(key, F.ceil(F.col("count") / most).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    part = F.pmod(F.xxhash64(*rows.columns), parts).cast("int")
    spread = rows.join(crowded, key, "left").withColumn("_part", part).drop("_parts")
    copies = lookup.join(crowded, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return spread.join(copies.drop("_parts"), [key, "_part"], "left").drop("_part")


def row_key(id_col: str, text_col: str) -> list[Column]:
    """``doc`` and ``text_hash``, which name a document even where its id is null or repeats."""
    return [F.xxhash64(id_col, text_col).alias("doc"), F.hash(text_col).alias("text_hash")]


def beside_text(documents: DataFrame, text_col: str, replaced: tuple[str, ...] = ()) -> Column:
    """``row``: all columns but the text and those to be replaced, so that the text travels only once."""
    others = [c for c in documents.columns if c != text_col and c not in replaced]
    # The struct needs a field even if no column is left; a name longer than all others clashes with none.
    filler = "_" * (max(map(len, others), default=0) + 1)
    return F.struct(F.lit(True).alias(filler), *others).alias("row")


def restored(documents: DataFrame, text_col: str, replaced: tuple[str, ...] = ()) -> list[Column]:
    """The columns of ``documents`` again, in order, from ``row`` and ``text``."""
    return [
        F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c)
        for c in documents.columns
        if c not in replaced or c == text_col
    ]
