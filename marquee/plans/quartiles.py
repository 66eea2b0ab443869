"""Quartiles of votes per main genre over a catalog that keeps growing.

Each genre is summed up by a quantile sketch of a few ten kilobytes, whatever the number of its films.  A new
load is summed up by itself and merged into the stored sketches, so earlier loads are never read again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import first_item, non_empty

# Size of a sketch: at 4096 the rank of a quantile is off by less than 0.1 % of the rows, where 1 % is allowed.
SKETCH_SIZE = 4096
PERCENTS = (25, 50, 75)


def summarize_votes(load: DataFrame) -> DataFrame:
    """One sketch of ``rating_count`` per main genre; rows without votes or genre are left out."""
    rows = load.select(first_item("genres").alias("main_genre"), "rating_count")
    return (
        rows.where(non_empty("main_genre") & F.col("rating_count").isNotNull())
        .groupBy("main_genre")
        .agg(F.kll_sketch_agg_bigint("rating_count", F.lit(SKETCH_SIZE)).alias("votes"))
    )


def add_votes(loads: Iterable[DataFrame], folder: str, summaries: DataFrame | None = None) -> DataFrame:
    """Merge each load in turn into the stored ``summaries``, or into new ones; return the result.

    Each merge writes the sketches to a folder of its own under ``folder``, which must be new.  Rows count as
    often as they are loaded, so a load must be added once.
    """
    for number, load in enumerate(loads, 1):
        merged = summarize_votes(load)
        if summaries is not None:
            both = summaries.unionByName(merged)
            merged = both.groupBy("main_genre").agg(F.kll_merge_agg_bigint("votes", F.lit(SKETCH_SIZE)).alias("votes"))
        path = f"{folder}/load-{number}"
        merged.write.parquet(path)
        summaries = load.sparkSession.read.schema(merged.schema).parquet(path)
    return summaries


def vote_quartiles(summaries: DataFrame) -> DataFrame:
    """The three quartiles of each genre, read from its sketch, with the exact number of its rows."""
    found = F.explode(
        F.array(
            *(
                F.struct(
                    F.lit(p).alias("percent"),
                    F.kll_sketch_get_quantile_bigint("votes", F.lit(p / 100)).alias("votes"),
                )
                for p in PERCENTS
            )
        )
    )
    return summaries.select(
        "main_genre", F.kll_sketch_get_n_bigint("votes").alias("movie_count"), found.alias("found")
    ).select("main_genre", "found.percent", "movie_count", "found.votes")
