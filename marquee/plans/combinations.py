"""Genres that occur together in films more often than chance would have it."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.latest import latest_films

MIN_FILMS = 5


def genre_combinations(films: DataFrame, min_films: int = MIN_FILMS) -> DataFrame:
    """Sets of two or more genres shared by at least ``min_films`` films, with a lift above 1.

    ``lift`` is the share of films that have all genres of the set, divided by the share to expect if
    genres were dealt independently.  Each film counts with its latest crawl, whatever the order of its
    genres; films without a genre do not count.  Frequent sets are grown from frequent genres, so sets that are too
    rare are never listed.
    """
    genres = F.array_distinct(F.filter(F.split("genres", "/"), lambda g: g != ""))
    baskets = latest_films(films).select(genres.alias("items")).where(F.size("items") > 0)
    total = baskets.count()
    # Half a film less than the limit, so that rounding cannot shift it; a share must not pass 1.
    support = min(1.0, (min_films - 0.5) / max(total, 1))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    single = baskets.select(F.explode("items").alias("genre")).groupBy("genre").agg((F.count("*") / total).alias("share"))
    return (
        sets.where((F.size("items") > 1) & (F.col("freq") >= min_films))
        .select(F.array_join(F.array_sort("items"), "/").alias("genres"), "freq", F.explode("items").alias("genre"))
        .join(single, "genre")
        .groupBy("genres", F.col("freq").alias("movie_count"))
        .agg((F.first("freq") / total / F.product("share")).alias("lift"))
        .where(F.col("lift") > 1)
    )
