"""A catalog table that holds each film's most recent crawl once.

Scraped rows arrive in loads, in any order and possibly more than once.  Each load is merged by
``film_id``; the newest crawl wins, and a total order on the remaining columns settles rows
crawled at the same instant, so the result does not depend on the order of the loads and
reloading a load changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.upsert import latest_per_key, upsert_latest
from marquee.plans.catalog import clean_catalog, top_rated


def newest_crawl_first() -> list[Column]:
    """Which of two rows of one film wins: newest crawl, then more votes, more collects and the
    higher rating (NULL lowest, NaN highest), then the smallest texts and year (NULL last)."""
    return [
        F.col("crawled_at").desc(),
        F.col("rating_count").desc_nulls_last(),
        F.col("collect_count").desc_nulls_last(),
        F.col("rating_score").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
        F.col("genres").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
    ]


def latest_films(rows: DataFrame) -> DataFrame:
    """One row per film: its winning row among ``rows``."""
    return latest_per_key(rows, "film_id", newest_crawl_first())


def merge_film_loads(loads: Iterable[DataFrame], folder: str, table: DataFrame | None = None) -> DataFrame:
    """Merge each load in turn into ``table``, or into a new one; return the resulting table.

    Each merge writes the table to a folder of its own under ``folder``, which must be new.
    """
    for number, load in enumerate(loads, 1):
        table = upsert_latest(table, load, "film_id", newest_crawl_first(), f"{folder}/load-{number}")
    return table


def top_rated_latest(raw: DataFrame) -> DataFrame:
    """The leaderboard over each film's latest crawl, so a re-crawled film holds one place.

    The catalog is reduced to one row per film first; cleaning (and its mean year) and the
    leaderboard then run on those rows.
    """
    return top_rated(clean_catalog(latest_films(raw)))


def crawl_vote_growth(rows: DataFrame) -> DataFrame:
    """Votes gained and the change of rating between a film's first and latest crawl.

    Films crawled only once are left out.  Rows crawled at the same instant are settled as in
    :func:`newest_crawl_first`; what comes after the rating there cannot change the result.  Both crawls
    are plain maxima, so a film with very many crawls is reduced in every task before the shuffle.
    """
    time = F.unix_micros("crawled_at")
    values = ["rating_count", "collect_count", "rating_score", "crawled_at"]
    crawls = rows.groupBy("film_id").agg(
        F.max(F.struct((-time).alias("order"), *values)).alias("first"),
        F.max(F.struct(time.alias("order"), *values)).alias("last"),
    )
    gained = F.col("last.rating_count") - F.col("first.rating_count")
    days = (F.col("last.order") + F.col("first.order")) / F.lit(86_400_000_000)
    return crawls.where(F.col("first.crawled_at") < F.col("last.crawled_at")).select(
        "film_id",
        F.col("first.crawled_at").alias("first_crawled_at"),
        F.col("last.crawled_at").alias("last_crawled_at"),
        gained.alias("votes_gained"),
        (gained / days).alias("votes_per_day"),
        (F.col("last.rating_score") - F.col("first.rating_score")).alias("rating_change"),
    )


# Reference SQL (DuckDB) over a table named ``films``.
FILMS_LATEST_SQL = """SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY film_id ORDER BY crawled_at DESC,
        rating_count DESC NULLS LAST, collect_count DESC NULLS LAST, rating_score DESC NULLS LAST,
        title ASC NULLS LAST, year ASC NULLS LAST, genres ASC NULLS LAST,
        country ASC NULLS LAST) AS rn
    FROM films)
WHERE rn = 1"""

TOP_RATED_LATEST_SQL = f"""WITH latest AS ({FILMS_LATEST_SQL}),
clean AS (
    SELECT * REPLACE (COALESCE(year, (SELECT AVG(year) FROM latest)) AS year)
    FROM latest WHERE rating_score IS NOT NULL)
SELECT title, rating_score, rating_count, CAST(TRUNC(year) AS INTEGER) AS year, genres
FROM clean WHERE rating_count > 100000
ORDER BY rating_score DESC, rating_count DESC, title ASC NULLS FIRST, year ASC NULLS FIRST,
         genres ASC NULLS FIRST
LIMIT 10"""

CRAWL_VOTE_GROWTH_SQL = """WITH crawls AS (
    SELECT * FROM films QUALIFY ROW_NUMBER() OVER (PARTITION BY film_id, crawled_at ORDER BY
        rating_count DESC NULLS LAST, collect_count DESC NULLS LAST, rating_score DESC NULLS LAST) = 1),
ends AS (
    SELECT film_id, MIN(crawled_at) AS first_crawled_at, MAX(crawled_at) AS last_crawled_at
    FROM crawls GROUP BY film_id HAVING MIN(crawled_at) < MAX(crawled_at))
SELECT e.*, b.rating_count - a.rating_count AS votes_gained,
       (b.rating_count - a.rating_count) * 86400e6
           / (epoch_us(e.last_crawled_at) - epoch_us(e.first_crawled_at)) AS votes_per_day,
       b.rating_score - a.rating_score AS rating_change
FROM ends e
JOIN crawls a ON a.film_id = e.film_id AND a.crawled_at = e.first_crawled_at
JOIN crawls b ON b.film_id = e.film_id AND b.crawled_at = e.last_crawled_at"""
