"""The catalog over time: how long crawled values held, and what was known when a comment was written.

A film's crawls are its distinct crawl times; rows of one film and time are settled as in the table of
latest crawls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import join_spread
from marquee.operators.ranking import top_n_per_group
from marquee.plans.latest import newest_crawl_first

_KEY = ["film_id", "crawled_at"]


def merge_crawls(loads: Iterable[DataFrame], folder: str, crawls: DataFrame | None = None) -> DataFrame:
    """Fit each load into the stored ``crawls``, one row per film and crawl time, or begin with none.

    Each merge writes the crawls to a folder of its own under ``folder``, which must be new.  Loads may come in
    any order; one that comes again changes nothing.
    """
    for number, load in enumerate(loads, 1):
        rows = load if crawls is None else crawls.unionByName(load)
        path = f"{folder}/load-{number}"
        top_n_per_group(rows, _KEY, newest_crawl_first(), n=1, name="__rank").drop("__rank").write.parquet(path)
        crawls = load.sparkSession.read.schema(rows.schema).parquet(path)
    return crawls


def film_periods(crawls: DataFrame) -> DataFrame:
    """For every film the longest runs of consecutive crawls that agree in all their values.

    ``valid_from`` is the run's first crawl, ``valid_to`` the first of the next run (NULL for the latest) and
    ``crawl_count`` the crawls in it.  NULL agrees with NULL and NaN with NaN; values that return later begin
    a new run.
    """
    values = [c for c in crawls.columns if c not in _KEY]
    film = Window.partitionBy("film_id").orderBy("crawled_at")
    same = F.lag(F.struct(*values)).over(film).eqNullSafe(F.struct(*values))
    begins = crawls.select(
        "*",
        same.alias("same"),
        F.row_number().over(film).alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy("film_id")).alias("crawls"),
    ).where(~F.col("same"))
    following = F.coalesce(F.lead("place").over(film), F.col("crawls") + 1)
    return begins.select(
        "film_id",
        F.col("crawled_at").alias("valid_from"),
        F.lead("crawled_at").over(film).alias("valid_to"),
        (following - F.col("place")).cast("bigint").alias("crawl_count"),
        *values,
    )


def comments_with_votes(comments: DataFrame, films: DataFrame) -> DataFrame:
    """Each comment with the latest crawl of its film at or before it, and the votes found then.

    Every crawl holds until the film's next one, so a comment falls into one span at most.  The comments of a
    hot film are dealt over several tasks.
    """
    crawls = films.groupBy(*_KEY).agg(F.max("rating_count").alias("rating_count"))
    until = F.lead("crawled_at").over(Window.partitionBy("film_id").orderBy("crawled_at"))
    spans = crawls.withColumn("until", until)
    once = comments.select("comment_id", "film_id", "posted_at").distinct()
    held = (F.col("crawled_at") <= F.col("posted_at")) & (F.col("until").isNull() | (F.col("posted_at") < F.col("until")))
    return join_spread(once, spans, "film_id", "comment_id", held).select(
        "comment_id", "film_id", "posted_at", "crawled_at", "rating_count"
    )


# Reference SQL (DuckDB) over tables named ``films`` and ``film_comments``.
_VALUES = "title, year, rating_score, rating_count, collect_count, genres, country"

FILM_HISTORY_SQL = f"""WITH crawls AS (
    SELECT * FROM films QUALIFY ROW_NUMBER() OVER (PARTITION BY film_id, crawled_at ORDER BY
        rating_count DESC NULLS LAST, collect_count DESC NULLS LAST, rating_score DESC NULLS LAST,
        title ASC NULLS LAST, year ASC NULLS LAST, genres ASC NULLS LAST, country ASC NULLS LAST) = 1),
marked AS (
    SELECT *, CASE WHEN ROW({_VALUES}) IS NOT DISTINCT FROM LAG(ROW({_VALUES})) OVER w THEN 0 ELSE 1 END AS begins
    FROM crawls WINDOW w AS (PARTITION BY film_id ORDER BY crawled_at)),
numbered AS (SELECT *, SUM(begins) OVER (PARTITION BY film_id ORDER BY crawled_at) AS period FROM marked)
SELECT film_id, MIN(crawled_at) AS valid_from,
       LEAD(MIN(crawled_at)) OVER (PARTITION BY film_id ORDER BY MIN(crawled_at)) AS valid_to,
       COUNT(*) AS crawl_count, {_VALUES}
FROM numbered GROUP BY film_id, period, {_VALUES}"""

COMMENTS_WITH_VOTES_SQL = """WITH crawls AS (
    SELECT film_id, crawled_at, MAX(rating_count) AS rating_count FROM films GROUP BY film_id, crawled_at)
SELECT c.comment_id, c.film_id, c.posted_at, k.crawled_at, k.rating_count
FROM (SELECT DISTINCT comment_id, film_id, posted_at FROM film_comments) c
ASOF LEFT JOIN crawls k ON c.film_id = k.film_id AND c.posted_at >= k.crawled_at"""
