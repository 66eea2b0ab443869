"""What users do: how much they watch, comment and rate, and what they like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import first_item, non_empty
from marquee.plans.latest import latest_films


def user_activity(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """One row per user: films, comments, active days, longest streak, mean stars and favourite genre.

    Days are UTC dates of ``rated_at``; a streak is a run of consecutive ones.  ``mean_stars`` takes the stars
    given last for each film (1 to 5; of equal times the most stars).  ``favourite_genre`` is the main genre of
    most of the user's films, starred or not, ties going to the first in code-point order.  Repeated rows
    change nothing: everything is reduced to different films, comments and days before it is counted.
    """
    day = F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).alias("day")
    in_order = Window.partitionBy("user_id").orderBy("day")
    streaks = (
        ratings.select("user_id", day)
        .distinct()
        .withColumn("streak", F.col("day") - F.row_number().over(in_order))
        .groupBy("user_id", "streak")
        .agg(F.count("*").alias("days"))
        .groupBy("user_id")
        .agg(F.sum("days").alias("active_days"), F.max("days").alias("longest_streak"))
    )
    comments = (
        ratings.select("user_id", "comment_id").distinct().groupBy("user_id").agg(F.count("comment_id").alias("comment_count"))
    )
    stars = F.when(F.col("stars").between(1, 5), F.struct("rated_at", "stars"))
    seen = ratings.where(F.col("film_id").isNotNull()).groupBy("user_id", "film_id").agg(F.max(stars).alias("last"))
    genres = latest_films(films).select("film_id", first_item("genres").alias("genre")).where(non_empty("genre"))
    taste = (
        seen.join(genres, "film_id", "left")
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("films"),
            F.count("last").alias("starred"),
            F.sum("last.stars").alias("stars"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("films").alias("film_count"),
            F.try_divide(F.sum("stars"), F.sum("starred")).alias("mean_stars"),
            F.min(F.when(F.col("genre").isNotNull(), F.struct(-F.col("films"), "genre")))["genre"].alias("favourite_genre"),
        )
    )
    return (
        streaks.join(comments, "user_id")
        .join(taste, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("film_count", F.lit(0).cast("long")).alias("film_count"),
            "comment_count",
            "active_days",
            "longest_streak",
            "mean_stars",
            "favourite_genre",
        )
    )


# The same in SQL; ``films_latest`` is each film's winning row.
USER_ACTIVITY_SQL = """WITH days AS (SELECT DISTINCT user_id, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM film_ratings),
runs AS (SELECT user_id, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run FROM days),
streaks AS (SELECT user_id, COUNT(*) AS days FROM runs GROUP BY user_id, run),
latest AS (SELECT film_id, split_part(genres, '/', 1) AS genre FROM films
    QUALIFY ROW_NUMBER() OVER (PARTITION BY film_id ORDER BY crawled_at DESC, rating_count DESC NULLS LAST,
        collect_count DESC NULLS LAST, rating_score DESC NULLS LAST, title NULLS LAST, year NULLS LAST, genres NULLS LAST,
        country NULLS LAST) = 1),
favourites AS (SELECT user_id, genre FROM (SELECT DISTINCT user_id, film_id FROM film_ratings) JOIN latest USING (film_id)
    WHERE genre <> '' GROUP BY user_id, genre
    QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY COUNT(*) DESC, genre) = 1),
last_stars AS (SELECT user_id, stars FROM film_ratings WHERE film_id IS NOT NULL AND stars BETWEEN 1 AND 5
    QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, film_id ORDER BY rated_at DESC, stars DESC) = 1)
SELECT user_id, COUNT(DISTINCT film_id) AS film_count, COUNT(DISTINCT comment_id) AS comment_count,
    (SELECT SUM(days) FROM streaks s WHERE s.user_id = r.user_id)::BIGINT AS active_days,
    (SELECT MAX(days) FROM streaks s WHERE s.user_id = r.user_id) AS longest_streak,
    (SELECT AVG(stars) FROM last_stars s WHERE s.user_id = r.user_id) AS mean_stars,
    (SELECT MAX(genre) FROM favourites f WHERE f.user_id = r.user_id) AS favourite_genre
FROM film_ratings r GROUP BY user_id"""
