"""Bursts of comments: times when many people wrote about a film in quick succession."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Longest pause inside a burst, in hours.
BURST_PAUSE_HOURS = 6


def comment_bursts(comments: DataFrame, pause_hours: int = BURST_PAUSE_HOURS) -> DataFrame:
    """Longest runs of two or more comments per film with at most ``pause_hours`` between neighbours.

    Each day of a film is first reduced to its own runs, so a film with a tenth of all comments is spread over
    many tasks; a day has few runs, and only those are put in order per film.  Copies of a comment count once,
    comments without a film not at all.
    """
    pause = pause_hours * 3_600_000_000
    once = comments.where(F.col("film_id").isNotNull()).select("comment_id", "film_id", "posted_at").distinct()
    comment = once.select(
        "film_id",
        F.floor(F.unix_micros("posted_at") / F.lit(86_400_000_000)).alias("day"),
        F.col("posted_at").alias("started_at"),
        F.col("posted_at").alias("ended_at"),
        F.lit(1).cast("bigint").alias("comment_count"),
    )
    by_day = _join_runs(comment, ["film_id", "day"], pause)
    return _join_runs(by_day, ["film_id"], pause).where(F.col("comment_count") > 1)


def _join_runs(runs: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Runs of one key that lie at most ``pause`` microseconds apart become one."""
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    gap: Column = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    return (
        runs.withColumn("begins", F.coalesce(gap > pause, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("comment_count").alias("comment_count"),
        )
        .drop("run", *keys[1:])
    )


# Reference SQL (DuckDB) over a table named ``film_comments``.
COMMENT_BURSTS_SQL = f"""WITH marked AS (
    SELECT film_id, posted_at, CASE WHEN posted_at <= LAG(posted_at) OVER (PARTITION BY film_id ORDER BY posted_at)
        + INTERVAL {BURST_PAUSE_HOURS} HOUR THEN 0 ELSE 1 END AS begins, comment_id
    FROM (SELECT DISTINCT comment_id, film_id, posted_at FROM film_comments WHERE film_id IS NOT NULL)),
numbered AS (
    SELECT *, SUM(begins) OVER (PARTITION BY film_id ORDER BY posted_at, begins DESC, comment_id
        ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT film_id, MIN(posted_at) AS started_at, MAX(posted_at) AS ended_at, COUNT(*) AS comment_count
FROM numbered GROUP BY film_id, burst HAVING COUNT(*) > 1"""
