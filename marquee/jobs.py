"""Runnable jobs: each reads the tables of a data folder and returns its result as a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<folder>/<name>.parquet``: ``films`` (the scraped catalog), ``film_text`` (an all-text export
of another catalog), ``film_comments`` (user comments) and ``film_ratings`` (stars given by users).  Jobs that write intermediate files
(tables, stream checkpoints) put them in a new folder under the shared work folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning, profiling, words
from marquee.plans import bursts, combinations, discovery, history, matches, quartiles, recommendations, similar, users
from marquee.plans import catalog as cat
from marquee.plans import comments as com
from marquee.plans import export as exp
from marquee.plans import latest as lat
from marquee.plans import report as rep
from marquee.sources.tables import read_table, table_path
from marquee.sources.workspace import fresh_dir
from marquee.streaming import comments as streams

# Allowed relative error of the distinct-word estimate, and the standard error asked of the
# HyperLogLog sketch to stay well inside it.
DISTINCT_WORDS_SKETCH_RSD = 0.01
# Allowed over-count of the approximate top words, as a share of all word occurrences.
TOP_WORDS_EPSILON = 0.0005
# Name of the view the cleaned catalog is registered under for SQL questions.
CLEAN_VIEW = "clean_films"


def _films(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "films")


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cat.clean_catalog(_films(spark, folder))


def _comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "film_comments")


def _export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "film_text")


def _clean_export(spark: SparkSession, folder: str) -> DataFrame:
    return cat.clean_catalog(exp.convert_export(_export(spark, folder)))


def _deliver(df: DataFrame) -> DataFrame:
    """Fetch a small, bounded result to the driver and hand it back as a DataFrame."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


# --- the catalog jobs --------------------------------------------------------------------------


def catalog_report(spark: SparkSession, folder: str, echo: bool = True) -> DataFrame:
    """The whole catalog job; one row per delivered section with its row count.

    Every section is delivered to the driver once (each is small by construction); with
    ``echo`` the schema and the preview rows are printed, as the job's console output.
    """
    raw = _films(spark, folder)
    sections = rep.catalog_report(raw)
    delivered = rep.deliver(sections)
    if echo:
        raw.printSchema()
        preview = sections["preview"]
        spark.createDataFrame(delivered["preview"], preview.schema).show(truncate=False)
    return rep.delivered_sizes(spark, delivered)


def desktop_catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    """The desktop variant of the catalog job: no preview, short column names."""
    raw = _films(spark, folder)
    sections = rep.desktop_catalog_report(raw)
    return rep.delivered_sizes(spark, rep.deliver(sections))


def decade_summary_compare(spark: SparkSession, folder: str) -> DataFrame:
    return cat.decade_summary_compare(_films(spark, folder))


def yearly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return cat.yearly_stats(_clean(spark, folder))


def yearly_stats_merged(spark: SparkSession, folder: str) -> DataFrame:
    return cat.yearly_stats_merged(_clean(spark, folder))


def yearly_stats_all(spark: SparkSession, folder: str) -> DataFrame:
    return cat.yearly_stats_all(_clean(spark, folder))


def top_rated(spark: SparkSession, folder: str) -> DataFrame:
    return cat.top_rated(_clean(spark, folder))


def decade_trend(spark: SparkSession, folder: str) -> DataFrame:
    return cat.decade_trend(_clean(spark, folder))


def decade_trend_all(spark: SparkSession, folder: str) -> DataFrame:
    return cat.decade_trend_all(_clean(spark, folder))


def genre_share_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Each main genre's share of its decade's films, to show how the mix of genres shifts."""
    return cat.genre_share_by_decade(_clean(spark, folder))


def catalog_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Films, mean rating and votes for all combinations of country, decade and main genre, with subtotals."""
    return cat.catalog_totals(_clean(spark, folder))


def country_decade_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Film count and mean rating per producing country and decade."""
    return cat.country_decade_stats(_clean(spark, folder))


def comment_volume_by_film(spark: SparkSession, folder: str) -> DataFrame:
    """Comments and commenting days of every film beside its votes: two measures of popularity."""
    return com.comment_volume_by_film(_comments(spark, folder), _films(spark, folder))


def sql_over_view(spark: SparkSession, folder: str) -> DataFrame:
    """The decade trend asked as SQL text over the cleaned catalog registered as a view."""
    _clean(spark, folder).createOrReplaceTempView(CLEAN_VIEW)
    return spark.sql(DECADE_TREND_OVER_VIEW.format(view=CLEAN_VIEW))


# The decade-trend question as Spark SQL over a view of clean rows.  Ratings and vote counts are
# summed as exact decimals and each mean is rounded half up on the exact quotient with integer
# division; NaN ratings count as rows but not in the mean.
DECADE_TREND_OVER_VIEW = """
WITH sums AS (
  SELECT concat(CAST(floor(year / 10) * 10 AS STRING), 's') AS decade,
         count(*) AS movie_count,
         sum(CAST(r AS DECIMAL(24, 6))) AS r_sum, count(r) AS r_n,
         sum(CAST(rating_count AS DECIMAL(24, 0))) AS v_sum, count(rating_count) AS v_n
  FROM (SELECT year, rating_count,
               CASE WHEN isnan(rating_score) THEN NULL ELSE rating_score END AS r
        FROM {view}
        WHERE year BETWEEN 1950 AND 2020)
  GROUP BY 1
)
SELECT decade, movie_count,
       CAST(div(r_sum * 200 + r_n, 2 * r_n) AS DOUBLE) / 100 AS avg_rating,
       CAST(div(v_sum * 2 + v_n, 2 * v_n) AS DOUBLE) AS avg_rating_count
FROM sums
ORDER BY decade
"""


def top_genres_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    return cat.top_genres_by_decade(_clean(spark, folder))


def genre_decade_min_support(spark: SparkSession, folder: str) -> DataFrame:
    return cat.genre_decade_min_support(_clean(spark, folder))


def genre_rank_within_decade(spark: SparkSession, folder: str) -> DataFrame:
    return cat.genre_rank_within_decade(_clean(spark, folder))


def decade_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cat.decade_summary(_films(spark, folder))


def decade_summary_imputed(spark: SparkSession, folder: str) -> DataFrame:
    return cat.decade_summary_imputed(_films(spark, folder))


def decade_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cat.decade_rating_counts(_films(spark, folder))


def decade_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return cat.decade_buckets(_clean(spark, folder))


def clean_projection(spark: SparkSession, folder: str) -> DataFrame:
    return cat.clean_projection(_clean(spark, folder))


def popular_films(spark: SparkSession, folder: str) -> DataFrame:
    return cat.popular_films(_clean(spark, folder))


def films_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return cat.films_in_range(_clean(spark, folder))


def films_with_main_genre(spark: SparkSession, folder: str) -> DataFrame:
    return cat.films_with_main_genre(_clean(spark, folder))


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cat.derive_columns(_clean(spark, folder))


def top_films_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    return cat.top_films_per_decade(_clean(spark, folder))


def catalog_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_sorted(_clean(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cat.preview_rows(_films(spark, folder))


def films_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog as a table of latest crawls, then load it again (a harmless no-op)."""
    load = _films(spark, folder)
    return lat.merge_film_loads([load, load], fresh_dir(spark, "films-latest"))


def top_rated_latest(spark: SparkSession, folder: str) -> DataFrame:
    return lat.top_rated_latest(_films(spark, folder))


def film_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each film's crawled values stayed the same.

    The catalog is loaded in two halves, the later crawls first, so old crawls are fitted in.  Crawls and
    periods are both written as tables.
    """
    films, work = _films(spark, folder), fresh_dir(spark, "film-history")
    late = F.pmod(F.unix_micros("crawled_at"), F.lit(2)) == 1
    crawls = history.merge_crawls([films.where(late), films.where(~late)], f"{work}/crawls")
    periods = history.film_periods(crawls)
    periods.write.parquet(f"{work}/periods")
    return spark.read.schema(periods.schema).parquet(f"{work}/periods")


def crawl_vote_growth(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each re-crawled film gains votes, and how its rating moved."""
    return lat.crawl_vote_growth(_films(spark, folder))


# --- profiling and cleaning ----------------------------------------------------------------------


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.schema_report(_films(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.row_count(_films(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile(_films(spark, folder))


def text_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile(_export(spark, folder))


def comment_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile(_comments(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_audit(_films(spark, folder), "rating_score", "year")


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_numeric(_clean(spark, folder), rep.DESCRIBED_COLUMNS)


def missing_year_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.missing_rows(_films(spark, folder), "year")


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_missing(_films(spark, folder), ["rating_score"])


def drop_missing_nan(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_missing(_films(spark, folder), ["rating_score"], nan_is_missing=True)


def column_mean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.column_mean(_films(spark, folder), "year")


def impute_mean_raw(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def impute_mean_kept(spark: SparkSession, folder: str) -> DataFrame:
    kept = cleaning.drop_missing(_films(spark, folder), ["rating_score"])
    return cleaning.impute_mean(kept, ["year"])


# --- the all-text export -------------------------------------------------------------------------


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return exp.convert_export(_export(spark, folder))


def text_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return exp.export_cleaning_audit(_export(spark, folder))


def text_top_rated(spark: SparkSession, folder: str) -> DataFrame:
    return cat.top_rated(_clean_export(spark, folder))


def text_decade_trend(spark: SparkSession, folder: str) -> DataFrame:
    return cat.decade_trend(_clean_export(spark, folder))


# --- words -----------------------------------------------------------------------------------------


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return com.comment_word_count(_comments(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words of the comment texts, delivered to the driver."""
    return _deliver(words.top_words(_comments(spark, folder).select("text"), "text", 10))


def word_count_unique_comments(spark: SparkSession, folder: str) -> DataFrame:
    return com.unique_comment_word_count(_comments(spark, folder))


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    return com.tokenize_comments(_comments(spark, folder))


def comment_words_by_film(spark: SparkSession, folder: str) -> DataFrame:
    return com.comment_words_by_film(_comments(spark, folder))


def genre_comment_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most typical words in the comments on each main genre."""
    return com.genre_comment_words(_comments(spark, folder), _films(spark, folder))


def comment_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """When many people wrote about a film in quick succession: runs of comments at most six hours apart."""
    return bursts.comment_bursts(_comments(spark, folder))


def comments_with_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment with the votes its film had when it was written."""
    return history.comments_with_votes(_comments(spark, folder), _films(spark, folder))


def discovered_words(spark: SparkSession, folder: str) -> DataFrame:
    """The words of Chinese comments, found by how their characters hold together and what surrounds them."""
    return discovery.discovered_words(_comments(spark, folder), fresh_dir(spark, "strings"))


def title_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Films and entries of the second catalog whose titles are equal or differ slightly."""
    return matches.title_matches(_films(spark, folder), _export(spark, folder))


def genre_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Genres that share more films than chance would have it, in sets of any size."""
    return combinations.genre_combinations(_films(spark, folder))


def genre_vote_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of votes per main genre, the catalog arriving in four loads by the quarter of its crawls."""
    films, work = _films(spark, folder), fresh_dir(spark, "vote-sketches")
    loads = [films.where(F.quarter("crawled_at") == quarter) for quarter in range(1, 5)]
    return quartiles.vote_quartiles(quartiles.add_votes(loads, work))


def films_with_similar_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of films that people describe in similar words."""
    vectors = similar.word_vectors(_comments(spark, folder))
    path = fresh_dir(spark, "word-vectors")
    vectors.write.parquet(path)
    return similar.films_with_similar_comments(spark.read.schema(vectors.schema).parquet(path))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """How active each user is, and what they like."""
    return users.user_activity(read_table(spark, folder, "film_ratings"), _films(spark, folder))


def film_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted beside given stars for each user's latest rating; recommended films are written next to them."""
    ratings = read_table(spark, folder, "film_ratings")
    return recommendations.write_recommendations(ratings, fresh_dir(spark, "film-recommendations"))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.approx_distinct_words(_comments(spark, folder), "text", DISTINCT_WORDS_SKETCH_RSD)


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.approx_top_words(_comments(spark, folder), "text", 10, TOP_WORDS_EPSILON)


# --- streams ---------------------------------------------------------------------------------------


def _comment_source(folder: str) -> str:
    return table_path(folder, "film_comments")


def streaming_comment_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver each comment once from a stream of the comment table; then resume once more.

    The second run restarts from the same checkpoint and must find nothing new.
    """
    work = fresh_dir(spark, "comment-dedup")
    for _ in range(2):
        out = streams.run_comment_dedup(
            spark, _comment_source(folder), f"{work}/table", f"{work}/checkpoint"
        )
    return out


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over a stream of the comment table, resumed once after a stop."""
    work = fresh_dir(spark, "word-count")
    for _ in range(2):
        out = streams.run_word_count(
            spark, _comment_source(folder), f"{work}/counts", f"{work}/checkpoint"
        )
    return out


def streaming_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The top ten words over a stream of the comment table, resumed once after a stop."""
    work = fresh_dir(spark, "top-words")
    for _ in range(2):
        out = streams.run_top_words(
            spark, _comment_source(folder), f"{work}/top", f"{work}/checkpoint", 10
        )
    return out


def streaming_daily_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comments per film and day over a stream of the comment table, resumed once after a stop."""
    work = fresh_dir(spark, "daily-comments")
    for _ in range(2):
        out = streams.run_daily_comments(
            spark, _comment_source(folder), f"{work}/days", f"{work}/checkpoint"
        )
    return out
