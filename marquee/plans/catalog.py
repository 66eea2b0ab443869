"""The catalog analyses: trends and leaderboards over a cleaned table of rated films.

Every function takes DataFrames and returns a lazy DataFrame.  The input columns are those of a
film catalog (``title``, ``year``, ``rating_score``, ``rating_count``, ``genres`` and, where a row
key is needed, ``film_id`` and ``crawled_at``); the same analyses therefore serve the scraped
catalog and the converted all-text export.

Cleaning keeps the rows that carry a rating (NaN counts as present) and fills a missing year with
the mean year of the raw table, dropped rows included.  Mean ratings are exact: NaN ratings count
as rows but are left out of the mean, which is rounded half up on the exact quotient.

Scale notes.  Every grouping is a decomposable aggregate, so a hot key (one main genre holds a
third of the rows) sends one partial row per task through the shuffle.  Per-decade rankings keep
only the top ranks of every decade inside each task before the shuffle (a partial window group
limit), so no decade is ever gathered whole into one task.  Top-10 lists compile to a
take-ordered plan, never a full sort.

The ``*_SQL`` constants state the same results as DuckDB SQL over a table named ``films``; the
tests run them as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.buckets import decade_floor, decade_label, decade_trunc
from marquee.functions.numeric import nan_to_null, rounded_mean, trunc_int
from marquee.functions.text import first_item, non_empty
from marquee.operators.cleaning import drop_missing, impute_mean
from marquee.operators.grouping import group_stats
from marquee.operators.ranking import rank_within, sort_positions, top_k, top_n_per_group

# Thresholds of the catalog questions.
LATEST_AFTER_YEAR = 1980
POPULAR_VOTES_OVER = 100_000
TREND_FIRST_YEAR = 1950
TREND_LAST_YEAR = 2020
GENRE_FIRST_DECADE = 1980
GENRE_MIN_FILMS = 5
TOP_GENRES = 3
TOP_FILMS = 3
LEADERBOARD_SIZE = 10


def clean_catalog(raw: DataFrame, required: str = "rating_score", fill: str = "year") -> DataFrame:
    """Rows that carry ``required`` (NaN counts), with NULL ``fill`` set to the raw table's mean.

    The mean is a scalar subquery over ``raw``, so it includes the rows that are dropped.
    """
    return impute_mean(drop_missing(raw, [required]), [fill], stats_from=raw)


def _rating_stats(df: DataFrame, keys: list[Column], with_votes: bool = False) -> DataFrame:
    rounded = {"avg_rating": ("rating_score", 2)}
    if with_votes:
        rounded["avg_rating_count"] = ("rating_count", 0)
    return group_stats(df, keys, rounded_means=rounded)


def yearly_stats(
    clean: DataFrame, after: int = LATEST_AFTER_YEAR, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Film count and rounded mean rating of the ``k`` latest year values after ``after``.

    Groups on the exact year value, so a filled fractional year is a group of its own; the year
    is shown truncated to int, so two rows may show the same year.
    """
    stats = _rating_stats(clean.where(F.col("year") > F.lit(after)), [F.col("year")])
    return top_k(stats, [F.col("year").desc()], k).select(
        trunc_int("year").alias("year"), "movie_count", "avg_rating"
    )


def yearly_stats_merged(
    clean: DataFrame, after: int = LATEST_AFTER_YEAR, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """As :func:`yearly_stats`, but a filled year joins its whole year (grouped on the int)."""
    recent = clean.where(F.col("year") > F.lit(after))
    stats = _rating_stats(recent, [trunc_int("year").alias("year")])
    return top_k(stats, [F.col("year").desc()], k)


def yearly_stats_all(clean: DataFrame) -> DataFrame:
    """Film count and rounded mean rating for every exact year value, latest first."""
    return _rating_stats(clean, [F.col("year")]).orderBy(F.col("year").desc())


def top_rated(
    clean: DataFrame, votes_over: int = POPULAR_VOTES_OVER, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """The ``k`` best-rated rows with more than ``votes_over`` votes.

    Rating descending (NaN above every number), then votes descending; title, year and genres
    ascending (NULL first) settle the remaining ties so the answer is deterministic.
    """
    popular = clean.where(F.col("rating_count") > F.lit(votes_over))
    order = [
        F.col("rating_score").desc(),
        F.col("rating_count").desc(),
        F.col("title").asc_nulls_first(),
        F.col("year").asc_nulls_first(),
        F.col("genres").asc_nulls_first(),
    ]
    return top_k(popular, order, k).select(
        "title", "rating_score", "rating_count", trunc_int("year").alias("year"), "genres"
    )


def decade_trend(
    clean: DataFrame, start: int = TREND_FIRST_YEAR, end: int = TREND_LAST_YEAR
) -> DataFrame:
    """Count, mean rating and mean votes per labelled decade for years ``start``..``end``."""
    in_range = clean.where(F.col("year").between(start, end))
    return decade_trend_all(in_range)


def decade_trend_all(clean: DataFrame) -> DataFrame:
    """Count, mean rating and mean votes per labelled decade (``'1990s'``, ``'-10s'``)."""
    stats = _rating_stats(clean, [decade_label("year").alias("decade")], with_votes=True)
    return stats.orderBy("decade")


def with_genre_and_decade(clean: DataFrame) -> DataFrame:
    """Append ``main_genre`` (text before the first ``/``) and ``decade`` (truncated, int)."""
    return clean.withColumns(
        {"main_genre": first_item("genres"), "decade": decade_trunc("year")}
    )


def genre_decade_groups(
    clean: DataFrame, since: int = GENRE_FIRST_DECADE, min_count: int = GENRE_MIN_FILMS
) -> DataFrame:
    """(decade, main_genre) groups from ``since`` with at least ``min_count`` films.

    Carries ``movie_count``, the unrounded ``mean_rating``, the rounded ``genre_avg_rating`` and
    an exact ``__order_mean`` used for ranking.
    """
    rows = with_genre_and_decade(clean).where(
        (F.col("decade") >= F.lit(since)) & non_empty("main_genre")
    )
    return group_stats(
        rows,
        ["decade", "main_genre"],
        rounded_means={"genre_avg_rating": ("rating_score", 2)},
        plain_means={"mean_rating": "rating_score"},
        order_means={"__order_mean": "rating_score"},
        min_count=min_count,
    )


def genre_decade_min_support(
    clean: DataFrame, since: int = GENRE_FIRST_DECADE, min_count: int = GENRE_MIN_FILMS
) -> DataFrame:
    """Every (decade, main genre) from ``since`` with at least ``min_count`` films."""
    return genre_decade_groups(clean, since, min_count).select(
        "decade", "main_genre", "movie_count", "mean_rating"
    )


def genre_rank_within_decade(
    clean: DataFrame,
    since: int = GENRE_FIRST_DECADE,
    min_count: int = GENRE_MIN_FILMS,
    n: int | None = None,
) -> DataFrame:
    """Rank the qualifying main genres of each decade by exact mean rating; keep ranks <= ``n``.

    The rank uses the exact mean (before rounding), groups without a rating last, ties by main
    genre in code-point order.
    """
    groups = genre_decade_groups(clean, since, min_count)
    order = [F.col("__order_mean").desc_nulls_last(), F.col("main_genre").asc()]
    if n is None:
        ranked = rank_within(groups, ["decade"], order, name="genre_rank")
    else:
        ranked = top_n_per_group(groups, ["decade"], order, n=n, name="genre_rank")
    return ranked.select(
        "decade", "main_genre", "genre_avg_rating", F.col("genre_rank").cast("int")
    )


def top_genres_by_decade(
    clean: DataFrame,
    since: int = GENRE_FIRST_DECADE,
    min_count: int = GENRE_MIN_FILMS,
    n: int = TOP_GENRES,
) -> DataFrame:
    """For each decade from ``since``, the ``n`` main genres with the best mean rating."""
    ranked = genre_rank_within_decade(clean, since, min_count, n)
    return ranked.orderBy(F.col("decade").desc(), F.col("genre_rank").asc())


def decade_summary(raw: DataFrame) -> DataFrame:
    """Count and rounded mean rating per floor decade over rated rows with a positive year.

    Nothing is filled: rows without a year fall out with the ``year > 0`` test.
    """
    rows = drop_missing(raw, ["rating_score"]).where(F.col("year") > 0)
    stats = _rating_stats(rows, [decade_floor("year").alias("decade")])
    return stats.orderBy("decade")


def decade_summary_imputed(raw: DataFrame) -> DataFrame:
    """Count and unrounded mean rating per floor decade, years filled from the kept rows.

    Rows without a usable rating (NULL or NaN) are dropped first, and the fill value is the mean
    year of the rows that remain.  No year filter: 0 and negative years stay.
    """
    kept = drop_missing(raw, ["rating_score"], nan_is_missing=True)
    filled = impute_mean(kept, ["year"])
    stats = group_stats(
        filled,
        [decade_floor("year").alias("decade")],
        plain_means={"mean_rating": "rating_score"},
    )
    return stats.where(F.col("decade").isNotNull()).orderBy("decade")


def decade_summary_compare(raw: DataFrame) -> DataFrame:
    """Both per-decade summaries side by side, matched on decade (a full outer join).

    Each side holds one row per decade, so the join is between two tiny aggregates.
    """
    left = decade_summary(raw).select(
        "decade",
        F.col("movie_count").alias("summary_count"),
        F.col("avg_rating").alias("summary_avg_rating"),
    )
    right = decade_summary_imputed(raw).select(
        "decade",
        F.col("movie_count").alias("imputed_count"),
        F.col("mean_rating").alias("imputed_mean_rating"),
    )
    return left.join(right, "decade", "full_outer").orderBy("decade")


def decade_rating_counts(raw: DataFrame) -> DataFrame:
    """Per floor decade of the raw rows (NULL years left out): usable ratings and their mean."""
    rows = raw.where(F.col("year").isNotNull())
    stats = group_stats(
        rows,
        [decade_floor("year").alias("decade")],
        count_name="rated_count",
        count_of="rating_score",
        plain_means={"mean_rating": "rating_score"},
    )
    return stats.orderBy("decade")


def genre_share_by_decade(clean: DataFrame) -> DataFrame:
    """Films per decade and main genre, and their share of all the decade's films.

    Films without a main genre count towards the decade, so its shares may add up to less than one.
    """
    counts = (
        clean.select(decade_trunc("year").alias("decade"), first_item("genres").alias("main_genre"))
        .where(F.col("decade").isNotNull())
        .groupBy("decade", "main_genre")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )
    decade = F.sum("movie_count").over(Window.partitionBy("decade"))
    return counts.select("*", (F.col("movie_count") / decade).alias("genre_share")).where(non_empty("main_genre"))


def country_decade_stats(clean: DataFrame) -> DataFrame:
    """Film count and mean rating per country and decade; a film counts once for each of its countries."""
    countries = F.array_remove(F.array_distinct(F.split("country", " / ")), "")
    films = clean.select("rating_score", decade_trunc("year").alias("decade"), F.explode(countries).alias("country"))
    return _rating_stats(films.where(F.col("decade").isNotNull()), [F.col("country"), F.col("decade")])


def catalog_totals(clean: DataFrame) -> DataFrame:
    """Film count, mean rating and votes per country, decade and main genre, on all levels up to the total.

    NULL stands for all countries, decades or genres.  A film of several countries counts once for each and
    once for all of them, so countries are listed together with NULL and the other levels are grouping sets.
    Films that lack a value count only where that column is NULL.
    """
    countries = F.array_remove(F.array_distinct(F.split(F.coalesce("country", F.lit("")), " / ")), "")
    films = clean.select(
        "rating_score",
        "rating_count",
        decade_trunc("year").alias("decade"),
        first_item("genres").alias("main_genre"),
        F.explode(F.array_append(countries, F.lit(None))).alias("country"),
    )
    country, decade, genre = (F.col(c) for c in ("country", "decade", "main_genre"))
    levels = [[country], [country, decade], [country, genre], [country, decade, genre]]
    return (
        films.groupingSets(levels, country, decade, genre)
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            rounded_mean("rating_score", 2).alias("avg_rating"),
            F.sum("rating_count").alias("vote_total"),
            F.grouping("decade").alias("all_decades"),
            F.grouping("main_genre").alias("all_genres"),
        )
        .where((F.col("all_decades") == 1) | decade.isNotNull())
        .where((F.col("all_genres") == 1) | non_empty("main_genre"))
        .drop("all_decades", "all_genres")
    )


def decade_buckets(clean: DataFrame) -> DataFrame:
    """Each row's decade by flooring (bigint), by truncation (int) and as a text label."""
    return clean.select(
        "film_id",
        "year",
        decade_floor("year").alias("decade_floor"),
        decade_trunc("year").alias("decade_trunc"),
        decade_label("year").alias("decade_label"),
    )


def clean_projection(clean: DataFrame) -> DataFrame:
    """Title, rating, votes, integer year and genres of every clean row."""
    return clean.select(
        "title", "rating_score", "rating_count", trunc_int("year").alias("year"), "genres"
    )


def popular_films(clean: DataFrame, votes_over: int = POPULAR_VOTES_OVER) -> DataFrame:
    """Clean rows with more than ``votes_over`` votes."""
    return clean.where(F.col("rating_count") > F.lit(votes_over)).select(
        "film_id",
        "title",
        "rating_score",
        "rating_count",
        trunc_int("year").alias("year"),
        "genres",
    )


def films_in_range(
    clean: DataFrame, start: int = TREND_FIRST_YEAR, end: int = TREND_LAST_YEAR
) -> DataFrame:
    """Clean rows whose exact year lies in ``start``..``end``."""
    return clean.where(F.col("year").between(start, end)).select(
        "film_id", "year", "rating_score", "rating_count"
    )


def films_with_main_genre(clean: DataFrame) -> DataFrame:
    """Clean rows whose main genre is neither NULL nor empty (blanks are kept)."""
    return (
        clean.select("film_id", "genres", first_item("genres").alias("main_genre"))
        .where(non_empty("main_genre"))
    )


def derive_columns(clean: DataFrame) -> DataFrame:
    """The clean rows with ``main_genre`` and the truncated ``decade`` appended."""
    return with_genre_and_decade(
        clean.select("film_id", "title", "year", "rating_score", "rating_count", "genres")
    )


def top_films_per_decade(clean: DataFrame, n: int = TOP_FILMS) -> DataFrame:
    """The ``n`` best-rated rows of each truncated decade (NaN ratings left out).

    Ties go to more votes (NULL last), then the smaller film id, then the earlier crawl.
    """
    rows = clean.where(nan_to_null("rating_score").isNotNull()).withColumn(
        "decade", decade_trunc("year")
    )
    order = [
        F.col("rating_score").desc(),
        F.col("rating_count").desc_nulls_last(),
        F.col("film_id").asc(),
        F.col("crawled_at").asc(),
    ]
    ranked = top_n_per_group(rows, ["decade"], order, n=n, name="film_rank")
    return ranked.select(
        "decade",
        F.col("film_rank").cast("int"),
        "film_id",
        "title",
        "rating_score",
        "rating_count",
    )


def catalog_sorted(clean: DataFrame) -> DataFrame:
    """Every clean row with its 1-based position in leaderboard order.

    Rating descending (NaN first), votes descending (NULL last), title ascending (NULL first),
    then film id and crawl time.
    """
    order = [
        F.col("rating_score").desc(),
        F.col("rating_count").desc_nulls_last(),
        F.col("title").asc_nulls_first(),
        F.col("film_id").asc(),
        F.col("crawled_at").asc(),
    ]
    rows = clean.select("film_id", "title", "rating_score", "rating_count", "crawled_at")
    return sort_positions(rows, order).select(
        "sort_position", "film_id", "title", "rating_score", "rating_count"
    )


def preview_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest film id (earlier crawl first)."""
    return top_k(raw, [F.col("film_id").asc(), F.col("crawled_at").asc()], n)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the results above, over a table named ``films``.  NaN is tested on
# the value's text: DuckDB may fold ``isnan`` to false from parquet statistics that leave NaN out.

# Clean rows: rated (NaN kept), NULL year filled with the mean year of all rows.
_CLEAN = """clean AS (
    SELECT * REPLACE (COALESCE(year, (SELECT AVG(year) FROM films)) AS year)
    FROM films WHERE rating_score IS NOT NULL)"""
# Exact mean of one-decimal ratings without NaN, rounded half up to 2 places.
_AVG_RATING = """CAST((20 * SUM(TRY_CAST(ROUND(r * 10) AS BIGINT)) + COUNT(r))
        // NULLIF(2 * COUNT(r), 0) AS DOUBLE) / 100"""
# Mean of the non-NULL vote counts rounded half up to a whole number.
_AVG_VOTES = """CAST((2 * SUM(rating_count) + COUNT(rating_count))
        // NULLIF(2 * COUNT(rating_count), 0) AS DOUBLE)"""
_R = "CASE WHEN CAST(rating_score AS VARCHAR) = 'nan' THEN NULL ELSE rating_score END AS r"
_LABEL = "CAST(CAST(FLOOR(year / 10) * 10 AS BIGINT) AS VARCHAR) || 's'"
_TRUNC_DECADE = "CAST(TRUNC(year / 10) AS INTEGER) * 10"

YEARLY_STATS_SQL = f"""WITH {_CLEAN}
SELECT CAST(TRUNC(year) AS INTEGER) AS year, COUNT(*) AS movie_count, {_AVG_RATING} AS avg_rating
FROM (SELECT year, {_R} FROM clean WHERE year > 1980)
GROUP BY year ORDER BY year DESC LIMIT 10"""

YEARLY_STATS_MERGED_SQL = f"""WITH {_CLEAN}
SELECT y AS year, COUNT(*) AS movie_count, {_AVG_RATING} AS avg_rating
FROM (SELECT CAST(TRUNC(year) AS INTEGER) AS y, {_R} FROM clean WHERE year > 1980)
GROUP BY y ORDER BY y DESC LIMIT 10"""

YEARLY_STATS_ALL_SQL = f"""WITH {_CLEAN}
SELECT year, COUNT(*) AS movie_count, {_AVG_RATING} AS avg_rating
FROM (SELECT year, {_R} FROM clean)
GROUP BY year ORDER BY year DESC"""

TOP_RATED_SQL = f"""WITH {_CLEAN}
SELECT title, rating_score, rating_count, CAST(TRUNC(year) AS INTEGER) AS year, genres
FROM clean WHERE rating_count > 100000
ORDER BY rating_score DESC, rating_count DESC, title ASC NULLS FIRST, year ASC NULLS FIRST,
         genres ASC NULLS FIRST
LIMIT 10"""

DECADE_TREND_SQL = f"""WITH {_CLEAN}
SELECT decade, COUNT(*) AS movie_count, {_AVG_RATING} AS avg_rating,
       {_AVG_VOTES} AS avg_rating_count
FROM (SELECT {_LABEL} AS decade, rating_count, {_R} FROM clean
      WHERE year BETWEEN 1950 AND 2020)
GROUP BY decade ORDER BY decade"""

DECADE_TREND_ALL_SQL = f"""WITH {_CLEAN}
SELECT decade, COUNT(*) AS movie_count, {_AVG_RATING} AS avg_rating,
       {_AVG_VOTES} AS avg_rating_count
FROM (SELECT {_LABEL} AS decade, rating_count, {_R} FROM clean)
GROUP BY decade ORDER BY decade"""

_GENRE_GROUPS = f"""groups AS (
    SELECT decade, main_genre, COUNT(*) AS movie_count, AVG(r) AS mean_rating,
           SUM(TRY_CAST(ROUND(r * 10) AS BIGINT)) / COUNT(r) AS order_mean, {_AVG_RATING} AS genre_avg_rating
    FROM (SELECT {_TRUNC_DECADE} AS decade, split_part(genres, '/', 1) AS main_genre, {_R}
          FROM clean) AS g
    WHERE decade >= 1980 AND main_genre IS NOT NULL AND main_genre <> ''
    GROUP BY decade, main_genre HAVING COUNT(*) >= 5)"""

GENRE_DECADE_MIN_SUPPORT_SQL = f"""WITH {_CLEAN}, {_GENRE_GROUPS}
SELECT decade, main_genre, movie_count, mean_rating FROM groups"""

_RANKED_GENRES = """ranked AS (
    SELECT decade, main_genre, genre_avg_rating,
           CAST(ROW_NUMBER() OVER (PARTITION BY decade
               ORDER BY order_mean DESC NULLS LAST, main_genre ASC) AS INTEGER) AS genre_rank
    FROM groups)"""

GENRE_RANK_WITHIN_DECADE_SQL = f"""WITH {_CLEAN}, {_GENRE_GROUPS}, {_RANKED_GENRES}
SELECT * FROM ranked"""

TOP_GENRES_BY_DECADE_SQL = f"""WITH {_CLEAN}, {_GENRE_GROUPS}, {_RANKED_GENRES}
SELECT * FROM ranked WHERE genre_rank <= 3 ORDER BY decade DESC, genre_rank ASC"""

DECADE_SUMMARY_SQL = f"""SELECT decade, COUNT(*) AS movie_count, {_AVG_RATING} AS avg_rating
FROM (SELECT CAST(FLOOR(year / 10) * 10 AS BIGINT) AS decade, {_R} FROM films
      WHERE rating_score IS NOT NULL AND year > 0)
GROUP BY decade ORDER BY decade"""

DECADE_SUMMARY_IMPUTED_SQL = """WITH kept AS (
    SELECT * FROM films WHERE rating_score IS NOT NULL AND CAST(rating_score AS VARCHAR) <> 'nan'),
filled AS (SELECT COALESCE(year, (SELECT AVG(year) FROM kept)) AS year, rating_score FROM kept)
SELECT CAST(FLOOR(year / 10) * 10 AS BIGINT) AS decade, COUNT(*) AS movie_count,
       AVG(rating_score) AS mean_rating
FROM filled WHERE year IS NOT NULL GROUP BY 1 ORDER BY 1"""

DECADE_SUMMARY_COMPARE_SQL = f"""WITH s AS ({DECADE_SUMMARY_SQL}), i AS ({DECADE_SUMMARY_IMPUTED_SQL})
SELECT COALESCE(s.decade, i.decade) AS decade, s.movie_count AS summary_count,
       s.avg_rating AS summary_avg_rating, i.movie_count AS imputed_count,
       i.mean_rating AS imputed_mean_rating
FROM s FULL OUTER JOIN i ON s.decade = i.decade ORDER BY 1"""

DECADE_RATING_COUNTS_SQL = f"""SELECT decade, COUNT(r) AS rated_count, AVG(r) AS mean_rating
FROM (SELECT CAST(FLOOR(year / 10) * 10 AS BIGINT) AS decade, {_R} FROM films
      WHERE year IS NOT NULL)
GROUP BY decade ORDER BY decade"""

DECADE_BUCKETS_SQL = f"""WITH {_CLEAN}
SELECT film_id, year, CAST(FLOOR(year / 10) * 10 AS BIGINT) AS decade_floor,
       {_TRUNC_DECADE} AS decade_trunc, {_LABEL} AS decade_label
FROM clean"""

CLEAN_PROJECTION_SQL = f"""WITH {_CLEAN}
SELECT title, rating_score, rating_count, CAST(TRUNC(year) AS INTEGER) AS year, genres FROM clean"""

POPULAR_FILMS_SQL = f"""WITH {_CLEAN}
SELECT film_id, title, rating_score, rating_count, CAST(TRUNC(year) AS INTEGER) AS year, genres
FROM clean WHERE rating_count > 100000"""

FILMS_IN_RANGE_SQL = f"""WITH {_CLEAN}
SELECT film_id, year, rating_score, rating_count FROM clean WHERE year BETWEEN 1950 AND 2020"""

FILMS_WITH_MAIN_GENRE_SQL = f"""WITH {_CLEAN}
SELECT film_id, genres, split_part(genres, '/', 1) AS main_genre FROM clean
WHERE genres IS NOT NULL AND split_part(genres, '/', 1) <> ''"""

DERIVE_COLUMNS_SQL = f"""WITH {_CLEAN}
SELECT film_id, title, year, rating_score, rating_count, genres,
       split_part(genres, '/', 1) AS main_genre, {_TRUNC_DECADE} AS decade
FROM clean"""

TOP_FILMS_PER_DECADE_SQL = f"""WITH {_CLEAN}, ranked AS (
    SELECT {_TRUNC_DECADE} AS decade,
           CAST(ROW_NUMBER() OVER (PARTITION BY {_TRUNC_DECADE}
               ORDER BY rating_score DESC, rating_count DESC NULLS LAST, film_id, crawled_at)
               AS INTEGER) AS film_rank,
           film_id, title, rating_score, rating_count
    FROM clean WHERE CAST(rating_score AS VARCHAR) <> 'nan')
SELECT * FROM ranked WHERE film_rank <= 3"""

CATALOG_SORTED_SQL = f"""WITH {_CLEAN}
SELECT ROW_NUMBER() OVER (ORDER BY rating_score DESC, rating_count DESC NULLS LAST,
                          title ASC NULLS FIRST, film_id, crawled_at) AS sort_position,
       film_id, title, rating_score, rating_count
FROM clean"""

PREVIEW_ROWS_SQL = "SELECT * FROM films ORDER BY film_id, crawled_at LIMIT 5"

CATALOG_TOTALS_SQL = f"""WITH {_CLEAN}, films_by_country AS (
    SELECT {_TRUNC_DECADE} AS decade, split_part(genres, '/', 1) AS main_genre, rating_count, {_R}, UNNEST(list_append(
        COALESCE(list_distinct(list_filter(string_split(country, ' / '), lambda c: c <> '')), []), NULL)) AS country
    FROM clean)
SELECT country, decade, main_genre, COUNT(*) AS movie_count, {_AVG_RATING} AS avg_rating,
       CAST(SUM(rating_count) AS BIGINT) AS vote_total
FROM films_by_country
GROUP BY GROUPING SETS ((country), (country, decade), (country, main_genre), (country, decade, main_genre))
HAVING (GROUPING(decade) = 1 OR decade IS NOT NULL) AND (GROUPING(main_genre) = 1 OR main_genre <> '')"""

SQL_OVER_VIEW_SQL = DECADE_TREND_SQL
