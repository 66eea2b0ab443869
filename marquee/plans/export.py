"""The all-text catalog export: converting its text measures to numbers, then the same analyses.

An export holds every measure as text the way a CSV field would: years such as ``' 1994 '`` or
``'1994.0'``, ratings such as ``'nan'`` or ``'暂无评分'`` (not rated yet), vote counts such as
``'1.2万'`` (12,000).  :func:`convert_export` reads each value as a plain decimal number after
ignoring ASCII blanks, vote counts also in ten thousands, turns ``nan`` into NaN and everything else
unreadable into NULL.  It is a column expression in the JVM, so it runs inside the scan's generated
code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import text_to_count, text_to_number, trunc_int
from marquee.operators.profiling import schema_report


def convert_export(export: DataFrame) -> DataFrame:
    """Typed rows of the export: ``year``/``rating_score`` double, counts bigint, ``year_int``.

    ``film_id``, ``title`` and ``genres`` pass through unchanged.
    """
    year = text_to_number("year")
    return export.select(
        "film_id",
        "title",
        year.alias("year"),
        trunc_int(year).alias("year_int"),
        text_to_number("rating_score").alias("rating_score"),
        text_to_count("rating_count", ten_thousands=True).alias("rating_count"),
        text_to_count("collect_count").alias("collect_count"),
        "genres",
    )


def export_cleaning_audit(export: DataFrame) -> DataFrame:
    """What converting and cleaning the export changes, from one pass over it.

    ``rows_before``, ``rows_after`` (converted rating not NULL; NaN kept), ``rows_dropped``,
    ``fill_value`` (mean converted year of all rows), ``values_filled`` (kept rows without a
    year, or 0 without a fill value) and ``unreadable_years`` (year text present but unreadable).
    """
    year = text_to_number("year")
    kept = text_to_number("rating_score").isNotNull()
    stats = export.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(kept).alias("rows_after"),
        F.count_if(kept & year.isNull()).alias("__to_fill"),
        F.avg(year).alias("fill_value"),
        F.count_if(F.col("year").isNotNull() & year.isNull()).alias("unreadable_years"),
    )
    return stats.select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"),
        F.when(F.col("fill_value").isNull(), F.lit(0).cast("bigint"))
        .otherwise(F.col("__to_fill"))
        .alias("values_filled"),
        "fill_value",
        "unreadable_years",
    )


def inferred_schema_report(read_back: DataFrame) -> DataFrame:
    """Position, column name, inferred type and nullability of an export read with inference."""
    return schema_report(read_back)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over a table named ``film_text``.

# A text read as a number: ASCII blanks ignored, 'nan' in any case is NaN, else a plain decimal.
_NUM = """CASE WHEN lower(trim({c}, ' \t\n\r\x0b\x0c')) = 'nan' THEN CAST('NaN' AS DOUBLE)
     WHEN regexp_full_match(trim({c}, ' \t\n\r\x0b\x0c'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
     THEN CAST(trim({c}, ' \t\n\r\x0b\x0c') AS DOUBLE) END"""
# A text read as a whole count: a plain decimal truncated toward zero.
_COUNT = """CASE WHEN regexp_full_match(trim({c}, ' \t\n\r\x0b\x0c'),
                                 '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
     THEN CAST(TRUNC(CAST(trim({c}, ' \t\n\r\x0b\x0c') AS DECIMAL(38, 6))) AS BIGINT) END"""
# Votes are read like a count, or in units of ten thousand.
_VOTES = f"""CASE WHEN regexp_full_match(trim({{c}}, ' \t\n\r\x0b\x0c'),
                                 '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)万')
     THEN CAST(TRUNC(CAST(rtrim(trim({{c}}, ' \t\n\r\x0b\x0c'), '万') AS DECIMAL(28, 10)) * 10000) AS BIGINT)
     ELSE {_COUNT} END"""

CAST_NUMERIC_SQL = f"""SELECT film_id, title, {_NUM.format(c='year')} AS year,
       CASE WHEN isnan({_NUM.format(c='year')}) THEN NULL
            ELSE TRY_CAST(TRUNC({_NUM.format(c='year')}) AS INTEGER) END AS year_int,
       {_NUM.format(c='rating_score')} AS rating_score,
       {_VOTES.format(c='rating_count')} AS rating_count,
       {_COUNT.format(c='collect_count')} AS collect_count, genres
FROM film_text"""

TEXT_CLEANING_AUDIT_SQL = f"""WITH t AS (
    SELECT year AS year_text, {_NUM.format(c='year')} AS year,
           {_NUM.format(c='rating_score')} AS rating_score FROM film_text),
s AS (SELECT COUNT(*) AS rows_before, COUNT(rating_score) AS rows_after,
             COUNT(*) FILTER (WHERE rating_score IS NOT NULL AND year IS NULL) AS to_fill,
             AVG(year) AS fill_value,
             COUNT(*) FILTER (WHERE year_text IS NOT NULL AND year IS NULL) AS unreadable_years
      FROM t)
SELECT rows_before, rows_after, rows_before - rows_after AS rows_dropped,
       CASE WHEN fill_value IS NULL THEN 0 ELSE to_fill END AS values_filled,
       fill_value, unreadable_years
FROM s"""

# The converted export, cleaned like the scraped catalog.
_CLEAN_EXPORT = f"""conv AS ({CAST_NUMERIC_SQL}),
clean AS (SELECT * REPLACE (COALESCE(year, (SELECT AVG(year) FROM conv)) AS year)
          FROM conv WHERE rating_score IS NOT NULL)"""

TEXT_TOP_RATED_SQL = f"""WITH {_CLEAN_EXPORT}
SELECT title, rating_score, rating_count, CAST(TRUNC(year) AS INTEGER) AS year, genres
FROM clean WHERE rating_count > 100000
ORDER BY rating_score DESC, rating_count DESC, title ASC NULLS FIRST, year ASC NULLS FIRST,
         genres ASC NULLS FIRST
LIMIT 10"""

TEXT_DECADE_TREND_SQL = f"""WITH {_CLEAN_EXPORT}
SELECT decade, COUNT(*) AS movie_count,
       CAST((20 * SUM(TRY_CAST(ROUND(r * 10) AS BIGINT)) + COUNT(r))
            // NULLIF(2 * COUNT(r), 0) AS DOUBLE) / 100 AS avg_rating,
       CAST((2 * SUM(rating_count) + COUNT(rating_count))
            // NULLIF(2 * COUNT(rating_count), 0) AS DOUBLE) AS avg_rating_count
FROM (SELECT CAST(CAST(FLOOR(year / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS decade,
             rating_count, CASE WHEN isnan(rating_score) THEN NULL ELSE rating_score END AS r
      FROM clean WHERE year BETWEEN 1950 AND 2020)
GROUP BY decade ORDER BY decade"""
