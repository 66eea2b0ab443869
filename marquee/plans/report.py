"""The whole catalog job: profile, clean, describe and answer the four catalog questions.

:func:`catalog_report` returns each delivered result as its own lazy DataFrame, keyed by section
name; :func:`delivered_sizes` turns such a mapping into one small table of row counts.  The raw table
is read three times however many sections there are: one aggregate yields all counts and the mean year,
one pass writes the clean rows that the analyses share, and the preview takes its few rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marquee.operators.cleaning import audit_counts, audit_row, drop_missing
from marquee.operators.profiling import describe_numeric, null_counts, null_shares, schema_report
from marquee.plans import catalog
from marquee.sources.csv import read_csv
from marquee.sources.workspace import fresh_dir

# Numeric columns described after cleaning, in report order.
DESCRIBED_COLUMNS = ("year", "rating_score", "rating_count", "collect_count")

# Column names of the desktop variant of the report: long name -> short name.
DESKTOP_NAMES = {
    "movie_count": "cnt",
    "avg_rating": "avg_score",
    "avg_rating_count": "avg_votes",
    "genre_avg_rating": "genre_avg_score",
    "genre_rank": "rnk",
}


def catalog_report(raw: DataFrame, preview: int = 5) -> dict[str, DataFrame]:
    """Every section of the catalog job, in delivery order.

    The counts are taken and the clean rows written at once, to a new folder of the shared work folder.
    """
    spark = raw.sparkSession
    counted = raw.agg(*null_counts(raw.columns), *audit_counts("rating_score", "year"))
    totals = counted.first()
    counts = spark.createDataFrame([totals], counted.schema)

    # Only the columns that the sections below read.
    rated = drop_missing(raw, ["rating_score"]).select("title", "genres", *DESCRIBED_COLUMNS)
    path = fresh_dir(spark, "clean-catalog")
    mean_year = F.lit(totals["fill_value"]).cast(raw.schema["year"].dataType)
    rated.withColumn("year", F.coalesce("year", mean_year)).write.parquet(path)
    clean = spark.read.schema(rated.schema).parquet(path)

    sections: dict[str, DataFrame] = {
        "schema": schema_report(raw),
        "row_count": counts.select(F.col("rows_before").alias("row_count")),
    }
    if preview:
        sections["preview"] = catalog.preview_rows(raw, preview)
    sections.update(
        {
            "null_profile": null_shares(counts, raw.columns),
            "cleaning_audit": audit_row(counts),
            "describe_numeric": describe_numeric(clean, DESCRIBED_COLUMNS),
            "yearly_stats": catalog.yearly_stats(clean),
            "top_rated": catalog.top_rated(clean),
            "decade_trend": catalog.decade_trend(clean),
            "top_genres_by_decade": catalog.top_genres_by_decade(clean),
        }
    )
    return sections


def desktop_catalog_report(raw: DataFrame) -> dict[str, DataFrame]:
    """The report without a preview, with the analyses under their short column names."""
    sections = catalog_report(raw, preview=0)
    for name in ("yearly_stats", "top_rated", "decade_trend", "top_genres_by_decade"):
        df = sections[name]
        sections[name] = df.withColumnsRenamed(
            {old: new for old, new in DESKTOP_NAMES.items() if old in df.columns}
        )
    return sections


def csv_catalog_report(spark: SparkSession, path: str) -> DataFrame:
    """The whole catalog job from a CSV file with a header; one row per row of the four analyses.

    Column types are inferred.  The file is parsed once more into columnar form, which all sections read.
    ``item`` names what a row is about, ``amount`` its films or votes, ``rating`` its (mean) rating, and
    ``position`` its place in the analysis.
    """
    parsed = read_csv(spark, path, infer_schema=True)
    table = fresh_dir(spark, "parsed-catalog")
    parsed.write.parquet(table)
    delivered = deliver(catalog_report(spark.read.schema(parsed.schema).parquet(table)))
    items = {
        "yearly_stats": lambda r: (str(r.year), r.movie_count, r.avg_rating),
        "top_rated": lambda r: (r.title, r.rating_count, r.rating_score),
        "decade_trend": lambda r: (r.decade, r.movie_count, r.avg_rating),
        "top_genres_by_decade": lambda r: (f"{r.decade} {r.main_genre}", None, r.genre_avg_rating),
    }
    rows = [(name, i, *item(r)) for name, item in items.items() for i, r in enumerate(delivered[name], 1)]
    return spark.createDataFrame(rows, "section string, position int, item string, amount bigint, rating double")


def deliver(sections: Mapping[str, DataFrame], workers: int = 4) -> dict[str, list[Row]]:
    """Fetch the rows of every section, running independent sections as concurrent Spark jobs.

    Every section of the report is small by construction: one row per column, a fixed number
    of statistics, a top-ten list, one row per decade or a few per decade.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(df.collect) for name, df in sections.items()}
        return {name: f.result() for name, f in futures.items()}


def delivered_sizes(spark: SparkSession, delivered: Mapping[str, list[Row]]) -> DataFrame:
    """One row per delivered section: ``section`` and ``row_count``."""
    return spark.createDataFrame(
        [(name, len(rows)) for name, rows in delivered.items()], "section string, row_count bigint"
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the profiles.

FILMS_COLUMNS = (
    "film_id",
    "title",
    "year",
    "rating_score",
    "rating_count",
    "collect_count",
    "genres",
    "country",
    "crawled_at",
)
FILM_TEXT_COLUMNS = (
    "film_id",
    "title",
    "year",
    "rating_score",
    "rating_count",
    "collect_count",
    "genres",
)
FILM_COMMENTS_COLUMNS = ("comment_id", "film_id", "posted_at", "text")


def null_profile_sql(table: str, columns: tuple[str, ...]) -> str:
    """DuckDB SQL of the per-column NULL count and its rounded share of all rows."""
    parts = [
        f"SELECT {i} AS pos, '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS "
        f"null_count, COUNT(*) AS n FROM {table}"
        for i, c in enumerate(columns)
    ]
    union = "\nUNION ALL ".join(parts)
    return f"""SELECT column_name, null_count,
       CAST((20000 * null_count + n) // NULLIF(2 * n, 0) AS DOUBLE) / 100 AS null_pct
FROM ({union}) ORDER BY pos"""


NULL_PROFILE_SQL = null_profile_sql("films", FILMS_COLUMNS)
TEXT_NULL_PROFILE_SQL = null_profile_sql("film_text", FILM_TEXT_COLUMNS)
COMMENT_NULL_PROFILE_SQL = null_profile_sql("film_comments", FILM_COMMENTS_COLUMNS)

ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM films"

COLUMN_MEAN_SQL = "SELECT AVG(year) AS mean FROM films"

CLEANING_AUDIT_SQL = """WITH s AS (
    SELECT COUNT(*) AS rows_before, COUNT(rating_score) AS rows_after,
           COUNT(*) FILTER (WHERE rating_score IS NOT NULL AND year IS NULL) AS to_fill,
           AVG(year) AS fill_value FROM films)
SELECT rows_before, rows_after, rows_before - rows_after AS rows_dropped,
       CASE WHEN fill_value IS NULL THEN 0 ELSE to_fill END AS values_filled, fill_value
FROM s"""

_DESCRIBE_ONE = """SELECT {i} AS pos, '{c}' AS column_name, COUNT(v) AS n, AVG(v) AS mean,
       STDDEV_SAMP(v) AS stddev, MIN(v) AS min, MAX(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM clean)"""

DESCRIBE_NUMERIC_SQL = (
    """WITH clean AS (
    SELECT * REPLACE (COALESCE(year, (SELECT AVG(year) FROM films)) AS year)
    FROM films WHERE rating_score IS NOT NULL)
SELECT column_name, n, mean, stddev, min, max FROM ("""
    + "\nUNION ALL ".join(_DESCRIBE_ONE.format(i=i, c=c) for i, c in enumerate(DESCRIBED_COLUMNS))
    + ") ORDER BY pos"
)

MISSING_YEAR_ROWS_SQL = "SELECT * FROM films WHERE year IS NULL"
DROP_MISSING_SQL = "SELECT * FROM films WHERE rating_score IS NOT NULL"
DROP_MISSING_NAN_SQL = (
    "SELECT * FROM films WHERE rating_score IS NOT NULL AND CAST(rating_score AS VARCHAR) <> 'nan'"
)
IMPUTE_MEAN_RAW_SQL = """SELECT * REPLACE (COALESCE(year, (SELECT AVG(year) FROM films)) AS year)
FROM films WHERE rating_score IS NOT NULL"""
IMPUTE_MEAN_KEPT_SQL = """WITH kept AS (SELECT * FROM films WHERE rating_score IS NOT NULL)
SELECT * REPLACE (COALESCE(year, (SELECT AVG(year) FROM kept)) AS year) FROM kept"""
