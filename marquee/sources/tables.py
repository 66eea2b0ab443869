"""Loading the catalog tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column names and types of the scraped film catalog, in table order.
FILMS_SCHEMA = (
    "film_id bigint, title string, year double, rating_score double, rating_count bigint, "
    "collect_count bigint, genres string, country string, crawled_at timestamp"
)
# Column names and types of the comment table, in table order.
FILM_COMMENTS_SCHEMA = "comment_id bigint, film_id bigint, posted_at timestamp, text string"
# The all-text export of a second catalog: every measure is text.
FILM_TEXT_SCHEMA = (
    "film_id bigint, title string, year string, rating_score string, rating_count string, "
    "collect_count string, genres string"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet scans prune columns and take pushed-down filters, so callers select and filter
    on the returned DataFrame rather than reading everything up front.
    """
    return spark.read.parquet(table_path(folder, name))
