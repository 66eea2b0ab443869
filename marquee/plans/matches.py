"""Linking two catalogs by title, where the same film may be written slightly differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.operators.fuzzy import similar_texts
from marquee.plans.export import convert_export
from marquee.plans.latest import latest_films


@F.pandas_udf(StringType())
def comparable_title(titles: pd.Series) -> pd.Series:
    """A title without differences of width, case and white space; NULL stays."""
    return titles.map(lambda t: "".join(unicodedata.normalize("NFKC", t).lower().split()), na_action="ignore")


def title_matches(films: DataFrame, export: DataFrame) -> DataFrame:
    """Films and entries of the all-text export whose titles are equal or differ by few edits.

    A film counts with its latest crawl, an entry once per different id, title and year.  One edit is
    allowed for every four code points of the longer title, compared without regard to width, case and white
    space.  ``year_gap`` is the entry's year minus the film's, NULL if either is unknown.  A film may match
    several entries, and an entry several films.
    """
    catalog = latest_films(films).select("film_id", "title", "year", comparable_title("title").alias("name"))
    entries = (
        convert_export(export)
        .select(F.col("film_id").alias("text_film_id"), F.col("title").alias("text_title"), F.col("year").alias("text_year"))
        .distinct()
        .withColumn("text_name", comparable_title("text_title"))
    )
    pairs = similar_texts(catalog.select("name"), entries.select(F.col("text_name").alias("name")), "name")
    gap = F.col("text_year") - F.col("year")
    # The columns that are read look small next to the whole tables; neither catalog is to pass through the driver.
    return (
        catalog.hint("merge")
        .join(pairs, F.col("name") == F.col("left_text"))
        .join(entries.hint("merge"), F.col("right_text") == F.col("text_name"))
        .select(
            "film_id",
            "title",
            "text_film_id",
            "text_title",
            "text_year",
            "edit_distance",
            F.when(~F.isnan(gap), gap).alias("year_gap"),
        )
    )
