"""Genre shares, countries and comment volume on rows made up for the tests."""

from datetime import datetime

import pytest

from marquee.functions.numeric import text_to_count
from marquee.plans.catalog import country_decade_stats, decade_trend, genre_share_by_decade
from marquee.plans.comments import comment_volume_by_film
from marquee.plans.report import catalog_report
from marquee.sources.csv import read_csv
from pyspark.sql import functions as F

FILMS = "year double, rating_score double, genres string, country string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_genre_shares_count_films_without_genre(spark):
    films = spark.createDataFrame(
        [(1991.0, 8.0, "a/b", None), (1995.0, 7.0, "a", None), (1999.0, 6.0, "", None), (1999.0, 6.0, "b", None)], FILMS
    )
    assert rows(genre_share_by_decade(films)) == [(1990, "a", 2, 0.5), (1990, "b", 1, 0.25)]


def test_countries_count_once_per_film(spark):
    films = spark.createDataFrame(
        [(1991.0, 8.0, None, "x / y / x"), (1995.0, float("nan"), None, "x"), (1995.0, 7.0, None, None)], FILMS
    )
    assert rows(country_decade_stats(films)) == [("x", 1990, 2, 8.0), ("y", 1990, 1, 8.0)]


def test_comment_volume_keeps_films_of_either_side(spark):
    day = datetime(2024, 5, 1, 12)
    comments = spark.createDataFrame(
        [(1, 7, day), (1, 7, day), (2, 7, day), (3, None, day), (4, 9, day)],
        "comment_id long, film_id long, posted_at timestamp",
    )
    films = spark.createDataFrame(
        [(7, 10, day), (7, 12, datetime(2024, 6, 1)), (8, None, day)],
        "film_id long, rating_count long, crawled_at timestamp",
    )
    assert [tuple(r) for r in comment_volume_by_film(comments, films).orderBy("film_id").collect()] == [
        (7, 2, 1, 12),
        (8, 0, 0, None),
        (9, 1, 1, None),
    ]


def test_nan_ratings_stay_out_of_the_mean(spark):
    films = spark.createDataFrame(
        [(1979.0, float("nan"), 1), (1979.0, 1.0, 3)], "year double, rating_score double, rating_count long"
    )
    assert tuple(decade_trend(films).first())[:3] == ("1970s", 2, 1.0)


def test_counts_are_cut_not_rounded(spark):
    texts = spark.createDataFrame([("2.9999999",), ("-2.9999999",), (".5",)], "t string")
    assert [r[0] for r in texts.select(text_to_count("t")).collect()] == [2, -2, 0]


def test_one_csv_file_is_read_by_several_tasks(spark, tmp_path):
    path = tmp_path / "films.csv"
    path.write_text("id,title\n" + "".join(f"{i},film {i}\n" for i in range(400_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        films = read_csv(spark, str(path), infer_schema=True)
        assert films.select(F.spark_partition_id()).distinct().count() > 1
        assert films.count() == 400_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("multi_line, count", [(True, 1), (False, 2)])
def test_quoted_line_breaks_need_the_option(spark, tmp_path, multi_line, count):
    path = tmp_path / "films.csv"
    path.write_text('id,title\n1,"two\nlines"\n')
    assert read_csv(spark, str(path), multi_line=multi_line).count() == count


def test_report_from_a_csv_with_whole_years(spark, tmp_path):
    path = tmp_path / "films.csv"
    path.write_text(
        "film_id,title,year,rating_score,rating_count,collect_count,genres,country,crawled_at\n"
        "1,a,1994,9.0,200000,5,x/y,c,2024-05-01T12:00:00.000000Z\n2,b,,8.0,10,5,x,c,2024-05-01T12:00:00.000000Z\n"
        "3,c,1996,,10,5,x,c,2024-05-01T12:00:00.000000Z\n"
    )
    films = read_csv(spark, str(path), infer_schema=True)
    assert dict(films.dtypes)["year"] == "int"
    sections = catalog_report(films)
    assert tuple(sections["decade_trend"].first())[:3] == ("1990s", 2, 8.5)
    assert [r[0] for r in sections["top_rated"].collect()] == ["a"]
