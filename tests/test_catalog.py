"""Ordered goldens for the catalog analyses on small hand-built catalogs (made up for the tests)."""

import datetime

import pytest
from pyspark.sql import functions as F

from marquee.operators import cleaning_audit, describe_numeric, null_profile, row_count, schema_report
from marquee.plans import catalog
from marquee.sources import FILMS_SCHEMA

T0 = datetime.datetime(2024, 1, 1)


def _films(spark, rows):
    """Rows of (film_id, title, year, rating_score, rating_count, genres)."""
    full = [(i, t, y, r, v, None, g, None, T0) for i, t, y, r, v, g in rows]
    return spark.createDataFrame(full, FILMS_SCHEMA)


@pytest.fixture
def small(spark):
    return _films(
        spark,
        [
            (1, "A", 1994.0, 9.0, 200_000, "剧情/犯罪"),
            (2, "B", 1994.0, 8.0, 150_000, "剧情"),
            (3, "C", None, 7.0, 50, "喜剧"),
            (4, "D", 2001.0, None, 5, "动作"),
            (5, "E", 2001.0, 6.0, 300_000, "/动作"),
            (6, "F", None, None, 3, None),
            (7, "G", 1950.0, 9.0, 200_000, "剧情"),
            (8, "H", 2020.0, float("nan"), 120_000, "动画"),
        ],
    )


def test_clean_fills_with_raw_mean_and_drops_unrated(spark, small):
    clean = catalog.clean_catalog(small)
    years = {r["film_id"]: r["year"] for r in clean.collect()}
    raw_mean = (1994 * 2 + 2001 * 2 + 1950 + 2020) / 6
    assert set(years) == {1, 2, 3, 5, 7, 8}
    assert years[3] == pytest.approx(raw_mean)


def test_three_year_policies_differ(spark, small):
    summary = {r["decade"]: r["movie_count"] for r in catalog.decade_summary(small).collect()}
    imputed = {r["decade"]: r["movie_count"] for r in catalog.decade_summary_imputed(small).collect()}
    # Skipping unknown years loses film 3.  Filling from the rows with a usable rating (mean
    # 1984.75) places it in the 1980s, while the raw mean (1993.33) would place it in the 1990s.
    assert summary == {1950: 1, 1990: 2, 2000: 1, 2020: 1}
    assert imputed == {1950: 1, 1980: 1, 1990: 2, 2000: 1}
    clean = catalog.clean_catalog(small)
    raw_filled = {r["film_id"]: r["year"] for r in clean.collect()}[3]
    assert 1990 <= raw_filled < 2000


def test_yearly_stats_shows_a_filled_year_beside_the_real_one(spark):
    raw = _films(
        spark,
        [(1, "a", 1993.0, 8.0, 10, "x"), (2, "b", None, 6.0, 10, "x"), (3, "c", 1993.88, 7.0, 10, "x")],
    )
    got = [tuple(r) for r in catalog.yearly_stats(catalog.clean_catalog(raw)).collect()]
    # The mean year 1993.44 is its own group, shown truncated as 1993 like the real 1993.
    assert got == [(1993, 1, 7.0), (1993, 1, 6.0), (1993, 1, 8.0)]
    merged = [tuple(r) for r in catalog.yearly_stats_merged(catalog.clean_catalog(raw)).collect()]
    assert merged == [(1993, 3, 7.0)]


def test_top_rated_order_and_ties(spark, small):
    got = [tuple(r) for r in catalog.top_rated(catalog.clean_catalog(small)).collect()]
    # NaN sorts above every rating; equal rating and votes fall back to the title.
    assert [r[0] for r in got] == ["H", "A", "G", "B", "E"]
    assert got[1] == ("A", 9.0, 200_000, 1994, "剧情/犯罪")
    assert got[4] == ("E", 6.0, 300_000, 2001, "/动作")


def test_decade_trend_labels_and_nan(spark, small):
    got = [tuple(r) for r in catalog.decade_trend(catalog.clean_catalog(small)).collect()]
    # Film 3's filled year 1993.17 lands in the 1990s; the NaN rating counts but is not averaged.
    assert got == [
        ("1950s", 1, 9.0, 200000.0),
        ("1990s", 3, 8.0, 116683.0),
        ("2000s", 1, 6.0, 300000.0),
        ("2020s", 1, None, 120000.0),
    ]


def test_top_genres_filters_small_groups_before_ranking(spark):
    rows = []
    fid = 0
    # 1990s: 剧情 has 5 films at 8.0; 喜剧 4 films at 9.9 (too few); 动作 5 at 8.0 (tie by name).
    for genre, n, rating in [("剧情", 5, 8.0), ("喜剧", 4, 9.9), ("动作", 5, 8.0), ("爱情", 6, 7.0), ("科幻", 5, 6.0)]:
        for _ in range(n):
            fid += 1
            rows.append((fid, "t", 1995.0, rating, 10, f"{genre}/其他"))
    # 1970s are before the first decade and must not appear.
    for _ in range(6):
        fid += 1
        rows.append((fid, "t", 1975.0, 9.0, 10, "剧情"))
    got = [tuple(r) for r in catalog.top_genres_by_decade(_films(spark, rows)).collect()]
    # 剧情 and 动作 tie on 8.0 and are ordered by code point; 喜剧 has too few films.
    assert got == [(1990, "剧情", 8.0, 1), (1990, "动作", 8.0, 2), (1990, "爱情", 7.0, 3)]


def test_genre_rank_uses_the_unrounded_mean(spark):
    rows = []
    fid = 0
    # Means 8.004 and 8.0 both round to 8.0; the exact mean decides the rank.
    for genre, ratings in [("a", [8.0, 8.0, 8.0, 8.0, 8.02]), ("b", [8.0] * 5)]:
        for r in ratings:
            fid += 1
            rows.append((fid, "t", 2005.0, r, 10, genre))
    got = [tuple(r) for r in catalog.genre_rank_within_decade(_films(spark, rows)).orderBy("genre_rank").collect()]
    assert got == [(2000, "a", 8.0, 1), (2000, "b", 8.0, 2)]


def test_cleaning_audit(spark, small):
    audit = cleaning_audit(small, "rating_score", "year").first().asDict()
    assert audit["rows_before"] == 8
    assert audit["rows_after"] == 6
    assert audit["rows_dropped"] == 2
    assert audit["values_filled"] == 1
    assert audit["fill_value"] == pytest.approx((1994 * 2 + 2001 * 2 + 1950 + 2020) / 6)


def test_kept_plus_dropped_is_raw(spark, data_root):
    raw = spark.read.parquet(str(data_root / "odd" / "films.parquet"))
    kept = catalog.clean_catalog(raw).count()
    dropped = raw.where(F.col("rating_score").isNull()).count()
    assert kept + dropped == raw.count()


def test_filling_changes_no_present_value(spark, data_root):
    raw = spark.read.parquet(str(data_root / "odd" / "films.parquet"))
    clean = catalog.clean_catalog(raw)
    present = raw.where(F.col("rating_score").isNotNull() & F.col("year").isNotNull())
    assert present.exceptAll(clean).count() == 0


def test_null_profile_of_empty_table(spark):
    empty = spark.createDataFrame([], FILMS_SCHEMA)
    got = {r["column_name"]: (r["null_count"], r["null_pct"]) for r in null_profile(empty).collect()}
    assert got["year"] == (0, None)
    assert row_count(empty).first()[0] == 0


def test_null_profile_counts_only_nulls(spark, small):
    got = {r["column_name"]: (r["null_count"], r["null_pct"]) for r in null_profile(small).collect()}
    assert got["year"] == (2, 25.0)
    assert got["rating_score"] == (2, 25.0)
    assert got["genres"] == (1, 12.5)


def test_describe_single_value_has_no_stddev(spark):
    one = _films(spark, [(1, "a", 2000.0, 7.5, 3, "x")])
    row = describe_numeric(one, ["rating_score"]).first()
    assert (row["n"], row["mean"], row["stddev"], row["min"], row["max"]) == (1, 7.5, None, 7.5, 7.5)


def test_schema_report(spark, small):
    got = [tuple(r) for r in schema_report(small).collect()]
    assert got[0] == (1, "film_id", "bigint", True)
    assert got[2] == (3, "year", "double", True)
    assert len(got) == 9


def test_report_sections_and_desktop_names(spark, small):
    from marquee.plans import report

    sections = report.catalog_report(small)
    assert list(sections) == [
        "schema", "row_count", "preview", "null_profile", "cleaning_audit",
        "describe_numeric", "yearly_stats", "top_rated", "decade_trend", "top_genres_by_decade",
    ]
    desktop = report.desktop_catalog_report(small)
    assert "preview" not in desktop
    assert desktop["yearly_stats"].columns == ["year", "cnt", "avg_score"]
    assert desktop["decade_trend"].columns == ["decade", "cnt", "avg_score", "avg_votes"]
    assert desktop["top_genres_by_decade"].columns == ["decade", "main_genre", "genre_avg_score", "rnk"]
    assert desktop["top_rated"].columns == sections["top_rated"].columns
    same = sections["decade_trend"].collect()
    assert [tuple(r) for r in desktop["decade_trend"].collect()] == [tuple(r) for r in same]
    sizes = {r["section"]: r["row_count"] for r in report.delivered_sizes(spark, report.deliver(sections)).collect()}
    assert sizes["schema"] == 9 and sizes["describe_numeric"] == 4 and sizes["preview"] == 5
