"""Physical plan shape: pushed filters, pruned columns, bounded top-k and no Python in the hot path."""

import pytest

from marquee import jobs
from marquee.operators import cleaning_audit, describe_numeric, null_profile
from marquee.plans.report import catalog_report
from marquee.sources import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "yearly_stats",
        "top_rated",
        "decade_trend",
        "top_genres_by_decade",
        "decade_summary",
        "decade_summary_imputed",
        "null_profile",
        "describe_numeric",
        "cleaning_audit",
        "word_count",
        "top_words",
        "comment_words_by_film",
        "cast_numeric",
        "text_top_rated",
    ],
)
def test_no_python_evaluation(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_rated_pushes_filters_and_takes_ordered(spark, folder):
    plan = _plan(jobs.top_rated(spark, folder))
    assert "TakeOrderedAndProject(limit=10" in plan
    assert "GreaterThan(rating_count,100000)" in plan
    assert "IsNotNull(rating_score)" in plan
    assert "collect_count" not in plan and "country" not in plan


def test_genre_ranking_limits_before_the_shuffle(spark, folder):
    plan = _plan(jobs.top_genres_by_decade(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_profiles_scan_once(spark, folder):
    films = read_table(spark, folder, "films")
    profiles = {
        "null_profile": null_profile(films),
        "describe_numeric": describe_numeric(films, ["year", "rating_score", "rating_count"]),
        "cleaning_audit": cleaning_audit(films, "rating_score", "year"),
    }
    for name, df in profiles.items():
        assert _plan(df).count("FileScan parquet") == 1, name


def test_the_report_scans_the_catalog_once_more_than_its_counts_and_clean_rows(spark, folder):
    sections = catalog_report(read_table(spark, folder, "films"))
    # A plan names the folder of every scan; only the preview still reads the catalog itself.
    locations = {name: _plan(df).count("films.parquet") for name, df in sections.items()}
    assert {name for name, count in locations.items() if count} == {"preview"}
    assert locations["preview"] == 1


def test_clean_rows_add_one_scan_for_the_fill_value(spark, folder):
    plan = _plan(jobs.describe_numeric(spark, folder))
    # The raw mean year is one scalar subquery reading only the year column.
    assert plan.count("FileScan parquet") == 2
    assert "ReadSchema: struct<year:double>" in plan


def test_word_count_combines_map_side(spark, folder):
    plan = _plan(jobs.word_count(spark, folder))
    assert "partial_count" in plan
    assert "ReadSchema: struct<text:string>" in plan
