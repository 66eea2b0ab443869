"""Properties over whole tables and over randomly generated catalogs."""

import datetime
import math
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import catalog
from marquee.sources import fresh_dir


def _ranks_are_gapless(df, group, rank):
    w = Window.partitionBy(group)
    bad = df.select(group, rank).withColumn("n", F.count(F.lit(1)).over(w)).withColumn(
        "mx", F.max(rank).over(w)
    ).where((F.col("mx") != F.col("n")) | (F.col(rank) < 1))
    return bad.count() == 0 and df.groupBy(group, rank).count().where("count > 1").count() == 0


def test_genre_ranks_have_no_gaps(spark, data_root):
    df = jobs.genre_rank_within_decade(spark, str(data_root / "odd"))
    assert df.count() > 0
    assert _ranks_are_gapless(df, "decade", "genre_rank")


def test_film_ranks_have_no_gaps(spark, data_root):
    df = jobs.top_films_per_decade(spark, str(data_root / "odd"))
    assert _ranks_are_gapless(df, "decade", "film_rank")


def test_sort_positions_number_every_row_once(spark, data_root):
    folder = str(data_root / "odd")
    df = jobs.catalog_sorted(spark, folder)
    n = df.count()
    assert n == catalog.clean_catalog(spark.read.parquet(f"{folder}/films.parquet")).count()
    stats = df.agg(F.min("sort_position"), F.max("sort_position"), F.countDistinct("sort_position")).first()
    assert tuple(stats) == (1, n, n)


def test_analyses_survive_repartitioning(spark, data_root):
    raw = spark.read.parquet(str(data_root / "sf0.001" / "films.parquet"))
    for build in (catalog.top_genres_by_decade, catalog.decade_trend, catalog.yearly_stats):
        one = build(catalog.clean_catalog(raw.coalesce(1))).collect()
        many = build(catalog.clean_catalog(raw.repartition(11))).collect()
        assert one == many


# Random catalogs: few distinct years, genres and ratings so that groups, ties and the
# five-film minimum all occur; NULL and NaN in the measures.
_rating = st.one_of(
    st.none(), st.just(math.nan), st.integers(min_value=10, max_value=100).map(lambda x: x / 10)
)
_row = st.tuples(
    st.integers(min_value=1, max_value=40),
    st.one_of(st.none(), st.sampled_from(["甲", "乙", "Alpha", ""])),
    st.one_of(st.none(), st.sampled_from([1979.0, 1985.0, 1986.0, 1999.0, 2003.0, 2020.0, 0.0])),
    _rating,
    st.one_of(st.none(), st.integers(min_value=0, max_value=300_000)),
    st.one_of(st.none(), st.sampled_from(["剧情/爱情", "剧情", "喜剧/剧情", "/动作", "", "动作 "])),
)
_SCHEMA = pa.schema(
    [
        ("film_id", pa.int64()), ("title", pa.string()), ("year", pa.float64()),
        ("rating_score", pa.float64()), ("rating_count", pa.int64()), ("collect_count", pa.int64()),
        ("genres", pa.string()), ("country", pa.string()), ("crawled_at", pa.timestamp("us")),
    ]
)


def _write(folder, rows):
    when = datetime.datetime(2025, 1, 1)
    cols = list(zip(*[(i, t, y, r, v, None, g, None, when) for i, t, y, r, v, g in rows]))
    table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, _SCHEMA)], schema=_SCHEMA)
    pq.write_table(table, f"{folder}/films.parquet")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_row, min_size=1, max_size=60))
def test_random_catalogs_match_sql(spark, rows):
    folder = fresh_dir(spark, "random-catalog")
    os.makedirs(folder)
    _write(folder, rows)
    con = duckdb.connect()
    con.execute(f"CREATE TABLE films AS SELECT * FROM '{folder}/films.parquet'")
    for name, sql in [
        ("top_genres_by_decade", catalog.TOP_GENRES_BY_DECADE_SQL),
        ("decade_trend", catalog.DECADE_TREND_SQL),
        ("yearly_stats", catalog.YEARLY_STATS_SQL),
        ("top_rated", catalog.TOP_RATED_SQL),
        ("decade_summary_imputed", catalog.DECADE_SUMMARY_IMPUTED_SQL),
    ]:
        got = [tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()]
        want = [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]
        assert got == want, name
    con.close()
