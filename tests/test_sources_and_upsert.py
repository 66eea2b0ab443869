"""CSV and text round trips, and the latest-crawl table under repeated and reordered loads."""

import datetime

from marquee.plans.latest import latest_films, merge_film_loads
from marquee.sources import FILMS_SCHEMA, fresh_dir, from_lines, read_csv, read_lines, write_csv, write_lines

T = datetime.datetime

# Made-up catalog rows with quotes, commas, line breaks, blanks, NULLs and NaN.
ODD_FILMS = [
    (1, '片名 "引号", 逗号', 1994.0, 9.7, 100, None, "剧情/犯罪", "美国 / 英国", T(2025, 1, 1, 0, 0, 0, 123456)),
    (2, "两行\n标题", None, float("nan"), None, 7, " 喜剧 ", None, T(2025, 1, 2)),
    (3, None, 0.0, None, 3, 1, "", "中国", T(2025, 1, 3)),
    (4, "  blank edges  ", -1.0, 5.5, 10, 10, "/动作", "日本", T(2025, 1, 4)),
]


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(ODD_FILMS, FILMS_SCHEMA)
    path = write_csv(df.repartition(3), fresh_dir(spark, "csv"))
    back = read_csv(spark, path, schema=FILMS_SCHEMA, multi_line=True)
    got = sorted(back.collect(), key=lambda r: r["film_id"])
    want = sorted(df.collect(), key=lambda r: r["film_id"])
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert (a != a and b != b) or a == b or (a in ("", None) and b in ("", None))
    assert len(got) == len(want)


def test_csv_inference_finds_numbers(spark):
    rows = [("1994", "8.5", "12"), ("2001", "", "7")]
    df = spark.createDataFrame(rows, "year string, rating string, votes string")
    path = write_csv(df, fresh_dir(spark, "csv"))
    inferred = dict(read_csv(spark, path, infer_schema=True).dtypes)
    assert inferred == {"year": "int", "rating": "double", "votes": "int"}


def test_text_lines_round_trip(spark):
    lines = ["第一行", "  spaced  ", "", "第一行"]
    path = write_lines(from_lines(spark, lines), "text", fresh_dir(spark, "lines"))
    got = sorted(r["line"] for r in read_lines(spark, path).collect())
    assert got == sorted(lines)


def _crawl(fid, when, votes, rating=8.0):
    return (fid, "t", 2000.0, rating, votes, 1, "剧情", "中国", when)


def test_newest_crawl_wins_whatever_the_load_order(spark):
    old = spark.createDataFrame([_crawl(1, T(2025, 1, 1), 10), _crawl(2, T(2025, 1, 1), 5)], FILMS_SCHEMA)
    new = spark.createDataFrame([_crawl(1, T(2025, 2, 1), 20, 8.1)], FILMS_SCHEMA)
    forward = merge_film_loads([old, new], fresh_dir(spark, "latest"))
    backward = merge_film_loads([new, old], fresh_dir(spark, "latest"))
    want = {(1, 20, 8.1), (2, 5, 8.0)}
    for table in (forward, backward):
        assert {(r["film_id"], r["rating_count"], r["rating_score"]) for r in table.collect()} == want


def test_reloading_changes_nothing(spark, data_root):
    films = spark.read.parquet(str(data_root / "odd" / "films.parquet"))
    folder = fresh_dir(spark, "latest")
    once = merge_film_loads([films], f"{folder}/once")
    twice = merge_film_loads([films], f"{folder}/twice", once)
    # Spark's set difference treats NaN as equal to NaN, unlike Python's row comparison.
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == films.select("film_id").distinct().count()


def test_same_instant_ties_go_to_more_votes(spark):
    rows = [_crawl(1, T(2025, 1, 1), 10), _crawl(1, T(2025, 1, 1), 30), _crawl(1, T(2024, 1, 1), 99)]
    got = latest_films(spark.createDataFrame(rows, FILMS_SCHEMA)).collect()
    assert [(r["film_id"], r["rating_count"]) for r in got] == [(1, 30)]


def test_merging_leaves_the_table_before_as_it_was(spark):
    folder = fresh_dir(spark, "latest")
    first = spark.createDataFrame([_crawl(i, T(2025, 1, 1), i) for i in range(1, 41)], FILMS_SCHEMA)
    second = spark.createDataFrame([_crawl(7, T(2025, 3, 1), 700), _crawl(99, T(2025, 3, 1), 9)], FILMS_SCHEMA)
    before = merge_film_loads([first], f"{folder}/before")
    after = merge_film_loads([second], f"{folder}/after", before)
    assert before.count() == 40 and before.where("film_id = 7").first()["rating_count"] == 7
    assert after.count() == 41 and after.where("film_id = 7").first()["rating_count"] == 700


def test_an_empty_first_load_gives_an_empty_table(spark):
    load = spark.createDataFrame([_crawl(1, T(2025, 1, 1), 10)], FILMS_SCHEMA)
    folder = fresh_dir(spark, "latest")
    empty = merge_film_loads([load.limit(0)], f"{folder}/empty")
    assert empty.count() == 0 and empty.schema == load.schema
    assert merge_film_loads([load], f"{folder}/filled", empty).count() == 1
