"""The stream jobs against their batch equivalents, across stops and restarts."""

import datetime
from marquee.sources import FILM_COMMENTS_SCHEMA, fresh_dir
from marquee.streaming.comments import run_comment_dedup, run_daily_comments, run_top_words, run_word_count

T = datetime.datetime

# Made-up comments: copies in later files, a row written two years before the others, NULLs.
FIRST = [
    (1, 10, T(2024, 5, 1), "好看 好看"),
    (2, 10, T(2024, 5, 1, 1), "一般"),
    (3, None, T(2024, 5, 2), None),
]
SECOND = [
    (2, 10, T(2024, 5, 1, 1), "一般"),
    (4, 11, T(2022, 1, 1), "old  but\tgold"),
    (5, 10, T(2024, 5, 3), ""),
]
THIRD = [
    (1, 10, T(2024, 5, 1), "好看 好看"),
    (6, 12, T(2024, 6, 1), "好看　Good"),
]


def _land(spark, folder, batches, start=0):
    for i, rows in enumerate(batches, start=start):
        spark.createDataFrame(rows, FILM_COMMENTS_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")


def _landing(spark, batches):
    folder = fresh_dir(spark, "landing")
    _land(spark, folder, batches)
    return folder


def _as_rows(df):
    return sorted(tuple(r) for r in df.select("comment_id", "film_id", "posted_at", "text").collect())


def _unique(rows):
    return sorted({r[0]: r for r in rows}.values())


def test_dedup_delivers_each_comment_once_across_restarts(spark):
    landing = fresh_dir(spark, "landing")
    work = fresh_dir(spark, "dedup")
    _land(spark, landing, [FIRST, SECOND])
    # The stream reads the file folders below the landing folder.
    source = f"{landing}/*"
    out = run_comment_dedup(spark, source, f"{work}/out", f"{work}/cp", 1)
    assert _as_rows(out) == _unique(FIRST + SECOND)
    out = run_comment_dedup(spark, source, f"{work}/out", f"{work}/cp", 1)
    assert _as_rows(out) == _unique(FIRST + SECOND)
    _land(spark, landing, [THIRD], start=2)
    out = run_comment_dedup(spark, source, f"{work}/out", f"{work}/cp", 1)
    assert _as_rows(out) == _unique(FIRST + SECOND + THIRD)


def test_dedup_over_the_comment_table(spark, data_root):
    source = str(data_root / "odd" / "film_comments.parquet")
    work = fresh_dir(spark, "dedup")
    out = run_comment_dedup(spark, source, f"{work}/out", f"{work}/cp")
    # Rows sharing a comment_id are copies, so the distinct rows are the expected comments.
    batch = spark.read.parquet(source).distinct()
    assert out.count() == batch.count()
    assert out.select("comment_id").distinct().count() == out.count()
    assert batch.exceptAll(out.select(*batch.columns)).count() == 0


def test_daily_comments_count_once_and_forget_old_ids_across_restarts(spark):
    # Made-up comments: copies within and across files, one 29 days late, one without a film, one far too late.
    batches = [
        [(1, 1, T(2024, 3, 1, 23, 59), "a"), (1, 1, T(2024, 3, 1, 23, 59), "a"), (2, 1, T(2024, 3, 2), None)],
        [(1, 1, T(2024, 3, 1, 23, 59), "a"), (3, 1, T(2024, 3, 31), ""), (4, None, T(2024, 3, 31), "a")],
        [(2, 1, T(2024, 3, 2), None), (5, 1, T(2024, 3, 2), "late"), (6, 2, T(2024, 6, 1), "new")],
        [(7, 2, T(2024, 6, 1), "new"), (1, 1, T(2024, 3, 1, 23, 59), "a"), (8, 2, T(2024, 5, 2), "in time")],
        [(6, 2, T(2024, 6, 1), "new")],
    ]
    landing, work = fresh_dir(spark, "landing"), fresh_dir(spark, "days")
    for start, end in ((0, 2), (2, 5), (5, 5)):
        _land(spark, landing, batches[start:end], start)
        got = run_daily_comments(spark, f"{landing}/*", f"{work}/out", f"{work}/cp", 30, 1, snapshot_every=2)
    day = datetime.date
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, day(2024, 3, 1), 1),
        (1, day(2024, 3, 2), 2),
        (1, day(2024, 3, 31), 1),
        (2, day(2024, 5, 2), 1),
        (2, day(2024, 6, 1), 2),
    ]
