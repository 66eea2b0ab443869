"""Comments in time: bursts, and the crawl that was known when a comment was written.  All rows are made up."""

import datetime
import random
from marquee.plans.bursts import comment_bursts
from marquee.plans.history import comments_with_votes, film_periods, merge_crawls
from marquee.sources.tables import FILM_COMMENTS_SCHEMA, FILMS_SCHEMA
from marquee.sources.workspace import fresh_dir

START = datetime.datetime(2024, 3, 1, 22)


def after(**time):
    return START + datetime.timedelta(**time)


def test_bursts_end_after_more_than_six_hours(spark):
    times = [after(), after(hours=6), after(hours=12, microseconds=1), after(hours=12, microseconds=1), after(days=2), after(days=2, hours=5)]
    # A burst over three days, a copy of each comment, and comments without a film.
    times += [after(days=9, hours=5 * i) for i in range(12)]
    rows = [(i, 1, t, None) for i, t in enumerate(times)] * 2 + [(90, None, START, ""), (91, None, START, "")]
    got = comment_bursts(spark.createDataFrame(rows, FILM_COMMENTS_SCHEMA)).orderBy("started_at").collect()
    assert [tuple(r) for r in got] == [
        (1, times[0], times[1], 2),
        (1, times[2], times[3], 2),
        (1, times[4], times[5], 2),
        (1, times[6], times[17], 12),
    ]


def test_late_crawls_are_fitted_into_the_history(spark):
    # Votes over eight crawls: returning values begin a new period, and missing values agree.
    votes = [5, 5, 7, 5, None, None, 9, 9]
    rows = [(1, "x", float("nan"), None, v, None, None, None, after(days=i)) for i, v in enumerate(votes)]
    want = [(0, 2, 5, 2), (2, 3, 7, 1), (3, 4, 5, 1), (4, 6, None, 2), (6, None, 9, 2)]
    for seed in range(3):
        draw = random.Random(seed)
        loads = [spark.createDataFrame(draw.sample(rows, 5), FILMS_SCHEMA), spark.createDataFrame(rows, FILMS_SCHEMA)]
        draw.shuffle(loads)
        periods = film_periods(merge_crawls(loads, fresh_dir(spark, "crawls"))).orderBy("valid_from").collect()
        day = lambda t: None if t is None else (t - START).days
        assert [(day(p.valid_from), day(p.valid_to), p.rating_count, p.crawl_count) for p in periods] == want
