"""Fuzzy titles, genre combinations, vote quartiles and similar comments against plain searches.  All rows are made up."""

import datetime
import itertools
import math
import random
from collections import Counter

from marquee.operators import fuzzy
from marquee.plans.combinations import genre_combinations
from marquee.plans.matches import title_matches
from marquee.plans.quartiles import add_votes, vote_quartiles
from marquee.sources.tables import FILM_TEXT_SCHEMA, FILMS_SCHEMA
from marquee.sources.workspace import fresh_dir

CRAWLED = datetime.datetime(2024, 3, 1)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(text, times, draw):
    """The text after some random insertions, deletions and replacements."""
    for _ in range(times):
        at = draw.randrange(len(text) + 1)
        text = text[:at] + draw.choice(["", "a", "b", "c"]) + text[at + draw.randrange(2) :]
    return text


def film(film_id, title=None, year=None, votes=None, genres=None, day=0):
    return (film_id, title, year, None, votes, None, genres, None, CRAWLED + datetime.timedelta(days=day))


def test_texts_within_the_allowed_edits_share_a_key():
    draw = random.Random(5)
    matches = 0
    for _ in range(6000):
        a = "".join(draw.choices("abc", k=draw.choice([*range(1, 14), 23, 24, 30, 31, 32, 33, 40, 90])))
        b = changed(a, draw.randrange(len(a) // 3 + 2), draw)
        short, long = sorted((a, b), key=len)
        if short and 4 * edits(a, b) <= len(long):
            matches += 1
            assert set(fuzzy.piece_keys(long)) & set(fuzzy.place_keys(short)), (a, b)
    assert matches > 2000


def test_titles_match_as_in_a_comparison_of_all(spark):
    draw = random.Random(2)
    base = ["".join(draw.choices("abcd", k=draw.randrange(1, 14))) for _ in range(60)] + ["".join(draw.choices("ab", k=45))]
    names = base + [None, "", "　 "]
    films = [(i, t, draw.choice([None, float("nan"), 1990.0])) for i, t in enumerate(names)]
    entries = [(900 + i, changed(draw.choice(base), draw.randrange(4), draw), draw.choice([None, "nan", "1994"])) for i in range(150)]
    entries += [(2000, None, None), (2001, "", "1994")]
    got = title_matches(
        spark.createDataFrame([film(*f) for f in films] * 2, FILMS_SCHEMA),
        spark.createDataFrame([(*e, None, None, None, None) for e in entries] * 2, FILM_TEXT_SCHEMA),
    ).collect()
    want = [
        (i, t, j, u, edits(t, u), 4.0 if y == 1990 and z == "1994" else None)
        for i, t, y in films
        for j, u, z in entries
        if t and u and t.strip() and 4 * edits(t, u) <= max(len(t), len(u))
    ]
    assert len(want) > 100
    assert sorted((r[0], r[1], r[2], r[3], r[5], r[6]) for r in got) == sorted(want, key=lambda r: (r[0], r[1], r[2]))


def test_width_case_and_blanks_of_titles_do_not_matter(spark):
    films = spark.createDataFrame([film(1, "ＡＢＣ　ｄ"), film(2, "old", day=0), film(2, "new", day=1)], FILMS_SCHEMA)
    entries = [(7, " ab Cd", None), (8, "OLD", None), (9, "n e w", None)]
    got = title_matches(films, spark.createDataFrame([(*e, None, None, None, None) for e in entries], FILM_TEXT_SCHEMA))
    assert sorted((r["film_id"], r["text_film_id"], r["edit_distance"]) for r in got.collect()) == [(1, 7, 0), (2, 9, 0)]


def test_no_catalog_is_broadcast_to_match_titles(spark):
    films = spark.createDataFrame([film(1, "old")], FILMS_SCHEMA)
    entries = spark.createDataFrame([(7, "Old", *[None] * 5)], FILM_TEXT_SCHEMA)
    matches = title_matches(films.limit(1), entries.limit(1))
    assert "Broadcast" not in matches._jdf.queryExecution().executedPlan().toString()
    assert matches.count() == 1


def test_genre_combinations_equal_a_count_of_all_subsets(spark):
    draw = random.Random(3)
    sets = [draw.sample("ABCDEF", draw.randrange(5)) for _ in range(120)]
    rows = [film(i, genres="/".join([*s, *s[:1], ""])) for i, s in enumerate(sets)] + [film(900), film(3, genres="A/B", day=-1)]
    got = genre_combinations(spark.createDataFrame(rows, FILMS_SCHEMA)).collect()
    counts = Counter("/".join(c) for s in sets for k in range(1, 7) for c in itertools.combinations(sorted(s), k))
    total = sum(map(bool, sets))
    lifts = {c: n / total / math.prod(counts[g] / total for g in c.split("/")) for c, n in counts.items() if "/" in c and n >= 5}
    want = {c: (counts[c], round(lift, 9)) for c, lift in lifts.items() if lift > 1}
    assert want
    assert {r["genres"]: (r["movie_count"], round(r["lift"], 9)) for r in got} == want


def test_few_or_no_films_have_no_genre_combinations(spark):
    rows = [film(i, genres="A/B") for i in range(4)]
    assert genre_combinations(spark.createDataFrame(rows, FILMS_SCHEMA)).count() == 0
    assert genre_combinations(spark.createDataFrame([], FILMS_SCHEMA)).count() == 0


def test_vote_quartiles_stay_within_one_percent_over_loads(spark):
    draw = random.Random(4)
    votes = {"A": [int(draw.paretovariate(0.5)) for _ in range(30000)], "B": [7, 7, 7, 9], "C": [5]}
    rows = [film(i, votes=v, genres=f"{g}/x") for g, vs in votes.items() for i, v in enumerate(vs)]
    rows += [film(1, votes=None, genres="A"), film(2, votes=3, genres="/A"), film(3, votes=3)]
    rows.sort(key=lambda r: r[4] or 0)
    loads = [spark.createDataFrame(part, FILMS_SCHEMA) for part in (rows[:9000], rows[9000:9001], rows[9001:])]
    work = fresh_dir(spark, "votes")
    stored = add_votes(loads[:2], f"{work}/first")
    got = vote_quartiles(add_votes(loads[2:], f"{work}/second", stored)).collect()
    assert sorted((r["main_genre"], r["percent"]) for r in got) == [(g, p) for g in "ABC" for p in (25, 50, 75)]
    for genre, percent, n, found in got:
        values = votes[genre]
        assert n == len(values) and found in values
        assert sum(v <= found for v in values) >= (percent - 1) / 100 * n
        assert sum(v >= found for v in values) >= (99 - percent) / 100 * n
