"""Phrases against a count of all word runs in plain Python."""

import random
import re
from collections import Counter, defaultdict

from marquee.llm.collocations import collocations

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def brute_force(rows, least, top, most_words=5):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(1, most_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    for lang, found in counts.items():
        n = sum(c for phrase, c in found.items() if len(phrase) == 1)
        frequent = {p: c for p, c in found.items() if len(p) > 1 and c >= least}
        inside = {
            p[i:j]
            for p, c in frequent.items()
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and c >= found[p[i:j]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


def check(spark, rows, least, top):
    table = spark.createDataFrame([(lang, text, "x") for lang, text in rows], "lang string, text string, phrase string")
    got = collocations(table.repartition(5), least_count=least, top=top)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, least, top))


def test_phrases_match_brute_force(spark):
    draw = random.Random(5)
    # Made-up texts in which some words mostly come together, with all kinds of separators.
    words = ["New York", "new\tyork", "Élan vital", "ad hoc", "a", "b", "c", "d", "on the other hand", "a b a b a", "é"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\x0b", "!", "?;"]
    rows = [
        (draw.choice(["en", "de", None, "und"]), "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(60))))
        for _ in range(200)
    ]
    rows += [("en", None), ("fr", ""), ("fr", " \t."), (None, None), ("es", "one two three"), ("es", "ONE two three")]
    check(spark, rows, least=2, top=40)


def test_no_phrase_is_frequent_enough(spark):
    check(spark, [("en", "one two three"), ("en", "three two one")], least=3, top=10)
    check(spark, [("en", None)], least=1, top=10)
