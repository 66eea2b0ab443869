"""Repeated strings against a count of all strings, and suffix arrays against plain sorting."""

import random
from collections import Counter

import numpy as np
import pytest

from marquee.llm.suffixes import remove_repeated_strings, suffix_array


def brute_force(texts, width):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - width + 1):
            if counts[d[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)


def check(spark, texts, width, run, tasks=5):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(tasks)
    cut = remove_repeated_strings(rows, width=width, run=run).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["text"])) for r in cut}
    assert got == dict(enumerate(brute_force(texts, width)))


@pytest.mark.parametrize("width, run, letters", [(12, 5, "abé "), (3, 2, "abcd"), (12, 12, "ab"), (40, 10, "abcdef ")])
def test_repeated_strings_match_brute_force(spark, width, run, letters):
    draw = random.Random(width)
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(90))) for _ in range(150)]
    texts += [texts[i] + "x" + texts[i + 1][:30] for i in range(40)]
    texts += [None, "", "a" * 300, "a" * 300, "b" * 300]
    check(spark, texts, width, run)


@pytest.mark.parametrize("shared", [38, 45])
def test_a_line_that_a_crowd_of_texts_share(spark, shared):
    # More different surroundings than one suffix array takes; 38 bytes are too few to be a repeat.
    draw = random.Random(shared)
    line = "".join(draw.choice("mnopqrst") for _ in range(shared))
    around = ["".join(draw.choice("abcdef") for _ in range(50)) for _ in range(1200)]
    check(spark, [a + line + b for a, b in zip(around[::2], around[1::2])], 40, 10, tasks=11)


def test_suffix_array_sorts_by_the_first_bytes():
    draw = np.random.default_rng(7)
    for _ in range(300):
        text = draw.integers(0, draw.integers(2, 5), draw.integers(1, 60)).astype(np.uint8)
        text[-1] = 0
        width = int(draw.integers(1, 30))
        order = suffix_array(text, width).tolist()
        suffixes = [bytes(text[p:]).split(b"\0")[0][:width] for p in order]
        assert sorted(order) == list(range(len(text))) and suffixes == sorted(suffixes)


def test_repeated_rows_clashing_names_and_empty_tables(spark):
    schema = "id int, body string, n_removed string, row int, places int, doc int"
    rows = spark.createDataFrame([(1, "abcdef", "kept?", 7, 8, 9), (1, "abcdef", "kept?", 7, 8, 9), (None, "xyz", None, 1, 2, 3)], schema)
    got = remove_repeated_strings(rows, "body", "id", width=4, run=2)
    assert got.columns == ["id", "body", "row", "places", "doc", "n_bytes", "n_removed", "n_spans"]
    assert sorted((r["id"] or 0, bytes(r["body"]), r["row"], r["n_removed"]) for r in got.collect()) == [
        (0, b"xyz", 1, 0), (1, b"", 7, 6), (1, b"", 7, 6),
    ]
    assert remove_repeated_strings(rows.limit(0), "body", "id").count() == 0
