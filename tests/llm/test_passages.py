"""Repeated passages against a plain search, in made-up texts full of copies, overlaps and loops."""

import random
from collections import Counter

from marquee.llm.substrings import remove_repeated_passages


def kept_by_brute_force(texts, window):
    split = [(t or "").split() for t in texts]
    places = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    kept = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if places[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept.append(" ".join(w for i, w in enumerate(words) if i not in gone))
    return kept


def test_copies_overlaps_and_loops_match_brute_force(spark):
    draw = random.Random(8)

    def fresh(n):
        return [f"w{draw.randrange(10**6)}" for _ in range(n)]

    passages = [fresh(draw.randrange(5, 120)) for _ in range(12)]
    texts = [None, "", " \n", "a " * 300, "a b " * 90, " ".join(passages[0]) + " "]
    for _ in range(300):
        words = fresh(draw.randrange(0, 30))
        for _ in range(draw.randrange(4)):
            passage = draw.choice(passages)
            cut = draw.randrange(len(passage)) if draw.random() < 0.5 else 0
            words += passage[cut:] + fresh(draw.choice([0, 0, 3, 20]))
        # White space differs between copies and is no part of a word.
        texts.append(draw.choice([" ", "  ", "\n"]).join(words))
    texts += texts[20:60]
    rows = [(i % 320, t) for i, t in enumerate(texts)] + [(7000, texts[-1])] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    for window in (12, 35):
        want = Counter(zip((r[0] for r in rows), kept_by_brute_force([r[1] for r in rows], window)))
        got = remove_repeated_passages(docs, window=window).collect()
        assert Counter((r.doc_id, r.text) for r in got) == want


def test_a_passage_in_thousands_of_documents_is_cut_everywhere(spark):
    shared = " ".join(f"s{i}" for i in range(60))
    docs = spark.range(5000).selectExpr("id AS doc_id", f"concat('before', id, ' {shared} after', id) AS text")
    got = remove_repeated_passages(docs, window=35).select("doc_id", "text", "n_removed").collect()
    assert len(got) == 5000
    assert all((r.text, r.n_removed) == (f"before{r.doc_id} after{r.doc_id}", 60) for r in got)
