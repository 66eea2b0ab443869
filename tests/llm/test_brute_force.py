"""Corpus operators against plain versions of the same rules, on random rows made up for the tests."""

import collections
import random
import re

import numpy as np
import xxhash

from marquee.llm import chat
from marquee.llm.decontaminate import find_leaks
from marquee.llm.packing import best_fit_decreasing
from marquee.llm.shards import write_shards
from marquee.llm.simhash import simhash
from marquee.sources.workspace import fresh_dir


def test_fingerprints_match_the_majority_of_shingle_bits():
    draw = random.Random(1)
    for n in (0, 1, 3, 4, 5, 40, 300):
        text = "\t".join(draw.choice(["ÄB", "Ab", "c", "　d", "Zz"]) + str(draw.randrange(9)) for _ in range(n))
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash(text, 4) % (1 << 64) == want


def test_packing_matches_plain_best_fit():
    draw = np.random.default_rng(2)
    for length in (10, 64, 1024):
        sizes = draw.integers(1, length, 400)
        rooms, want = [], {}
        for i in np.argsort(-sizes, kind="stable").tolist():
            fits = [room for room in rooms if room >= sizes[i]]
            place = min(fits) if fits else length
            if fits:
                rooms.remove(place)
            rooms.append(place - sizes[i])
            want[i] = length - place
        sequence, offset = best_fit_decreasing(sizes, length)
        assert sequence.max() + 1 == len(rooms) and offset.tolist() == [want[i] for i in range(400)]
        for s in range(len(rooms)):
            spans = sorted((offset[i], offset[i] + sizes[i]) for i in np.flatnonzero(sequence == s))
            assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:])) and spans[-1][1] <= length


def test_best_branches_match_a_walk_over_random_trees(spark):
    draw = random.Random(3)
    rows = [
        (tree, i, draw.randrange(max(0, i - 4), i) if i and draw.random() < 0.95 else None, "user", f"{tree}-{i}", float(draw.randrange(-3, 4)))
        for tree in range(25)
        for i in range(draw.randrange(1, 40))
    ]
    want = {}
    for tree in range(25):
        above = {r[1]: r for r in rows if r[0] == tree}
        paths = []
        for leaf in above.keys() - {r[2] for r in above.values()}:
            path = [above[leaf]]
            while path[-1][2] is not None:
                path.append(above[path[-1][2]])
            paths.append((-sum(r[5] for r in path), -len(path), leaf, [r[4] for r in reversed(path)]))
        want |= {(tree, n): p[3] for n, p in enumerate(sorted(paths)[:3], 1)}
    draw.shuffle(rows)
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = chat.format_conversations(messages, branches=3)
    read = got.select("tree_id", "branch", chat.read_turns(got.text).alias("turns")).collect()
    assert {(r.tree_id, r.branch): [t[1] for t in r.turns] for r in read} == want


def leaks_by_brute_force(texts, items):
    """All pairs whose best window of the item's length has a weighted shingle overlap of 0.8 or more."""

    def shingled(text):
        words = text.split()
        return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]

    found = {}
    for i, text in enumerate(texts):
        held = shingled(text)
        for k, item in enumerate(items):
            wanted = shingled(item)
            need = collections.Counter(wanted)
            for at in range(max(1, len(held) - len(wanted) + 1)):
                window = collections.Counter(held[at : at + len(wanted)])
                shared = sum((window & need).values())
                alike = shared / (window.total() + need.total() - shared)
                if alike >= 0.8:
                    found[i, k] = max(alike, found.get((i, k), 0))
    return found


def test_leaks_match_an_exact_search(spark):
    draw = random.Random(4)
    items = [[f"w{draw.randrange(3000)}" for _ in range(draw.randrange(20, 90))] for _ in range(12)]
    texts = []
    for n in range(240):
        passage = list(items[n % 12])
        # Each changed word breaks up to five shingles, so most passages are close to the limit.
        for at in draw.sample(range(len(passage)), draw.randrange(0, 2 + len(passage) // 35)):
            passage[at] = "other"
        around = [f"v{draw.randrange(3000)}" for _ in range(60)]
        texts.append(" ".join(around[:30] + passage + around[30:]))
    want = leaks_by_brute_force(texts, [" ".join(i) for i in items])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(docs, benchmark).collect()}
    print(f"{len(want) - len(got)} of {len(want)} leaks missed")
    # Fingerprints of windows just above the limit may lie outside the radius.
    assert len(want) > 100 and got.items() <= want.items() and len(got) >= 0.98 * len(want)


def test_shards_hold_a_random_order_that_repeats(spark):
    rows = [(i, f"text {i % 900}" * (i % 7)) for i in range(1000)]
    runs = []
    for parts in (1, 5):
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        got = write_shards(table, fresh_dir(spark, "shards"), 7, bucket_bytes=9000).collect()
        runs.append([r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))])
    assert runs[0] == runs[1] and sorted(runs[0]) == list(range(1000))
    # In a random order about half of all neighbours rise, and few stay next to each other.
    steps = np.diff(runs[0])
    assert 400 < (steps > 0).sum() < 600 and (steps == 1).sum() < 10
