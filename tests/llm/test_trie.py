"""Common conversation beginnings against a trie built in plain Python, on made-up chat turns."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marquee.llm.tables import join_crowded
from marquee.llm.trie import conversation_trie


def brute_force(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conversation, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    leaves, saved = {}, {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    for node, found in members.items():
        ends = ",".join(str(c) for c in found if len(conversations[c]) == len(node))
        yield (
            found[0], len(node), members[node[:-1]][0] if node else None, len(found), len(children[node]),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        )


def test_trie_matches_brute_force(spark):
    draw = random.Random(3)
    turns = [("user", f"été {i}") for i in range(5)] + [("assistant", ""), ("", "x")]
    conversations = {i: [draw.choice(turns) for _ in range(draw.randrange(6))] for i in range(-20, 300)}
    # A long chain, a copy of it that leaves it half way, and many copies of one conversation.
    chain = [draw.choice(turns) for _ in range(150)]
    conversations |= {1000: chain, 1001: chain[:90] + [("user", "other")], 1002: chain[:40]}
    conversations |= {i: turns[:3] for i in range(2000, 2400)}
    rows = [(c, i, role or None, text or None, "x") for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    draw.shuffle(rows)
    rows += [(None, 0, "user", "no conversation", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string").repartition(6)
    everyone = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    got = conversation_trie(table, everyone)
    assert Counter(map(tuple, got.collect())) == Counter(brute_force(conversations))


def test_null_numbers_come_first_and_no_turns_give_no_nodes(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = spark.createDataFrame([(1, 0, "b", "later"), (1, None, "a", "first"), (2, 5, "a", "first")], schema)
    got = {(r["conv_id"], r["depth"]): r["n_convs"] for r in conversation_trie(rows).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 1}
    assert conversation_trie(rows.limit(0)).count() == 0


def test_joins_on_a_crowded_key_keep_every_row(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 7000).alias("key"))
    lookup = spark.range(6000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    hot = rows.withColumn("key", F.when(F.col("id") % 2 == 0, 5).otherwise(F.col("key")))
    want = hot.join(lookup, "key", "left").select("id", "key", "value")
    got = join_crowded(hot, lookup, "key").select("id", "key", "value")
    assert got.count() == 20_000 and got.exceptAll(want).count() == 0
