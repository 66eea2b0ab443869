"""The trie of common conversation beginnings, and what sharing them saves.

Conversations that start with the same turns share a path from the root.  Every node counts its members;
totals over subtrees come from parallel tree contraction, whose rounds grow with the logarithm of the tree
and not with its depth:

* rake: all leaves hand their totals to their parents and go;
* compress: in chains of nodes with one child each, about every second one hands its sum to its parent, is
  bridged, and goes;
* once only the root is left, the bridged nodes return in reverse order, each with its child's total.

Nodes are known by two hashes of their turns, 128 bits together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import join_crowded, save
from marquee.operators.ranking import sort_positions

_BLOCK = 4096
_TOTALS = ("n_leaves", "saved_bytes")


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn"
) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, which has ``role`` and ``text``.

    Returns ``conv_id`` and ``depth``, which name a node by its smallest member and its number of turns;
    ``parent_conv_id``; ``n_convs``, the conversations that begin with it; ``n_children``; ``n_leaves``
    and ``saved_bytes`` over its subtree, itself included, where a node saves its last text once for each
    member but one; and ``ends_sha256``, the SHA-256 of the ids of the members that end there, in numeric
    order with commas between.

    Turns follow their number, nulls first, then role and text; a null role or text is empty.  Rows
    without an id take no part.  Ids listed in ``conversations`` that have no turns are members of the
    root.  Without any conversation there is no root and no row.
    """
    spark = turns.sparkSession
    steps = save(spark, _steps(turns, id_col, turn_col), "trie-steps")
    ids = steps.select("conv_id") if conversations is None else steps.select("conv_id").unionByName(
        conversations.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv_id"))
    )
    root = F.struct(F.lit(0).cast("long").alias("depth"), *(F.lit(0).cast("long").alias(c) for c in ("one", "two")))
    members = steps.select("conv_id", "node", "parent", "size", "last").unionByName(
        ids.distinct()
        .join(steps.filter("last").select("conv_id", F.lit(False).alias("last")), "conv_id", "left")
        .select("conv_id", root.alias("node"), F.lit(None).alias("parent"), F.lit(0).alias("size"), F.coalesce("last", F.lit(True)).alias("last"))
    )
    nodes = members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.max("parent").alias("parent"),
        ((F.count("*") - 1) * F.max("size")).alias("saved_bytes"),
    )
    nodes = save(spark, nodes, "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")).filter("node is not null")
    nodes = save(spark, nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")
    leaf = (F.col("n_children") == 0).cast("long").alias("n_leaves")
    totals = subtree_totals(nodes.select("node", "parent", leaf, "saved_bytes"), _TOTALS)
    named = join_crowded(
        nodes.drop("saved_bytes"),
        nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")),
        "parent",
    )
    ends = _ends(members.filter("last").select("node", "conv_id"))
    nobody = hashlib.sha256(b"").hexdigest()
    return (
        named.join(totals, "node")
        .join(ends, "node", "left")
        .select(
            "conv_id", "node.depth", "parent_conv_id", "n_convs", "n_children", *_TOTALS,
            F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
        )
    )


def _steps(turns: DataFrame, id_col: str, turn_col: str) -> DataFrame:
    """One row per turn: its conversation, the node it leads to, the node before, and its text's size.

    Rows are sorted over all tasks and numbered in blocks, so that even a conversation that holds most of
    all turns is spread.  A node's hashes combine those of its turns and their places.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.xxhash64(*said).alias("one"),
        F.xxhash64(F.lit(1), *said).alias("two"),
        F.octet_length(said[1]).cast("long").alias("size"),
    )
    order = [F.asc_nulls_first("turn"), F.asc("one"), F.asc("two")]
    rows = sort_positions(rows, [F.asc("conv_id"), *order], "at").withColumn("block", F.floor(F.col("at") / _BLOCK))
    keys = ["conv_id", "block"]
    bounds = rows.groupBy(keys).agg(F.min("at").alias("first"), F.max("at").alias("final"))
    whole = Window.partitionBy("conv_id")
    bounds = bounds.select(*keys, F.min("first").over(whole).alias("first"), F.max("final").over(whole).alias("final"))
    place = F.col("at") - F.col("first") + 1
    rows = rows.join(bounds, keys).select(
        *keys, "at", "size", place.alias("place"), (F.col("at") == F.col("final")).alias("last"),
        F.xxhash64(place, "one").alias("one"), F.xxhash64(place, "two").alias("two"),
    )
    hashes = ("one", "two")
    before = rows.groupBy(keys).agg(*(F.bit_xor(c).alias(c) for c in hashes))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select(*keys, *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in hashes))
    inside = Window.partitionBy(keys).orderBy("at")
    upto = [F.bit_xor(c).over(inside).bitwiseXOR(F.col(f"{c}_before")) for c in hashes]
    return (
        rows.join(before, keys)
        .select("conv_id", "place", "size", "last", *hashes, *(u.alias(f"{c}_upto") for c, u in zip(hashes, upto)))
        .select(
            "conv_id", "size", "last",
            F.struct(F.col("place").alias("depth"), *(F.col(f"{c}_upto").alias(c) for c in hashes)).alias("node"),
            F.struct(
                (F.col("place") - 1).alias("depth"), *(F.col(f"{c}_upto").bitwiseXOR(F.col(c)).alias(c) for c in hashes)
            ).alias("parent"),
        )
    )


def subtree_totals(nodes: DataFrame, values: tuple[str, ...]) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, itself included.

    ``nodes`` has one row per node with its ``parent``, which is null for a root.  Both are structs whose
    field ``depth`` grows by one from parent to child.
    """
    spark = nodes.sparkSession
    left, rounds = nodes.select("node", "parent", *values), []
    depth = left.agg(F.max("node.depth")).first()[0] or 0
    while True:
        # Rake: nodes without children are settled.
        parents = left.select(F.col("parent").alias("node"), F.lit(False).alias("leaf")).distinct()
        left = save(
            spark, left.join(parents, "node", "left").withColumn("leaf", F.coalesce("leaf", F.lit(True))), "trie-rake"
        )
        settled = left.filter("leaf").select("node", *values)
        below = left.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *(F.sum(F.when(F.col("leaf"), F.col(v)).otherwise(0)).alias(f"more_{v}") for v in values),
            F.count_if(~F.col("leaf")).alias("open"),
            F.min(F.when(~F.col("leaf"), F.col("node"))).alias("child"),
        )
        # Compress: of two neighbours in a chain, one bit of their depths says which one may go.
        bit = len(rounds) % max(1, depth.bit_length())
        odd, child_odd = (F.getbit(c, F.lit(bit)) == 1 for c in ("node.depth", "child.depth"))
        left = save(
            spark,
            left.filter(~F.col("leaf"))
            .join(below, "node")
            .select("node", "parent", *((F.col(v) + F.col(f"more_{v}")).alias(v) for v in values),
                    F.when((F.col("open") == 1) & odd & ~child_odd & F.col("parent").isNotNull(), F.col("child")).alias("child")),
            "trie-compress",
        )
        bridged = left.filter("child is not null")
        remaining = left.agg(F.count("*"), F.count("child")).first()
        rounds.append((settled, bridged if remaining[1] else None))
        if not remaining[0]:
            break
        left = left.filter("child is null").select("node", "parent", *values)
        if remaining[1]:
            handed = bridged.select(F.col("parent").alias("node"), *values, F.lit(None).cast(left.schema["parent"].dataType).alias("above"))
            moved = bridged.select(F.col("child").alias("node"), *(F.lit(0).alias(v) for v in values), F.col("parent").alias("above"))
            news = handed.unionByName(moved).groupBy("node").agg(
                *(F.sum(v).alias(f"more_{v}") for v in values), F.max("above").alias("above")
            )
            left = left.join(news, "node", "left").select(
                "node", F.coalesce("above", "parent").alias("parent"),
                *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values),
            )
    known = None
    for settled, bridged in reversed(rounds):
        if bridged is not None:
            below = known.select(F.col("node").alias("child"), *(F.col(v).alias(f"more_{v}") for v in values))
            returned = bridged.join(below, "child").select(
                "node", *((F.col(v) + F.col(f"more_{v}")).alias(v) for v in values)
            )
            settled = settled.unionByName(save(spark, returned, "trie-expand"))
        known = settled if known is None else settled.unionByName(known)
    return known


def _ends(members: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of the sorted ids of its members.

    Ids are first joined to long strings in all tasks; a node's digest then reads these one by one.
    """
    key = members.select("node.*").columns
    flat = members.select("node.*", "conv_id")
    schema = flat.select(*key, "conv_id").schema
    parts = (
        flat.repartitionByRange(*key, "conv_id")
        .sortWithinPartitions(*key, "conv_id")
        .mapInArrow(_join_ids, schema.add("ids", "string"))
    )
    return (
        parts.repartition(*key)
        .sortWithinPartitions(*key, "conv_id")
        .mapInArrow(_digest, flat.select(*key).schema.add("ends_sha256", "string"))
        .select(F.struct(*key).alias("node"), "ends_sha256")
    )


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and node, the first id and all ids with commas between."""
    for batch in batches:
        *key, ids = (column.to_pylist() for column in batch.columns)
        rows: dict[tuple, list[int]] = {}
        for node, conversation in zip(zip(*key), ids):
            rows.setdefault(node, []).append(conversation)
        yield pa.RecordBatch.from_pylist(
            [
                dict(zip(batch.schema.names, (*node, found[0])), ids=",".join(map(str, found)))
                for node, found in rows.items()
            ],
            schema=batch.schema.append(pa.field("ids", pa.string())),
        )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node, over its strings in order."""
    last, digest = None, None
    for batch in batches:
        *key, _, ids = (column.to_pylist() for column in batch.columns)
        names = batch.schema.names[: len(key)]
        schema = pa.schema([batch.schema.field(n) for n in names] + [pa.field("ends_sha256", pa.string())])
        rows = []
        for node, part in zip(zip(*key), ids):
            if node == last:
                digest.update(b"," + part.encode())
                continue
            if last is not None:
                rows.append(dict(zip(names, last), ends_sha256=digest.hexdigest()))
            last, digest = node, hashlib.sha256(part.encode())
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
    if last is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, last), ends_sha256=digest.hexdigest())], schema=schema)
