"""Remove long passages that occur more than once in a corpus.

The corpus is read as a De Bruijn graph: every window of ``window`` consecutive words is an edge.

* Consecutive edges that share one anchor (the smallest hash among the word runs inside each of them) form a
  path, and the path is the unit that travels through Spark, about one row per dozen words.  Equal windows choose
  equal anchors, so no repeat is missed.
* Repeated paths are compacted by joins: where all places of a path lead on to the same next path, and that one
  is reached in no other way, the two become one.
* Where places share an anchor but their paths differ, the graph branches; only there are single edges compared.
* So far all rests on short hashes.  A join on the source coordinates brings compacted paths and single edges back
  to the texts, and only those whose words have the same digest as words elsewhere are cut.

A passage that a third of the corpus shares is spread over many tasks at every step.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.sorting import listed, neighbours, smallest, spread
from marquee.llm.tables import beside_text, join_crowded, restored, row_key, save
from marquee.llm.words import RollingHash, WordBatch, mix, slices

_PATHS = "anchor long, path long, next long, doc long, text_hash int, start int, edges int"
_PLACES = "path long, next long, doc long, text_hash int, start int, edges int, repeated boolean, branching boolean"
_SPANS = "digest long, digest2 long, part int, doc long, text_hash int, start int, edges int"
_REPEATS = "doc long, text_hash int, start int, edges int"
# Spans of the same words that are compared in one task, on average.
_TOGETHER = 1000


def remove_repeated_passages(
    documents: DataFrame, text_col: str = "text", id_col: str = "doc_id", window: int = 35, anchor: int = 10
) -> DataFrame:
    """Cut every word that lies in a ``window`` of words which also starts elsewhere.

    Words are maximal runs of anything but ASCII blanks.  The result has the columns of
    ``documents`` with the kept words in ``text_col``, joined by one space, and two more (replacing
    any of the same name): ``n_words``, the words found, and ``n_removed``.  A null text has no
    words and becomes empty, and so does one that consists of repeats.  Rows that repeat another
    row count as places of their own, so both lose their words if long enough.  Windows never
    cross from one document into the next.
    """
    spark, new = documents.sparkSession, ("n_words", "n_removed")
    keyed = documents.select(
        beside_text(documents, text_col, new),
        F.col(text_col).alias("text"),
        *row_key(id_col, text_col),
    )
    texts = keyed.select("doc", "text_hash", "text")

    places = (
        texts.mapInArrow(lambda batches: _find_paths(batches, window, anchor), _PATHS)
        .repartitionByRange("anchor", "path", "doc", "start")
        .sortWithinPartitions("anchor", "path")
        .mapInArrow(_compare_paths, _PLACES)
    )
    places = save(spark, places, "repeated-paths")
    found = join_crowded(places.drop("next"), _compact(places), "path")
    lists = found.groupBy("doc", "text_hash").agg(
        F.sort_array(
            F.collect_set(
                F.struct(
                    "start",
                    "edges",
                    "repeated",
                    "branching",
                    F.coalesce("continues", F.lit(False)).alias("continues"),
                    F.coalesce("occurs", F.lit(0)).alias("occurs"),
                )
            )
        ).alias("places")
    )
    repeats = (
        texts.join(lists, ["doc", "text_hash"])
        .mapInArrow(lambda batches: _read_spans(batches, window), _SPANS)
        .repartition("digest", "digest2", "part")
        .sortWithinPartitions("digest", "digest2", "part")
        .mapInArrow(_compare_spans, _REPEATS)
        .groupBy("doc", "text_hash")
        .agg(F.collect_set(F.struct("start", "edges")).alias("repeats"))
    )
    schema = keyed.select("row", "text").schema.add("n_words", "long").add("n_removed", "long")
    cut = (
        keyed.join(repeats, ["doc", "text_hash"], "left")
        .select("row", "text", "repeats")
        .mapInArrow(lambda batches: _cut(batches, window), schema)
    )
    return cut.select(*restored(documents, text_col, new), *new)


def _find_paths(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """One row per path: edges in a row, in one document, that share an anchor."""
    anchor = min(anchor, window)
    low = np.uint64(0xFFFFFFFF)
    for batch in (part for whole in batches for part in slices(whole, "text")):
        words = WordBatch(batch.column("text"))
        rolling = RollingHash(words.hashes())
        n = len(words.starts)
        if n < window:
            continue
        row_of = np.repeat(np.arange(len(batch)), np.diff(words.first))
        inside = row_of[: n - window + 1] == row_of[window - 1 :]
        runs = np.arange(n - anchor + 1)
        hashes = rolling.runs(runs, runs + anchor)
        # The place in the low half makes the leftmost of equal hashes the smallest.
        ranked = (hashes & ~low) | runs.astype(np.uint64)
        chosen = (smallest(ranked, window - anchor + 1) & low).astype(np.int64)
        at = np.flatnonzero(inside)
        if not len(at):
            continue
        chosen = chosen[at]
        opens = np.ones(len(at), dtype=bool)
        opens[1:] = (chosen[1:] != chosen[:-1]) | (row_of[at[1:]] != row_of[at[:-1]])
        heads = np.flatnonzero(opens)
        edges = np.diff(np.append(heads, len(at)))
        start = at[heads]
        row = row_of[start]
        path = rolling.runs(start, start + edges + window - 1).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(hashes[chosen[heads]].view(np.int64)),
                pa.array(path),
                pa.array(np.roll(path, -1), mask=np.append(row[1:] != row[:-1], True)),
                batch.column("doc").take(pa.array(row)),
                batch.column("text_hash").take(pa.array(row)),
                pa.array((start - words.first[row]).astype(np.int32)),
                pa.array(edges.astype(np.int32)),
            ],
            names=["anchor", "path", "next", "doc", "text_hash", "start", "edges"],
        )


def _compare_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the places whose path repeats, and those that stand for a path where the graph branches.

    The first and last place of each path are compared with the path beside it.  At the edge of a
    task, where the neighbour is out of sight, the place counts as both.
    """
    for batch, [anchor, path], (opens, closes) in neighbours(batches, ["anchor", "path"]):
        same_before, same_after = (a & p for a, p in zip(anchor, path))
        near_before, near_after = anchor[0].copy(), anchor[1].copy()
        near_before[0] |= opens
        near_after[-1] |= closes
        repeated = same_before | same_after
        repeated[0] |= opens
        repeated[-1] |= closes
        branching = (near_before & ~same_before) | (near_after & ~same_after)
        kept = np.flatnonzero(repeated | branching)
        yield pa.RecordBatch.from_arrays(
            [batch.column(c).take(pa.array(kept)) for c in ("path", "next", "doc", "text_hash", "start", "edges")]
            + [pa.array(repeated[kept]), pa.array(branching[kept])],
            names=["path", "next", "doc", "text_hash", "start", "edges", "repeated", "branching"],
        )


def _compact(places: DataFrame) -> DataFrame:
    """How often each repeated path ``occurs``, and whether it ``continues`` the path before it.

    It does if all places of that path lead to it and it occurs no more often, so that no other way leads there.
    """
    paths = (
        places.filter("repeated")
        .groupBy("path")
        .agg(
            F.count("*").alias("occurs"),
            F.when((F.count("next") == F.count("*")) & (F.min("next") == F.max("next")), F.min("next")).alias("next"),
        )
    )
    reached = paths.filter(F.col("next").isNotNull()).select(
        F.col("next").alias("path"), "occurs", F.lit(True).alias("continues")
    )
    return paths.drop("next").join(reached, ["path", "occurs"], "left")


def _read_spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Digests of the words in every compacted path, and in every single edge where paths branch."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        row, items = listed(batch.column("places"))
        start, edges, occurs = (items.field(c).to_numpy().astype(np.int64) for c in ("start", "edges", "occurs"))
        repeated, branching, continues = (
            items.field(c).to_numpy(zero_copy_only=False) for c in ("repeated", "branching", "continues")
        )
        at = np.flatnonzero(repeated)
        opens = np.ones(len(at), dtype=bool)
        opens[1:] = ~continues[at[1:]] | (row[at[1:]] != row[at[:-1]])
        heads, lasts = at[opens], at[np.append(opens[1:], True)[: len(at)]]
        # The places of very common words are dealt over several tasks, and single edges kept apart from paths.
        doc = batch.column("doc").to_numpy()
        part = mix((doc[row[heads]] + start[heads]).view(np.uint64)) % (occurs[heads] // _TOGETHER + 1).astype(np.uint64)
        singles = spread(start[branching], edges[branching])
        part = np.append(part.astype(np.int32), np.full(len(singles), -1, dtype=np.int32))
        length = np.append(start[lasts] + edges[lasts] - start[heads], np.ones(len(singles), dtype=np.int64))
        row = np.append(row[heads], np.repeat(row[branching], edges[branching]))
        start = np.append(start[heads], singles)

        words = WordBatch(batch.column("text"))
        plain = memoryview(b" ".join(b" ".join((t or "").encode() for t in batch.column("text").to_pylist()).split()))
        begins = np.append(0, np.cumsum(words.ends - words.starts + 1))
        first = start + words.first[row]
        spans = zip(begins[first].tolist(), (begins[first + length + window - 1] - 1).tolist())
        digests = np.frombuffer(b"".join(blake2b(plain[a:b], digest_size=16).digest() for a, b in spans), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(digests[0::2]), pa.array(digests[1::2]), pa.array(part)]
            + [batch.column(c).take(pa.array(row)) for c in ("doc", "text_hash")]
            + [pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32))],
            names=["digest", "digest2", "part", "doc", "text_hash", "start", "edges"],
        )


def _compare_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The coordinates of spans whose words occur at least twice."""
    for batch, equal, _ in neighbours(batches, ["digest", "digest2", "part"]):
        before, after = (np.logical_and.reduce(side) for side in zip(*equal))
        yield batch.select(["doc", "text_hash", "start", "edges"]).take(pa.array(np.flatnonzero(before | after)))


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Take the words covered by repeated edges out of each text."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        row, items = listed(batch.column("repeats"))
        start = items.field("start").to_numpy()
        length = items.field("edges").to_numpy() + window - 1
        order = np.argsort(row, kind="stable")
        bounds = np.searchsorted(row[order], np.arange(len(batch) + 1))
        kept, counts, removed = [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            words = (text or "").encode().split()
            counts.append(len(words))
            spans = order[bounds[i] : bounds[i + 1]]
            if len(spans):
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(depth, start[spans], 1)
                np.add.at(depth, start[spans] + length[spans], -1)
                stay = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
                words = [words[k] for k in stay.tolist()]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                pa.array(kept, pa.binary()).cast(pa.string()),
                pa.array(counts, pa.int64()),
                pa.array(removed, pa.int64()),
            ],
            names=["row", "text", "n_words", "n_removed"],
        )
