"""Remove long strings that occur more than once in a corpus, byte by byte, with suffix arrays.

Suffixes that agree in their first ``width`` bytes must meet.  So each string of that length is assigned
the smallest hash among the short runs of bytes inside it, its anchor: equal strings have equal anchors.
Neighbouring strings with one anchor form a stretch of text, about one for seventy bytes.

* Stretches are sorted by anchor and content.  Equal ones repeat as a whole, and an anchor that is met
  once needs no more work.
* Different stretches with the same anchor go to one task, which builds their suffix array in two stages:
  suffixes smaller than their successors are sorted directly, all others follow from them by scanning the
  array bucket by bucket.  Neighbours in the array that share ``width`` bytes are repeats.
* An anchor with a crowd of different stretches, such as a common line in varied surroundings, is not
  gathered.  Its stretches are halved again and again, at equal distances from the anchor.  Spark sorts the
  parts by the bytes that all strings in a part share: where these are unique, so are the strings, and equal
  parts repeat as a whole.  Only parts with equal cores and different ends are divided further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.sorting import listed, neighbours, smallest, spread
from marquee.llm.tables import beside_text, restored, row_key, save
from marquee.llm.words import RollingHash, mix, slices, text_bytes

_STRETCHES = "anchor long, content long, doc long, text_hash int, start int, count int"
_PLACES = "anchor long, doc long, text_hash int, start int, count int, state int"
_PIECES = "anchor long, doc long, text_hash int, start int, piece binary"
_ANCHORED = "doc long, text_hash int, start int, count int, reach int, piece binary"
_PARTS = "core long, content long, doc long, text_hash int, start int, count int, reach int, piece binary"
_MATCHES = "border long, place long, doc long, text_hash int, start int, count int"
_REPEATS = "doc long, text_hash int, start int, count int"
# What is known of a stretch: it occurs twice; it must be compared with others; it stands in a crowd.
_REPEATED, _COMPARED, _CROWDED = 1, 2, 4
_CROWD = 256
_CHUNK = 1 << 19
_PORTION = 1 << 19
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def remove_repeated_strings(
    documents: DataFrame, text_col: str = "text", id_col: str = "doc_id", width: int = 200, run: int = 64
) -> DataFrame:
    """Cut every byte that lies in a string of ``width`` bytes which also starts elsewhere.

    Texts count as UTF-8.  The result has the columns of ``documents``, with the remaining bytes in
    ``text_col`` as binary, since a cut may fall inside a character, and three more (replacing any of the
    same name): ``n_bytes`` of the whole text, ``n_removed``, and ``n_spans``, the maximal runs removed.
    A null text counts as empty.  Rows that repeat another row are places of their own, so both lose their
    bytes if long enough.  ``run`` is the length in bytes of the anchors, at most ``width``.
    """
    run = min(run, width)
    spark, new = documents.sparkSession, ("n_bytes", "n_removed", "n_spans")
    keyed = documents.select(
        beside_text(documents, text_col, new), F.col(text_col).alias("text"), *row_key(id_col, text_col)
    )
    places = (
        keyed.select("doc", "text_hash", "text")
        .mapInArrow(lambda batches: _find_stretches(batches, width, run), _STRETCHES)
        .repartitionByRange("anchor", "content", "doc", "start")
        .sortWithinPartitions("anchor", "content")
        .mapInArrow(_compare_stretches, _PLACES)
    )
    places = save(spark, places, "repeated-stretches")
    marked = keyed.join(
        places.groupBy("doc", "text_hash").agg(
            F.collect_set(F.struct("anchor", "start", "count", "state")).alias("places")
        ),
        ["doc", "text_hash"],
        "left",
    )

    def texts_with(state: int) -> DataFrame:
        some = F.filter("places", lambda p: p["state"].bitwiseAND(F.lit(state)) > 0)
        return marked.select("doc", "text_hash", "text", some.alias("places")).filter(F.size("places") > 0)

    gathered = (
        texts_with(_COMPARED)
        .mapInArrow(lambda batches: _cut_pieces(batches, width), _PIECES)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(lambda batches: _compare_suffixes(batches, width), _REPEATS)
    )
    crowded, read = texts_with(_CROWDED), lambda batches: _find_anchors(_cut_pieces(batches, width), width, run)
    for reach in reversed([4**k for k in range(1, 10) if 4**k <= width - run]):
        parts = _by_content(crowded, read, width, reach).mapInArrow(_compare_parts, _ANCHORED)
        parts = save(spark, parts, "divided-stretches")
        gathered = gathered.unionByName(parts.filter("piece is null").select(*gathered.columns))
        crowded, read = parts.filter("piece is not null"), iter
    single = (
        _by_content(crowded, read, width, 1)
        .mapInArrow(_compare_strings, _MATCHES)
        # Equal strings that only the border between two tasks parts meet here.
        .withColumn("met", F.count("*").over(Window.partitionBy("border", "place")))
        .filter("border is null or met > 1")
        .select(*gathered.columns)
    )
    repeats = (
        gathered.unionByName(single)
        .groupBy("doc", "text_hash")
        .agg(F.collect_set(F.struct("start", "count")).alias("repeats"))
    )
    whole = F.filter("places", lambda p: p["state"].bitwiseAND(F.lit(_REPEATED)) > 0)
    spans = F.concat(
        F.coalesce(F.transform(whole, lambda p: F.struct(p["start"], p["count"])), F.array()),
        F.coalesce("repeats", F.array()),
    )
    schema = keyed.select("row", F.col("text").cast("binary")).schema
    for name in new:
        schema = schema.add(name, "long")
    cut = (
        marked.join(repeats, ["doc", "text_hash"], "left")
        .select("row", "text", spans.alias("spans"))
        .mapInArrow(lambda batches: _cut(batches, width), schema)
    )
    return cut.select(*restored(documents, text_col, new), *new)


def _find_stretches(batches: Iterator[pa.RecordBatch], width: int, run: int) -> Iterator[pa.RecordBatch]:
    """One row per stretch: ``count`` strings in a row, in one document, that share an anchor.

    Texts are read in chunks of bounded size; a stretch that is cut there is only compared once more.
    """
    low = np.uint64(0xFFFFFFFF)
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for begin in range(0, len(data) - width + 1, _CHUNK):
            chunk = data[begin : begin + _CHUNK + width - 1]
            rolling = RollingHash(_BYTE_VALUES[chunk])
            runs = np.arange(len(chunk) - run + 1)
            hashes = rolling.runs(runs, runs + run)
            # The place in the low half makes the leftmost of equal hashes the smallest.
            chosen = smallest((hashes & ~low) | runs.astype(np.uint64), width - run + 1) & low
            chosen = chosen.astype(np.int64)
            changes = np.ones(len(chosen), dtype=bool)
            changes[1:] = chosen[1:] != chosen[:-1]
            # No string may cross the end of its text.
            ends = bounds[1:-1] - begin
            ends = ends[(ends > 0) & (ends < len(chosen) + width)]
            crossing = np.zeros(len(chosen) + 1, dtype=np.int32)
            np.add.at(crossing, np.clip(ends - width + 1, 0, len(chosen)), 1)
            np.add.at(crossing, np.clip(ends, 0, len(chosen)), -1)
            inside = np.cumsum(crossing)[:-1] == 0
            changes[1:] |= inside[1:] != inside[:-1]
            changes[ends[ends < len(chosen)]] = True
            start = np.flatnonzero(changes)
            count = np.diff(np.append(start, len(chosen)))
            start, count = start[inside[start]], count[inside[start]]
            row = np.searchsorted(bounds, start + begin, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[chosen[start]].view(np.int64)),
                    pa.array(rolling.runs(start, start + count + width - 1).view(np.int64)),
                    batch.column("doc").take(pa.array(row)),
                    batch.column("text_hash").take(pa.array(row)),
                    pa.array((start + begin - bounds[row]).astype(np.int32)),
                    pa.array(count.astype(np.int32)),
                ],
                names=["anchor", "content", "doc", "text_hash", "start", "count"],
            )


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the stretches that repeat, and of each kind one or two that stand next to another kind.

    Where the rows of an anchor go on beyond a batch, or may do so beyond the task, the crowd there is out
    of sight.  Such rows take part in both comparisons, so a crowd and its ends still meet; a batch in the
    middle of an anchor counts as a crowd.
    """
    for batch, [anchor, content], (opens, closes) in neighbours(batches, ["anchor", "content"]):
        same_before, same_after = (a & c for a, c in zip(anchor, content))
        near_before, near_after = anchor[0].copy(), anchor[1].copy()
        near_before[0] |= opens
        near_after[-1] |= closes
        compared = (near_before & ~same_before) | (near_after & ~same_after)
        group = np.cumsum(~near_before)
        group -= group[0]
        crowded = np.bincount(group, weights=~same_before)[group] > _CROWD
        before, after = (group == 0) & near_before[0], (group == group[-1]) & near_after[-1]
        crowded |= before & after
        state = _REPEATED * (same_before | same_after)
        state += _COMPARED * (compared & ~crowded) + _CROWDED * (compared & (crowded | before | after))
        kept = np.flatnonzero(state)
        yield pa.RecordBatch.from_arrays(
            [batch.column(c).take(pa.array(kept)) for c in ("anchor", "doc", "text_hash", "start", "count")]
            + [pa.array(state[kept].astype(np.int32))],
            names=["anchor", "doc", "text_hash", "start", "count", "state"],
        )


def _cut_pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each stretch that must be compared with others."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        data, bounds = text_bytes(batch.column("text"))
        row, items = listed(batch.column("places"))
        start, count = (items.field(c).to_numpy().astype(np.int64) for c in ("start", "count"))
        size = count + width - 1
        places = spread(start + bounds[row], size)
        offsets = pa.array(np.append(0, np.cumsum(size)).astype(np.int32))
        pieces = pa.BinaryArray.from_buffers(
            pa.binary(), len(row), [None, offsets.buffers()[1], pa.py_buffer(data[places])]
        )
        yield pa.RecordBatch.from_arrays(
            [items.field("anchor")]
            + [batch.column(c).take(pa.array(row)) for c in ("doc", "text_hash")]
            + [items.field("start"), pieces],
            names=["anchor", "doc", "text_hash", "start", "piece"],
        )


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted pieces in tables of about ``_PORTION`` bytes, with no anchor divided between two."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        anchor = held.column("anchor").to_numpy()
        heads = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, np.int64)
        sizes = pc.binary_length(held.column("piece")).to_numpy().astype(np.int64)
        portion = (np.cumsum(sizes) - sizes)[heads] // _PORTION
        cuts = [0, *heads[1:][np.diff(portion) > 0].tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield held.slice(a, b - a)
        held = held.slice(cuts[-1])
    if held is not None and len(held):
        yield held


def _compare_suffixes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The strings that are neighbours of an equal string in the suffix array of their pieces."""
    for table in _whole_anchors(batches):
        data, bounds = text_bytes(table.column("piece").combine_chunks())
        # A zero ends every piece; UTF-8 leaves room to count all bytes up by one.
        sizes = np.diff(bounds)
        text = np.zeros(len(data) + len(sizes), dtype=np.uint8)
        row = np.repeat(np.arange(len(sizes)), sizes)
        text[np.arange(len(data)) + row] = data + np.uint8(1)
        heads = bounds[:-1] + np.arange(len(sizes))
        order = suffix_array(text, width)
        full = np.zeros(len(text), dtype=bool)
        full[spread(heads, sizes - width + 1)] = True
        order = order[full[order]]
        equal = share_prefix(text, order[:-1], order[1:], width)
        found = np.zeros(len(text) + 1, dtype=bool)
        found[order[:-1][equal]] = True
        found[order[1:][equal]] = True
        edges = np.diff(found, prepend=False)
        begin, end = np.flatnonzero(edges).reshape(-1, 2).T
        row = np.searchsorted(heads, begin, side="right") - 1
        start = table.column("start").to_numpy()[row] + begin - heads[row]
        yield pa.RecordBatch.from_arrays(
            [table.column(c).combine_chunks().take(pa.array(row)) for c in ("doc", "text_hash")]
            + [pa.array(start.astype(np.int32)), pa.array((end - begin).astype(np.int32))],
            names=["doc", "text_hash", "start", "count"],
        )


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number that sorts like them."""
    have = np.append(text, np.zeros(7, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):
        have = (have[:-step] << np.uint64(8 * step)) | have[step:]
    return have


def share_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Whether the ``width`` bytes from ``a`` and from ``b`` on are the same, for each pair."""
    eights = _eights(text)
    alive = np.arange(len(a))
    for depth in [*range(0, width - 7, 8), max(width - 8, 0)]:
        if width >= 8:
            same = eights[a[alive] + depth] == eights[b[alive] + depth]
        else:
            same = (eights[a[alive]] ^ eights[b[alive]]) >> np.uint64(8 * (8 - width)) == 0
        alive = alive[same]
    equal = np.zeros(len(a), dtype=bool)
    equal[alive] = True
    return equal


def _sort_directly(text: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """The suffixes at ``places``, sorted by at least their first ``width`` bytes, eight at a time."""
    eights = np.append(_eights(text), np.zeros(width + 8, np.uint64))
    keys = eights[places]
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    opens = np.ones(len(places), dtype=bool)
    opens[1:] = keys[1:] != keys[:-1]
    for depth in range(8, width, 8):
        closes = np.append(opens[1:], True)
        tied = np.flatnonzero(~(opens & closes))
        if not len(tied):
            break
        keys = eights[places[tied] + depth]
        group = np.cumsum(opens[tied])
        order = np.lexsort((keys, group))
        places[tied] = places[tied[order]]
        keys = keys[order]
        opens[tied[1:]] |= keys[1:] != keys[:-1]
    return places


def suffix_array(text: np.ndarray, width: int) -> np.ndarray:
    """All places of ``text`` in the order of the suffixes that start there, by two-stage sorting.

    Zeros end the pieces of the text, and the text itself.  Suffixes that agree in their first ``width``
    bytes, or up to the end of their pieces, may come in any order.
    """
    n = len(text)
    # A suffix is smaller than its successor if the next different byte is greater.
    runs = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    rises = np.append(text[runs[1:]] > text[runs[:-1]], False)
    smaller = np.repeat(rises, np.diff(np.append(runs, n)))
    smaller[text == 0] = True
    counts = np.bincount(text, minlength=256)
    starts = np.append(0, np.cumsum(counts))
    larger = counts - np.bincount(text[smaller], minlength=256)

    array = np.empty(n, dtype=np.int64)
    direct = np.flatnonzero(smaller & (text > 0))
    direct = np.concatenate([np.flatnonzero(text == 0), _sort_directly(text, direct, width)])
    array[spread(starts[:-1] + larger, counts - larger)] = direct

    # Scan the buckets; each suffix found puts the larger one before it at the front of that one's bucket.
    filled = starts[:-1].copy()

    def induce(places: np.ndarray) -> None:
        before = places[places > 0] - 1
        before = before[~smaller[before]]
        byte = text[before]
        order = np.argsort(byte, kind="stable")
        new = np.bincount(byte, minlength=256)
        array[spread(filled, new)] = before[order]
        filled[:] += new

    for byte in np.flatnonzero(counts):
        done = starts[byte]
        while done < filled[byte]:
            part = slice(done, filled[byte])
            done = filled[byte]
            induce(array[part])
        induce(array[done : starts[byte + 1]])
    return array


def _find_anchors(batches: Iterator[pa.RecordBatch], width: int, run: int) -> Iterator[pa.RecordBatch]:
    """The pieces with ``reach``, how far before its anchor a piece begins."""
    for batch in batches:
        data, bounds = text_bytes(batch.column("piece"))
        sizes = np.diff(bounds) - run + 1
        at = spread(bounds[:-1], sizes)
        row = np.repeat(np.arange(len(sizes)), sizes)
        here = RollingHash(_BYTE_VALUES[data]).runs(at, at + run) == batch.column("anchor").to_numpy().view(np.uint64)[row]
        # The leftmost run with the anchor's hash is the anchor.
        _, first = np.unique(row[here], return_index=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("doc", "text_hash", "start")]
            + [pa.array((np.diff(bounds) - width + 1).astype(np.int32))]
            + [pa.array((at[here][first] - bounds[:-1]).astype(np.int32)), batch.column("piece")],
            names=["doc", "text_hash", "start", "count", "reach", "piece"],
        )


def _by_content(rows: DataFrame, read: Callable, width: int, reach: int) -> DataFrame:
    """The pieces that ``read`` finds in the batches of ``rows``, divided by ``reach``, equal ones side by side.

    They are written first, since Spark reads them twice, to find the borders of the ranges and to sort them.
    """
    parts = rows.mapInArrow(lambda batches: _divide(read(batches), width, reach), _PARTS)
    parts = save(rows.sparkSession, parts, "parts")
    return parts.repartitionByRange("core", "content", "doc", "start").sortWithinPartitions("core", "content")


def _divide(batches: Iterator[pa.RecordBatch], width: int, reach: int) -> Iterator[pa.RecordBatch]:
    """Divide pieces where the distance of their strings from the anchor passes a multiple of ``reach``.

    ``core`` hashes the bytes that all strings of a part share, ``content`` those of all its strings.
    """
    for batch in (part for whole in batches for part in slices(whole, "piece", _PORTION)):
        data, bounds = text_bytes(batch.column("piece"))
        start, count, before = (batch.column(c).to_numpy().astype(np.int64) for c in ("start", "count", "reach"))
        parts = before // reach - (before - count + 1) // reach + 1
        row = np.repeat(np.arange(len(batch)), parts)
        level = before[row] // reach - spread(np.zeros(len(parts), np.int64), parts)
        high = np.minimum(before[row], level * reach + reach - 1)
        low = np.maximum((before - count + 1)[row], level * reach)
        begin = bounds[row] + before[row] - high
        end = begin + high - low + width
        core = bounds[row] + before[row] - level * reach
        rolling = RollingHash(_BYTE_VALUES[data])
        offsets = pa.py_buffer(np.append(0, np.cumsum(end - begin)).astype(np.int32))
        pieces = pa.BinaryArray.from_buffers(
            pa.binary(), len(row), [None, offsets, pa.py_buffer(data[spread(begin, end - begin)])]
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array(rolling.runs(core, core + width - reach + 1).view(np.int64)), pa.array(rolling.runs(begin, end).view(np.int64))]
            + [batch.column(c).take(pa.array(row)) for c in ("doc", "text_hash")]
            + [pa.array(v.astype(np.int32)) for v in (start[row] + before[row] - high, high - low + 1, high)]
            + [pieces],
            names=["core", "content", "doc", "text_hash", "start", "count", "reach", "piece"],
        )


def _compare_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts that repeat as a whole, without their bytes, and one or two of each kind beside another kind."""
    names = ["doc", "text_hash", "start", "count", "reach"]
    for batch, [core, content], (opens, closes) in neighbours(batches, ["core", "content"]):
        same_before, same_after = (a & c for a, c in zip(core, content))
        near_before, near_after = core[0].copy(), core[1].copy()
        near_before[0] |= opens
        near_after[-1] |= closes
        whole = pa.array(np.flatnonzero(same_before | same_after))
        yield batch.select(names).take(whole).append_column("piece", pa.nulls(len(whole), pa.binary()))
        compared = np.flatnonzero((near_before & ~same_before) | (near_after & ~same_after))
        yield batch.select([*names, "piece"]).take(pa.array(compared))


def _compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The coordinates of strings that occur at least twice, and those at the task's borders once more.

    The latter carry their hash in ``border``, to be compared with the task beside this one.
    """
    names = ["doc", "text_hash", "start", "count"]
    for batch, [core, content], (opens, closes) in neighbours(batches, ["core", "content"]):
        kept = pa.array(np.flatnonzero((core[0] & content[0]) | (core[1] & content[1])))
        edges = pa.array(np.unique([0] * opens + [len(batch) - 1] * closes).astype(np.int64))
        for rows, keys in (
            (kept, [pa.nulls(len(kept), pa.int64()), batch.column("doc").take(kept)]),
            (edges, [batch.column(c).take(edges) for c in ("core", "content")]),
        ):
            yield pa.RecordBatch.from_arrays(keys + batch.select(names).take(rows).columns, names=["border", "place", *names])


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Take the bytes covered by repeated strings out of each text."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        data, bounds = text_bytes(batch.column("text"))
        row, items = listed(batch.column("spans"))
        start = items.field("start").to_numpy() + bounds[row]
        depth = np.zeros(len(data) + 1, dtype=np.int32)
        np.add.at(depth, start, 1)
        np.add.at(depth, start + items.field("count").to_numpy() + width - 1, -1)
        gone = np.cumsum(depth[:-1], dtype=np.int32) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        first = bounds[:-1][bounds[:-1] < len(data)]
        opens[first] = gone[first]
        removed, spans = (np.diff(np.append(0, np.cumsum(flags))[bounds]) for flags in (gone, opens))
        offsets = bounds - np.append(0, np.cumsum(removed))
        kept = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gone])]
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), kept.cast(pa.binary()), pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans)],
            names=["row", "text", "n_bytes", "n_removed", "n_spans"],
        )
