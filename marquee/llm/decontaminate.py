"""Find passages of benchmark items in a corpus.

A passage can only resemble an item if they share a run of five words.  So windows of the item's size
are laid on a document wherever such a run lines up.  Each window gets a SimHash.  Items within
``RADIUS`` differing bits are looked up by blocks of bits: fingerprints that close differ in at most two
bits of one of six blocks, and every item is listed under all such neighbours of its blocks.  Each
candidate is then compared exactly, by the weighted overlap of its shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import broadcast_if_small, row_key, save

SHINGLE = 5
_BLOCKS = [(11 * i, 11) for i in range(4)] + [(44, 10), (54, 10)]
_FLIPS = 2
RADIUS = len(_BLOCKS) * (_FLIPS + 1) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; of the whole sequence, if shorter.

    Words are runs of letters and digits, in lower case.  Null or wordless texts have none.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")

    def runs(h: Column) -> Column:
        full = F.transform(h, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, SHINGLE))))
        return F.slice(full, 1, F.greatest(F.size(h) - (SHINGLE - 1), F.lit(1)))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def simhash(hashes: Column) -> Column:
    """A 64-bit fingerprint whose bits are those set in more than half of the hashes."""
    none = F.lit(0).cast("long")

    def fingerprint(hashes: Column) -> Column:
        def bit(b: Column) -> Column:
            ones = F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1))
            one = F.call_function("shiftleft", F.lit(1).cast("long"), b)
            return F.when(2 * ones > F.size(hashes), one).otherwise(none)

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), none, lambda got, b: got.bitwiseOR(bit(b)))

    return _let(hashes, fingerprint)


def numbered(hashes: Column) -> Column:
    """Each hash combined with how often it occurred before, which makes a multiset a set."""
    return _let(
        F.sort_array(hashes), lambda s: F.transform(s, lambda x, i: F.xxhash64(x, i - F.array_position(s, x)))
    )


def _blocks(fingerprint: Column, flips: int) -> Column:
    """The blocks of a fingerprint and all values within ``flips`` bits of each."""
    listed = []
    for number, (low, width) in enumerate(_BLOCKS):
        masks = [m for m in range(1 << width) if m.bit_count() <= flips]
        value = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1)).cast("int")
        near = F.transform(F.lit(masks), lambda m, v=value: v.bitwiseXOR(m))
        listed.append(F.transform(near, lambda v, n=number: F.struct(F.lit(n).alias("block"), v.alias("bits"))))
    return F.flatten(F.array(*listed))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    item_col: str = "item_id",
    similarity: float = 0.8,
) -> DataFrame:
    """Documents that hold a passage like a benchmark item.

    One row per document and item: the id, ``doc`` and ``text_hash`` (the document's key where ids are
    null or repeat), the item, and the best ``similarity`` of a window of the item's length: weighted
    Jaccard over five-word shingles, at least as asked.  Wordless documents and items match nothing.
    """
    spark = documents.sparkSession
    items = save(
        spark,
        benchmark.select(F.col(item_col).alias("item_id"), shingles(F.col("text")).alias("item"))
        .filter(F.size("item") > 0)
        .select("item_id", "item", F.size("item").alias("size"), simhash(F.col("item")).alias("print")),
        "benchmark-items",
    )
    texts = documents.select(*row_key(id_col, text_col), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The first place of a shingle in its item is enough to line the item up.
    marks = (
        items.select("size", F.posexplode("item").alias("place", "shingle"), "item_id")
        .groupBy("item_id", "size", "shingle")
        .agg(F.min("place").alias("place"))
        .select("size", "place", "shingle")
        .distinct()
    )
    marks = broadcast_if_small(save(spark, marks, "benchmark-shingles"))
    places = (
        texts.select("doc", "text_hash", shingles(F.col("text")).alias("shingles"))
        .select("doc", "text_hash", F.posexplode("shingles").alias("at", "shingle"))
        .join(marks, "shingle")
        .groupBy("doc", "text_hash")
        .agg(F.collect_set(F.struct((F.col("at") - F.col("place")).alias("start"), "size")).alias("places"))
    )
    places = broadcast_if_small(save(spark, places, "benchmark-places"), 100_000)

    def inside(shingle_count: Column, place: Column) -> Column:
        return F.greatest(F.least(place["start"], shingle_count - place["size"]), F.lit(0))

    windows = (
        texts.join(places, ["doc", "text_hash"])
        .select("id", "doc", "text_hash", "places", shingles(F.col("text")).alias("shingles"))
        .select("id", "doc", "text_hash", "shingles", F.explode("places").alias("place"))
        .select(
            "id",
            "doc",
            "text_hash",
            F.col("place.size").alias("size"),
            F.slice("shingles", inside(F.size("shingles"), F.col("place")) + 1, F.col("place.size")).alias("window"),
        )
        .select("id", "doc", "text_hash", "size", numbered(F.col("window")).alias("held"), simhash(F.col("window")).alias("print"))
    )
    near = windows.select("*", F.explode(_blocks(F.col("print"), 0)).alias("key"))
    listed = items.select(
        "item_id",
        "size",
        numbered(F.col("item")).alias("wanted"),
        F.col("print").alias("item_print"),
        F.explode(_blocks(F.col("print"), _FLIPS)).alias("key"),
    )
    shared = F.size(F.array_intersect("held", "wanted"))
    return (
        near.join(listed, ["size", "key"])
        .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .withColumn("similarity", shared / (F.size("held") + F.size("wanted") - shared))
        .filter(F.col("similarity") >= similarity)
        .groupBy(F.col("id").alias(id_col), "doc", "text_hash", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """The documents without a passage of the benchmark; all others go as a whole."""
    leaks = find_leaks(documents, benchmark, text_col, id_col).select("doc", "text_hash").distinct()
    doc, text_hash = row_key(id_col, text_col)
    return documents.join(leaks, (doc == leaks["doc"]) & (text_hash == leaks["text_hash"]), "left_anti")
