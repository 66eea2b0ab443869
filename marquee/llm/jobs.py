"""The corpus jobs: one function per operator, each taking ``(spark, folder)``.

``folder`` holds the Parquet tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``conversations``.  Jobs that tokenize read a vocabulary from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.collocations import collocations
from marquee.llm.decontaminate import find_leaks
from marquee.llm.html import extract_text
from marquee.llm.language import identify_languages, learn_languages
from marquee.llm.nearest import quantized, top_inner_products
from marquee.llm.packing import pack
from marquee.llm.shards import write_shards
from marquee.llm.simhash import near_duplicate_groups
from marquee.llm.substrings import remove_repeated_passages
from marquee.llm.suffixes import remove_repeated_strings
from marquee.llm.tokens import count_tokens
from marquee.sources.workspace import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors most similar to every hundredth one of ``embeddings``, by inner product.

    Components are scaled by 1024 and rounded down, so scores are exact whole numbers.
    """
    vectors = _table(spark, folder, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("embedding"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 35 or more words that occur twice or more anywhere in ``documents``.

    One row per document: how many words it has, how many went, and the SHA-256 of what is left.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents, window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group ``documents`` whose SimHash over four-word shingles differs in at most four bits.

    One row per document: its fingerprint in hexadecimal and the smallest document id of its group.
    """
    groups = near_duplicate_groups(_table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of words and of unigram tokens in each of ``documents``, to plan training budgets."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(documents, _vocabulary("piece_bpe_32k.model")).drop("text")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Cut strings of 200 or more bytes that occur twice or more anywhere in ``documents``.

    One row per document: its size in bytes, how many of them went and in how many runs, and the SHA-256 of
    what is left.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_strings(documents, width=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256")
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` in random order as 40 shards and list what each shard holds.

    Shards obey the law ``rows``: their row counts are at most one apart.  The order is drawn anew for
    another number of shards, so ``grown_shard`` is null.
    """
    path = fresh_dir(spark, "shards")
    shards = write_shards(_table(spark, folder, "documents"), path, shards=40)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack ``documents`` into sequences of 1024 tokens and say where each piece went."""
    pieces = pack(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), length=1024, end_id=2)
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which of ``documents`` hold a passage of which ``benchmark`` item, and how similar it is."""
    leaks = find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "similarity")


def typical_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two to five words that cohere most in each language of ``documents``."""
    return collocations(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each of ``documents``, learned from the labels of three quarters of them.

    The quarter whose ids have a CRC-32 of 2 modulo 4 is held out, to measure how well it works.
    """
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(documents.filter(~held_out))
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each of ``pages``, without menus, adverts, comments and markup."""
    texts = extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
