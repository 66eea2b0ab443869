"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one before kept, and but for
the last returns the columns it was given, whatever they are called.  ``run`` writes every stage's result as
Parquet and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontaminate import drop_contaminated
from marquee.llm.language import UNKNOWN, identify_languages, learn_languages
from marquee.llm.packing import pack
from marquee.llm.simhash import drop_near_duplicates
from marquee.llm.substrings import remove_repeated_passages
from marquee.llm.tables import save


def _set_apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage works on, and all others in ``others``, where no operator replaces them."""
    return docs.select(*used, F.struct(*(c for c in docs.columns if c not in used)).alias("others"))


def _put_back(rows: DataFrame, docs: DataFrame, **found: Column) -> DataFrame:
    """The columns of ``docs`` again, with those in ``found`` as given there."""
    return rows.select(*(found.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognizable language and fill in missing language labels.

    Where no document with words has a label, there is nothing to learn from: all that hold a letter stay,
    with their labels as they are.
    """
    model = learn_languages(docs)
    if not model.labels:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(_set_apart(docs, "text"), model).filter(F.col("lang_pred") != UNKNOWN)
    return _put_back(found, docs, text=F.col("text"), lang=F.coalesce("others.lang", "lang_pred"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose fingerprints are four bits apart."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 or more words that occur elsewhere; the documents themselves stay."""
    cut = remove_repeated_passages(_set_apart(docs, "doc_id", "text"), window=35)
    new = {c: F.col(c) for c in ("doc_id", "text")}
    return _put_back(cut, docs, n_chars=F.length("text").cast("long"), **new)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024, with the vocabulary in ``TOKENIZER_DIR``."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=1024, end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; returns the packed pieces."""
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        rows = save(spark, stage(spark, rows, folder), name.replace(" ", "-"))
    return rows
