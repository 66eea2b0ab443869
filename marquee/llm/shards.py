"""Shuffle a corpus that exceeds memory and write it as shards of equal row counts.

The first pass scatters the rows by a seeded hash into buckets that fit in memory.  The second
shuffles each bucket (Fisher-Yates) and writes it.  Laid end to end the buckets are one random order
of the corpus, which is cut into shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int,
    text_col: str = "text",
    id_col: str = "doc_id",
    seed: int = 7,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write ``documents`` in random order under ``path``, one folder per shard, and read them back.

    The rows keep their columns and gain ``shard`` and ``slot``, the place in the shard, from 0 without
    gaps (both replace columns of the same name).  Shards differ by at most one row.  The same seed and
    rows give the same order, whatever the partitioning and however often a task is retried.  Rows that
    are equal in id and text share a bucket, as they cannot be told apart.
    """
    columns = [c for c in documents.columns if c not in ("shard", "slot")]
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 16
    total = documents.agg(F.count("*").alias("rows"), F.sum(size).alias("bytes")).first()
    buckets = -(-(total["bytes"] or 0) // bucket_bytes) or 1
    rows = documents.select(
        F.struct(*columns).alias("row"), F.xxhash64(F.lit(seed), id_col, text_col).alias("order")
    ).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    # One row per bucket, so the running total is small.
    before = F.coalesce(
        F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = rows.groupBy("bucket").count().select("bucket", before.alias("before"))

    def shuffle(table: pa.Table) -> pa.Table:
        table = table.sort_by("order")
        bucket, start = table.column("bucket")[0].as_py(), table.column("before")[0].as_py()
        order = np.random.default_rng([seed, bucket]).permutation(len(table))
        place = start + np.arange(len(table))
        shard = place * shards // total["rows"]
        first = -(-shard * total["rows"] // shards)
        return pa.table(
            {"row": table.column("row").take(pa.array(order)), "slot": place - first, "shard": shard.astype(np.int32)}
        )

    schema = rows.select("row").schema.add("slot", "long").add("shard", "integer")
    shuffled = rows.join(offsets, "bucket").groupBy("bucket").applyInArrow(shuffle, schema)
    written = shuffled.select("row.*", "slot", "shard")
    written.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(written.schema).parquet(path)
