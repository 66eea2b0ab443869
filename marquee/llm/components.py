"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import join_crowded, save


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``, ``root`` being the smallest node it reaches.

    Nodes are hung under their smallest neighbour, alternately from below and from above, until all
    links are stars.  Rows never outnumber the links, the smallest neighbour is pre-aggregated, and the
    links of a node with very many are dealt over several tasks.  Nulls in a link drop the link.
    """
    spark = links.sparkSession
    stars = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        above = join_crowded(both.filter("b > a"), lowest, "a")
        hung = save(spark, above.select(F.col("b").alias("a"), F.col("root").alias("b")).distinct(), "hung-nodes")
        lowest = hung.groupBy("a").agg(F.min("b").alias("root"))
        stars = save(
            spark,
            join_crowded(hung, lowest, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
            .filter("a <> b")
            .distinct(),
            "stars",
        )
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
