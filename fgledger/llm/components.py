"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fgledger.session import new_work_dir


def components(links: DataFrame) -> DataFrame:
    """For each ``node`` of the links ``a``, ``b`` the least node that it can reach, as ``component``.

    Links are moved toward the least neighbour, in turn for larger and smaller
    ends, until each node is linked to its component alone. Every pass is kept
    as a table, so a lost executor repeats one pass at most.
    """
    spark = links.sparkSession

    def kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
        path = new_work_dir(spark, "links")
        edges.where("a > b").distinct().write.parquet(path)
        out = spark.read.parquet(path)
        return out, tuple(out.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, state = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("to"))
        small = large.join(least, "a").select("b", "to").union(least.select("a", "to")).toDF("a", "b")
        edges, now = kept(small)
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
