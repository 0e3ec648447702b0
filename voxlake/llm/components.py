"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxlake.session import run_folder


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns ``a`` and ``b``) with the smallest node it is connected to.

    Returns ``node`` and ``label``, one row per node. Each round links a node's
    neighbours to the smallest of them, so the number of rounds grows with the
    logarithm of the longest path, and every round is a table in the shared
    folder, so lost executors cost no more than the round at hand.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def kept(edges: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{name}"
        edges.distinct().write.parquet(path)
        saved = spark.read.parquet(path)
        mark = saved.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return saved, tuple(mark)

    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges, mark = kept(links.filter("a != b").select(larger.alias("a"), smaller.alias("b")), "0")
    step = 0
    while mark[0]:
        step += 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        far = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = far.groupBy("a").agg(F.min("b").alias("least"))
        near = far.join(down, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges, now = kept(near.union(down.select("a", F.col("least").alias("b"))), str(step))
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(roots)
