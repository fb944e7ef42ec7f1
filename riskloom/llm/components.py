"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import new_run_dir


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; the root is the smallest node reached.

    Alternating star contractions: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Both passes keep components, and in about as many
    rounds as the logarithm of the longest path only stars are left. Each round is written,
    so a lost executor costs one round at most. Loops and repeated edges do no harm.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = new_run_dir(spark, "edges")
        df.distinct().write.parquet(path)
        df = spark.read.parquet(path)
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    # `a` is always the larger end.
    links, state = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = links.filter(F.col("a") != F.col("b"))
        both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links, new = stored(smaller.filter(F.col("a") != F.col("b"))
                            .unionByName(lowest.select("a", F.col("low").alias("b"))))
        if new == state:
            break
        state = new
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
