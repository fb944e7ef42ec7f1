"""Gap-free global ranking without a single-partition window.

Rows are range-partitioned by the sort key, numbered inside their partition, and
shifted by the row counts of all earlier partitions (a table with one row per
partition, broadcast back). No task ever holds more than its own range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (ties must be broken by ``order``).

    Inside a partition sorted by ``order``, ``monotonically_increasing_id`` counts rows
    in order (partition index in the upper bits), so the local position needs no
    window and no further shuffle.
    """
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # Range bounds come from a seeded sample, so a recomputed partition lands in the
    # same range; persisting avoids computing the sort twice for sizes and rows.
    local = ranged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33) + 1).persist()
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_pid", "_mid", "_local", "_offset")
