"""Train, test and holdout assignment.

Hash splits depend only on the id. The exact-size random split ranks rows by a
seeded hash of the id; the rank is found without a global sort by counting, per
hash bucket, how many rows fall below each row (buckets are small, fixed ranges of
the hash), so no single task sees all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.hashing import check_ratios, split_by_crc32

SPLIT = "split"


def with_crc32_split(df: DataFrame, id_col: str, test_ratio: float, holdout_ratio: float = 0.0,
                     name: str = SPLIT) -> DataFrame:
    return df.withColumn(name, split_by_crc32(id_col, test_ratio, holdout_ratio))


def _seeded_key(id_col: str, seed: int, draw: str | None) -> Column:
    # A 64-bit seeded hash of the id, with the id itself as a tie-break.
    return F.xxhash64(F.col(id_col).cast("bigint"), F.lit(int(seed)), *([F.col(draw)] if draw else []))


def exact_random_split(df: DataFrame, id_col: str, test_ratio: float, seed: int = 42,
                       strata: str | None = None, rounding: str = "floor", bucket_rows: int = 50_000,
                       draw: str | None = None) -> DataFrame:
    """Put exactly ``floor(m * ratio)`` (or half-even rounded) rows of each stratum in test.

    Rows are ordered by a seeded hash of the id (ties by id). The position of a row in
    that order is its rank inside its hash bucket plus the size of all lower buckets.
    Buckets are ranges of the hash of about ``bucket_rows`` rows, so even a stratum
    holding a third of all rows is spread over many window tasks. A null stratum is a
    stratum of its own. Each value of the column ``draw`` gets a split of its own,
    independent of the others.
    """
    check_ratios(test_ratio, 0.0)
    key = _seeded_key(id_col, seed, draw)
    n_buckets = 1 + df.count() // bucket_rows
    # Structs with equal or missing fields are equal, so no row without a stratum is lost in the join.
    stratum = F.struct(F.col(strata) if strata else F.lit(0), F.col(draw) if draw else F.lit(0))
    # Monotone map of the signed 64-bit hash onto n_buckets equal ranges.
    unit = F.col("_h").cast("double") / F.lit(float(2 ** 64)) + F.lit(0.5)
    base = (df.withColumn("_h", key)
            .withColumn("_stratum", stratum)
            .withColumn("_b", F.least(F.floor(unit * n_buckets).cast("int"), F.lit(n_buckets - 1))))
    sizes = base.groupBy("_stratum", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy("_stratum").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w_cum), F.lit(0)))
               .withColumn("_m", F.sum("_n").over(Window.partitionBy("_stratum"))))
    if rounding == "floor":
        quota = F.floor(F.col("_m") * F.lit(float(test_ratio)))
    else:
        quota = F.bround(F.col("_m") * F.lit(float(test_ratio)), 0)
    offsets = offsets.withColumn("_quota", quota.cast("bigint")).drop("_n", "_m")
    w_in = Window.partitionBy("_stratum", "_b").orderBy("_h", id_col)
    ranked = (base.join(offsets, ["_stratum", "_b"])
              .withColumn("_pos", F.col("_offset") + F.row_number().over(w_in)))
    return (ranked.withColumn(SPLIT, F.when(F.col("_pos") <= F.col("_quota"), F.lit("test")).otherwise(F.lit("train")))
            .drop("_h", "_stratum", "_b", "_offset", "_quota", "_pos"))
