"""Readers for the project's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_listings(listings: DataFrame) -> DataFrame:
    """One row per listing id.

    Rows that share an ``object_id`` are exact re-exports, so dropping duplicates
    on the key alone is exact and avoids hashing the large text and list columns.
    Rows without an id are rejected.
    """
    return listings.filter(F.col("object_id").isNotNull()).dropDuplicates(["object_id"])


def read_listings(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    df = read_table(spark, data_dir, "listings")
    return distinct_listings(df) if distinct else df


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty; reads at most one row."""
    if not df.take(1):
        raise ValueError(f"{what} is empty")
    return df
