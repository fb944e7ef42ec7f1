"""Category encoders fitted once, applied as projections.

Fitting collects only the category set, which is bounded by ``max_categories``
(an error beyond it); applying is a literal lookup inside whole-stage codegen,
so it also runs on a stream.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_categories(df: DataFrame, col: str, max_categories: int = 10000) -> list:
    """Distinct non-null values of ``col``, sorted ascending (byte order for text)."""
    rows = (df.select(col).where(F.col(col).isNotNull()).distinct()
            .orderBy(col).limit(max_categories + 1).collect())
    if len(rows) > max_categories:
        raise ValueError(f"{col} has more than {max_categories} categories")
    return [r[0] for r in rows]


def ordinal_code(col: str, categories: list) -> Column:
    """Zero-based position of the value in ``categories``; null or unseen gives null."""
    arr = F.array(*[F.lit(v) for v in categories]) if categories else F.array().cast("array<string>")
    pos = F.array_position(arr, F.col(col))
    return F.when(pos > 0, (pos - 1).cast("int"))


def dummy_name(prefix: str, value) -> str:
    """``prefix`` plus the value with runs of non-alphanumerics as ``_``, trimmed of ``_``."""
    tail = re.sub(r"[^A-Za-z0-9]+", "_", str(value)).strip("_")
    return f"{prefix}{tail}"


def one_hot_flags(col: str, categories: list, prefix: str, naming=dummy_name) -> dict[str, Column]:
    """One boolean flag per frozen category; unseen and null give all false."""
    return {naming(prefix, v): F.col(col).eqNullSafe(F.lit(v)) for v in categories}


def top_k_values(df: DataFrame, col: str, k: int) -> list:
    """The ``k`` most frequent non-null values, count descending, ties by value."""
    rows = (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .orderBy(F.desc("count"), F.asc(col)).limit(k).collect())
    return [r[0] for r in rows]


def bucket_top_k(col: str, top: list, other: str = "other.com") -> Column:
    """The value when it is among ``top``, else ``other`` (null included)."""
    return F.when(F.col(col).isin(top), F.col(col)).otherwise(F.lit(other)) if top else F.lit(other)


def mode_value(df: DataFrame, col: str):
    """Most frequent non-null value, smallest on ties (partial-aggregated count)."""
    row = (df.where(F.col(col).isNotNull()).groupBy(col).count()
           .orderBy(F.desc("count"), F.asc(col)).limit(1).collect())
    return row[0][0] if row else None
