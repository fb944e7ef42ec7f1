"""Profiling: summaries, value counts, cohort shares, histograms, correlations and grids.

Each profile is one or two partial-aggregated group-bys. Where a chart in an
exploration notebook would be drawn, these return the numbers behind it. Only
bounded results (per-column statistics, bin edges) reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.quantiles import exact_quantiles
from riskloom.schema import FRACTIONAL_TYPES, NUMERIC_TYPES


def _clean(df: DataFrame, col: str) -> Column:
    """The column as double with NaN treated as null."""
    c = F.col(col).cast("double")
    t = df.schema[col].dataType
    return F.nanvl(c, F.lit(None).cast("double")) if isinstance(t, FRACTIONAL_TYPES) else c


def describe(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact linear-interpolated quartiles and max per
    numeric column, as one row per column: one aggregation for the moments, then
    :func:`exact_quantiles` (bounded memory per column) for the quartiles."""
    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    clean = df.select(*[_clean(df, c).alias(c) for c in columns])
    exprs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        exprs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                  F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = clean.agg(*exprs).collect()[0]
    stats = {c: (row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}
    quartiles = exact_quantiles(clean, columns, [0.25, 0.5, 0.75], stats=stats)
    rows = [(table_name, c, row[f"n{i}"], row[f"m{i}"], row[f"s{i}"] if row[f"n{i}"] >= 2 else None, row[f"lo{i}"],
             *quartiles[c], row[f"hi{i}"]) for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, count bigint, mean double, std double, min double, "
              "q25 double, q50 double, q75 double, max double")


def null_profile(df: DataFrame, category_limit: int = 20) -> DataFrame:
    """Type, null count (NaN as null), exact distinct count of non-null values and a
    category hint per top-level column."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        is_missing = c.isNull() | (F.isnan(c) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else F.lit(False))
        value = F.when(~is_missing, c)
        exprs.append(F.count_if(is_missing).alias(f"n_{f.name}"))
        exprs.append(F.count_distinct(value).alias(f"d_{f.name}"))
    row = df.agg(*exprs)
    items = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.col(f"n_{f.name}").alias("null_count"), F.col(f"d_{f.name}").alias("distinct_count"))
             for f in df.schema.fields]
    out = row.select(F.explode(F.array(*items)).alias("s")).select("s.*")
    return out.withColumn("is_category", F.col("distinct_count") <= F.lit(category_limit))


def stack_as_text(df: DataFrame, columns: list[str], extra: list[str] | None = None) -> DataFrame:
    """Unpivot columns into ``(column_name, value)`` with values as text."""
    extra = extra or []
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return df.select(*extra, F.explode(F.array(*items)).alias("s")).select(*extra, "s.column_name", "s.value")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count and share of each value per column, null counted as a value."""
    counts = stack_as_text(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(_by_column())
    non_null = F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).over(_by_column())
    return counts.select("column_name", "value", "n",
                         (F.col("n") / total).alias("share"),
                         F.when(F.col("value").isNotNull(), F.try_divide(F.col("n"), non_null)).alias("share_non_null"))


def _by_column():
    from pyspark.sql import Window
    return Window.partitionBy("column_name")


def cohort_shares(df: DataFrame, cohort: str, columns: list[str]) -> DataFrame:
    """Each cohort's share of every category, over the union of categories; absent is 0."""
    stacked = stack_as_text(df, columns, [cohort]).where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(
        F.count_if(F.col(cohort)).alias("n_true"), F.count_if(~F.col(cohort)).alias("n_false"))
    w = _by_column()
    shares = counts.select(
        "column_name", F.col("value").alias("category"),
        F.coalesce(F.try_divide(F.col("n_true"), F.sum("n_true").over(w)), F.lit(0.0)).alias("s_true"),
        F.coalesce(F.try_divide(F.col("n_false"), F.sum("n_false").over(w)), F.lit(0.0)).alias("s_false"))
    pairs = F.array(F.struct(F.lit(True).alias(cohort), F.col("s_true").alias("share")),
                    F.struct(F.lit(False).alias(cohort), F.col("s_false").alias("share")))
    return shares.select("column_name", "category", F.explode(pairs).alias("p")).select(
        "column_name", "category", f"p.{cohort}", "p.share")


def edges_bin(x: Column, edges: list[float]) -> Column:
    """1-based bin of ``x`` on sorted edges: bins ``[e_i, e_i+1)``, the last closed.
    Null outside the edges. Edges are literals, so placement matches the edges exactly."""
    arr = F.array(*[F.lit(float(e)) for e in edges])
    n_bins = len(edges) - 1
    below = F.size(F.filter(arr, lambda e: e <= x))
    return (F.when(x.isNull() | (x < F.lit(float(edges[0]))) | (x > F.lit(float(edges[-1]))), F.lit(None))
            .otherwise(F.least(below, F.lit(n_bins))).cast("int"))


def linspace_edges(lo: float, hi: float, n_edges: int) -> list[float]:
    return [float(v) for v in np.linspace(lo, hi, n_edges)]


def density_histogram(df: DataFrame, value: str, cohort: str, n_edges: int = 20, max_val: float | None = None) -> DataFrame:
    """Density per cohort on shared edges from the joint minimum to ``min(joint max, max_val)``."""
    data = df.select(F.col(cohort), _clean(df, value).alias("x")).where(F.col("x").isNotNull())
    lo, hi = data.agg(F.min("x"), F.max("x")).collect()[0]
    spark = df.sparkSession
    schema = "fraud boolean, bin int, lower double, upper double, n bigint, density double"
    if lo is None:
        return spark.createDataFrame([], schema.replace("fraud", cohort))
    top = min(hi, max_val) if max_val is not None else hi
    edges = linspace_edges(lo, top, n_edges)
    binned = data.where(F.col("x") <= F.lit(float(top))).select(cohort, edges_bin(F.col("x"), edges).alias("bin"))
    counts = binned.groupBy(cohort, "bin").agg(F.count(F.lit(1)).alias("n"))
    bounds = F.array(*[F.struct(F.lit(i + 1).alias("bin"), F.lit(edges[i]).alias("lower"),
                                F.lit(edges[i + 1]).alias("upper")) for i in range(len(edges) - 1)])
    grid = binned.select(cohort).distinct().select(cohort, F.explode(bounds).alias("b")).select(cohort, "b.*")
    from pyspark.sql import Window
    out = grid.join(counts, [cohort, "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    kept = F.sum("n").over(Window.partitionBy(cohort))
    width = F.col("upper") - F.col("lower")
    return out.select(cohort, "bin", "lower", "upper", "n", F.try_divide(F.col("n"), kept * width).alias("density"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> list[tuple[str, str, float | None]]:
    """Pairwise-complete Pearson correlation for every ordered pair, in one aggregation.
    Null when fewer than two complete rows or a column is constant on them."""
    clean = df.select(*[_clean(df, c).alias(c) for c in columns])
    exprs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            xa, xb = F.col(a), F.col(b)
            exprs.append(F.try_divide(F.regr_sxy(xa, xb), F.sqrt(F.regr_sxx(xa, xb) * F.regr_syy(xa, xb)))
                         .alias(f"{i}|{columns.index(b)}"))
    row = clean.agg(*exprs).collect()[0].asDict()
    out = []
    for a in columns:
        for b in columns:
            i, j = sorted((columns.index(a), columns.index(b)))
            v = row[f"{i}|{j}"]
            out.append((a, b, None if v is None or np.isnan(v) else float(v)))
    return out


def grid_cells(df: DataFrame, x: str, y: str, target: Column, n_edges: int = 20) -> DataFrame:
    """Count and mean target per cell of an equal-width 2-D grid spanning each axis."""
    data = df.select(_clean(df, x).alias("_x"), _clean(df, y).alias("_y"), target.alias("_t"))
    data = data.where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    bounds = data.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).collect()[0]
    if bounds[0] is None:
        return data.sparkSession.createDataFrame([], "x_bin int, y_bin int, n bigint, rate double")
    ex = linspace_edges(bounds[0], bounds[1], n_edges)
    ey = linspace_edges(bounds[2], bounds[3], n_edges)
    return (data.select(edges_bin(F.col("_x"), ex).alias("x_bin"), edges_bin(F.col("_y"), ey).alias("y_bin"), "_t")
            .groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"), F.avg("_t").alias("rate")))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
