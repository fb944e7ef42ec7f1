"""Exploration profiles of listings and districts: the numbers behind the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import labels
from riskloom.operators import profile
from riskloom.schema import NUMERIC_TYPES
from riskloom.sources.tables import read_listings, read_table


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, extremes and exact quartiles of every numeric column
    of districts and listings."""
    parts = [profile.describe(read_table(spark, data_dir, name), name) for name in ("districts", "listings")]
    return parts[0].unionByName(parts[1])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null count, distinct count and a category hint for every listing column."""
    return profile.null_profile(read_listings(spark, data_dir))


VALUE_COUNT_COLUMNS = ["currency", "payout_type", "country", "delivery_method", "acct_type"]


def currency_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each value of the categorical listing columns, null included."""
    return profile.value_counts(read_listings(spark, data_dir), VALUE_COUNT_COLUMNS)


SHARE_COLUMNS = ["payout_type", "currency", "channels"]


def category_shares_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category within the fraud and non-fraud cohorts."""
    df = read_listings(spark, data_dir).where(F.col("acct_type").isNotNull())
    df = df.withColumn("fraud", labels.contains_value("acct_type"))
    return profile.cohort_shares(df, "fraud", SHARE_COLUMNS)


def histograms_by_label(spark: SparkSession, data_dir: str, column: str = "user_age",
                        n_edges: int = 20, max_val: float = 1000.0) -> DataFrame:
    """Density histograms of ``column`` for fraud and non-fraud listings on shared edges."""
    df = read_listings(spark, data_dir).where(F.col("acct_type").isNotNull())
    df = df.withColumn("fraud", labels.contains_value("acct_type"))
    return profile.density_histogram(df, column, "fraud", n_edges, max_val)


TARGET_HISTOGRAM_COLUMNS = ["body_length", "user_age", "num_payouts", "channels", "delivery_method", "fb_published"]


def value_histograms_by_target(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                               max_levels: int = 20, n_edges: int = 20) -> DataFrame:
    """Counts per (column, class, bucket); numeric columns with many values are binned."""
    columns = columns or TARGET_HISTOGRAM_COLUMNS
    df = read_listings(spark, data_dir).where(F.col("acct_type").isNotNull())
    df = df.withColumn("fraud", labels.contains_value("acct_type"))
    stats = df.agg(*[F.struct(F.count_distinct(c).alias("d"), F.min(c).cast("double").alias("lo"),
                              F.max(c).cast("double").alias("hi")).alias(c) for c in columns]).collect()[0]
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)}
    items = []
    for c in columns:
        s = stats[c]
        if c in numeric and s["d"] > max_levels:
            edges = profile.linspace_edges(s["lo"], s["hi"], n_edges)
            bucket = profile.edges_bin(F.col(c).cast("double"), edges).cast("string")
        else:
            bucket = F.col(c).cast("string")
        items.append(F.struct(F.lit(c).alias("column_name"), bucket.alias("bucket")))
    stacked = df.select("fraud", F.explode(F.array(*items)).alias("s")).select("s.column_name", "fraud", "s.bucket")
    return stacked.groupBy("column_name", "fraud", "bucket").agg(F.count(F.lit(1)).alias("n"))


def venue_density_grid(spark: SparkSession, data_dir: str, n_edges: int = 20) -> DataFrame:
    """Listing count and fraud rate per latitude-longitude cell."""
    df = read_listings(spark, data_dir).where(
        F.col("venue_latitude").isNotNull() & F.col("venue_longitude").isNotNull() & F.col("acct_type").isNotNull())
    target = labels.contains_value("acct_type").cast("double")
    cells = profile.grid_cells(df, "venue_latitude", "venue_longitude", target, n_edges)
    return cells.select(F.col("x_bin").alias("lat_bin"), F.col("y_bin").alias("lon_bin"), "n",
                        F.col("rate").alias("fraud_rate"))


def feature_correlations(spark: SparkSession, data_dir: str, target: str = "median_house_value") -> DataFrame:
    """Pairwise-complete Pearson correlations of district numbers, ranked against the target."""
    df = read_table(spark, data_dir, "districts")
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name != "district_id"]
    pairs = profile.correlation_matrix(df, columns)
    ranked = sorted([(a, v) for a, b, v in pairs if b == target],
                    key=lambda t: (t[1] is None, -(t[1] or 0.0), t[0]))
    ranks = {a: i + 1 for i, (a, v) in enumerate(ranked)}
    rows = [(a, b, v, ranks[a] if b == target else None) for a, b, v in pairs]
    return spark.createDataFrame(rows, "a string, b string, corr double, rank_to_target int")



# --------------------------------------------------------------------------- reference SQL (DuckDB)

CURRENCY_VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'currency' AS column_name, currency AS value FROM listings
  UNION ALL SELECT 'payout_type', payout_type FROM listings
  UNION ALL SELECT 'country', country FROM listings
  UNION ALL SELECT 'delivery_method', CAST(delivery_method AS VARCHAR) FROM listings
  UNION ALL SELECT 'acct_type', acct_type FROM listings),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY column_name, value)
SELECT column_name, value, n, n::DOUBLE / sum(n) OVER (PARTITION BY column_name) AS share,
       CASE WHEN value IS NOT NULL
            THEN n::DOUBLE / sum(CASE WHEN value IS NOT NULL THEN n END) OVER (PARTITION BY column_name) END
         AS share_non_null
FROM c
"""

VENUE_DENSITY_GRID_SQL = """
WITH d AS (SELECT venue_latitude AS x, venue_longitude AS y,
                  CASE WHEN contains(acct_type, 'fraud') THEN 1.0 ELSE 0.0 END AS t
           FROM listings
           WHERE venue_latitude IS NOT NULL AND venue_longitude IS NOT NULL AND acct_type IS NOT NULL),
b AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM d),
e AS (SELECT [x0 + k * (x1 - x0) / 19 FOR k IN range(1, 19)] AS ex,
             [y0 + k * (y1 - y0) / 19 FOR k IN range(1, 19)] AS ey FROM b)
SELECT (1 + len(list_filter(ex, lambda v: v <= x)))::INTEGER AS lat_bin,
       (1 + len(list_filter(ey, lambda v: v <= y)))::INTEGER AS lon_bin,
       count(*) AS n, avg(t) AS fraud_rate
FROM d, e GROUP BY 1, 2
"""

CATEGORY_SHARES_BY_LABEL_SQL = """
WITH b AS (SELECT contains(acct_type, 'fraud') AS fraud, payout_type, currency, CAST(channels AS VARCHAR) AS channels
           FROM listings WHERE acct_type IS NOT NULL),
v AS (SELECT 'payout_type' AS column_name, payout_type AS category, fraud FROM b
      UNION ALL SELECT 'currency', currency, fraud FROM b
      UNION ALL SELECT 'channels', channels, fraud FROM b),
k AS (SELECT * FROM v WHERE category IS NOT NULL),
cats AS (SELECT DISTINCT column_name, category FROM k),
cohorts AS (SELECT column_name, fraud, count(*) AS total FROM k GROUP BY column_name, fraud),
counts AS (SELECT column_name, category, fraud, count(*) AS n FROM k GROUP BY column_name, category, fraud)
SELECT c.column_name, c.category, h.fraud, COALESCE(n.n, 0)::DOUBLE / h.total AS share
FROM cats c JOIN cohorts h ON h.column_name = c.column_name
LEFT JOIN counts n ON n.column_name = c.column_name AND n.category = c.category AND n.fraud = h.fraud
"""

HISTOGRAMS_BY_LABEL_SQL = """
WITH d AS (SELECT contains(acct_type, 'fraud') AS fraud, CAST(user_age AS DOUBLE) AS x
           FROM listings WHERE acct_type IS NOT NULL AND user_age IS NOT NULL),
b AS (SELECT min(x) AS lo, least(max(x), 1000.0) AS hi FROM d),
e AS (SELECT lo, hi, (hi - lo) / 19 AS w, [lo + k * (hi - lo) / 19 FOR k IN range(1, 19)] AS inner_edges FROM b),
kept AS (SELECT d.fraud, (1 + len(list_filter(e.inner_edges, lambda v: v <= d.x)))::INTEGER AS bin
         FROM d, e WHERE d.x <= e.hi),
totals AS (SELECT fraud, count(*) AS total FROM kept GROUP BY fraud),
grid AS (SELECT t.fraud, g.bin::INTEGER AS bin, t.total FROM totals t, range(1, 20) g(bin))
SELECT grid.fraud, grid.bin, e.lo + (grid.bin - 1) * (e.hi - e.lo) / 19 AS lower,
       e.lo + grid.bin * (e.hi - e.lo) / 19 AS upper, count(kept.bin) AS n,
       count(kept.bin) / (grid.total * e.w) AS density
FROM grid CROSS JOIN e LEFT JOIN kept ON kept.fraud = grid.fraud AND kept.bin = grid.bin
GROUP BY grid.fraud, grid.bin, grid.total, e.lo, e.hi, e.w
"""

# Top-level numeric columns of the two tables, in table order.
_DISTRICT_NUMBERS = ["district_id", "longitude", "latitude", "dataset_median_age", "total_rooms", "total_bedrooms",
                     "population", "households", "median_income", "median_house_value"]
_LISTING_NUMBERS = ["approx_payout_date", "body_length", "channels", "delivery_method", "event_created", "event_end",
                    "event_published", "event_start", "fb_published", "gts", "has_analytics", "has_header",
                    "has_logo", "name_length", "num_order", "num_payouts", "object_id", "org_facebook",
                    "org_twitter", "sale_duration", "sale_duration2", "show_map", "user_age", "user_created",
                    "user_type", "venue_latitude", "venue_longitude"]


def _describe_sql(table: str, column: str) -> str:
    x = f"CASE WHEN isnan(CAST({column} AS DOUBLE)) THEN NULL ELSE CAST({column} AS DOUBLE) END"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS count, avg(x) AS mean, "
            f"stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, "
            f"quantile_cont(x, 0.75) AS q75, max(x) AS max FROM (SELECT {x} AS x FROM {table})")


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    [_describe_sql("districts", c) for c in _DISTRICT_NUMBERS] + [_describe_sql("listings", c) for c in _LISTING_NUMBERS])

_TARGET_COLUMNS = ["body_length", "user_age", "num_payouts", "channels", "delivery_method", "fb_published"]

VALUE_HISTOGRAMS_BY_TARGET_SQL = (
    "WITH l AS (SELECT contains(acct_type, 'fraud') AS fraud, * FROM listings WHERE acct_type IS NOT NULL),\n"
    "u AS (" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, fraud, CAST({c} AS DOUBLE) AS x, CAST({c} AS VARCHAR) AS txt FROM l"
        for c in _TARGET_COLUMNS) + "),\n"
    "st AS (SELECT column_name, count(DISTINCT x) AS nd, min(x) AS lo, max(x) AS hi FROM u GROUP BY column_name)\n"
    "SELECT u.column_name, u.fraud,\n"
    "       CASE WHEN u.x IS NULL THEN NULL\n"
    "            WHEN st.nd > 20 THEN CAST(1 + len(list_filter([st.lo + k * (st.hi - st.lo) / 19 FOR k IN range(1, 19)],\n"
    "                                                         lambda e: e <= u.x)) AS VARCHAR)\n"
    "            ELSE u.txt END AS bucket,\n"
    "       count(*) AS n\n"
    "FROM u JOIN st ON u.column_name = st.column_name GROUP BY 1, 2, 3\n")


def _no_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_CORRELATED = ["longitude", "latitude", "dataset_median_age", "total_rooms", "total_bedrooms", "population",
               "households", "median_income", "median_house_value"]


def _corr_sql(a: str, b: str) -> str:
    x, y = _no_nan(a), _no_nan(b)
    return (f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL "
            f"ELSE corr(x, y) END AS corr FROM (SELECT {x} AS x, {y} AS y FROM districts) "
            f"WHERE x IS NOT NULL AND y IS NOT NULL")


FEATURE_CORRELATIONS_SQL = (
    "WITH c AS (" + "\nUNION ALL\n".join(_corr_sql(a, b) for a in _CORRELATED for b in _CORRELATED) + "),\n"
    "r AS (SELECT a, row_number() OVER (ORDER BY corr DESC NULLS LAST, a) AS rank_to_target FROM c "
    "WHERE b = 'median_house_value')\n"
    "SELECT c.a, c.b, c.corr, CASE WHEN c.b = 'median_house_value' THEN r.rank_to_target END AS rank_to_target\n"
    "FROM c LEFT JOIN r ON c.a = r.a\n")
