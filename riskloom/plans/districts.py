"""Jobs over the housing-district table and the value series: splits, imputation,
binning, ratios, scaling, encoding and interpolation.

Learned statistics (medians, modes, means, percentiles) are one aggregation over
the train split, returned to the driver as a handful of scalars and applied as a
projection, so fitting and applying each cost one scan and no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.hashing import split_by_crc32, split_by_crc32_sql, split_by_sha256
from riskloom.operators import encoders, splits
from riskloom.operators.interpolate import interpolate_at
from riskloom.operators.profile import _clean
from riskloom.operators.quantiles import exact_quantiles
from riskloom.schema import NUMERIC_TYPES
from riskloom.sources.tables import read_table

TEST_RATIO = 0.2
LABEL = "median_house_value"
ID = "district_id"


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "districts")


def with_split(df: DataFrame, id_col: str = ID, test_ratio: float = TEST_RATIO) -> DataFrame:
    return df.withColumn("split", split_by_crc32(id_col, test_ratio, 0.0))


def feature_columns(df: DataFrame, exclude=(ID, LABEL)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


# --------------------------------------------------------------------------- imputation

def fit_medians(train: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values) of non-null, non-NaN values."""
    found = exact_quantiles(train, columns, [0.5])
    return {c: found[c][0] for c in columns}


def fill_with(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls (and NaN) of each column by its learned value."""
    cols = {}
    for c, v in values.items():
        if v is None:
            continue
        cols[c] = F.coalesce(_clean(df, c), F.lit(float(v)))
    return df.withColumns(cols)


def impute_district_median(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_split(read_districts(spark, data_dir))
    columns = feature_columns(df)
    medians = fit_medians(df.where(F.col("split") == "train"), columns)
    return fill_with(df, medians).select(ID, *columns)


def impute_district_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent train value (smallest on ties) fills nulls of a category column."""
    parts = []
    for table, id_col, column in (("districts", ID, "ocean_proximity"), ("listings", "object_id", "delivery_method")):
        df = read_table(spark, data_dir, table)
        df = df.withColumn("split", split_by_crc32(id_col, TEST_RATIO, 0.0))
        value = _clean(df, column) if column == "delivery_method" else F.col(column)
        df = df.withColumn("_v", value)
        mode = encoders.mode_value(df.where(F.col("split") == "train"), "_v")
        filled = F.coalesce(F.col("_v"), F.lit(mode)) if mode is not None else F.col("_v")
        parts.append(df.select(F.lit(table).alias("table_name"), F.col(id_col).cast("bigint").alias("row_id"),
                               F.lit(column).alias("column_name"), filled.cast("string").alias("filled_value")))
    return parts[0].unionByName(parts[1])


def incomplete_district_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_districts(spark, data_dir)
    missing = []
    for f in df.schema.fields:
        c = F.col(f.name)
        is_missing = c.isNull() | (F.isnan(c) if f.dataType.typeName() in ("double", "float") else F.lit(False))
        missing.append(F.when(is_missing, F.lit(f.name)))
    names = F.filter(F.array(*missing), lambda x: x.isNotNull())
    return df.select(ID, (F.size(names) == 0).alias("complete"), names.alias("missing_columns"))


# --------------------------------------------------------------------------- derived numbers

def ratio_columns() -> dict[str, Column]:
    c = F.col
    return {
        "bedrooms": F.try_divide(c("total_bedrooms"), c("total_rooms")),
        "rooms_per_house": F.try_divide(c("total_rooms"), c("households")),
        "people_per_house": F.try_divide(c("population"), c("households")),
    }


def positive_log(col: str) -> Column:
    return F.when(F.col(col) > 0, F.log(F.col(col)))


def landmark_similarity(cols: list[str], landmark: list[float], gamma: float) -> Column:
    sq = None
    for c, v in zip(cols, landmark):
        term = (F.col(c) - F.lit(float(v))) ** 2
        sq = term if sq is None else sq + term
    return F.exp(F.lit(-float(gamma)) * sq)


def district_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_districts(spark, data_dir)
    age = F.col("dataset_median_age")
    return df.select(
        ID, *[v.alias(k) for k, v in ratio_columns().items()],
        positive_log("population").alias("log_population"),
        positive_log("median_income").alias("log_median_income"),
        F.when(~F.isnan(age), age.try_cast("bigint")).alias("age_trunc"),
        landmark_similarity(["dataset_median_age"], [35.0], 0.1).alias("age_simil_35"),
        landmark_similarity(["latitude", "longitude"], [37.7749, -122.41], 0.1).alias("sf_simil"),
    )


# --------------------------------------------------------------------------- binning

INCOME_EDGES = [0.0, 1.5, 3.0, 4.5, 6.0, math.inf]


def right_closed_bin(col: Column, edges: list[float]) -> Column:
    """Label 1..len(edges)-1 of the bin ``(a, b]`` holding the value; null outside."""
    expr = None
    for i in range(len(edges) - 1, 0, -1):
        cond = (col > F.lit(edges[i - 1])) & (col <= F.lit(edges[i]))
        expr = F.when(cond, F.lit(i)) if expr is None else F.when(cond, F.lit(i)).otherwise(expr)
    return expr.cast("int")


def income_category(col: str = "median_income") -> Column:
    return right_closed_bin(_clean_col(col), INCOME_EDGES)


def _clean_col(col: str) -> Column:
    return F.nanvl(F.col(col), F.lit(None).cast("double"))


def income_fixed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_districts(spark, data_dir).select(ID, income_category().alias("income_cat"))


def fit_percentiles(df: DataFrame, col: str, n: int = 100) -> list[float]:
    """The n-1 exact percentiles (linear interpolation) of non-null values."""
    found = exact_quantiles(df, [col], [k / n for k in range(1, n)])[col]
    return [float(v) for v in found] if found and found[0] is not None else []


def percentile_label(col: Column, cuts: list[float]) -> Column:
    """1 + the number of cut points strictly below the value; null for null."""
    arr = F.array(*[F.lit(v) for v in cuts])
    return F.when(col.isNotNull(), (F.size(F.filter(arr, lambda p: p < col)) + 1)).cast("int")


def income_percentile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_districts(spark, data_dir)
    cuts = fit_percentiles(df, "median_income")
    return df.select(ID, percentile_label(_clean_col("median_income"), cuts).alias("income_percentile"))


# --------------------------------------------------------------------------- splits

def split_sha256(spark: SparkSession, data_dir: str, test_ratio: float = 0.2, holdout_ratio: float = 0.1) -> DataFrame:
    return read_districts(spark, data_dir).select(ID, split_by_sha256(ID, test_ratio, holdout_ratio).alias("split"))


def split_random_exact(spark: SparkSession, data_dir: str, test_ratio: float = 0.2, seed: int = 42) -> DataFrame:
    df = read_districts(spark, data_dir).select(ID)
    return splits.exact_random_split(df, ID, test_ratio, seed)


def split_stratified(spark: SparkSession, data_dir: str, test_ratio: float = 0.2, seed: int = 42) -> DataFrame:
    df = read_districts(spark, data_dir).select(ID, income_category().alias("stratum"))
    out = splits.exact_random_split(df, ID, test_ratio, seed, strata="stratum", rounding="half_even")
    return out.select(ID, "stratum", "split")


def repeated_stratified_splits(spark: SparkSession, data_dir: str, repeats: int = 10, test_ratio: float = 0.2,
                               seed: int = 42) -> DataFrame:
    """Independent stratified splits of all districts, so that errors can be averaged over them."""
    numbers = F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat")
    df = read_districts(spark, data_dir).select(ID, income_category().alias("stratum"), numbers)
    out = splits.exact_random_split(df, ID, test_ratio, seed, strata="stratum", rounding="half_even", draw="repeat")
    return out.select("repeat", ID, "stratum", "split")


def split_representativeness(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_split(read_districts(spark, data_dir)).select(income_category().alias("stratum"), "split")
    counts = df.groupBy("stratum").agg(F.count(F.lit(1)).alias("n_all"),
                                       F.count_if(F.col("split") == "train").alias("n_train"),
                                       F.count_if(F.col("split") == "test").alias("n_test"))
    from pyspark.sql import Window
    w = Window.partitionBy()
    shares = counts.select(
        "stratum",
        (F.col("n_all") / F.sum("n_all").over(w)).alias("overall"),
        F.coalesce(F.try_divide(F.col("n_train"), F.sum("n_train").over(w)), F.lit(0.0)).alias("train"),
        F.coalesce(F.try_divide(F.col("n_test"), F.sum("n_test").over(w)), F.lit(0.0)).alias("test"))

    def err(c: str) -> Column:
        return F.bround(F.lit(100.0) * (F.col(c) / F.col("overall") - F.lit(1.0)), 2)

    return shares.select("stratum", "overall", "train", "test",
                         err("train").alias("train_error"), err("test").alias("test_error")).orderBy("stratum")


# --------------------------------------------------------------------------- encoders and scalers

#: Category levels of ocean proximity, as frozen after fitting on the train split.
OCEAN_LEVELS = ["<1H OCEAN", "INLAND", "NEAR OCEAN", "NEAR BAY", "ISLAND"]


def encode_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_districts(spark, data_dir)
    flags = encoders.one_hot_flags("ocean_proximity", OCEAN_LEVELS, "op_")
    return df.select(ID, *[v.alias(k) for k, v in flags.items()])


SCALED_COLUMNS = ["total_rooms", "population", "median_income"]


def fit_scaling(train: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Mean, population std (1 for a constant column), min and max of non-null values."""
    exprs = []
    for c in columns:
        x = _clean(train, c)
        exprs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std"),
                  F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    row = train.agg(*exprs).collect()[0]
    out = {}
    for c in columns:
        std = row[f"{c}__std"]
        out[c] = {"mean": row[f"{c}__mean"], "std": std if std else 1.0, "min": row[f"{c}__min"], "max": row[f"{c}__max"]}
    return out


def standardize(col: Column, stats: dict) -> Column:
    return (col - F.lit(stats["mean"])) / F.lit(stats["std"])


def min_max(col: Column, stats: dict) -> Column:
    span = (stats["max"] - stats["min"]) if stats["max"] is not None else None
    if not span:
        return F.when(col.isNotNull(), F.lit(0.0))
    return (col - F.lit(stats["min"])) / F.lit(span)


def scale_district_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_split(read_districts(spark, data_dir))
    stats = fit_scaling(df.where(F.col("split") == "train"), SCALED_COLUMNS)
    return df.select(ID, *[standardize(_clean(df, c), stats[c]).alias(f"{c}_z") for c in SCALED_COLUMNS],
                     *[min_max(_clean(df, c), stats[c]).alias(f"{c}_mm") for c in SCALED_COLUMNS])


# --------------------------------------------------------------------------- series

def interpolate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    knots = read_table(spark, data_dir, "series_knots")
    probes = read_table(spark, data_dir, "series_probes")
    return interpolate_at(knots, probes)



# --------------------------------------------------------------------------- reference SQL (DuckDB)

DISTRICT_RATIO_FEATURES_SQL = """
SELECT district_id,
       CASE WHEN total_rooms <> 0 THEN total_bedrooms / total_rooms END AS bedrooms,
       CASE WHEN households <> 0 THEN total_rooms / households END AS rooms_per_house,
       CASE WHEN households <> 0 THEN population / households END AS people_per_house,
       CASE WHEN population > 0 THEN ln(population) END AS log_population,
       CASE WHEN median_income > 0 THEN ln(median_income) END AS log_median_income,
       CASE WHEN isnan(dataset_median_age) THEN NULL ELSE trunc(dataset_median_age)::BIGINT END AS age_trunc,
       exp(-0.1 * (dataset_median_age - 35) ^ 2) AS age_simil_35,
       exp(-0.1 * ((latitude - 37.7749) ^ 2 + (longitude + 122.41) ^ 2)) AS sf_simil
FROM districts
"""

INCOME_FIXED_BINS_SQL = """
SELECT district_id,
       CASE WHEN median_income > 0 AND median_income <= 1.5 THEN 1
            WHEN median_income > 1.5 AND median_income <= 3 THEN 2
            WHEN median_income > 3 AND median_income <= 4.5 THEN 3
            WHEN median_income > 4.5 AND median_income <= 6 THEN 4
            WHEN median_income > 6 THEN 5 END AS income_cat
FROM districts
"""

INCOME_PERCENTILE_BINS_SQL = f"""
WITH q AS (SELECT quantile_cont(median_income, [{', '.join(str(k / 100) for k in range(1, 100))}]) AS cuts
           FROM districts WHERE median_income IS NOT NULL AND NOT isnan(median_income))
SELECT district_id,
       CASE WHEN median_income IS NULL OR isnan(median_income) THEN NULL
            ELSE (1 + len(list_filter(q.cuts, lambda e: e < median_income)))::INTEGER END AS income_percentile
FROM districts, q
"""

# SHA-256 split bounds: floor(0.2 * 2^256) and floor(0.3 * 2^256) as 64 hex digits.
SPLIT_SHA256_SQL = """
SELECT district_id,
       CASE WHEN sha256(CAST(district_id AS VARCHAR)) <= '3333333333333333333333333333333333333333333333333333333333333333'
            THEN 'test'
            WHEN sha256(CAST(district_id AS VARCHAR)) <= '4ccccccccccccccccccccccccccccccccccccccccccccccccccccccccccccccc'
            THEN 'holdout'
            ELSE 'train' END AS split
FROM districts
"""

_DISTRICT_FEATURES = ["longitude", "latitude", "dataset_median_age", "total_rooms", "total_bedrooms", "population",
                      "households", "median_income"]

IMPUTE_DISTRICT_MEDIAN_SQL = (
    "WITH d AS (SELECT *, " + split_by_crc32_sql("district_id", 0.2) + " AS split FROM districts),\n"
    "m AS (SELECT " + ", ".join(
        f"median(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}" for c in _DISTRICT_FEATURES)
    + " FROM d WHERE split = 'train')\nSELECT d.district_id, " + ", ".join(
        f"COALESCE(CASE WHEN isnan(d.{c}) THEN NULL ELSE d.{c} END, m.{c}) AS {c}" for c in _DISTRICT_FEATURES)
    + "\nFROM d, m\n")

IMPUTE_DISTRICT_MODE_SQL = (
    "WITH d AS (SELECT district_id, ocean_proximity AS v, " + split_by_crc32_sql("district_id", 0.2)
    + " AS split FROM districts),\n"
    "l AS (SELECT object_id, CASE WHEN isnan(delivery_method) THEN NULL ELSE delivery_method END AS v, "
    + split_by_crc32_sql("object_id", 0.2) + " AS split FROM listings),\n"
    "dm AS (SELECT v FROM d WHERE split = 'train' AND v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1),\n"
    "lm AS (SELECT v FROM l WHERE split = 'train' AND v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)\n"
    "SELECT 'districts' AS table_name, district_id AS row_id, 'ocean_proximity' AS column_name,\n"
    "       COALESCE(v, (SELECT v FROM dm)) AS filled_value FROM d\n"
    "UNION ALL\n"
    "SELECT 'listings', object_id, 'delivery_method', CAST(COALESCE(v, (SELECT v FROM lm)) AS VARCHAR) FROM l\n")

INCOMPLETE_DISTRICT_ROWS_SQL = (
    "WITH m AS (SELECT district_id, list_filter([" + ", ".join(
        f"CASE WHEN {c} IS NULL{'' if c == 'ocean_proximity' else f' OR isnan(CAST({c} AS DOUBLE))'} THEN '{c}' END"
        for c in ["district_id", *_DISTRICT_FEATURES, "ocean_proximity", "median_house_value"])
    + "], lambda x: x IS NOT NULL) AS missing FROM districts)\n"
    "SELECT district_id, len(missing) = 0 AS complete, missing AS missing_columns FROM m\n")

ENCODE_DUMMIES_SQL = """
SELECT district_id,
       COALESCE(ocean_proximity = '<1H OCEAN', false) AS op_1H_OCEAN,
       COALESCE(ocean_proximity = 'INLAND', false) AS op_INLAND,
       COALESCE(ocean_proximity = 'NEAR OCEAN', false) AS op_NEAR_OCEAN,
       COALESCE(ocean_proximity = 'NEAR BAY', false) AS op_NEAR_BAY,
       COALESCE(ocean_proximity = 'ISLAND', false) AS op_ISLAND
FROM districts
"""

INTERPOLATE_SERIES_SQL = """
WITH k AS (SELECT series_id, knot_ts, min(value) AS value FROM series_knots
           WHERE value IS NOT NULL AND knot_ts IS NOT NULL GROUP BY series_id, knot_ts),
seg AS (SELECT series_id, knot_ts AS t0, value AS v0, lead(knot_ts) OVER w AS t1, lead(value) OVER w AS v1
        FROM k WINDOW w AS (PARTITION BY series_id ORDER BY knot_ts)),
b AS (SELECT series_id, min(knot_ts) AS first_ts, arg_min(value, knot_ts) AS first_v,
             max(knot_ts) AS last_ts, arg_max(value, knot_ts) AS last_v FROM k GROUP BY series_id),
j AS (SELECT p.probe_id, p.series_id, p.probe_ts, b.first_ts, b.first_v, b.last_ts, b.last_v,
             s.t0, s.v0, s.t1, s.v1
      FROM series_probes p LEFT JOIN b ON p.series_id = b.series_id
      LEFT JOIN seg s ON s.series_id = p.series_id AND s.t0 <= p.probe_ts AND p.probe_ts < s.t1)
SELECT probe_id, series_id, probe_ts,
       CASE WHEN probe_ts IS NULL OR first_ts IS NULL THEN NULL
            WHEN probe_ts < first_ts THEN first_v
            WHEN probe_ts >= last_ts THEN last_v
            WHEN floor((epoch_ms(t1) - epoch_ms(t0)) / 86400000.0) = 0 THEN NULL
            ELSE v0 + (v1 - v0) * floor((epoch_ms(probe_ts) - epoch_ms(t0)) / 86400000.0)
                 / floor((epoch_ms(t1) - epoch_ms(t0)) / 86400000.0) END AS value
FROM j
"""

# Income strata: right-closed cuts at 0, 1.5, 3, 4.5 and 6; other values (and null) have no stratum.
_INCOME_STRATUM_SQL = """CASE WHEN median_income > 0 AND median_income <= 1.5 THEN 1
            WHEN median_income > 1.5 AND median_income <= 3 THEN 2
            WHEN median_income > 3 AND median_income <= 4.5 THEN 3
            WHEN median_income > 4.5 AND median_income <= 6 THEN 4
            WHEN median_income > 6 THEN 5 END"""

SPLIT_REPRESENTATIVENESS_SQL = (
    "WITH d AS (SELECT " + _INCOME_STRATUM_SQL + " AS stratum, " + split_by_crc32_sql("district_id", 0.2)
    + """ AS split FROM districts),
t AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE split = 'train') AS n_train,
             count(*) FILTER (WHERE split = 'test') AS n_test FROM d),
s AS (SELECT stratum, count(*) AS a, count(*) FILTER (WHERE split = 'train') AS tr,
             count(*) FILTER (WHERE split = 'test') AS te FROM d GROUP BY stratum),
r AS (SELECT stratum, a / n_all AS overall, COALESCE(tr / NULLIF(n_train, 0), 0) AS train,
             COALESCE(te / NULLIF(n_test, 0), 0) AS test FROM s, t)
SELECT stratum, overall, train, test, round_even(100 * (train / overall - 1), 2) AS train_error,
       round_even(100 * (test / overall - 1), 2) AS test_error
FROM r
""")

_SCALED = ["total_rooms", "population", "median_income"]


def _no_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


SCALE_DISTRICT_FEATURES_SQL = (
    "WITH d AS (SELECT district_id, " + ", ".join(f"{_no_nan(c)} AS {c}" for c in _SCALED) + ", "
    + split_by_crc32_sql("district_id", 0.2) + " AS split FROM districts),\n"
    "s AS (SELECT " + ", ".join(
        f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}, min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _SCALED)
    + " FROM d WHERE split = 'train')\nSELECT district_id, "
    + ", ".join(f"({c} - m_{c}) / CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 1 ELSE s_{c} END AS {c}_z"
                for c in _SCALED) + ", "
    + ", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 "
                f"ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}_mm" for c in _SCALED)
    + "\nFROM d, s\n")
