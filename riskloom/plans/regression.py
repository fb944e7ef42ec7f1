"""District house-value regression: feature stages fitted on train, forests, trees,
least squares, neighbours, support vectors, cross-validation and parameter search.

Feature stages are fitted on training rows only and applied as one projection; a
fitted stage is a handful of statistics (medians, means, deviations, centres).
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.hashing import split_by_crc32, split_by_crc32_sql
from riskloom.operators import linear, neighbors
from riskloom.operators.evaluation import rmse, rmse_interval
from riskloom.operators.ranking import global_rank
from riskloom.plans.districts import ID, LABEL, OCEAN_LEVELS, fit_medians, read_districts
from riskloom.session import new_run_dir, ship_package

RAW = ["longitude", "latitude", "dataset_median_age", "total_rooms", "total_bedrooms", "population", "households",
       "median_income"]
LOGGED = ["total_bedrooms", "total_rooms", "population", "households", "median_income"]
TEST_RATIO = 0.2


def split_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_districts(spark, data_dir).withColumn("split", split_by_crc32(ID, TEST_RATIO, 0.0))


# --------------------------------------------------------------------------- feature stages

class DistrictFeatures:
    """Median imputation, ratios, logs, standard scaling, optional location-cluster
    similarities and one-hot ocean proximity, all fitted on the rows given to ``fit``."""

    def __init__(self, n_clusters: int = 0, gamma: float = 1.0, seed: int = 42, weighted: bool = True):
        self.n_clusters, self.gamma, self.seed, self.weighted = n_clusters, gamma, seed, weighted

    @staticmethod
    def _derived(df: DataFrame, medians: dict) -> dict[str, Column]:
        c = {name: F.coalesce(F.nanvl(F.col(name), F.lit(None).cast("double")), F.lit(float(medians[name])))
             if medians.get(name) is not None else F.col(name) for name in RAW}
        out = {
            "bedrooms": F.try_divide(c["total_bedrooms"], c["total_rooms"]),
            "rooms_per_house": F.try_divide(c["total_rooms"], c["households"]),
            "people_per_house": F.try_divide(c["population"], c["households"]),
        }
        for name in LOGGED:
            out[f"log_{name}"] = F.when(c[name] > 0, F.log(c[name]))
        out["dataset_median_age"] = c["dataset_median_age"]
        out["_lat"] = c["latitude"]
        out["_lon"] = c["longitude"]
        return out

    def fit(self, train: DataFrame) -> "DistrictFeatureModel":
        return self.add_clusters(self.fit_numbers(train), train)

    def fit_numbers(self, train: DataFrame) -> "DistrictFeatureModel":
        """Medians, means and deviations, which do not depend on the number of clusters."""
        medians = fit_medians(train, RAW)
        derived = train.select(*[v.alias(k) for k, v in self._derived(train, medians).items()])
        scaled = [k for k in derived.columns if not k.startswith("_")]
        row = derived.agg(*[F.avg(k).alias(f"m_{k}") for k in scaled],
                          *[F.stddev_pop(k).alias(f"s_{k}") for k in scaled]).collect()[0]
        stats = {k: (row[f"m_{k}"] or 0.0, row[f"s_{k}"] or 1.0) for k in scaled}
        return DistrictFeatureModel(medians, stats, [], self.gamma)

    def add_clusters(self, numbers: "DistrictFeatureModel", train: DataFrame) -> "DistrictFeatureModel":
        centres = []
        if self.n_clusters:
            d = self._derived(train, numbers.medians)
            pts = train.select(array_to_vector(F.array(d["_lat"], d["_lon"])).alias("features"), F.col(LABEL).cast("double").alias("w"))
            km = KMeans(k=self.n_clusters, seed=self.seed, weightCol="w" if self.weighted else None)
            centres = [list(map(float, c)) for c in km.fit(pts).clusterCenters()]
        return DistrictFeatureModel(numbers.medians, numbers.stats, centres, self.gamma)


class DistrictFeatureModel:
    def __init__(self, medians: dict, stats: dict, centres: list, gamma: float):
        self.medians, self.stats, self.centres, self.gamma = medians, stats, centres, gamma

    @property
    def names(self) -> list[str]:
        return ([f"{k}_scaled" for k in self.stats] + [f"cluster_{i}_similarity" for i in range(len(self.centres))]
                + [f"op_{v}" for v in OCEAN_LEVELS])

    def columns(self, df: DataFrame) -> list[Column]:
        d = DistrictFeatures._derived(df, self.medians)
        cols = [((d[k] - F.lit(m)) / F.lit(s if s else 1.0)) for k, (m, s) in self.stats.items()]
        for lat, lon in self.centres:
            cols.append(F.exp(F.lit(-self.gamma) * ((d["_lat"] - F.lit(lat)) ** 2 + (d["_lon"] - F.lit(lon)) ** 2)))
        cols += [F.col("ocean_proximity").eqNullSafe(F.lit(v)).cast("double") for v in OCEAN_LEVELS]
        return [F.coalesce(c, F.lit(0.0)) for c in cols]

    def transform(self, df: DataFrame, keep: tuple = (ID, LABEL)) -> DataFrame:
        return df.select(*keep, F.array(*self.columns(df)).alias("features"))

    def to_json(self) -> str:
        return json.dumps({"medians": self.medians, "stats": self.stats, "centres": self.centres, "gamma": self.gamma})


def forest(max_features: int | str = "onethird", trees: int = 40, seed: int = 42) -> RandomForestRegressor:
    """Rows keep their node in each tree, so no level walks them down from the root again."""
    return RandomForestRegressor(featuresCol="vec", labelCol=LABEL, numTrees=trees, maxDepth=12,
                                 featureSubsetStrategy=str(max_features), seed=seed, cacheNodeIds=True)


def _vec(df: DataFrame) -> DataFrame:
    return df.withColumn("vec", array_to_vector("features"))


def fit_forest_pipeline(train: DataFrame, n_clusters: int = 0, max_features="onethird", trees: int = 40,
                        fm: DistrictFeatureModel | None = None):
    """Features and forest fitted on ``train``; ``fm`` are features already fitted on the same rows."""
    fm = fm or DistrictFeatures(n_clusters=n_clusters).fit(train)
    nf = len(fm.names)
    mf = min(int(max_features), nf) if str(max_features).isdigit() else max_features
    model = forest(mf, trees).fit(_vec(fm.transform(train)))
    return fm, model


def predict(fm: DistrictFeatureModel, model, df: DataFrame) -> DataFrame:
    return model.transform(_vec(fm.transform(df))).select(ID, LABEL, "prediction")


# --------------------------------------------------------------------------- jobs

def house_value_regression(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Forest on engineered features; test predictions, with RMSE and its interval saved."""
    root = root or new_run_dir(spark, "house_value_regression")
    data = split_districts(spark, data_dir).cache()
    fm, model = fit_forest_pipeline(data.where(F.col("split") == "train"))
    preds = predict(fm, model, data.where(F.col("split") == "test")).cache()
    summary = rmse_interval(preds, "prediction", LABEL)
    spark.createDataFrame([summary]).write.mode("overwrite").json(f"{root}/summary")
    model.write().overwrite().save(f"{root}/forest")
    return preds


def features_regression(spark: SparkSession, data_dir: str, n_clusters: int = 10) -> DataFrame:
    """The district feature table with ten cluster similarities, as named slots."""
    data = split_districts(spark, data_dir)
    fm = DistrictFeatures(n_clusters=n_clusters).fit(data.where(F.col("split") == "train"))
    return fm.transform(data, keep=(ID,)).withColumn("feature_names", F.array(*[F.lit(n) for n in fm.names]))


def cluster_similarity(spark: SparkSession, data_dir: str, k: int = 10, gamma: float = 1.0) -> DataFrame:
    """Similarity of every district to k location centres fitted on train."""
    data = split_districts(spark, data_dir)
    train = data.where(F.col("split") == "train").where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pts = train.select(array_to_vector(F.array("latitude", "longitude")).alias("features"),
                       F.col(LABEL).cast("double").alias("w"))
    centres = KMeans(k=k, seed=42, weightCol="w").fit(pts).clusterCenters()
    sims = [F.exp(F.lit(-gamma) * ((F.col("latitude") - F.lit(float(c[0]))) ** 2
                                   + (F.col("longitude") - F.lit(float(c[1]))) ** 2)).alias(f"sim_{i}")
            for i, c in enumerate(centres)]
    out = data.select(ID, *sims)
    return out.withColumn("max_sim", F.greatest(*[F.col(f"sim_{i}") for i in range(len(centres))]))


def folds_of(df: DataFrame, n_folds: int, seed: int = 42) -> DataFrame:
    """``fold``, 0 to ``n_folds`` - 1, by the rank of a seeded id hash; sizes differ by at most one row."""
    ranked = global_rank(df, [F.xxhash64(F.col(ID), F.lit(seed)), F.col(ID)], "_rank")
    return ranked.withColumn("fold", (F.col("_rank") % n_folds).cast("int")).drop("_rank")


def cross_validate(spark: SparkSession, data_dir: str, n_folds: int = 10, trees: int = 30) -> DataFrame:
    """Per-fold RMSE of the regression forest, every stage refitted inside each fold."""
    train = folds_of(split_districts(spark, data_dir).where(F.col("split") == "train"), n_folds).cache()
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(lambda f: _one_fold(train, f, trees), range(n_folds)))
    return spark.createDataFrame(results, "fold int, rows bigint, rmse double").orderBy("fold")


def summarise_folds(folds: DataFrame) -> DataFrame:
    """Number of folds, and mean and population standard deviation of their errors."""
    return folds.agg(F.count("rmse").alias("folds"), F.avg("rmse").alias("mean_rmse"), F.stddev_pop("rmse").alias("std_rmse"))


def _one_fold(train: DataFrame, f: int, trees: int, n_clusters: int = 0, max_features="onethird", fm: DistrictFeatureModel | None = None):
    fm, model = fit_forest_pipeline(train.where(F.col("fold") != f), n_clusters, max_features, trees, fm)
    held = train.where(F.col("fold") == f)
    return f + 1, held.count(), rmse(predict(fm, model, held), "prediction", LABEL)


GRID = [(k, m) for k in (5, 8, 10) for m in (4, 6, 8)] + [(k, m) for k in (10, 15) for m in (6, 8, 10)]


def search(spark: SparkSession, data_dir: str, candidates: list[tuple[int, int]], n_folds: int = 3,
           trees: int = 20, root: str | None = None) -> DataFrame:
    """Cross-validated RMSE of each (n_clusters, max_features) candidate; the best one is
    refitted on all train rows and saved. Each fold fits its feature stages once for all candidates
    that share them, and its forest once for equal candidates."""
    root = root or new_run_dir(spark, "district_search")
    train = folds_of(split_districts(spark, data_dir).where(F.col("split") == "train"), n_folds).cache()
    jobs = [(k, m, f) for k, m in dict.fromkeys(candidates) for f in range(n_folds)]
    stages = sorted({(k, f) for k, _, f in jobs})
    with ThreadPoolExecutor(max_workers=4) as pool:
        numbers = list(pool.map(lambda f: DistrictFeatures().fit_numbers(train.where(F.col("fold") != f)), range(n_folds)))
        features = dict(zip(stages, pool.map(
            lambda s: DistrictFeatures(n_clusters=s[0]).add_clusters(numbers[s[1]], train.where(F.col("fold") != s[1])), stages)))
        scores = dict(zip(jobs, pool.map(lambda j: _one_fold(train, j[2], trees, j[0], j[1], features[j[0], j[2]])[2], jobs)))
    rows = []
    for i, (k, m) in enumerate(candidates):
        vals = np.array([scores[k, m, f] for f in range(n_folds)])
        rows.append((i + 1, k, m, float(vals.mean()), float(vals.std())))
    order = sorted(rows, key=lambda r: (r[3], r[0]))
    ranks = {r[0]: n + 1 for n, r in enumerate(order)}
    best = order[0]
    fm, model = fit_forest_pipeline(train, best[1], best[2], trees)
    model.write().overwrite().save(f"{root}/best_forest")
    spark.createDataFrame([(fm.to_json(),)], "features string").write.mode("overwrite").json(f"{root}/best_features")
    out = [(r[0], r[1], r[2], r[3], r[4], ranks[r[0]]) for r in rows]
    return spark.createDataFrame(out, "candidate int, n_clusters int, max_features int, mean_rmse double, "
                                      "std_rmse double, rank int")


def house_value_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return search(spark, data_dir, GRID)


def random_candidates(n: int, seed: int = 42) -> list[tuple[int, int]]:
    rng = np.random.default_rng(seed)
    return [(int(rng.integers(3, 50)), int(rng.integers(2, 20))) for _ in range(n)]


def random_search(spark: SparkSession, data_dir: str, n_iter: int = 10, seed: int = 42) -> DataFrame:
    return search(spark, data_dir, random_candidates(n_iter, seed))


def _raw_complete(df: DataFrame) -> DataFrame:
    ok = F.lit(True)
    for c in RAW + [LABEL]:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(ok).withColumn("features", F.array(*[F.col(c).cast("double") for c in RAW]))


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares on the raw district numbers (complete train rows)."""
    train = _raw_complete(split_districts(spark, data_dir).where(F.col("split") == "train"))
    coef, b = linear.fit_least_squares(train, "features", LABEL)
    rows = [(name, float(v)) for name, v in zip(RAW, coef)] + [("intercept", b)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def scaled_target_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on the standardised label; predictions returned on the original scale."""
    data = _raw_complete(split_districts(spark, data_dir))
    train = data.where(F.col("split") == "train")
    mean, std = train.agg(F.avg(LABEL), F.stddev_pop(LABEL)).collect()[0]
    std = std or 1.0
    scaled = train.withColumn("_z", (F.col(LABEL) - F.lit(mean)) / F.lit(std))
    coef, b = linear.fit_least_squares(scaled, "features", "_z")
    pred = linear.linear_score(F.col("features"), list(coef), b) * F.lit(std) + F.lit(mean)
    return data.where(F.col("split") == "test").select(ID, pred.alias("prediction"))


def tree_regression(spark: SparkSession, data_dir: str, depth: int = 10) -> DataFrame:
    data = split_districts(spark, data_dir)
    train = data.where(F.col("split") == "train")
    medians = fit_medians(train, RAW)
    filled = data.select(ID, LABEL, "split", *[F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")),
                                                          F.lit(float(medians[c]))).alias(c) for c in RAW])
    vec = VectorAssembler(inputCols=RAW, outputCol="vec")
    model = Pipeline(stages=[vec, DecisionTreeRegressor(featuresCol="vec", labelCol=LABEL, maxDepth=depth,
                                                        seed=42)]).fit(filled.where(F.col("split") == "train"))
    return model.transform(filled.where(F.col("split") == "test")).select(ID, "prediction")


# --------------------------------------------------------------------------- neighbours on location

def _locations(df: DataFrame) -> DataFrame:
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumn(
        "vec", F.array(F.col("latitude").cast("double"), F.col("longitude").cast("double")))


def knn_predict(train: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    nb = neighbors.knn_join(queries.select(ID, "vec"), train.select(F.col(ID).alias("rid"), "vec"), k,
                            q_id=ID, r_id="rid", vec="vec")
    return neighbors.weighted_mean(nb, train.select(F.col(ID).alias("rid"), LABEL), ID, "rid", LABEL)


def knn_regression(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Inverse-distance weighted mean of the k nearest train districts by location."""
    data = _locations(split_districts(spark, data_dir)).cache()
    return knn_predict(data.where(F.col("split") == "train"), data.where(F.col("split") == "test"), k)


def regression_error_interval(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """RMSE of the neighbour predictions on test with t and z intervals; relative errors saved."""
    root = root or new_run_dir(spark, "regression_errors")
    data = split_districts(spark, data_dir)
    preds = knn_regression(spark, data_dir).join(data.select(ID, LABEL), ID).cache()
    rel = preds.select(ID, (F.try_divide(F.bround("prediction", -2), F.col(LABEL)) - F.lit(1.0)).alias("relative_error"))
    rel.write.mode("overwrite").parquet(f"{root}/relative_errors")
    s = rmse_interval(preds, "prediction", LABEL)
    return spark.createDataFrame([("test", s["n"], s["rmse"], s["t_lower"], s["t_upper"], s["z_lower"], s["z_upper"])],
                                 "split string, n bigint, rmse double, t_lower double, t_upper double, "
                                 "z_lower double, z_upper double")


def regressor_prediction_features(spark: SparkSession, data_dir: str, k: int = 5, n_folds: int = 3) -> DataFrame:
    """Neighbour-regressor predictions as a feature; train rows scored out of fold."""
    data = folds_of(_locations(split_districts(spark, data_dir)), n_folds).cache()
    train = data.where(F.col("split") == "train")
    parts = [knn_predict(train, data.where(F.col("split") != "train"), k)]
    for f in range(n_folds):
        parts.append(knn_predict(train.where(F.col("fold") != f), train.where(F.col("fold") == f), k))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(ID, F.col("prediction").alias("knn_prediction_0"))


# --------------------------------------------------------------------------- support vectors

def _rff(features: str, weights: np.ndarray, offsets: np.ndarray):
    scale = math.sqrt(2.0 / len(offsets))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def project(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=object)
        m = np.vstack(x.to_numpy())
        return pd.Series(list(scale * np.cos(m @ weights.T + offsets)))
    return project


def support_vector_regression(spark: SparkSession, data_dir: str, n_components: int = 100, seed: int = 42) -> DataFrame:
    """Epsilon-insensitive regression, linear (C = 1e4) and RBF via random Fourier
    features (C = 1e5, gamma = 0.1), solved by distributed reweighted least squares."""
    ship_package(spark)
    data = split_districts(spark, data_dir)
    fm = DistrictFeatures().fit(data.where(F.col("split") == "train"))
    feats = fm.transform(data, keep=(ID, LABEL, "split")).cache()
    train = feats.where(F.col("split") == "train")
    test = feats.where(F.col("split") == "test")
    out = None
    w, b, _ = linear.fit_epsilon_insensitive(train, "features", LABEL, c=1e4, epsilon=0.1, iterations=15, tol=1e-4)
    lin = test.select(F.lit("linear").alias("setting"), ID,
                      linear.linear_score(F.col("features"), list(w), b).alias("prediction"))
    out = lin
    rng = np.random.default_rng(seed)
    d = len(fm.names)
    gamma = 0.1
    weights = rng.normal(0.0, math.sqrt(2 * gamma), size=(n_components, d))
    offsets = rng.uniform(0, 2 * math.pi, size=n_components)
    proj = _rff("features", weights, offsets)
    ztrain = train.withColumn("features", proj("features")).cache()
    w2, b2, _ = linear.fit_epsilon_insensitive(ztrain, "features", LABEL, c=1e5, epsilon=0.1, iterations=15,
                                               tol=1e-4)
    rbf = test.withColumn("features", proj("features")).select(
        F.lit("rbf").alias("setting"), ID, linear.linear_score(F.col("features"), list(w2), b2).alias("prediction"))
    return out.unionByName(rbf)



# --------------------------------------------------------------------------- reference SQL (DuckDB)
# Brute force over all test-train pairs: fine for checking small tables, not how the job runs.

KNN_REGRESSION_SQL = """
WITH d AS (SELECT district_id, latitude, longitude, median_house_value, """ + split_by_crc32_sql("district_id", 0.2) + """ AS split
           FROM districts WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (SELECT q.district_id, r.district_id AS rid, r.median_house_value AS y,
                 sqrt((q.latitude - r.latitude) ^ 2 + (q.longitude - r.longitude) ^ 2) AS dist
          FROM d q JOIN d r ON q.split = 'test' AND r.split = 'train'),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY district_id ORDER BY dist, rid) AS k FROM pairs)
       WHERE k <= 5)
SELECT district_id,
       CASE WHEN count(*) FILTER (WHERE dist = 0) > 0 THEN avg(y) FILTER (WHERE dist = 0)
            ELSE sum(y / dist) / sum(1.0 / dist) END AS prediction
FROM nb GROUP BY district_id
"""
