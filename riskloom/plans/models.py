"""Fraud classifiers on listings: tabular and text forests, boosted trees, AdaBoost,
naive Bayes, linear margin learners, the stacked comparison, model reuse,
importances and partial dependence; plus importance selection and outlier
filtering for districts.

Every model is fitted on the train split of the CRC-32 id hash and scored on the
test split; text vocabularies and every learned statistic come from train rows.
"""

from __future__ import annotations

import math
import time

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (CountVectorizer, IDF, RegexTokenizer, StopWordsRemover, UnivariateFeatureSelector,
                                VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskloom.functions import html, labels
from riskloom.functions.hashing import hash_fold, split_by_crc32
from riskloom.operators import encoders, linear
from riskloom.operators.bayes import fit_naive_bayes
from riskloom.operators.boosting import fit_adaboost
from riskloom.operators.isolation import fit_isolation_forest
from riskloom.operators.rollups import ROLLUP_COLUMNS, with_rollups
from riskloom.operators.tfidf import TOKEN, english_stop_words
from riskloom.plans import districts as dplans
from riskloom.plans.listings import fixed_indicator_columns
from riskloom.plans.text import description_docs, fixed_vocabulary_weights, tfidf_unigrams, vocabulary_terms
from riskloom.schema import NUMERIC_TYPES
from riskloom.session import new_run_dir
from riskloom.sources.tables import distinct_listings, read_listings

TEST_RATIO = 0.2
#: About as many training texts are held by a task; with 1000 terms each takes some 5 KB.
TEXT_TASK_ROWS = 8_000
THRESHOLD = 0.5


def _prob(df: DataFrame) -> DataFrame:
    return df.withColumn("probability", vector_to_array("probability")[1])


def labelled(listings: DataFrame, label) -> DataFrame:
    """Distinct listings with a label, split by id hash (test 0.2, no holdout)."""
    df = distinct_listings(listings.where(F.col("acct_type").isNotNull()))
    return df.withColumn("label", label).withColumn("split", split_by_crc32("object_id", TEST_RATIO, 0.0))


def numeric_listing_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name != "object_id"]


# --------------------------------------------------------------------------- tabular forest

def tabular_data(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labelled(read_listings(spark, data_dir), labels.in_family("acct_type").cast("double"))
    cols = fixed_indicator_columns()
    names = [k for k in cols if k != "object_id"]
    # Model input: a missing or NaN indicator counts as 0 (forests reject NaN).
    return df.select("object_id", "split", "label",
                     *[F.coalesce(F.nanvl(cols[k].cast("double"), F.lit(None).cast("double")), F.lit(0.0)).alias(k)
                       for k in names])


def tabular_feature_names() -> list[str]:
    return [k for k in fixed_indicator_columns() if k != "object_id"]


def fit_tabular_forest(train: DataFrame, trees: int = 100, seed: int = 42) -> PipelineModel:
    return Pipeline(stages=[
        VectorAssembler(inputCols=tabular_feature_names(), outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=10, minInstancesPerNode=2, seed=seed),
    ]).fit(train)


def train_tabular_forest(spark: SparkSession, data_dir: str, threshold: float = 0.1,
                         root: str | None = None) -> DataFrame:
    """Recall and precision of the fraud class at a low threshold, per split."""
    root = root or new_run_dir(spark, "tabular_forest")
    data = tabular_data(spark, data_dir).cache()
    model = fit_tabular_forest(data.where(F.col("split") == "train"))
    model.write().overwrite().save(f"{root}/model")
    preds = _prob(model.transform(data)).select(
        "object_id", "split", "label", "probability", (F.col("probability") >= threshold).alias("predicted"))
    preds.write.mode("overwrite").parquet(f"{root}/predictions")
    saved = spark.read.parquet(f"{root}/predictions")
    y, p = F.col("label") == 1, F.col("predicted")
    return (saved.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y).alias("positives"),
        F.coalesce(F.try_divide(F.count_if(y & p), F.count_if(y)), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(F.count_if(y & p), F.count_if(p)), F.lit(0.0)).alias("precision"))
        .orderBy("split"))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tabular forest's importances by feature name, descending (ties by name)."""
    data = tabular_data(spark, data_dir)
    model = fit_tabular_forest(data.where(F.col("split") == "train"))
    imp = model.stages[-1].featureImportances.toArray()
    rows = sorted(zip(tabular_feature_names(), map(float, imp)), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


# --------------------------------------------------------------------------- description model

def description_rows(listings: DataFrame) -> DataFrame:
    """Premium and fraud* listings with the fraud-prefix label and visible text."""
    df = distinct_listings(listings.where(F.col("acct_type").startswith("fraud") | (F.col("acct_type") == "premium")))
    return df.select("object_id", labels.fraud_prefix("acct_type").alias("label"),
                     html.html_to_text("description").alias("text"),
                     split_by_crc32("object_id", TEST_RATIO, 0.0).alias("split"))


def text_pipeline(vocab_size: int = 1000, candidates: int = 1 << 18, min_df: int = 2, trees: int = 100,
                  seed: int = 42) -> Pipeline:
    """Tokens, stop words, tf-idf weights, the ``vocab_size`` terms that best separate
    the classes on the training rows, then a forest.

    The kept terms are chosen by an ANOVA F-test of their weights against the label
    (fitted on train only) rather than by frequency: the most frequent terms are
    shared by both classes, while the telling ones are rarer. Candidates are the
    terms in at least ``min_df`` training documents, at most ``candidates`` of them,
    so the vocabulary held by the driver is bounded.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN, gaps=False, toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="terms", stopWords=english_stop_words()),
        CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=candidates, minDF=float(min_df)),
        IDF(inputCol="tf", outputCol="tfidf"),
        UnivariateFeatureSelector(featuresCol="tfidf", outputCol="features", labelCol="label",
                                  selectionMode="numTopFeatures")
        .setFeatureType("continuous").setLabelType("categorical").setSelectionThreshold(vocab_size),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=12, seed=seed),
    ])


def fit_text_model(rows: DataFrame, task_rows: int = TEXT_TASK_ROWS) -> PipelineModel:
    """The text pipeline fitted on the train split of ``rows``. A forest keeps a number for every row
    and kept term, far more than the text takes, so the rows are dealt out by their number."""
    train = rows.where(F.col("split") == "train").withColumn("label", F.col("label").cast("double"))
    tasks = math.ceil(train.count() / task_rows)
    if tasks <= 1:
        return text_pipeline().fit(train)
    train = train.repartition(tasks, "object_id").persist(StorageLevel.MEMORY_AND_DISK)
    model = text_pipeline().fit(train)
    train.unpersist()
    return model


def score_text(model: PipelineModel, rows: DataFrame, keep=("object_id", "label")) -> DataFrame:
    scored = _prob(model.transform(rows.withColumn("label", F.col("label").cast("double"))))
    return scored.select(*keep, "probability", (F.col("probability") >= THRESHOLD).alias("prediction"))


def train_description_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fit the text model on train, save it, reload it and score the test split."""
    root = root or new_run_dir(spark, "description_model")
    rows = description_rows(read_listings(spark, data_dir)).cache()
    fit_text_model(rows).write().overwrite().save(f"{root}/model")
    model = PipelineModel.load(f"{root}/model")
    out = score_text(model, rows.where(F.col("split") == "test"))
    return out.select("object_id", F.col("label").cast("int"), "probability", "prediction")


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether any file lies at ``path``; what is there but cannot be loaded is an error, not a missing model."""
    try:
        return not spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").isEmpty()
    except AnalysisException:
        return False


def train_or_load_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Load the model saved at ``model_path`` (a corrupt one raises), or train and save
    it there; then score every distinct listing."""
    listings = read_listings(spark, data_dir)
    listings.schema  # a missing data file fails here, before any training
    model_path = model_path or f"{new_run_dir(spark, 'listing_model')}/model"
    if model_exists(spark, model_path):
        model = PipelineModel.load(model_path)
    else:
        fit_text_model(description_rows(listings)).write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
    every = distinct_listings(listings.select("object_id", html.html_to_text("description").alias("text"),
                                               F.lit(0.0).alias("label")))
    return score_text(model, every, keep=("object_id",))


# --------------------------------------------------------------------------- boosted trees and AdaBoost

def boosting_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Numeric and 0/1 listing columns (nulls as -999) plus rollups; label contains 'fraud'."""
    df = labelled(read_listings(spark, data_dir), labels.contains_value("acct_type"))
    nums = numeric_listing_columns(df.drop("label"))
    df = with_rollups(df)
    roll = [c for c in ROLLUP_COLUMNS if not c.endswith("created_min") and not c.endswith("created_max")]
    feats = nums + roll
    out = df.select("object_id", "split", "label", "payout_type", "channels", "user_age", *[
        F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(-999.0)).alias(f"f_{c}")
        for c in feats])
    return out, [f"f_{c}" for c in feats]


def fit_gbt(train: DataFrame, names: list[str], seed: int = 42) -> PipelineModel:
    return Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        GBTClassifier(labelCol="_y", featuresCol="features", maxIter=60, maxDepth=3, stepSize=0.1, seed=seed),
    ]).fit(train.withColumn("_y", F.col("label").cast("double")))


def gradient_boosting_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    data, names = boosting_data(spark, data_dir)
    data = data.cache()
    model = fit_gbt(data.where(F.col("split") == "train"), names)
    scored = _prob(model.transform(data.where(F.col("split") == "test")))
    return scored.select("object_id", "label", "probability", (F.col("probability") >= THRESHOLD).alias("prediction"))


def partial_dependence(spark: SparkSession, data_dir: str, features=("user_age", "payout_type", "channels"),
                       max_levels: int = 20) -> DataFrame:
    """Mean predicted probability of the boosted model with one column forced to each
    grid value on every test row."""
    data, names = boosting_data(spark, data_dir)
    code = encoders.ordinal_code("payout_type", encoders.fit_categories(data, "payout_type"))
    data = data.withColumn("f_payout_type", F.coalesce(code.cast("double"), F.lit(-999.0))).cache()
    names = [*names, "f_payout_type"]
    model = fit_gbt(data.where(F.col("split") == "train"), names)
    test = data.where(F.col("split") == "test").cache()
    out = None
    for col in features:
        typ = test.schema[col].dataType
        numeric = isinstance(typ, NUMERIC_TYPES)
        values = [r[0] for r in test.where(F.col(col).isNotNull()).select(col).distinct()
                  .orderBy(col).limit(max_levels + 1).collect()]
        if len(values) > max_levels:
            if not numeric:
                continue
            lo, hi = test.agg(F.min(col), F.max(col)).collect()[0]
            values, typ = [float(v) for v in np.linspace(float(lo), float(hi), max_levels)], "double"
        grid = F.array(*[F.lit(v).cast(typ) for v in values])
        forced = test.drop(col).withColumn(col, F.explode(grid))
        value = F.col(col) if numeric else code
        forced = forced.withColumn(f"f_{col}", F.coalesce(value.cast("double"), F.lit(-999.0)))
        mean = (_prob(model.transform(forced)).groupBy(col).agg(F.avg("probability").alias("mean_prediction"))
                .select(F.lit(col).alias("feature"), F.col(col).cast("string").alias("value"), "mean_prediction"))
        out = mean if out is None else out.unionByName(mean)
    return out


def adaboost_classifier(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    data, names = boosting_data(spark, data_dir)
    data = VectorAssembler(inputCols=names, outputCol="features").transform(data).cache()
    model = fit_adaboost(data.where(F.col("split") == "train").withColumn("y", F.col("label").cast("double")),
                         "features", "y", rounds)
    scored = model.score(data.where(F.col("split") == "test"))
    return scored.select("object_id", "label", "score", (F.col("score") > 0).alias("prediction"))


# --------------------------------------------------------------------------- naive Bayes

def naive_bayes_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli and multinomial naive Bayes (smoothing 1) on description TF-IDF weights."""
    listings = read_listings(spark, data_dir)
    weights = tfidf_unigrams(spark, data_dir).withColumnRenamed("weight", "value").cache()
    vocab = weights.select("term").distinct()
    docs = labelled(listings, labels.contains_value("acct_type").cast("int")).select("object_id", "label", "split")
    docs = docs.cache()
    train = docs.where(F.col("split") == "train")
    test = docs.where(F.col("split") == "test")
    out = None
    for kind in ("bernoulli", "multinomial"):
        model = fit_naive_bayes(weights, train, "object_id", "label", vocab, kind=kind, alpha=1.0)
        p = model.predict(weights, test, "object_id").select(
            F.lit(kind).alias("model"), "object_id", "probability",
            (F.col("probability") >= THRESHOLD).alias("prediction"))
        out = p if out is None else out.unionByName(p)
    return out


def bayes_scores(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """``bayes_mod`` for every distinct listing: Bernoulli naive Bayes on fraud-vocabulary
    presence, fitted on train; train rows scored out of fold."""
    listings = read_listings(spark, data_dir)
    all_docs = distinct_listings(description_docs(listings))
    vocab = vocabulary_terms(spark, data_dir)
    terms = fixed_vocabulary_weights(all_docs, vocab).withColumnRenamed("weight", "value").cache()
    docs = distinct_listings(listings).select(
        "object_id", labels.contains_value("acct_type").cast("int").alias("label"),
        F.col("acct_type").isNotNull().alias("_known"),
        split_by_crc32("object_id", TEST_RATIO, 0.0).alias("split"),
        hash_fold("object_id", n_folds, 7).alias("fold")).cache()
    train = docs.where((F.col("split") == "train") & F.col("_known"))
    parts = [fit_naive_bayes(terms, train, "object_id", "label", vocab, "bernoulli")
             .predict(terms, docs.where(F.col("split") != "train"), "object_id")]
    for f in range(n_folds):
        model = fit_naive_bayes(terms, train.where(F.col("fold") != f), "object_id", "label", vocab, "bernoulli")
        parts.append(model.predict(terms, docs.where((F.col("split") == "train") & (F.col("fold") == f)), "object_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("object_id", F.col("probability").alias("bayes_mod"))


def text_bayes_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return bayes_scores(spark, data_dir)


# --------------------------------------------------------------------------- linear margin learners

LINEAR_FEATURES = ["gts", "num_order", "num_payouts", "user_age", "body_length", "has_logo", "has_analytics",
                   "fb_published", "show_map"]


def standardised(df: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """``keep`` and ``x``, the columns ``names`` scaled by their mean and population deviation on
    the train split. Nulls count as 0; a column that is constant on train becomes 0 there."""
    df = df.select(*keep, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names])
    stats = df.where(F.col("split") == "train").agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(names)], *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(names)],
        *[F.min(c).alias(f"lo{i}") for i, c in enumerate(names)], *[F.max(c).alias(f"hi{i}") for i, c in enumerate(names)]).collect()[0]
    cols = []
    for i, c in enumerate(names):
        constant = stats[f"lo{i}"] == stats[f"hi{i}"]
        centre, scale = (stats[f"lo{i}"], 1.0) if constant else (stats[f"m{i}"], stats[f"s{i}"])
        cols.append((F.col(c) - F.lit(centre or 0.0)) / F.lit(scale or 1.0))
    return df.select(*keep, F.array(*cols).alias("x")).cache()


def linear_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised listing numbers (train mean and population std) and labels in {-1, +1}."""
    df = labelled(read_listings(spark, data_dir), labels.contains_value("acct_type"))
    return standardised(df.withColumn("y", linear.to_signed(F.col("label"))), LINEAR_FEATURES, ["object_id", "split", "y"])


#: Weight of the whole penalty of the elastic-net classifier, and the share of |w|_1 in it.
ALPHA, L1_RATIO = 1e-4, 0.15


def fit_ridge(train: DataFrame):
    return linear.fit_least_squares(train, "x", "y", 1.0)


def fit_perceptron(train: DataFrame):
    return linear.fit_mixed_linear(train, "object_id", "x", "y", "perceptron", passes=20)[:2]


def fit_passive_aggressive(train: DataFrame):
    return linear.fit_mixed_linear(train, "object_id", "x", "y", "pa", passes=20, c=1.0)[:2]


def fit_hinge_elastic_net(train: DataFrame):
    return linear.fit_hinge_elastic_net(train, "x", "y", ALPHA * (1 - L1_RATIO), ALPHA * L1_RATIO)[:2]


def _linear_output(data: DataFrame, fit) -> DataFrame:
    coef, b = fit(data.where(F.col("split") == "train"))
    score = linear.linear_score(F.col("x"), list(coef), b)
    return data.where(F.col("split") == "test").select("object_id", score.alias("score"), (score > 0).alias("prediction"))


def ridge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _linear_output(linear_data(spark, data_dir), fit_ridge)


def perceptron_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _linear_output(linear_data(spark, data_dir), fit_perceptron)


def passive_aggressive_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _linear_output(linear_data(spark, data_dir), fit_passive_aggressive)


def hinge_elastic_net_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A linear classifier with the least mean hinge loss plus ``ALPHA (0.85 |w|^2 / 2 + 0.15 |w|_1)``."""
    return _linear_output(linear_data(spark, data_dir), fit_hinge_elastic_net)


def linear_model_density(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How many features each linear classifier was given, and the share with a weight above 1e-9.

    All weights go to ``coefficients`` below ``root`` by model and feature name (the intercept's
    feature is null), the scores of the test listings to ``scores``."""
    root = root or new_run_dir(spark, "linear_models")
    stacked_features(spark, data_dir).where(F.col("_known")).drop("_known").write.parquet(f"{root}/features")
    df = spark.read.parquet(f"{root}/features")
    names = [c for c in df.columns if c not in ("object_id", "label")]
    data = standardised(df.withColumn("split", split_by_crc32("object_id", TEST_RATIO, 0.0))
                        .withColumn("y", linear.to_signed(F.col("label"))), names, ["object_id", "split", "y"])
    train, test = (data.where(F.col("split") == s) for s in ("train", "test"))
    for model, fit in {"ridge": fit_ridge, "perceptron": fit_perceptron, "passive_aggressive": fit_passive_aggressive,
                       "hinge_elastic_net": fit_hinge_elastic_net}.items():
        coef, b = fit(train)
        rows = [(model, name, float(w)) for name, w in zip([*names, None], [*coef, b])]
        spark.createDataFrame(rows, "model string, feature string, weight double").coalesce(1).write.mode("append").parquet(f"{root}/coefficients")
        test.select(F.lit(model).alias("model"), "object_id", linear.linear_score(F.col("x"), list(coef), b).alias("score")).write.mode(
            "append").parquet(f"{root}/scores")
    used = F.count_if(F.abs("weight") > 1e-9)
    return (spark.read.parquet(f"{root}/coefficients").where(F.col("feature").isNotNull()).groupBy("model")
            .agg(F.count("*").alias("coefficients"), used.alias("nonzero"), (used / F.count("*")).alias("density")))


# --------------------------------------------------------------------------- stacked features and comparison

def stacked_features(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_listings(spark, data_dir)
    df = distinct_listings(with_rollups(listings))
    nums = numeric_listing_columns(listings)
    cats = {c: encoders.fit_categories(listings, c) for c in ("payout_type", "currency")}
    bayes = bayes_scores(spark, data_dir)
    roll = [c for c in ROLLUP_COLUMNS if not c.endswith("created_min") and not c.endswith("created_max")]
    out = df.select("object_id", labels.contains_value("acct_type").alias("label"),
                    F.col("acct_type").isNotNull().alias("_known"),
                    *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(0.0))
                      .cast(listings.schema[c].dataType).alias(c) for c in nums],
                    *roll,
                    html.link_count("description").alias("desc_link_count"),
                    html.link_count("org_desc").alias("org_link_count"),
                    *[encoders.ordinal_code(c, cats[c]).alias(f"{c}_n") for c in cats])
    return out.join(bayes, "object_id", "left")


def features_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return stacked_features(spark, data_dir).drop("_known")


def compare_stacked_classifiers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forest, boosted trees, logistic regression and naive Bayes on the stacked features:
    test quality at 0.5 and fit and predict seconds.

    The features are written once and read back, so that the many passes of the models run over
    parts of the size of the data, not over one for each shuffle partition.
    Each model's test predictions are written to a folder of its name below ``out_dir``."""
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import MinMaxScaler

    table = new_run_dir(spark, "stacked_features")
    stacked_features(spark, data_dir).where(F.col("_known")).write.parquet(table)
    df = spark.read.parquet(table)
    names = [c for c in df.columns if c not in ("object_id", "label", "_known")]
    df = df.withColumn("split", split_by_crc32("object_id", TEST_RATIO, 0.0)).withColumn(
        "y", F.col("label").cast("double"))
    vec = VectorAssembler(inputCols=names, outputCol="raw", handleInvalid="keep").transform(
        df.na.fill(0.0, names).na.fill(0, names))
    # Scaled to [0, 1] on train and clipped, since multinomial naive Bayes needs
    # non-negative inputs.
    vec = MinMaxScaler(inputCol="raw", outputCol="scaled").fit(vec.where(F.col("split") == "train")).transform(vec)
    vec = vec.withColumn("features", array_to_vector(F.transform(vector_to_array("scaled"),
                                                                 lambda v: F.least(F.greatest(v, F.lit(0.0)),
                                                                                   F.lit(1.0)))))
    train = vec.where(F.col("split") == "train").select("y", "features").cache()
    test = vec.where(F.col("split") == "test").select("object_id", "y", "features").cache()
    train.count()
    test.count()
    models = [
        ("random_forest", RandomForestClassifier(labelCol="y", numTrees=60, seed=42), None),
        ("gradient_boosting", GBTClassifier(labelCol="y", maxIter=40, maxDepth=3, seed=42), None),
        ("logistic_regression", LogisticRegression(labelCol="y", maxIter=100), "coef"),
        ("naive_bayes", NaiveBayes(labelCol="y", modelType="multinomial", smoothing=0.01), "theta"),
    ]
    out_dir = out_dir or new_run_dir(spark, "classifier_predictions")
    rows = []
    for name, est, kind in models:
        t0 = time.perf_counter()
        model = est.fit(train)
        t1 = time.perf_counter()
        path = f"{out_dir}/{name}"
        model.transform(test).select("object_id", "y", "prediction").write.mode("overwrite").parquet(path)
        pred = spark.read.parquet(path)
        m = pred.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("y")).alias("ok"),
                     F.count_if((F.col("prediction") == 1) & (F.col("y") == 1)).alias("tp"),
                     F.count_if(F.col("prediction") == 1).alias("pp"),
                     F.count_if(F.col("y") == 1).alias("ap")).collect()[0]
        t2 = time.perf_counter()
        if kind == "coef":
            coefs = int(model.coefficients.size) + 1
        elif kind == "theta":
            coefs = int(model.theta.numRows * model.theta.numCols)
        else:
            coefs = None
        rows.append([name, m["ok"] / m["n"] if m["n"] else 0.0, m["tp"] / m["ap"] if m["ap"] else 0.0,
                     m["tp"] / m["pp"] if m["pp"] else 0.0, t1 - t0, t2 - t1, coefs])
    slowest = max(r[4] + r[5] for r in rows) or 1.0
    out = [(r[0], r[1], r[2], r[3], r[4], r[5], (r[4] + r[5]) / slowest, r[6]) for r in rows]
    return spark.createDataFrame(out, "model string, accuracy double, recall double, precision double, "
                                      "fit_seconds double, predict_seconds double, relative_time double, "
                                      "coefficients bigint")


# --------------------------------------------------------------------------- learned indicators

def features_learned_indicators(spark: SparkSession, data_dir: str, top_domains: int = 20) -> DataFrame:
    """Fixed flags plus dummies whose levels (delivery method, channel, currency,
    user type and the top e-mail domains) are learned on the train split; the
    levels other.com, delivery method 3, MXN and user type 5 are left out."""
    df = read_listings(spark, data_dir).withColumn("split", split_by_crc32("object_id", TEST_RATIO, 0.0))
    train = df.where(F.col("split") == "train")
    fixed = fixed_indicator_columns()
    base = {k: v for k, v in fixed.items() if not k.startswith(("domain_", "delivery_method_", "channel_",
                                                                "currency_", "user_type_"))}
    dropped = {("delivery_method", 3.0), ("currency", "MXN"), ("user_type", 5)}
    cols = dict(base)
    for col, prefix in (("delivery_method", "delivery_method_"), ("channels", "channel_"), ("currency", "currency_"),
                        ("user_type", "user_type_")):
        for v in encoders.fit_categories(train, col):
            if (col, v) in dropped:
                continue
            cols[encoders.dummy_name(prefix, v)] = F.col(col).eqNullSafe(F.lit(v))
    for d in encoders.top_k_values(train, "email_domain", top_domains):
        cols[encoders.dummy_name("domain_", d)] = F.col("email_domain").eqNullSafe(F.lit(d))
    cols["fraud"] = labels.in_family("acct_type")
    return df.select(*[v.alias(k) for k, v in cols.items()])


# --------------------------------------------------------------------------- districts

def select_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """District features whose forest importance reaches the mean importance."""
    data = dplans.with_split(dplans.read_districts(spark, data_dir))
    train = data.where(F.col("split") == "train")
    nums = dplans.feature_columns(data)
    medians = dplans.fit_medians(train, nums)
    onehot = {dplans.encoders.dummy_name("op_", v): F.col("ocean_proximity").eqNullSafe(F.lit(v)).cast("double")
              for v in dplans.OCEAN_LEVELS}
    feats = dplans.fill_with(train, medians).select(dplans.LABEL, *nums, *[v.alias(k) for k, v in onehot.items()])
    names = nums + list(onehot)
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"),
                             RandomForestRegressor(labelCol=dplans.LABEL, numTrees=60, seed=42)]).fit(feats)
    imp = model.stages[-1].featureImportances.toArray()
    thresh = float(np.mean(imp))
    keep = sorted([(n, float(v)) for n, v in zip(names, imp) if v >= thresh], key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame(keep, "feature string, importance double")


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts kept by an isolation forest fitted on train (score at most 0.5)."""
    data = dplans.with_split(dplans.read_districts(spark, data_dir))
    nums = dplans.feature_columns(data)
    medians = dplans.fit_medians(data.where(F.col("split") == "train"), nums)
    feats = dplans.fill_with(data, medians).select(dplans.ID, "split", F.array(*[F.col(c).cast("double")
                                                                                  for c in nums]).alias("x")).cache()
    model = fit_isolation_forest(feats.where(F.col("split") == "train"), dplans.ID, "x")
    scored = model.score(feats, "x")
    return scored.where(F.col("score") <= 0.5).select(dplans.ID, "score")
