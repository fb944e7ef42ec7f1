"""Held-out quality of the trained models, and the invariants their reports promise."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import DATA_ROOT
from riskloom.functions.hashing import split_by_crc32
from riskloom.plans import models, regression

FOLDER = "sf0.1"


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(DATA_ROOT, FOLDER)


def auc(labels, scores) -> float:
    """Area under the ROC curve by ranks (ties get their mean rank)."""
    y = np.asarray(labels, dtype=float)
    s = np.asarray(scores, dtype=float)
    order = np.argsort(s, kind="mergesort")
    ranks = np.empty(len(s))
    ranks[order] = np.arange(1, len(s) + 1)
    for v in np.unique(s):
        tie = s == v
        ranks[tie] = ranks[tie].mean()
    pos = y.sum()
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(y) - pos))


def test_tabular_forest_counts_and_recall(spark, data_dir):
    got = {r["split"]: r for r in models.train_tabular_forest(spark, data_dir).collect()}
    listings = spark.read.parquet(f"{data_dir}/listings.parquet").where(F.col("acct_type").isNotNull())
    distinct = listings.dropDuplicates(["object_id"]).select(
        split_by_crc32("object_id", 0.2, 0.0).alias("split"), (F.col("acct_type") != "premium").alias("fraud"))
    want = {r["split"]: r for r in distinct.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                                                 F.count_if("fraud").alias("positives")).collect()}
    for split in ("train", "test"):
        assert (got[split]["rows"], got[split]["positives"]) == (want[split]["rows"], want[split]["positives"])
    assert got["test"]["recall"] >= 0.7


def test_boosted_trees_auc(spark, data_dir):
    rows = models.gradient_boosting_classifier(spark, data_dir).collect()
    assert auc([r["label"] for r in rows], [r["probability"] for r in rows]) > 0.8


def test_description_model_auc(spark, data_dir):
    rows = models.train_description_model(spark, data_dir).collect()
    assert auc([r["label"] for r in rows], [r["probability"] for r in rows]) > 0.75


def test_passive_aggressive_recall(spark, data_dir):
    rows = models.passive_aggressive_classifier(spark, data_dir).collect()
    labels = {r["object_id"]: r["label"] for r in models.linear_data(spark, data_dir)
              .where(F.col("split") == "test").select("object_id", (F.col("y") > 0).alias("label")).collect()}
    frauds = [r for r in rows if labels[r["object_id"]]]
    assert frauds and sum(r["prediction"] for r in frauds) / len(frauds) > 0.5


def test_feature_importances_sum_to_one(spark, data_dir):
    rows = sorted(models.feature_importances(spark, data_dir).collect(), key=lambda r: r["rank"])
    values = [r["importance"] for r in rows]
    assert all(v >= 0 for v in values)
    assert math.isclose(sum(values), 1.0, abs_tol=1e-9)
    assert values == sorted(values, reverse=True)


def test_house_value_forest_error(spark, data_dir):
    preds = regression.house_value_regression(spark, data_dir)
    stats = preds.agg(F.sqrt(F.avg((F.col("prediction") - F.col("median_house_value")) ** 2)).alias("rmse"),
                      F.stddev_pop("median_house_value").alias("sd")).first()
    assert stats["rmse"] < 0.7 * stats["sd"]


def test_tree_regression_leaves(spark, data_dir):
    preds = regression.tree_regression(spark, data_dir)
    labelled = preds.join(spark.read.parquet(f"{data_dir}/districts.parquet").select("district_id",
                                                                                   "median_house_value"),
                          "district_id")
    train = (spark.read.parquet(f"{data_dir}/districts.parquet")
             .where(split_by_crc32("district_id", 0.2, 0.0) == "train")
             .agg(F.min("median_house_value"), F.max("median_house_value")).first())
    stats = labelled.agg(F.count_distinct("prediction").alias("leaves"), F.min("prediction").alias("lo"),
                         F.max("prediction").alias("hi"),
                         F.sqrt(F.avg((F.col("prediction") - F.col("median_house_value")) ** 2)).alias("rmse"),
                         F.stddev_pop("median_house_value").alias("sd")).first()
    assert stats["leaves"] <= 2 ** 10
    assert train[0] <= stats["lo"] and stats["hi"] <= train[1]
    assert stats["rmse"] < stats["sd"]


def test_forests_accept_missing_indicators(spark):
    """The odd tables leave indicator columns null; the forests still train and score."""
    odd = os.path.join(DATA_ROOT, "odd")
    got = {r["split"]: r for r in models.train_tabular_forest(spark, odd).collect()}
    assert set(got) == {"train", "test"} and got["train"]["rows"] > 0
    assert math.isclose(sum(r["importance"] for r in models.feature_importances(spark, odd).collect()), 1.0,
                        abs_tol=1e-9)
