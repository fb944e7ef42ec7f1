"""Choosing the settings of fraud classifiers by cross-validated recall."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.hashing import crc32_le64
from riskloom.operators.neighbors import knn_join
from riskloom.plans.models import linear_data


def running_votes(neighbours: DataFrame, most: int) -> DataFrame:
    """``qid, k, uniform, distance``: the share of fraud among the ``k`` nearest, for every ``k`` up to ``most``.

    Takes rows of ``qid, rank, distance, fraud``. With fewer than ``k`` neighbours all of them
    vote. In ``distance`` a vote weighs 1 / distance, and neighbours at distance 0 alone decide.
    """
    near = Window.partitionBy("qid").orderBy("rank")
    fraud, apart = F.col("fraud").cast("double"), F.col("distance") > 0

    def share(weight: Column) -> Column:
        return F.try_divide(F.sum(weight * fraud).over(near), F.sum(weight).over(near))

    shares = neighbours.select(
        "qid", "rank", share(F.lit(1.0)).alias("uniform"),
        F.coalesce(share(F.when(apart, 0.0).otherwise(1.0)), share(F.when(apart, 1 / F.col("distance")).otherwise(0.0))).alias("distance"),
        F.lead("rank").over(near).isNull().alias("last"))
    return shares.select("qid", F.explode(F.sequence("rank", F.when(F.col("last"), F.lit(most)).otherwise(F.col("rank")))).alias("k"), "uniform", "distance")


def tune_neighbor_classifier(spark: SparkSession, data_dir: str, most: int = 30, n_folds: int = 5) -> DataFrame:
    """Recall of nearest-neighbour classifiers for every neighbour count, vote and metric.

    A row is judged by the nearest rows of the other folds. One list of ``most`` neighbours per
    metric serves all counts and votes, and only frauds are looked up, since recall needs no others.
    """
    train = linear_data(spark, data_dir).where("split = 'train'").select(
        "object_id", "x", (F.col("y") > 0).alias("fraud"), F.pmod(crc32_le64("object_id"), F.lit(n_folds)).alias("fold")).cache()
    frauds = train.where("fraud").select(F.col("object_id").alias("qid"), "x", "fold")
    total = {r["fold"]: r["count"] for r in frauds.groupBy("fold").count().collect()}
    recall = np.zeros((most, 2, 2, n_folds))  # by k, metric, vote and fold
    metrics, votes = ("euclidean", "manhattan"), ("distance", "uniform")
    for m, metric in enumerate(metrics if total else ()):
        found = knn_join(frauds, train.select(F.col("object_id").alias("rid"), "x", "fold"), most, vec="x", metric=metric, exclude="fold")
        judged = running_votes(found.join(train.select(F.col("object_id").alias("rid"), "fraud"), "rid"), most)
        hits = judged.join(frauds.select("qid", "fold"), "qid").groupBy("k", "fold").agg(*[F.count_if(F.col(v) > 0.5).alias(v) for v in votes])
        for r in hits.collect():
            for v, vote in enumerate(votes):
                recall[r["k"] - 1, m, v, r["fold"]] = r[vote] / total[r["fold"]]
    rows = [(k + 1, votes[v], metrics[m], float(recall[k, m, v].mean()), float(recall[k, m, v].std())) for k, m, v in product(range(most), range(2), range(2))]
    ranked = sorted(rows, key=lambda r: (-round(r[3], 9), r[0], r[2], r[1]))
    return spark.createDataFrame([(*r, i) for i, r in enumerate(ranked, 1)],
                                 "k int, weights string, metric string, mean_recall double, std_recall double, rank int")
