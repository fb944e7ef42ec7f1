"""Discrete AdaBoost with decision stumps, each round one MLlib weighted tree fit.

Row weights live in a column; after each round the misclassified rows' weights
grow by ``exp(alpha)`` and all weights are renormalised. The weighted table is
persisted each round and its lineage cut with ``checkpoint()`` every few rounds.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AdaBoostModel:
    def __init__(self, stumps: list, alphas: list[float], train_errors: list[float]):
        self.stumps, self.alphas, self.train_errors = stumps, alphas, train_errors

    def score(self, df: DataFrame, features: str = "features") -> DataFrame:
        """``score`` = alpha-weighted vote of the stumps (in {-1, +1}) over the sum of alphas."""
        total = sum(self.alphas) or 1.0
        out = df.withColumn("_score", F.lit(0.0))
        for i, (stump, alpha) in enumerate(zip(self.stumps, self.alphas)):
            vote = stump.copy({stump.predictionCol: f"_p{i}", stump.rawPredictionCol: f"_r{i}",
                               stump.probabilityCol: f"_q{i}"})
            out = vote.transform(out)
            out = out.withColumn("_score", F.col("_score") + F.lit(alpha) * (F.col(f"_p{i}") * 2 - 1)) \
                .drop(f"_p{i}", f"_r{i}", f"_q{i}")
        return out.withColumn("score", F.col("_score") / F.lit(total)).drop("_score")


def fit_adaboost(df: DataFrame, features: str, label: str, rounds: int = 50, checkpoint_every: int = 10,
                 seed: int = 42) -> AdaBoostModel:
    """Fit on rows with a 0/1 ``label`` and a vector ``features`` column."""
    n = df.count()
    data = df.select(features, F.col(label).cast("double").alias("_y")).withColumns(
        {"_w": F.lit(1.0 / max(n, 1)), "_votes": F.lit(0.0)})
    data = data.persist()
    stumps, alphas, errors = [], [], []
    wrong = F.avg(((F.col("_votes") > 0).cast("double") != F.col("_y")).cast("double"))  # of all stumps so far
    for r in range(rounds):
        tree = DecisionTreeClassifier(featuresCol=features, labelCol="_y", weightCol="_w", maxDepth=1, seed=seed + r)
        model = tree.fit(data)
        pred = model.transform(data).select(features, "_y", "_w", "_votes", F.col("prediction").alias("_p"))
        miss: Column = (F.col("_p") != F.col("_y"))
        raw, so_far = pred.agg(F.sum(F.when(miss, F.col("_w")).otherwise(0.0)) / F.sum("_w"), wrong).first()
        raw = raw or 0.0
        errors += [so_far] if stumps else []
        err = min(max(raw, 1e-10), 1 - 1e-10)
        if err >= 0.5:
            break
        alpha = 0.5 * math.log((1 - err) / err)
        stumps.append(model)
        alphas.append(alpha)
        # Weights sum to 1, so after the update they sum to raw * e^alpha + (1 - raw) * e^-alpha
        # (raw = the unclamped weighted error); dividing by it renormalises without another pass.
        total = raw * math.exp(alpha) + (1.0 - raw) * math.exp(-alpha)
        factor = F.when(miss, F.lit(math.exp(alpha) / total)).otherwise(F.lit(math.exp(-alpha) / total))
        new = pred.select(features, "_y", (F.col("_w") * factor).alias("_w"),
                          (F.col("_votes") + F.lit(alpha) * (F.col("_p") * 2 - 1)).alias("_votes"))
        new = new.checkpoint() if (r + 1) % checkpoint_every == 0 else new.persist()
        data.unpersist()
        data = new
    if len(errors) < len(stumps):
        errors.append(data.agg(wrong).first()[0])
    data.unpersist()
    return AdaBoostModel(stumps, alphas, errors)
