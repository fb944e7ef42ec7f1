"""Naive Bayes over long ``(doc, term, value)`` tables, fitted and applied with joins
and group-bys (no feature vectors are built).

* Multinomial: ``log P(t | c) = log((sum_c(t) + alpha) / (sum_c + alpha V))``.
* Bernoulli on presence (value > 0): ``P(t | c) = (docs_c(t) + alpha) / (n_c + 2 alpha)``;
  a document's log-likelihood is ``sum_t log(1 - p_ct)`` over the vocabulary plus,
  for each present term, ``log p_ct - log(1 - p_ct)``.
* Priors are the class frequencies. The vocabulary ``V`` is the feature space: a
  term table given by the caller.

Fitting is one partial-aggregated group-by per (class, term); scoring joins the
document terms with the per-term parameters (both classes in one row) and sums
per document.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NaiveBayesModel:
    def __init__(self, kind: str, params: DataFrame, priors: dict[int, float], base: dict[int, float]):
        self.kind = kind
        self.params = params      # term, w0, w1: per-class weight of one unit of the term
        self.priors = priors      # class -> log prior
        self.base = base          # class -> constant log-likelihood of an empty document

    def predict(self, terms: DataFrame, docs: DataFrame, id_col: str) -> DataFrame:
        """``probability`` of class 1 for every document in ``docs``."""
        value = F.when(F.col("value") > 0, F.lit(1.0)) if self.kind == "bernoulli" else F.col("value")
        contrib = (terms.select(id_col, "term", value.alias("value")).where(F.col("value").isNotNull())
                   .join(self.params, "term")
                   .groupBy(id_col).agg(F.sum(F.col("value") * F.col("w0")).alias("s0"),
                                        F.sum(F.col("value") * F.col("w1")).alias("s1")))
        scored = docs.select(id_col).join(contrib, id_col, "left").na.fill(0.0, ["s0", "s1"])
        l0 = F.col("s0") + F.lit(self.priors[0] + self.base[0])
        l1 = F.col("s1") + F.lit(self.priors[1] + self.base[1])
        return scored.select(id_col, (F.lit(1.0) / (F.lit(1.0) + F.exp(l0 - l1))).alias("probability"))


def fit_naive_bayes(terms: DataFrame, labels: DataFrame, id_col: str, label_col: str, vocabulary: DataFrame,
                    kind: str = "multinomial", alpha: float = 1.0) -> NaiveBayesModel:
    """Fit on ``terms`` (id, term, value) of the documents in ``labels`` (id, label 0/1).

    Documents without terms still count in the priors and Bernoulli denominators."""
    lab = labels.select(id_col, F.col(label_col).cast("int").alias("_y"))
    counts = {r["_y"]: r["n"] for r in lab.groupBy("_y").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    priors = {c: math.log(counts.get(c, 0) / n) if counts.get(c, 0) else -math.inf for c in (0, 1)}
    vocab = vocabulary.select("term").distinct()
    v = vocab.count()
    t = terms.join(lab, id_col)
    if kind == "bernoulli":
        t = t.where(F.col("value") > 0).select(id_col, "term", "_y").distinct()
        stat = t.groupBy("term").agg(F.count_if(F.col("_y") == 0).alias("c0"), F.count_if(F.col("_y") == 1).alias("c1"))
        full = vocab.join(stat, "term", "left").na.fill(0, ["c0", "c1"])
        p0 = (F.col("c0") + alpha) / F.lit(counts.get(0, 0) + 2 * alpha)
        p1 = (F.col("c1") + alpha) / F.lit(counts.get(1, 0) + 2 * alpha)
        full = full.select("term", F.log(p0).alias("lp0"), F.log(1 - p0).alias("lq0"),
                           F.log(p1).alias("lp1"), F.log(1 - p1).alias("lq1")).cache()
        sums = full.agg(F.sum("lq0"), F.sum("lq1")).collect()[0]
        base = {0: float(sums[0] or 0.0), 1: float(sums[1] or 0.0)}
        params = full.select("term", (F.col("lp0") - F.col("lq0")).alias("w0"), (F.col("lp1") - F.col("lq1")).alias("w1"))
        return NaiveBayesModel(kind, params, priors, base)
    stat = t.groupBy("term").agg(F.sum(F.when(F.col("_y") == 0, F.col("value"))).alias("c0"),
                                 F.sum(F.when(F.col("_y") == 1, F.col("value"))).alias("c1"))
    full = vocab.join(stat, "term", "left").na.fill(0.0, ["c0", "c1"]).cache()
    tot = full.agg(F.sum("c0"), F.sum("c1")).collect()[0]
    params = full.select("term",
                         F.log((F.col("c0") + alpha) / F.lit(float(tot[0] or 0.0) + alpha * v)).alias("w0"),
                         F.log((F.col("c1") + alpha) / F.lit(float(tot[1] or 0.0) + alpha * v)).alias("w1"))
    return NaiveBayesModel(kind, params, priors, {0: 0.0, 1: 0.0})
