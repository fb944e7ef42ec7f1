"""Classification and regression quality as single aggregations."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _safe(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_metrics(df: DataFrame, label: str, prediction: str, by: list[str] | None = None) -> DataFrame:
    """Rows, accuracy, recall, precision, miss rate and hard-prediction AUC of class 1.

    One ``agg`` of four conditional counts per group; a zero denominator gives 0.
    ``auc`` of hard predictions is ``(TPR + TNR) / 2``.
    """
    y = F.col(label).cast("boolean")
    p = F.col(prediction).cast("boolean")
    counts = (df.groupBy(*(by or []))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                   F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn")))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    tpr = _safe(tp, tp + fn)
    tnr = _safe(tn, tn + fp)
    return counts.select(
        *(by or []), "rows",
        _safe(tp + tn, F.col("rows")).alias("accuracy"),
        tpr.alias("recall"),
        _safe(tp, tp + fp).alias("precision"),
        _safe(fn, tp + fn).alias("false_negative_rate"),
        ((tpr + tnr) / 2.0).alias("auc"),
        "tp", "fp", "fn", "tn")


def auc_from_scores(df: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve of a numeric score, computed by MLlib's distributed
    evaluator (no driver-side collection of scores)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = df.select(F.col(label).cast("double").alias("_y"), F.col(score).cast("double").alias("_s"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y", metricName="areaUnderROC")
    return float(ev.evaluate(data))


def t_quantile(p: float, dof: int) -> float:
    """Quantile of Student's t by the Cornish-Fisher expansion around the normal quantile."""
    z = NormalDist().inv_cdf(p)
    if dof <= 0:
        return float("nan")
    g1 = (z ** 3 + z) / 4
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
    g4 = (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160
    return z + g1 / dof + g2 / dof ** 2 + g3 / dof ** 3 + g4 / dof ** 4


def rmse_interval(df: DataFrame, prediction: str, label: str, confidence: float = 0.95) -> dict:
    """RMSE with square roots of the t and z intervals of the mean squared error."""
    e = (F.col(prediction) - F.col(label)) ** 2
    row = df.select(e.alias("e")).agg(F.count("e").alias("n"), F.avg("e").alias("m"),
                                      F.stddev_samp("e").alias("s")).collect()[0]
    n, m, s = row["n"], row["m"], row["s"]
    out = {"n": n, "rmse": math.sqrt(m) if m is not None else None}
    if n and n > 1 and s is not None:
        q = 0.5 + confidence / 2
        tq, zq = t_quantile(q, n - 1), NormalDist().inv_cdf(q)
        half_t, half_z = tq * s / math.sqrt(n), zq * s / math.sqrt(n)
        out.update(t_lower=math.sqrt(max(m - half_t, 0.0)), t_upper=math.sqrt(m + half_t),
                   z_lower=math.sqrt(max(m - half_z, 0.0)), z_upper=math.sqrt(m + half_z))
    else:
        out.update(t_lower=None, t_upper=None, z_lower=None, z_upper=None)
    return out


def rmse(df: DataFrame, prediction: str, label: str) -> float:
    v = df.select(F.sqrt(F.avg((F.col(prediction) - F.col(label)) ** 2))).collect()[0][0]
    return float(v) if v is not None else float("nan")
