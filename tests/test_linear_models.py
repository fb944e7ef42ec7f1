"""Linear classifiers against long runs of other methods, and the report on their weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.hashing import split_by_crc32
from riskloom.operators import linear
from riskloom.plans import models


def hinge_value(v, x, y, l2, l1):
    return np.maximum(1 - y * (x @ v[:-1] + v[-1]), 0).mean() + l2 * v[:-1] @ v[:-1] / 2 + l1 * np.abs(v[:-1]).sum()


def long_run(x, y, l2, l1, steps=30_000, width=1e-3):
    """Accelerated proximal gradient on the hinge loss with its corner rounded over ``width``."""
    z = np.hstack([x, np.ones((len(x), 1))])
    bound = np.linalg.norm(z, 2) ** 2 / len(y) / width + l2
    v = ahead = np.zeros(z.shape[1])
    t, thresholds = 1.0, np.append(np.full(x.shape[1], l1 / bound), 0)
    for _ in range(steps):
        slope = np.clip((1 - y * (z @ ahead)) / width, 0, 1)
        new = ahead - (-(y * slope) @ z / len(y) + l2 * np.append(ahead[:-1], 0)) / bound
        new = np.sign(new) * np.maximum(np.abs(new) - thresholds, 0)
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, v = new + (before - 1) / t * (new - v), new
    return hinge_value(v, x, y, l2, l1)


@pytest.mark.parametrize("l2,l1", [(8.5e-5, 1.5e-5), (1e-3, 2e-2), (1e-2, 10.0)])
def test_elastic_net_reaches_the_optimum_and_drops_useless_weights(spark, l2, l1):
    rng = np.random.default_rng(8)
    x = np.hstack([rng.normal(size=(400, 6)), np.zeros((400, 1))])
    y = np.where(x[:, 0] * 2 - x[:, 1] + rng.normal(size=400) > 1, 1.0, -1.0)
    df = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "x array<double>, y double")
    w, b, objective = linear.fit_hinge_elastic_net(df, "x", "y", l2, l1)
    value = hinge_value(np.append(w, b), x, y, l2, l1)
    assert value == pytest.approx(objective) and value <= 1.01 * long_run(x, y, l2, l1)
    assert w[6] == 0 and (l1 < 1e-2 or (w[2:] == 0).any()) and (l1 < 1 or not w.any())


def test_elastic_net_on_listings(spark, small_dir):
    data = models.linear_data(spark, small_dir)
    train = data.where("split = 'train'").select("x", "y").toPandas()
    x, y = np.vstack(train["x"]), train["y"].to_numpy()
    l2, l1 = models.ALPHA * (1 - models.L1_RATIO), models.ALPHA * models.L1_RATIO
    w, b = models.fit_hinge_elastic_net(data.where("split = 'train'"))
    assert hinge_value(np.append(w, b), x, y, l2, l1) <= 1.01 * long_run(x, y, l2, l1)


def test_density_report_recomputes_from_the_saved_weights(spark, small_dir, tmp_path):
    rows = {r.model: r for r in models.linear_model_density(spark, small_dir, str(tmp_path)).collect()}
    weights = spark.read.parquet(f"{tmp_path}/coefficients").toPandas()
    assert set(rows) == {"ridge", "perceptron", "passive_aggressive", "hinge_elastic_net"}
    features = spark.read.parquet(f"{tmp_path}/features").withColumn("split", split_by_crc32("object_id", 0.2, 0.0))
    names = [c for c in features.columns if c not in ("object_id", "label", "split")]
    train, test = (features.where(F.col("split") == s).orderBy("object_id").toPandas() for s in ("train", "test"))
    numbers = train[names].astype(float).fillna(0.0)
    scale = numbers.std(ddof=0).where(numbers.nunique() > 1, 1.0)
    x = ((test[names].astype(float).fillna(0.0) - numbers.mean()) / scale).to_numpy()
    for model, own in weights.groupby("model"):
        w = own.dropna(subset=["feature"]).set_index("feature")["weight"]
        assert (rows[model].coefficients, rows[model].nonzero) == (len(names), (w.abs() > 1e-9).sum())
        assert rows[model].density == rows[model].nonzero / len(names)
        assert not w[numbers.columns[numbers.nunique() == 1]].any()
        saved = spark.read.parquet(f"{tmp_path}/scores").where(F.col("model") == model).orderBy("object_id").toPandas()
        score = x @ w[names].to_numpy() + own[own["feature"].isna()]["weight"].item()
        assert np.allclose(saved["score"], score, atol=1e-6)
