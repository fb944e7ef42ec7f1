"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

* Sampling: for every tree, each row draws a seeded hash; the rows with the
  ``sample_size`` smallest hashes form that tree's sample. Only rows whose hash
  falls under a loose threshold are emitted, so the sampling pass writes about
  ``trees * sample_size`` rows whatever the table size.
* Growing: ``groupBy(tree).applyInPandas`` builds each tree from its sample with
  NumPy (random feature, random split between the node's min and max).
* Scoring: the trees (at most ``trees * (2 * sample_size - 1)`` nodes) are shipped to
  an Arrow UDF that walks them for each row; ``s = 2 ** (-E[h(x)] / c(sample_size))``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import ship_package

EULER = 0.5772156649015329


def average_path(n: int) -> float:
    """c(n): average path length of an unsuccessful search in a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


_TREE_SCHEMA = ("tree int, feature array<int>, split array<double>, left array<int>, right array<int>, "
                "size array<int>")


def _grow(sample_size: int, seed: int, features: str):
    limit = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(["_h", "_id"]).head(sample_size)
        x = np.vstack(pdf[features].to_numpy())
        rng = np.random.default_rng(seed * 100003 + tree)
        feat, split, left, right, size = [], [], [], [], []

        def build(rows: np.ndarray, depth: int) -> int:
            node = len(feat)
            feat.append(-1)
            split.append(0.0)
            left.append(-1)
            right.append(-1)
            size.append(len(rows))
            if depth >= limit or len(rows) <= 1:
                return node
            sub = x[rows]
            spans = sub.max(axis=0) - sub.min(axis=0)
            usable = np.flatnonzero(spans > 0)
            if len(usable) == 0:
                return node
            f = int(rng.choice(usable))
            lo, hi = sub[:, f].min(), sub[:, f].max()
            v = float(rng.uniform(lo, hi))
            feat[node], split[node] = f, v
            go_left = sub[:, f] < v
            left[node] = build(rows[go_left], depth + 1)
            right[node] = build(rows[~go_left], depth + 1)
            return node

        build(np.arange(len(x)), 0)
        return pd.DataFrame({"tree": [tree], "feature": [feat], "split": [split], "left": [left], "right": [right],
                             "size": [size]})

    return grow


class IsolationForestModel:
    def __init__(self, trees: list[dict], sample_size: int):
        self.trees, self.sample_size = trees, sample_size

    def score_udf(self):
        trees, c_n = self.trees, average_path(self.sample_size)

        @F.pandas_udf(T.DoubleType())
        def score(vectors: pd.Series) -> pd.Series:
            if len(vectors) == 0:
                return pd.Series([], dtype=float)
            x = np.vstack(vectors.to_numpy())
            total = np.zeros(len(x))
            for t in trees:
                node = np.zeros(len(x), dtype=int)
                depth = np.zeros(len(x))
                active = np.ones(len(x), dtype=bool)
                while active.any():
                    f = t["feature"][node]
                    leaf = f < 0
                    done = active & leaf
                    if done.any():
                        total[done] += depth[done] + np.vectorize(average_path)(t["size"][node[done]])
                        active &= ~leaf
                    idx = np.flatnonzero(active)
                    if len(idx) == 0:
                        break
                    fi = f[idx]
                    go_left = x[idx, fi] < t["split"][node[idx]]
                    node[idx] = np.where(go_left, t["left"][node[idx]], t["right"][node[idx]])
                    depth[idx] += 1
            mean = total / len(trees)
            return pd.Series(np.power(2.0, -mean / c_n))

        return score

    def score(self, df: DataFrame, features: str, name: str = "score") -> DataFrame:
        return df.withColumn(name, self.score_udf()(F.col(features)))


def fit_isolation_forest(df: DataFrame, id_col: str, features: str, trees: int = 100, sample_size: int = 256,
                         seed: int = 42) -> IsolationForestModel:
    ship_package(df.sparkSession)
    n = df.count()
    size = min(sample_size, n)
    # Keep each (row, tree) pair whose uniform hash is below a threshold that yields
    # about three times the needed sample, then take the smallest hashes per tree.
    frac = min(1.0 + 1e-9, 3.0 * size / max(n, 1) + 1e-9)
    draws = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.struct(
        t.alias("tree"), F.xxhash64(F.col(id_col), F.lit(seed), t).alias("h")))
    kept = F.filter(draws, lambda d: d["h"].cast("double") / F.lit(float(2 ** 64)) + F.lit(0.5) < F.lit(frac))
    pairs = df.select(F.col(id_col).alias("_id"), features, F.explode(kept).alias("_d"))
    pairs = pairs.select("_id", features, F.col("_d.tree").alias("tree"), F.col("_d.h").alias("_h"))
    grown = pairs.groupBy("tree").applyInPandas(_grow(size, seed, features), _TREE_SCHEMA).collect()
    model_trees = [{k: np.array(r[k]) for k in ("feature", "split", "left", "right", "size")} for r in grown]
    return IsolationForestModel(model_trees, size)
