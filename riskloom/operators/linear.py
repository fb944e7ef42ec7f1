"""Distributed linear learners on ``array<double>`` feature columns.

* Least squares, ridge and least absolute deviation (by iteratively reweighted
  least squares) solve small normal equations whose Gram matrix is summed on the
  executors: each partition computes its partial ``X'AX`` and ``X'Ay`` with NumPy,
  the partials are exploded to ``(cell, value)`` rows and summed by a
  partial-aggregated group-by. Only the ``p x p`` result reaches the driver.
* Mistake-driven learners (perceptron, passive-aggressive) run epochs per shard in
  ``mapInPandas`` and average the shard weights after each pass (iterative
  parameter mixing, McDonald et al., 2010). Shards come from an id hash, so the
  weights do not depend on how the input happens to be partitioned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.hashing import hash_fold
from riskloom.session import ship_package


def dot(features: Column, coef: list[float]) -> Column:
    """``features . coef`` as a JVM expression."""
    arr = F.array(*[F.lit(float(c)) for c in coef])
    return F.aggregate(F.zip_with(features, arr, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def linear_score(features: Column, coef: list[float], intercept: float) -> Column:
    return dot(features, coef) + F.lit(float(intercept))


def _gram_partials(features: str, label: str, weight: str | None, p: int):
    def partials(batches):
        xtx = np.zeros((p + 1, p + 1))
        xty = np.zeros(p + 1)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf[features].to_numpy())
            x = np.hstack([x, np.ones((len(pdf), 1))])
            y = pdf[label].to_numpy(dtype=float)
            w = pdf[weight].to_numpy(dtype=float) if weight else np.ones(len(pdf))
            xw = x * w[:, None]
            xtx += xw.T @ x
            xty += xw.T @ y
        cells = np.concatenate([xtx.ravel(), xty])
        yield pd.DataFrame({"cell": np.arange(len(cells), dtype=np.int64), "value": cells})
    return partials


def gram(df: DataFrame, features: str, label: str, weight: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sum of ``[x, 1]' A [x, 1]`` and ``[x, 1]' A y`` over rows (A = diag(weight))."""
    ship_package(df.sparkSession)
    p = len(df.select(features).first()[0])
    cols = [features, label] + ([weight] if weight else [])
    parts = df.select(*cols).mapInPandas(_gram_partials(features, label, weight, p), "cell long, value double")
    sums = parts.groupBy("cell").agg(F.sum("value").alias("value")).collect()
    vec = np.zeros((p + 1) * (p + 1) + p + 1)
    for r in sums:
        vec[r["cell"]] = r["value"]
    return vec[: (p + 1) ** 2].reshape(p + 1, p + 1), vec[(p + 1) ** 2:]


def solve_ridge(xtx: np.ndarray, xty: np.ndarray, lam: float = 0.0) -> tuple[np.ndarray, float]:
    """Minimise ``sum a (y - w.x - b)^2 + lam |w|^2`` (intercept not penalised)."""
    p = xtx.shape[0] - 1
    reg = np.eye(p + 1) * lam
    reg[p, p] = 0.0
    sol = np.linalg.lstsq(xtx + reg, xty, rcond=None)[0]
    return sol[:p], float(sol[p])


def fit_least_squares(df: DataFrame, features: str, label: str, lam: float = 0.0,
                      weight: str | None = None) -> tuple[np.ndarray, float]:
    xtx, xty = gram(df, features, label, weight)
    return solve_ridge(xtx, xty, lam)


def fit_epsilon_insensitive(df: DataFrame, features: str, label: str, c: float, epsilon: float,
                            iterations: int = 30, tol: float = 1e-6) -> tuple[np.ndarray, float, float]:
    """Approximately minimise ``0.5 |w|^2 + C sum max(0, |y - w.x - b| - eps)`` by
    iteratively reweighted least squares (each step one distributed Gram sum).
    Returns ``(w, b, objective)``."""
    data = df.select(features, label).cache()
    coef, b = fit_least_squares(data, features, label)
    prev = None
    obj = None
    for _ in range(iterations):
        resid = F.abs(F.col(label) - linear_score(F.col(features), list(coef), b))
        loss = data.select(F.sum(F.greatest(resid - F.lit(epsilon), F.lit(0.0)))).collect()[0][0] or 0.0
        obj = 0.5 * float(np.dot(coef, coef)) + c * loss
        if prev is not None and abs(prev - obj) <= tol * max(abs(prev), 1.0):
            break
        prev = obj
        weighted = data.withColumn("_a", F.lit(float(c)) / F.greatest(resid, F.lit(1e-6)))
        xtx, xty = gram(weighted, features, label, "_a")
        coef, b = solve_ridge(xtx, xty, 1.0)
    data.unpersist()
    return coef, b, obj


def elastic_net_step(hessian: np.ndarray, target: np.ndarray, l1: float, start: np.ndarray, tol: float = 1e-10,
                     sweeps: int = 500) -> np.ndarray:
    """Minimise ``v'Hv / 2 - v'q + l1 |w|_1`` by coordinate descent, where ``v`` is ``w`` and an
    unpenalised intercept. Soft-thresholding sets weights to exactly 0."""
    v = start.copy()
    limits = np.full(len(v), l1)
    limits[-1] = 0.0
    curvature = np.diag(hessian)
    for _ in range(sweeps):
        change = 0.0
        for j in np.flatnonzero(curvature > 0):
            pull = target[j] - hessian[j] @ v + curvature[j] * v[j]
            new = np.sign(pull) * max(abs(pull) - limits[j], 0.0) / curvature[j]
            change = max(change, abs(new - v[j]) * np.sqrt(curvature[j]))
            v[j] = new
        if change < tol:
            break
    return v


def sum_rows(df: DataFrame, terms) -> np.ndarray:
    """Sum of ``terms(x, y)`` over rows of ``x, y``; ``terms`` maps a block of rows, with a column
    of ones after the features, to one array. Blocks are summed where they lie."""
    def partial_sums(batches):
        total = 0.0
        for pdf in batches:
            if len(pdf):
                x = np.vstack(pdf["x"].to_numpy())
                total = total + terms(np.hstack([x, np.ones((len(x), 1))]), pdf["y"].to_numpy(float))
        values = np.atleast_1d(total)
        yield pd.DataFrame({"cell": np.arange(len(values)), "value": values})

    rows = df.mapInPandas(partial_sums, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows)])


def fit_hinge_elastic_net(df: DataFrame, features: str, label: str, l2: float, l1: float, steps: int = 12,
                          tol: float = 1e-3) -> tuple[np.ndarray, float, float]:
    """Minimise mean hinge loss plus ``l2 |w|^2 / 2 + l1 |w|_1`` for labels in {-1, +1}.

    The corner of the hinge is rounded over a width that shrinks to about a thousandth. At each
    width, rows inside the margin give a weighted least-squares problem: its matrix is summed
    over the cluster, and coordinate descent solves it with the penalty. One more pass over the
    rows compares sixteen lengths of the step. Widths end once the true objective changes by
    less than ``tol`` of itself. Returns ``(w, b, objective)``; without rows there are no weights.
    """
    ship_package(df.sparkSession)
    data = df.select(F.col(features).alias("x"), F.col(label).alias("y")).cache()
    first = data.first()
    if first is None:
        return np.zeros(0), 0.0, 0.0
    p, n = len(first["x"]), data.count()
    lengths = np.append(2.0 ** np.arange(4, -12, -1), 0.0)

    def least_squares(v: np.ndarray | None, width: float) -> tuple[np.ndarray, np.ndarray]:
        def terms(z, y):
            gap = 1 - y * (z @ v) if v is not None else np.ones(len(y))
            weighed = z * np.where(gap > 0, 1 / np.maximum(gap, width), 0)[:, None]
            return np.concatenate([(weighed.T @ z).ravel(), weighed.T @ y])
        sums = sum_rows(data, terms) / n
        return sums[:-p - 1].reshape(p + 1, p + 1), sums[-p - 1:]

    def objectives(v: np.ndarray, step: np.ndarray, width: float) -> np.ndarray:
        """Rounded and true objective at each length of the step; the last one is 0."""
        def terms(z, y):
            gap = np.maximum(1 - y[:, None] * ((z @ v)[:, None] + np.outer(z @ step, lengths)), 0)
            rounded = np.where(gap < width, gap * gap / (2 * width), gap - width / 2)
            return np.concatenate([rounded.sum(axis=0), gap.sum(axis=0)])
        weights = v[:-1] + np.outer(lengths, step[:-1])
        return sum_rows(data, terms).reshape(2, -1) / n + l2 * (weights**2).sum(axis=1) / 2 + l1 * np.abs(weights).sum(axis=1)

    xtx, xty = least_squares(None, 1.0)
    v = np.append(*solve_ridge(xtx, xty, 1 / n))
    penalty = np.diag(np.append(np.full(p, l2), 0.0)) + 1e-9 * np.diag(np.diag(xtx))
    width, reached = 1.0, []
    while True:
        for _ in range(steps):
            xtx, xty = least_squares(v, width)
            step = elastic_net_step(xtx + penalty, xty, l1, v) - v
            rounded, true = objectives(v, step, width)
            best = int(np.argmin(rounded))
            v = v + lengths[best] * step
            if rounded[best] >= rounded[-1] * (1 - 1e-4):
                break
        reached.append(float(true[best]))
        if width < 1e-3 or len(reached) > 2 and abs(reached[-1] - reached[-2]) < tol * reached[-1]:
            break
        width /= 4
    data.unpersist()
    return v[:-1], float(v[-1]), reached[-1]


# --------------------------------------------------------------------------- mistake-driven learners

_EPOCH_SCHEMA = "shard int, coef array<double>, mistakes long, rows long"


def _epoch(features: str, label: str, coef0: np.ndarray, mode: str, c: float, seed: int):
    def run(batches):
        frames = [pdf for pdf in batches if len(pdf)]
        if not frames:
            return
        pdf = pd.concat(frames)
        for shard, part in pdf.groupby("_shard"):
            part = part.sort_values(["_order", "_id"])
            x = np.vstack(part[features].to_numpy())
            x = np.hstack([x, np.ones((len(part), 1))])
            y = part[label].to_numpy(dtype=float)
            w = coef0.copy()
            mistakes = 0
            for i in range(len(y)):
                margin = y[i] * float(x[i] @ w)
                if mode == "perceptron":
                    if margin <= 0:
                        w += y[i] * x[i]
                        mistakes += 1
                else:
                    loss = max(0.0, 1.0 - margin)
                    if loss > 0:
                        tau = min(c, loss / float(x[i] @ x[i]))
                        w += tau * y[i] * x[i]
                        mistakes += 1
            yield pd.DataFrame({"shard": [int(shard)], "coef": [w.tolist()], "mistakes": [mistakes],
                                "rows": [len(y)]})
    return run


def fit_mixed_linear(df: DataFrame, id_col: str, features: str, label: str, mode: str = "perceptron",
                     passes: int = 20, shard_rows: int = 20_000, c: float = 1.0, seed: int = 42):
    """Perceptron (``mode="perceptron"``) or PA-I (``mode="pa"``) with labels in {-1, +1}.

    Each pass visits every shard's rows in a seeded order, starting from the
    current weights; the new weights are the row-weighted mean of the shards'.
    Stops after ``passes`` or a pass without updates. Returns ``(w, b, history)``
    where ``history`` lists updates per pass."""
    ship_package(df.sparkSession)
    shards = max(8, -(-df.count() // shard_rows))  # a shard has at most about shard_rows rows
    base = df.select(F.col(id_col).alias("_id"), features, label, hash_fold(id_col, shards, seed).alias("_shard"))
    base = base.repartition(shards, "_shard").cache()
    p = len(base.select(features).first()[0])
    w = np.zeros(p + 1)
    history = []
    schema = T._parse_datatype_string(_EPOCH_SCHEMA)
    for k in range(passes):
        ordered = base.withColumn("_order", F.xxhash64("_id", F.lit(seed + 1000 * (k + 1))))
        rows = ordered.mapInPandas(_epoch(features, label, w, mode, c, seed), schema).collect()
        total = sum(r["rows"] for r in rows)
        w = sum(np.array(r["coef"]) * r["rows"] for r in rows) / max(total, 1)
        updates = sum(r["mistakes"] for r in rows)
        history.append(updates)
        if updates == 0:
            break
    base.unpersist()
    return w[:p], float(w[p]), history


def to_signed(col: Column) -> Column:
    """Boolean label to -1.0 / +1.0."""
    return F.when(col, F.lit(1.0)).otherwise(F.lit(-1.0))
