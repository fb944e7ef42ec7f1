"""Exact quantiles by bracket narrowing against NumPy, with tiny collect bounds so
that every narrowing path runs."""

import numpy as np
import pytest

from riskloom.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(17)
    n = 3000
    spread = rng.lognormal(3, 2, n)
    hot = np.where(rng.uniform(size=n) < 0.34, 7.0, rng.normal(size=n))  # a third of the rows share one value
    steps = rng.integers(0, 5, n).astype(float)
    rows = []
    for i in range(n):
        odd = i % 97 == 0  # nulls and NaN mixed in
        rows.append((i, None if odd else float(spread[i]), float("nan") if i % 89 == 0 else float(hot[i]),
                     float(steps[i]), None))
    return spark.createDataFrame(rows, "id bigint, spread double, hot double, steps double, empty double")


@pytest.mark.parametrize("max_collect", [10, 100, 100_000])
def test_matches_numpy(spark, frame, max_collect):
    cols = ["spread", "hot", "steps", "empty"]
    got = exact_quantiles(frame, cols, PROBS, accuracy=50, max_collect=max_collect)
    data = frame.select(*cols).toPandas()
    for c in cols:
        x = data[c].dropna().to_numpy()
        if len(x) == 0:
            assert got[c] == [None] * len(PROBS)
            continue
        want = np.quantile(x, PROBS, method="linear")
        assert np.allclose(got[c], want, rtol=1e-12, atol=0), c
