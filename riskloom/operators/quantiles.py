"""Exact quantiles of large columns in bounded memory.

Spark's exact ``percentile`` keeps every distinct value of a group in one task,
which does not hold for a billion-row column. Here each wanted quantile (linear
interpolation at rank ``p * (n - 1)``) is read from the order statistics at the
two neighbouring ranks, and each order statistic is found by narrowing a value
bracket ``[lo, hi]`` known to hold it:

1. one aggregation gives each column's count, minimum and maximum;
2. while a bracket holds more than ``max_collect`` values, ``percentile_approx``
   over the values inside proposes a narrower bracket around the rank and one
   counting pass verifies it (the sketch's rank error is bounded; should it fail
   to narrow, for example on a value repeated a third of the time, the bracket is
   halved by value instead);
3. a bracket whose ends meet holds its answer; the values of each other bracket
   (at most ``max_collect``) are sorted in one task and the wanted element taken.

Every pass is one job over the table; with ``accuracy`` 10,000 a bracket shrinks
about 2,500-fold per pass, so even 10^12 values need three or four passes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000,
                    max_collect: int = 20_000,
                    stats: dict[str, tuple] | None = None) -> dict[str, list[float | None]]:
    """``{column: [quantile for each p]}`` over the non-null, non-NaN values; ``None``
    for a column without values. ``stats`` (``{column: (count, min, max)}`` of those
    values), when the caller has them already, saves the first pass."""
    names = [f"_q{i}" for i in range(len(columns))]
    vals = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(n)
                       for c, n in zip(columns, names)])
    if stats is None:
        first = vals.agg(*[F.count(n).alias(f"n{i}") for i, n in enumerate(names)],
                         *[F.min(n).alias(f"lo{i}") for i, n in enumerate(names)],
                         *[F.max(n).alias(f"hi{i}") for i, n in enumerate(names)]).collect()[0].asDict()
    else:
        first = {}
        for i, c in enumerate(columns):
            first[f"n{i}"], first[f"lo{i}"], first[f"hi{i}"] = stats[c]
    targets: dict[tuple[str, int], dict] = {}
    for i, n in enumerate(names):
        count = first[f"n{i}"]
        for p in probs:
            if count:
                r = p * (count - 1)
                for k in {math.floor(r), math.ceil(r)}:
                    targets.setdefault((n, k), {"col": n, "k": k, "lo": first[f"lo{i}"], "hi": first[f"hi{i}"],
                                                "below": 0, "inside": count, "margin": 2.0})
    while True:
        wide = [t for t in targets.values() if t["inside"] > max_collect and t["lo"] < t["hi"]]
        if not wide:
            break
        _narrow(vals, wide, accuracy)
    found = _order_statistics(vals, list(targets.values()))
    out = {}
    for i, (c, n) in enumerate(zip(columns, names)):
        count = first[f"n{i}"]
        row = []
        for p in probs:
            if not count:
                row.append(None)
                continue
            r = p * (count - 1)
            v0, v1 = found[(n, math.floor(r))], found[(n, math.ceil(r))]
            row.append(v0 + (r - math.floor(r)) * (v1 - v0))
        out[c] = row
    return out


def _in(t: dict, lo=None, hi=None) -> Column:
    x = F.col(t["col"])
    return (x >= F.lit(t["lo"] if lo is None else lo)) & (x <= F.lit(t["hi"] if hi is None else hi))


def _narrow(vals: DataFrame, wide: list[dict], accuracy: int) -> None:
    """One sketch pass proposes narrower brackets; one count pass verifies them."""
    exprs = []
    for j, t in enumerate(wide):
        if t["margin"] * t["inside"] / accuracy >= t["inside"]:
            t["_lo"] = t["_hi"] = None  # the sketch cannot help: halve by value below
            continue
        slack = t["margin"] * t["inside"] / accuracy
        pos = (t["k"] - t["below"]) / max(t["inside"] - 1, 1)
        fr = [min(max(pos - slack / t["inside"], 0.0), 1.0), min(max(pos + slack / t["inside"], 0.0), 1.0)]
        exprs.append(F.percentile_approx(F.when(_in(t), F.col(t["col"])), fr, accuracy).alias(f"p{j}"))
    proposed = vals.agg(*exprs).collect()[0].asDict() if exprs else {}
    checks = []
    for j, t in enumerate(wide):
        if f"p{j}" in proposed:
            t["_lo"], t["_hi"] = proposed[f"p{j}"]
        if t.get("_lo") is None:
            t["_lo"], t["_hi"], t["_halve"] = t["lo"], t["lo"] + (t["hi"] - t["lo"]) / 2, True
        x = F.col(t["col"])
        checks += [F.count_if((x >= F.lit(t["lo"])) & (x < F.lit(t["_lo"]))).alias(f"b{j}"),
                   F.count_if(_in(t, t["_lo"], t["_hi"])).alias(f"i{j}")]
    counted = vals.agg(*checks).collect()[0]
    for j, t in enumerate(wide):
        below, inside = t["below"] + counted[f"b{j}"], counted[f"i{j}"]
        if t.pop("_halve", False):
            # Lower half [lo, mid] holds rank k, or else the upper half (mid, hi] does.
            if below + inside > t["k"]:
                t.update(hi=t["_hi"], inside=inside)
            else:
                upper = math.nextafter(t["_hi"], math.inf)
                t.update(lo=upper, below=below + inside, inside=t["inside"] - inside)
        elif below <= t["k"] < below + inside and inside < t["inside"]:
            t.update(lo=t["_lo"], hi=t["_hi"], below=below, inside=inside, margin=2.0)
        else:
            t["margin"] *= 4
        t["_lo"] = t["_hi"] = None


def _order_statistics(vals: DataFrame, targets: list[dict]) -> dict[tuple[str, int], float]:
    """The value at each target's rank: a bracket whose ends meet holds it; for the
    others, one aggregation sorts each distinct bracket's values (at most the collect
    bound, in one task) and only the wanted elements reach the driver."""
    out = {(t["col"], t["k"]): t["lo"] for t in targets if t["lo"] == t["hi"]}
    brackets: dict[tuple, list[dict]] = {}
    for t in targets:
        if t["lo"] != t["hi"]:
            brackets.setdefault((t["col"], t["lo"], t["hi"]), []).append(t)
    if brackets:
        keys = list(brackets)
        arrays = vals.agg(*[F.sort_array(F.collect_list(F.when(_in(brackets[key][0]), F.col(key[0])))).alias(f"a{j}")
                            for j, key in enumerate(keys)])
        picks, names = [], []
        for j, key in enumerate(keys):
            for t in brackets[key]:
                names.append((t["col"], t["k"]))
                picks.append(F.element_at(f"a{j}", F.lit(t["k"] - t["below"] + 1)).alias(f"v{len(picks)}"))
        row = arrays.select(*picks).collect()[0]
        out.update({name: float(row[f"v{i}"]) for i, name in enumerate(names)})
    return out
