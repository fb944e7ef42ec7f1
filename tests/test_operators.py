"""Operators on small rows built here, including null, blank and repeated values."""

import math
import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import arrays, flags, hashing, html, labels
from riskloom.operators import splits
from riskloom.operators.interpolate import interpolate_at
from riskloom.operators.ranking import global_rank
from riskloom.schema import TICKET_TYPE, PAYOUT_TYPE


def test_crc32_of_known_ids(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (42,), (-1,)], "id bigint")
    got = [r[0] for r in df.select(hashing.crc32_le64("id")).collect()]
    assert got == [1696784233, 2844319735, 654825492, 227844599, 558161692]


def test_crc32_split_counts(spark):
    df = spark.range(10000).select(hashing.split_by_crc32("id", 0.2, 0.1).alias("s"))
    counts = {r["s"]: r["count"] for r in df.groupBy("s").count().collect()}
    assert counts == {"train": 7001, "test": 2000, "holdout": 999}


def test_sha256_split_count(spark):
    df = spark.range(10000).select(hashing.split_by_sha256("id", 0.2).alias("s"))
    assert df.where("s = 'test'").count() == 2052


def test_bad_ratio_names_the_ratio():
    with pytest.raises(hashing.SplitRatioError, match="holdout_ratio"):
        hashing.check_ratios(0.2, 1.5)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        hashing.check_ratios(0.5, 0.3)
    assert caught


def test_label_definitions(spark):
    df = spark.createDataFrame([("premium",), ("fraudster",), ("spammer",), ("other",), (None,)], "a string")
    rows = df.select(labels.label_not_value("a"), labels.in_family("a"), labels.fraud_prefix("a"),
                     labels.contains_value("a")).collect()
    assert [tuple(r) for r in rows] == [(0, False, 0, False), (1, True, 1, True), (1, True, None, False),
                                        (1, False, None, False), (1, False, None, False)]


def test_null_aware_flags(spark):
    df = spark.createDataFrame([("",), (None,), ("a",)], "c string")
    rows = df.select(flags.flag_not_value("c", ""), flags.flag_blank("c"), flags.flag_truthy("c")).collect()
    assert [tuple(r) for r in rows] == [(False, True, "0"), (True, False, "0"), (True, False, "1")]
    pairs = spark.createDataFrame([("US", "US"), ("US", None), (None, None)], "a string, b string")
    assert [r[0] for r in pairs.select(flags.flag_mismatch("a", "b")).collect()] == [False, True, True]


def test_list_statistics(spark):
    schema = T.StructType([T.StructField("p", T.ArrayType(PAYOUT_TYPE)), T.StructField("t", T.ArrayType(TICKET_TYPE))])

    def pay(amount, address):
        return (address, amount, None, None, None, None, None, None, None)

    def tier(cost, sold, total):
        return (1, cost, 1, sold, total)

    df = spark.createDataFrame([
        ([pay(10.0, "x"), pay(None, ""), pay(20.0, " ")], [tier(10.0, 1, 10), tier(30.0, 3, 10)]),
        ([], []),
        (None, None),
    ], schema)
    stats = arrays.ticket_list_stats("t")
    roll = arrays.ticket_rollups("t")
    rows = df.select(arrays.mean_amount_with_nulls_as_zero("p").alias("mean"), arrays.blank_share("p").alias("blank"),
                     stats["std_cost"].alias("pop_std"), roll["ticket_cost_std"].alias("samp_std"),
                     roll["ticket_cost_median"].alias("median"), roll["weighted_cost"].alias("wc"),
                     roll["fraction_sold"].alias("fs")).collect()
    first = rows[0]
    assert first["mean"] == pytest.approx(10.0)
    assert first["blank"] == pytest.approx(2 / 3)
    assert first["pop_std"] == pytest.approx(10.0)
    assert first["samp_std"] == pytest.approx(14.142136, rel=1e-6)
    assert first["median"] == pytest.approx(20.0)
    assert first["wc"] == pytest.approx(25.0)
    assert first["fs"] == pytest.approx(0.2)
    for r in rows[1:]:
        assert (r["mean"], r["blank"], r["pop_std"], r["wc"], r["fs"]) == (0.0, 0.0, 0.0, 0.0, 0.0)


def test_interpolation_in_whole_days(spark):
    knots = spark.createDataFrame([(1, "2020-01-01 00:00:00", 0.0), (1, "2020-01-11 00:00:00", 100.0),
                                   (1, "2020-01-11 00:00:00", 300.0), (1, "2020-01-05 00:00:00", None)],
                                  "series_id bigint, t string, value double").select(
        "series_id", F.to_timestamp("t").alias("knot_ts"), "value")
    probes = spark.createDataFrame([(1, 1, "2019-12-31 00:00:00"), (2, 1, "2020-01-06 23:00:00"),
                                    (3, 1, "2020-01-11 00:00:00"), (4, 9, "2020-01-02 00:00:00"), (5, 1, None)],
                                   "probe_id bigint, series_id bigint, t string").select(
        "probe_id", "series_id", F.to_timestamp("t").alias("probe_ts"))
    got = {r["probe_id"]: r["value"] for r in interpolate_at(knots, probes).collect()}
    assert got == {1: 0.0, 2: 50.0, 3: 100.0, 4: None, 5: None}


def test_right_closed_bins(spark):
    from riskloom.plans.districts import right_closed_bin

    df = spark.createDataFrame([(0.0,), (1.5,), (1.6,)], "x double")
    assert [r[0] for r in df.select(right_closed_bin(F.col("x"), [0.0, 1.5, 3.0])).collect()] == [None, 1, 2]


def test_link_count_and_text(spark):
    doc = ('<a href="">x</a><a name="n">y</a><A HREF=z>w</A>'
           '<script>var s = "<a href=1>";</script><!-- <a href=2> --><p>caf&eacute; &amp; tea&nbsp;</p>')
    df = spark.createDataFrame([(doc,), (None,)], "h string")
    rows = df.select(html.link_count("h").alias("n"), html.html_to_text("h").alias("t")).collect()
    assert rows[0]["n"] == 2
    assert "<" not in rows[0]["t"] and "var s" not in rows[0]["t"]
    assert rows[0]["t"].endswith("& tea ")
    assert (rows[1]["n"], rows[1]["t"]) == (0, "")


def test_dominant_style_first_seen_on_ties(spark):
    doc = '<span style="b">1</span><span style="a">2</span><span>3</span><span style="a">4</span><span style="b">5</span>'
    df = spark.createDataFrame([(doc,), ("",)], "h string").select(html.span_styles("h").alias("s"))
    assert [r[0] for r in df.select(html.most_common_first_seen(F.col("s"))).collect()] == ["b", ""]


def test_exact_random_split_sizes(spark):
    df = spark.range(1003).withColumn("g", (F.col("id") % 3).cast("int"))
    out = splits.exact_random_split(df, "id", 0.2, seed=7)
    assert out.where("split = 'test'").count() == math.floor(1003 * 0.2)
    again = splits.exact_random_split(df.repartition(5), "id", 0.2, seed=7)
    assert sorted(r[0] for r in out.where("split='test'").select("id").collect()) == \
        sorted(r[0] for r in again.where("split='test'").select("id").collect())
    strat = splits.exact_random_split(df, "id", 0.2, seed=7, strata="g", rounding="half_even")
    per = {r["g"]: r["count"] for r in strat.where("split='test'").groupBy("g").count().collect()}
    sizes = {r["g"]: r["count"] for r in df.groupBy("g").count().collect()}
    assert per == {g: int(round(m * 0.2)) for g, m in sizes.items()}


def test_global_rank_is_gap_free(spark):
    df = spark.range(500).withColumn("p", (F.col("id") * 7919 % 101).cast("double"))
    ranked = global_rank(df, [F.col("p").desc(), F.col("id").asc()], "rank", partitions=7).collect()
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 501))
    assert all((a["p"], -a["id"]) >= (b["p"], -b["id"]) for a, b in zip(by_rank, by_rank[1:]))


def test_embedding_neighbors_match_brute_force(spark, small_dir):
    import pyarrow.parquet as pq

    from riskloom.plans import embeddings

    t = pq.read_table(f"{small_dir}/embeddings.parquet").to_pydict()
    ids = np.array(t["vec_id"])
    vecs = np.array(t["embedding"], dtype=float)
    d = np.sqrt(((vecs[:, None] - vecs[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    want = {int(ids[i]): [int(ids[j]) for j in np.lexsort((ids, d[i]))[:10]] for i in range(len(ids))}
    have = {}
    for r in sorted(embeddings.embedding_neighbors(spark, small_dir).collect(), key=lambda r: (r["vec_id"], r["rank"])):
        have.setdefault(r["vec_id"], []).append(r["neighbor_id"])
    assert have == want


def test_adaboost_weights_follow_the_update_rule(spark):
    """Alphas match a NumPy replay of the reweighting on the fitted stumps' own votes."""
    from pyspark.ml.functions import array_to_vector

    from riskloom.operators.boosting import fit_adaboost

    rng = np.random.default_rng(11)
    x = rng.uniform(size=(400, 3))
    y = ((x[:, 0] > 0.55) | (x[:, 1] > 0.8)).astype(float)
    flip = rng.uniform(size=400) < 0.05
    y[flip] = 1 - y[flip]
    rows = [(i, [float(v) for v in x[i]], float(y[i])) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, x array<double>, y double").select(
        "id", array_to_vector("x").alias("features"), "y")
    model = fit_adaboost(df, "features", "y", rounds=8)
    assert len(model.stumps) >= 2
    w = np.full(400, 1 / 400)
    for stump, alpha in zip(model.stumps, model.alphas):
        pred = {r["id"]: r["prediction"] for r in stump.transform(df).select("id", "prediction").collect()}
        miss = np.array([pred[i] != y[i] for i in range(400)])
        err = w[miss].sum() / w.sum()
        assert abs(alpha - 0.5 * np.log((1 - err) / err)) < 1e-9
        w = w * np.exp(np.where(miss, alpha, -alpha))
        w = w / w.sum()
    errors = [e for e in model.train_errors if e == e]
    assert all(b <= a + 1e-12 for a, b in zip(errors, errors[1:]))
    scored = model.score(df).select("y", "score").collect()
    assert np.mean([(r["score"] > 0) == (r["y"] == 1) for r in scored]) > 0.85
