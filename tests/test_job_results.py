"""Jobs against plain computations of their results on small tables."""

import math
import os
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import DATA_ROOT
from riskloom.operators import linear
from riskloom.operators.boosting import fit_adaboost
from riskloom.plans import districts, embeddings, exports, feed, listings, models, profiles, regression

RAW = ["longitude", "latitude", "dataset_median_age", "total_rooms", "total_bedrooms", "population", "households", "median_income"]


def is_test(i):
    return zlib.crc32(int(i).to_bytes(8, "little", signed=True)) / 2**32 < 0.2


def by_id(df, key="object_id"):
    return {r[key]: r for r in df.collect()}


def auc(labels, scores):
    ranks = pd.Series(scores).rank()
    y = np.asarray(labels, bool)
    return (ranks[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum())


@pytest.fixture(scope="module")
def houses(small_dir):
    return pd.read_parquet(f"{small_dir}/districts.parquet")


# --------------------------------------------------------------------------- listings

def test_letters_and_blank_descriptions(spark, small_dir):
    texts = by_id(listings.description_text(spark, small_dir))
    letters = by_id(listings.letters_only_text(spark, small_dir))
    assert texts.keys() == letters.keys()
    assert all(letters[i].letters == re.sub("[^a-z]", " ", (r.description_text or "").lower()) for i, r in texts.items())
    rows = pq.read_table(f"{small_dir}/listings.parquet", columns=["object_id", "acct_type"]).to_pylist()
    expected = sorted((r["object_id"], texts[r["object_id"]].description_text, int(r["acct_type"] != "premium"))
                      for r in rows if texts[r["object_id"]].description_text)
    assert sorted(map(tuple, listings.nonblank_description_rows(spark, small_dir).collect())) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_columns_chosen_by_the_card(spark, folder):
    data_dir = os.path.join(DATA_ROOT, folder)
    card = [(r["column_name"], r["role"]) for r in pq.read_table(f"{data_dir}/card_roles.parquet").to_pylist() if r["card_name"] == "listings"]
    kept = {c for c, role in card if role in listings.SELECTED_ROLES} - {c for c, role in card if role in ("drop", "id", "target")}
    source = spark.read.parquet(f"{data_dir}/listings.parquet")
    names = [c for c in source.columns if c in kept]
    chosen = listings.select_with_card(spark, data_dir)
    assert chosen.columns == ["object_id", "label", *names]
    expected = source.select("object_id", "acct_type", *names)
    assert sorted(map(str, map(tuple, chosen.collect()))) == sorted(map(str, map(tuple, expected.collect())))
    for wrong in ([*card, ("no_such_column", "numeric")], [x for x in card if x[1] != "id"], [*card, ("gts", "target")]):
        with pytest.raises(listings.CardError):
            listings.apply_card(source, wrong)


def test_text_rollups_join_what_other_jobs_give(spark, small_dir):
    rollups, links, texts = (by_id(job(spark, small_dir)) for job in (
        listings.enriched_listings, listings.description_link_count, listings.description_text))
    found = by_id(listings.features_text_rollups(spark, small_dir))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        for c in ("payout_amt_mean", "payout_amt_count", "ticket_total_sold", "weighted_cost", "fraction_sold"):
            assert r[c] == rollups[i][c]
        assert (r.desc_link_count, r.org_link_count) == (links[i].desc_link_count, links[i].org_link_count)
        assert (r.clean_description, r.clean_org) == tuple(" ".join((t or "").split()) for t in (texts[i].description_text, texts[i].org_desc_text))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_profile(spark, folder):
    data_dir = os.path.join(DATA_ROOT, folder)
    rows = pq.read_table(f"{data_dir}/listings.parquet").to_pylist()
    found = by_id(profiles.column_profile(spark, data_dir), "column_name")
    assert set(found) == set(rows[0])
    for name, r in found.items():
        values = [v[name] for v in rows if v[name] is not None and v[name] == v[name]]
        distinct = len({repr(v) for v in values})
        assert (r.null_count, r.distinct_count, r.is_category) == (len(rows) - len(values), distinct, distinct <= 20), name


def test_exports_come_back_unchanged(spark, small_dir):
    split = by_id(listings.load_split_listings(spark, small_dir))
    rows = exports.splits_csv_roundtrip(spark, small_dir).collect()
    assert len(rows) == len(split) and all(r.equal and r.split == split[r.object_id].split for r in rows)
    rows = exports.export_feature_table(spark, small_dir).collect()
    assert len({(r.format, r.object_id) for r in rows}) == len(rows) == 2 * len(split) and all(r.equal for r in rows)
    back = exports.splits_column_json_roundtrip(spark, small_dir)
    source = listings.split_listings(listings.read_listings(spark, small_dir)).select(back.columns)
    assert sorted(map(str, map(tuple, back.collect()))) == sorted(map(str, map(tuple, source.collect())))


def test_live_records_are_scored_and_logged_once(spark, tiny_dir):
    seqs = sorted(r.seq for r in feed.ingest_live_feed(spark, tiny_dir).collect())
    log = feed.feed_verdict_log(spark, tiny_dir).collect()
    assert sorted(r.seq for r in log) == sorted(r.seq for r in feed.stream_lifecycle_features(spark, tiny_dir).collect()) == seqs
    assert all(0 <= r.probability <= 1 and r.threshold == 0.5 and r.verdict == ("fraud" if r.probability >= 0.5 else "not fraud") for r in log)


# --------------------------------------------------------------------------- classifiers

def test_ridge_scores(spark, small_dir):
    data = models.linear_data(spark, small_dir).collect()
    x, y = np.array([[*r.x, 1.0] for r in data]), np.array([r.y for r in data])
    train = np.array([r.split == "train" for r in data])
    assert [r.split == "test" for r in data] == [is_test(r.object_id) for r in data]
    assert np.allclose(x[train, :-1].mean(axis=0), 0) and np.allclose(x[train, :-1].std(axis=0), 1)
    w = np.linalg.solve(x[train].T @ x[train] + np.diag([1.0] * 9 + [0.0]), x[train].T @ y[train])
    expected = {r.object_id: v @ w for r, v in zip(data, x) if r.split == "test"}
    found = by_id(models.ridge_classifier(spark, small_dir))
    assert found.keys() == expected.keys()
    assert all(math.isclose(r.score, expected[i], abs_tol=1e-8) and r.prediction == (r.score > 0) for i, r in found.items())


def test_perceptron_learns_and_repeats(spark, small_dir):
    train = models.linear_data(spark, small_dir).where("split = 'train'")
    (w, b, history), again = (linear.fit_mixed_linear(df, "object_id", "x", "y", "perceptron", 20) for df in (train, train.repartition(5)))
    assert history[-1] <= history[0] and np.allclose(w, again[0]) and math.isclose(b, again[1])


def test_boosted_stumps_report_every_training_error(spark):
    from pyspark.ml.functions import array_to_vector

    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3))
    rows = [(v.tolist(), float(v[0] + v[1] > 0)) for v in x]
    df = spark.createDataFrame(rows, "x array<double>, y double").select(array_to_vector("x").alias("features"), "y")
    model = fit_adaboost(df, "features", "y", rounds=6)
    score = np.array([r.score for r in model.score(df).collect()])
    assert len(model.train_errors) == len(model.stumps) == 6 and model.train_errors[-1] < model.train_errors[0]
    assert math.isclose(model.train_errors[-1], np.mean((score > 0) != [r[1] for r in rows]))


# --------------------------------------------------------------------------- districts

def test_random_splits_have_exact_sizes(spark, small_dir, houses):
    n = len(houses)
    rows = by_id(districts.split_random_exact(spark, small_dir), "district_id")
    assert len(rows) == n and sum(r.split == "test" for r in rows.values()) == int(n * 0.2)
    once = districts.split_stratified(spark, small_dir).toPandas().assign(repeat=0)
    many = districts.repeated_stratified_splits(spark, small_dir).toPandas()
    strata = pd.cut(houses["median_income"], [0, 1.5, 3, 4.5, 6, np.inf], labels=False) + 1
    sizes = strata.value_counts(dropna=False).to_dict()
    assert sorted(many["repeat"].unique()) == list(range(1, 11))
    for _, own in pd.concat([once, many]).groupby("repeat"):
        assert sorted(own["district_id"]) == sorted(houses["district_id"])
        test = own[own["split"] == "test"]["stratum"].value_counts(dropna=False)
        assert all(test.get(s, 0) == round(m * 0.2) for s, m in sizes.items())


def test_least_squares_on_districts(spark, small_dir, houses):
    full = houses.dropna(subset=[*RAW, "median_house_value"])
    x = np.hstack([full[RAW], np.ones((len(full), 1))])
    test = full["district_id"].map(is_test).to_numpy()
    w = np.linalg.lstsq(x[~test], full["median_house_value"][~test], rcond=None)[0]
    terms = {r.term: r.coefficient for r in regression.linear_regression(spark, small_dir).collect()}
    assert np.allclose([terms[t] for t in [*RAW, "intercept"]], w, rtol=1e-5)
    found = regression.scaled_target_regression(spark, small_dir).toPandas().set_index("district_id")["prediction"]
    assert np.allclose(found[full["district_id"][test]], x[test] @ w, rtol=1e-6) and len(found) == test.sum()


def test_error_interval_and_neighbour_feature(spark, small_dir, houses):
    value = houses.set_index("district_id")["median_house_value"]
    near = regression.knn_regression(spark, small_dir).toPandas().set_index("district_id")["prediction"]
    e = (near - value[near.index]) ** 2
    r = regression.regression_error_interval(spark, small_dir).first()
    half = 1.959964 * e.std() / math.sqrt(len(e))
    assert r.n == len(e) and np.allclose([r.rmse, r.z_lower, r.z_upper], np.sqrt(np.maximum([e.mean(), e.mean() - half, e.mean() + half], 0)), rtol=1e-6)
    assert r.t_lower <= r.z_lower <= r.rmse <= r.z_upper <= r.t_upper
    feature = regression.regressor_prediction_features(spark, small_dir).toPandas().set_index("district_id")["knn_prediction_0"]
    assert np.allclose(feature[near.index], near) and len(feature) == len(houses.dropna(subset=["latitude", "longitude"]))
    train = value[[i for i in value.index if not is_test(i)]]
    assert feature.between(train.min() - 1e-6, train.max() + 1e-6).all()


def test_clusters_fit_as_well_as_many_restarts(spark, small_dir, houses):
    found = regression.cluster_similarity(spark, small_dir).toPandas().set_index("district_id")
    sims = found[[f"sim_{i}" for i in range(10)]]
    assert len(found) == len(houses) and np.allclose(found["max_sim"].dropna(), sims.max(axis=1).dropna()) and (sims.dropna() <= 1).all(axis=None)
    own = houses[~houses["district_id"].map(is_test)].dropna(subset=["latitude", "longitude"])
    points, weight = own[["latitude", "longitude"]].to_numpy(), own["median_house_value"].to_numpy()
    objective = (weight * -np.log(found["max_sim"][own["district_id"]])).sum()
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(20):
        centres = points[rng.choice(len(points), 10, replace=False)]
        for _ in range(50):
            apart = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            centres = np.array([np.average(points[nearest == c], axis=0, weights=weight[nearest == c]) if (nearest == c).any() else centres[c] for c in range(10)])
        best = min(best, (weight * apart.min(axis=1)).sum())
    assert objective <= 1.1 * best


def test_far_district_is_an_outlier(spark, small_dir, tmp_path):
    source = spark.read.parquet(f"{small_dir}/districts.parquet")
    far = source.limit(1).select(*[F.lit(-1).cast("bigint").alias(c) if c == "district_id" else (F.col(c) * 50).alias(c) if c in RAW else F.col(c)
                                   for c in source.columns])
    source.unionByName(far).write.parquet(str(tmp_path / "districts.parquet"))
    kept = by_id(models.filter_outliers(spark, str(tmp_path)), "district_id")
    assert -1 not in kept and len(kept) > source.count() / 2 and all(0 < r.score <= 0.5 for r in kept.values())


def test_features_above_mean_importance(spark, small_dir):
    rows = models.select_by_importance(spark, small_dir).collect()
    values = [r.importance for r in rows]
    assert rows[0].feature == "median_income" and values == sorted(values, reverse=True) and sum(values) <= 1 + 1e-9
    assert min(values) >= 1 / (len(RAW) + len(districts.OCEAN_LEVELS)) - 1e-9


def test_approximate_neighbours(spark, small_dir):
    exact = {(r.vec_id, r.neighbor_id): r.distance for r in embeddings.embedding_neighbors(spark, small_dir).collect()}
    found = embeddings.approx_embedding_neighbors(spark, small_dir).collect()
    shared = [r for r in found if (r.vec_id, r.neighbor_id) in exact]
    assert len(shared) >= 0.9 * len(exact) and {r.vec_id for r in found} == {v for v, _ in exact}
    assert all(math.isclose(r.distance, exact[r.vec_id, r.neighbor_id], abs_tol=1e-6) for r in shared)
    assert all(r.vec_id != r.neighbor_id and r["rank"] <= 10 for r in found)


def test_search_fits_shared_stages_once_per_fold(spark, tiny_dir, monkeypatch):
    fitted = []
    monkeypatch.setattr(regression, "fit_medians", lambda *a, fit=regression.fit_medians: fitted.append(1) or fit(*a))
    found = regression.search(spark, tiny_dir, [(2, 3), (2, 5), (3, 3)], n_folds=2, trees=2).collect()
    assert len(fitted) == 2 + 1  # the folds and the best candidate
    train = regression.folds_of(regression.split_districts(spark, tiny_dir).where("split = 'train'"), 2).cache()
    for r in found:
        alone = [regression._one_fold(train, f, 2, r.n_clusters, r.max_features)[2] for f in range(2)]
        assert r.mean_rmse == pytest.approx(np.mean(alone)) and r.std_rmse == pytest.approx(np.std(alone))


def test_search_fits_equal_candidates_once(spark, tiny_dir, monkeypatch):
    one_fold, fits = regression._one_fold, []
    monkeypatch.setattr(regression, "_one_fold", lambda *a: fits.append(a[1:]) or one_fold(*a))
    found = sorted(regression.search(spark, tiny_dir, [(2, 3), (2, 5), (2, 3)], n_folds=2, trees=2).collect())
    assert len(fits) == 4 and [r.candidate for r in found] == [1, 2, 3]
    assert found[0].mean_rmse == found[2].mean_rmse and found[0]["rank"] + 1 == found[2]["rank"]


def test_compared_classifiers_read_few_parts(spark, tiny_dir, tmp_path, monkeypatch):
    """However many partitions a shuffle has, the passes of the models run over a few."""
    parts = []

    class Counting(models.LogisticRegression):
        def fit(self, df):
            parts.append(df.rdd.getNumPartitions())
            return super().fit(df)

    monkeypatch.setattr(models, "LogisticRegression", Counting)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "19")
    try:
        found = models.compare_stacked_classifiers(spark, tiny_dir, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(parts) == 1 and parts[0] <= 2 * spark.sparkContext.defaultParallelism
    for r in found:
        rows = spark.read.parquet(str(tmp_path / r.model)).collect()
        assert r.accuracy == pytest.approx(np.mean([p.y == p.prediction for p in rows]))
    assert len(found) == 4 and max(r.relative_time for r in found) == 1
