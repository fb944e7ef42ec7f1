"""Neighbour jobs against brute force: equal descriptions, excluded folds, running votes."""

import zlib

import numpy as np
import pyarrow as pa
from riskloom.plans import models, regression, tuning
from riskloom.sources.tables import read_listings


def test_neighbour_grid_equals_brute_force(spark, small_dir):
    rows = models.linear_data(spark, small_dir).where("split = 'train'").orderBy("object_id").collect()
    x, fraud = np.array([r.x for r in rows]), np.array([r.y > 0 for r in rows])
    fold = np.array([zlib.crc32(int(r.object_id).to_bytes(8, "little", signed=True)) % 5 for r in rows])
    expected = {}
    for metric in ("euclidean", "manhattan"):
        apart = np.abs(x[:, None] - x[None])
        apart = apart.sum(axis=2) if metric == "manhattan" else np.sqrt((apart**2).sum(axis=2))
        apart[fold[:, None] == fold[None]] = np.inf
        order = np.argsort(apart, axis=1, kind="stable")
        for k in (1, 2, 7, 30):
            for vote in ("uniform", "distance"):
                recall = []
                for f in range(5):
                    hits = []
                    for i in np.flatnonzero(fraud & (fold == f)):
                        d, y = apart[i, order[i, :k]], fraud[order[i, :k]]
                        w = np.ones(k) if vote == "uniform" else (d == 0).astype(float) if (d == 0).any() else 1 / d
                        hits.append((w * y).sum() > w.sum() / 2)
                    recall.append(np.mean(hits) if hits else 0.0)
                expected[k, vote, metric] = (np.mean(recall), np.std(recall))
    found = tuning.tune_neighbor_classifier(spark, small_dir).collect()
    assert len(found) == 120 and sorted(r["rank"] for r in found) == list(range(1, 121))
    by_key = {(r.k, r.weights, r.metric): (r.mean_recall, r.std_recall) for r in found}
    assert all(np.allclose(by_key[key], value) for key, value in expected.items())
    ranked = sorted(found, key=lambda r: r["rank"])
    assert all((-round(a.mean_recall, 9), a.k, a.metric, a.weights) < (-round(b.mean_recall, 9), b.k, b.metric, b.weights) for a, b in zip(ranked, ranked[1:]))


def test_votes_of_few_neighbours(spark):
    rows = [(1, 1, 0.0, True), (1, 2, 0.0, False), (1, 3, 2.0, True), (2, 1, 1.0, False), (2, 2, 4.0, True)]
    votes = tuning.running_votes(spark.createDataFrame(rows, "qid bigint, rank int, distance double, fraud boolean"), 4)
    found = {(r.qid, r.k): (round(r.uniform, 3), round(r.distance, 3)) for r in votes.collect()}
    assert found == {(1, 1): (1, 1), (1, 2): (0.5, 0.5), (1, 3): (0.667, 0.5), (1, 4): (0.667, 0.5),
                     (2, 1): (0, 0), (2, 2): (0.5, 0.2), (2, 3): (0.5, 0.2), (2, 4): (0.5, 0.2)}


def test_folds_are_equally_large(spark, small_dir):
    train = regression.split_districts(spark, small_dir).where("split = 'train'")
    first, again = ({r[regression.ID]: r.fold for r in regression.folds_of(df, 10).collect()} for df in (train, train.repartition(7)))
    sizes = np.bincount(list(first.values()), minlength=10)
    assert first == again and sizes.sum() == train.count() and sizes.max() - sizes.min() <= 1


def nearest_pairs(x, ids, k):
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(apart, np.inf)
    return {int(i): [int(ids[j]) for j in np.lexsort((ids, np.round(apart[a], 9)))[:k]] for a, i in enumerate(ids)}


def found_pairs(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.qid, r["rank"])):
        found.setdefault(r.qid, []).append(r.rid)
    return found
