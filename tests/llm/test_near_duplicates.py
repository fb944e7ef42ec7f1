import random
import re

import numpy as np
import pytest

from riskloom.llm import near_duplicates as nd
from riskloom.llm.components import connected


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def varied_texts(rng, families=6, copies=9):
    words = [f"{a}{b}" for a in "aéBcd" for b in "xyzuvw"]
    texts = [None, "", " \n", "One", "one", "One two", "one\tTWO", "\0 a b", "a b"]
    for _ in range(families):
        base = [rng.choice(words) for _ in range(rng.choice([4, 40, 120]))]
        for _ in range(copies):
            copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.03]) else w for w in base]
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("block", [2048, 4])
def test_same_families_as_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "SET_BLOCK", block)
    monkeypatch.setattr(nd, "SIGNATURE_BLOCK", block)
    texts = varied_texts(random.Random(5))
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id bigint, text string, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.find_near_duplicates(docs, 3, 0.85).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 3, 85)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (3, "other words"), (None, None)], "doc_id bigint, text string")
    rows = sorted(tuple(r) for r in nd.find_near_duplicates(docs.na.fill(-1, ["doc_id"])).collect())
    assert rows == [(-1, 0, -1), (-1, 46, -1), (3, 1, 3), (5, 46, -1), (5, 46, -1)]
    assert {r.component_id for r in nd.find_near_duplicates(docs).filter("n_shingles = 46").collect()} == {5}
    assert nd.find_near_duplicates(docs.limit(0)).count() == 0


def test_every_pair_within_the_errors_shares_a_key():
    errors = nd.allowed_errors(0.85)
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**16, (300, nd.SYMBOLS)).astype("<u2")
    b = a.copy()
    for row in b:
        row[rng.choice(nd.SYMBOLS, errors, replace=False)] ^= 1
    import pandas as pd

    keys = [next(iter(nd._keys(errors)([pd.DataFrame({"signature": [r.tobytes() for r in s], "node": range(300)})])))["key"].to_numpy().reshape(300, -1)
            for s in (a, b)]
    assert (keys[0] == keys[1]).any(axis=1).all()


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (130, 129)]
    got = dict(map(tuple, connected(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 131)}
