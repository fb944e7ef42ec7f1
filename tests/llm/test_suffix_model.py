import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from math import isclose, log, log10
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from helpers import DATA_ROOT
from pyspark.sql import functions as F

from riskloom.llm import suffix_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def plain_tree(rows):
    """Expected columns after the id, from rows of text, held_out, with one dictionary per order."""
    word, pair, triple = Counter(), Counter(), Counter()
    for text, held_out in rows:
        t = tokens(text)
        if not held_out:
            word.update(t)
            pair.update(zip([None, *t], t))
            triple.update(zip([None, *t], t, t[1:]))
    total, kinds = sum(word.values()), len(word)
    root = lambda x: (word[x] + 0.5) / (total + 0.5 * (kinds + 1))

    def kept(following, contexts, shorter):
        gains = defaultdict(int)
        for (*c, x), n in following.items():
            gains[tuple(c)] += n * log(0.5 * (n - 1) / max(contexts[tuple(c) if len(c) > 1 else c[0]] - 1, 1) + 0.5 * shorter(c, x)) - n * log(shorter(c, x))
        return {c for c, g in gains.items() if g > 1e-3}

    ones = kept(pair, word, lambda c, x: root(x))
    one = lambda a, x: 0.5 * pair[a, x] / word[a] + 0.5 * root(x) if (a,) in ones else root(x)
    twos = kept(triple, pair, lambda c, x: one(c[1], x))
    out = []
    for text, held_out in rows:
        t, score = tokens(text), 0
        for i, x in enumerate(t):
            a, b = ([None, None, *t][i:i + 2])
            score += log10(0.5 * triple[a, b, x] / pair[a, b] + 0.5 * one(b, x) if i and (a, b) in twos else one(b, x))
        out.append((held_out, len(t), sum(word[x] > 0 for x in t), total, sum(log10(root(x)) for x in t), score))
    return out


@pytest.mark.parametrize("block_bytes", [suffix_model.BLOCK_BYTES, 2])
def test_same_scores_as_a_tree_in_one_place(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(suffix_model, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(suffix_model, "BUCKET_TOKENS", 50 * block_bytes)
    monkeypatch.setattr(suffix_model, "MOST_BUCKETS", 3)
    rng = random.Random(5)
    phrases = ["the cat sat on the mat", "The dog sat on the log", "a É b", "one", "x\0y z"]
    rows = [(" ".join(rng.choice([*phrases, *"abcdefgh"]) for _ in range(rng.randrange(12))), rng.random() < 0.3) for _ in range(80)]
    rows += [(None, False), ("", True), (" \n", False), ("new words only", True), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, t, h, 1) for i, (t, h) in enumerate(rows)], "doc_id bigint, text string, h boolean, block int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in suffix_model.score_texts(docs, F.col("h")).collect()}
    for i, expected in enumerate(plain_tree(rows)):
        assert found[i][:4] == expected[:4] and all(isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(found[i][4:], expected[4:])), i
    assert suffix_model.score_texts(docs.limit(0), F.col("h")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_documents_score_better_than_by_single_words(spark, folder):
    data_dir = os.path.join(DATA_ROOT, folder)
    rows = suffix_model.document_scores(spark, data_dir).collect()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    texts = [(r.text, zlib.crc32(str(r.doc_id).encode()) % 5 == 1) for r in docs]
    expected = dict(zip((r.doc_id for r in docs), plain_tree(texts)))
    for r in rows:
        assert tuple(r)[1:5] == expected[r.doc_id][:4] and isclose(r.base_score, expected[r.doc_id][4], rel_tol=1e-9)
        assert isclose(r.score, expected[r.doc_id][5], rel_tol=1e-3)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_a_full_block_needs_little_memory(monkeypatch):
    monkeypatch.setattr(suffix_model, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.3, 5000) % 100_000) for _ in range(1200)]  # made-up words
    block = next(suffix_model._encode([pd.DataFrame({"doc_id": range(len(texts)), "text": texts, "held_out": False})])).iloc[0]
    tracemalloc.start()
    suffix_model.count_words_and_pairs(suffix_model.Block(block))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120e6


@pytest.mark.parametrize("values, width", [([], 1), ([0, 3, 255], 2), ([-128, 127], 1), ([-129, 5], 2), ([1, 2**62], 8), ([-2**63, 0], 8)])
def test_numbers_are_packed_in_no_more_bytes_than_they_need(values, width):
    data = suffix_model._pack(np.array(values, np.int64))
    assert len(data) == 1 + width * len(values)
    assert suffix_model._unpack(data, np.int64).tolist() == values


@pytest.mark.parametrize("largest", [9, 2**64 - 1])
def test_distinct_numbers_of_any_size(largest):
    numbers = np.array([7, largest, 7, 0, largest - 1, largest], np.uint64)
    at, which = suffix_model._distinct(numbers)
    assert sorted(numbers[at].tolist()) == sorted(set(numbers.tolist()))
    assert (numbers[at][which] == numbers).all()
