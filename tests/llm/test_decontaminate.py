import random
import re

import pytest

from riskloom.llm.decontaminate import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(text, items, window):
    own, hit, names = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(window, len(other))
        for i in range(len(other) - size + 1) if size else ():
            for j in range(len(own) - size + 1):
                if own[j:j + size] == other[i:i + size]:
                    hit.update(range(j, j + size))
                    names.add(str(item))
    return len(own), len(hit), sorted(names)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_same_hits_as_comparing_every_window(spark, block_bytes):
    rng = random.Random(4)
    vocabulary = ["a", "b", "É", "ccc", "Dd", "42"]
    draw = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, draw(rng.choice([0, 1, 3, 9, 12]) if i else 14)) for i in range(12)] + [(12, None), (None, "b a")]
    docs = [draw(rng.choice([2, 5, 30, 60])) for _ in range(60)]
    docs += [items[0][1].upper() + ".", None, "", "...", "Unrelated text " * 2000 + items[0][1]]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id bigint, text string, items int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"])
             for r in find_contamination(rows, bench, window=4, block_bytes=block_bytes).collect()}
    known = [(i, t) for i, t in items if i is not None]
    assert found == {i: brute_force(t, known, 4) for i, t in enumerate(docs)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id bigint, text string")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in find_contamination(docs, bench).collect()] == [(1, 3, 0, [])]
    assert find_contamination(docs.limit(0), bench).count() == 0
