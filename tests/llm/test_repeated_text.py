import random

import pytest

from riskloom.llm import repeated_text


def brute_force(texts, length=repeated_text.LENGTH):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            s = data[i:i + length]
            if s in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(s)
        spans = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(gone)))
        out.append((len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def varied(rng):
    draw = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [draw(n) for n in (99, 100, 101, 180, 400, 900)]
    texts = [None, "", "ab" * 300, "a" * 99, "a" * 100, "a" * 1000, draw(70_000) + passages[5]]
    for _ in range(60):
        parts = [rng.choice([draw(rng.randrange(80)), (p := rng.choice(passages))[rng.randrange(9):len(p) - rng.randrange(9)]]) for _ in range(6)]
        texts.append("".join(parts))
    return texts + texts[-5:]


@pytest.mark.parametrize("crowd", [100_000, 3])
def test_same_bytes_left_as_comparing_every_string(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    texts = varied(random.Random(9))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, doc int").repartition(5)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeated_text(docs).collect()}
    for i, expected in enumerate(brute_force(texts)):
        assert rows[i] == expected, i


def test_missing_and_repeated_ids(spark):
    text = "".join(map(str, range(200)))
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (5, None)], "doc_id bigint, text string")
    rows = sorted((r.doc_id or 0, r.n_removed) for r in repeated_text.remove_repeated_text(docs).collect())
    assert rows == [(0, 0), (4, len(text)), (4, len(text)), (5, 0)]
    assert repeated_text.remove_repeated_text(docs.limit(0)).count() == 0
