from collections import defaultdict

import numpy as np
import pytest
from helpers_llm import odd_documents

from riskloom.llm import packing, tokens

PATH = tokens.default_tokenizer()
TEXTS = ["", None, "Two words", "Two words", "a <|endoftext|> b", "don't  stop\n\n now ", "é" * 700, "  " * 300,
         "word and more words, 12 34; " * 90, "x" * 900 + " tail of the text " * 40, "naïve 漢字 🙂 " * 120]


def whole(text):
    return tokens.load_tokenizer(tokens.read_definition(PATH)).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_whole_texts_when_chunks_are_small(spark):
    docs = odd_documents(spark, TEXTS)
    got = {r.doc_id: (r.n_bytes, r.n_tokens)
           for r in tokens.count_tokens(docs, PATH, chunk_chars=256, overlap=64).collect()}
    assert got == {i: (len((t or "").encode()), len(whole(t))) for i, t in enumerate(TEXTS)}


def test_count_of_an_empty_table(spark):
    assert tokens.count_tokens(odd_documents(spark, ["a"]).limit(0), PATH).count() == 0


def test_pieces_hold_the_whole_text_and_fill_sequences_without_gaps(spark):
    capacity = 64
    pieces = packing.token_pieces(odd_documents(spark, TEXTS), PATH, capacity)
    rows = packing.pack(pieces, capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*whole(text), 0]
        assert [r.length for r in own[1:]] == [capacity] * (len(own) - 1)
    for slots in by_sequence.values():
        at = 0
        for offset, length in sorted(slots):
            assert offset == at
            at += length
        assert at <= capacity


def best_fit_one_by_one(lengths, capacity):
    room = []
    for n in sorted(lengths, reverse=True):
        best = min((r for r in room if r >= n), default=None)
        if best is None:
            room.append(capacity - n)
        else:
            room[room.index(best)] -= n
    return len(room)


@pytest.mark.parametrize("seed", range(4))
def test_plan_gives_each_piece_its_own_place(seed):
    rng = np.random.default_rng(seed)
    histogram = {int(k): int(v) for k, v in zip(rng.integers(1, 101, 30), rng.integers(1, 90, 30))}
    plan = packing.plan_slots(histogram, 100)
    lengths = np.repeat(list(histogram), list(histogram.values()))
    ranks = np.concatenate([np.arange(n) for n in histogram.values()])
    sequence, offset = plan.place(lengths, ranks)
    order = np.lexsort((offset, sequence))
    s, o, n = sequence[order], offset[order], lengths[order]
    new = np.r_[True, s[1:] != s[:-1]]
    assert (o[new] == 0).all() and (o[1:][~new[1:]] == (o + n)[:-1][~new[1:]]).all() and (o + n <= 100).all()
    assert len(np.unique(sequence)) == best_fit_one_by_one(lengths, 100)


def test_packing_an_empty_table_and_equal_rows(spark):
    rows = spark.createDataFrame([(None, 0, 5)] * 9, "doc_id bigint, piece int, length bigint")
    placed = packing.pack(rows, 10).collect()
    assert len({(r.sequence_id, r.offset) for r in placed}) == 9 and len({r.sequence_id for r in placed}) == 5
    assert packing.pack(rows.limit(0), 10).count() == 0


def test_texts_beyond_a_whole_chunk(spark):
    size = tokens.LONG_CHARS
    texts = ["word and more, 12 34;\n" * (size // 22) + "x" * (size % 22), "naïve 漢字 🙂 and so on. " * (size // 12), "a" * (size + 1), "b " * size]
    assert len(texts[0]) == size
    docs = odd_documents(spark, texts)
    assert {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, PATH).collect()} == {i: len(whole(t)) for i, t in enumerate(texts)}
    ids = {}
    for r in packing.token_pieces(docs, PATH, 1 << 20).collect():
        ids[r.doc_id] = np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: [*whole(t), 0] for i, t in enumerate(texts)}
