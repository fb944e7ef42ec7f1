"""The corpus jobs on whole tables, every fixed column against a plain computation."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import test_decontaminate
import test_near_duplicates
import test_personal_data
import test_quality
import test_repeated_text
import test_warc
from helpers import DATA_ROOT

from riskloom.llm import decontaminate, near_duplicates, packing, personal_data, quality, repeated_text, tokens, url_filter, warc

pytestmark = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def table(folder, name):
    return pq.read_table(os.path.join(DATA_ROOT, folder, f"{name}.parquet")).to_pylist()


def texts(folder):
    return {r["doc_id"]: r["text"] or "" for r in table(folder, "documents")}


def rows(spark, job, folder, key="doc_id"):
    """The job's rows by id, without the id."""
    found = job(spark, os.path.join(DATA_ROOT, folder)).collect()
    by_id = {r[key]: tuple(v for c, v in r.asDict().items() if c != key) for r in found}
    assert len(by_id) == len(found)
    return by_id


def sha256(items):
    return hashlib.sha256(",".join(items).encode()).hexdigest()


def test_token_counts_and_packing(spark, folder):
    encode = tokens.load_tokenizer(tokens.read_definition(tokens.default_tokenizer())).encode
    ids = {i: encode(t, add_special_tokens=False).ids for i, t in texts(folder).items()}
    expected = {i: (len(t.encode()), len(ids[i]), len(ids[i]) > 512) for i, t in texts(folder).items()}
    assert rows(spark, tokens.document_token_counts, folder) == expected
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, os.path.join(DATA_ROOT, folder)).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for i, own in pieces.items():
        at, whole = 0, np.array([*ids[i], 0], "<u4")
        for k, r in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(whole[at:at + r.length].tobytes())) and (k == 0 or r.length == 2048)
            at += r.length
        assert at == len(whole) and len(own) == -(-len(whole) // 2048)
    for slots in sequences.values():
        slots.sort()
        ends = np.cumsum([n for _, n in slots])
        assert [o for o, _ in slots] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= 1 + 1.01 * sum(len(x) + 1 for x in ids.values()) / 2048


def test_passages_that_repeat(spark, folder):
    docs = dict(sorted(texts(folder).items()))
    expected = {i: (n, removed, spans, hashlib.sha256(kept).hexdigest())
                for i, (n, removed, spans, kept) in zip(docs, test_repeated_text.brute_force(docs.values()))}
    assert rows(spark, repeated_text.documents_without_repeats, folder) == expected


def test_archives(spark, folder):
    pages = sorted(table(folder, "pages"), key=lambda r: r["page_id"])
    names = [str(r["page_id"]) for r in pages]
    expected = {}
    for i, (size, digest, kind, owner) in test_warc.expected([r["html"] for r in pages]).items():
        expected[names[i]] = (size, digest, kind, owner and names[int(owner)])
    found = rows(spark, warc.archive_roundtrip, folder, "page_id")
    assert {str(i): (*r[:3], r[3] and str(r[3])) for i, r in found.items()} == expected


def test_contamination(spark, folder):
    owners = defaultdict(set)
    for r in table(folder, "benchmark"):
        words = test_decontaminate.words(r["text"])
        for i in range(max(1, len(words) - 9) if words and r["item_id"] is not None else 0):
            owners[tuple(words[i:i + 10])].add(str(r["item_id"]))
    expected = {}
    for i, text in texts(folder).items():
        words, hit, items = test_decontaminate.words(text), set(), set()
        for size in {len(w) for w in owners}:
            for at in range(len(words) - size + 1):
                if found := owners.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        expected[i] = (len(words), len(hit), len(items), sha256(sorted(items)), bool(hit))
    assert rows(spark, decontaminate.contaminated_documents, folder) == expected


def test_url_rules(spark, folder):
    found = rows(spark, url_filter.filtered_pages, folder, "page_id")
    for r in table(folder, "pages"):
        host, path, rule, verdict = found[r["page_id"]][:4]
        address = (r["url"] or "").partition("://")[2].partition("#")[0].partition("?")[0]
        assert (host, path) == (address.partition("/")[0].lower(), address[len(address.partition("/")[0]):])
        fits = [x for x in url_filter.RULES if f".{host}".endswith("." + x.partition("/")[0]) and path.startswith("/" + x.partition("/")[2])]
        assert rule == max(fits, key=len, default=None) and verdict in ({url_filter.RULES[rule]} if rule else {"allow", "block"})


def test_quality_measures(spark, folder):
    found = rows(spark, quality.document_quality, folder)
    assert {i: r[:-1] for i, r in found.items()} == {i: test_quality.measures(t) for i, t in texts(folder).items()}
    assert not any(r[-1] and r[-2] for r in found.values())


def test_personal_data_spans(spark, folder):
    found = rows(spark, personal_data.document_personal_data, folder)
    kinds = list(test_personal_data.PATTERNS)
    for i, text in texts(folder).items():
        spans = test_personal_data.plain(text)
        base = [f"{k}:{a}:{b}" for a, _, b, k in sorted((a, kinds.index(k), b, k) for k in kinds for a, b in spans[k])]
        assert found[i][:5] == (*[len(spans[k]) for k in kinds], sha256(base))
        assert [s for s in found[i][5].split(",") if s and not s.startswith("other:")] == base


def test_families(spark, folder):
    docs = dict(sorted(texts(folder).items()))
    sets, users, root = {i: test_near_duplicates.shingles(t, 3) for i, t in docs.items()}, defaultdict(list), {i: i for i in docs}
    for i, own in sets.items():
        shared = defaultdict(int)
        for s in own:
            for j in users[s]:
                shared[j] += 1
            users[s].append(i)
        for j, n in shared.items():
            if 100 * n >= 85 * (len(own) + len(sets[j]) - n) and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    assert rows(spark, near_duplicates.document_families, folder) == {i: (len(sets[i]), root[i], root[i] == i) for i in docs}
