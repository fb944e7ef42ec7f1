import os
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from helpers import DATA_ROOT

from riskloom.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows, least_docs=3, top=200):
    """(lang, source, part, item, value, rank) from rows of lang, source, text."""
    groups, found, counts = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        terms = Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        found[lang].update(terms.keys())
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in found[lang].items() if n >= least_docs]
        p = {}
        for s in [*sources, None]:
            total = sum(counts[lang, s][t] for t in kept)
            p[s] = {t: 1 + 10**9 * (counts[lang, s][t] + 1) // (total + len(kept)) for t in kept}
        def value(s, other, t):
            return (p[s][t] - p[other][t]) ** 2 // p[other][t]
        for s in sources:
            pairs = [(o, sum(value(s, o, t) for t in kept)) for o in sources if o != s]
            terms = [(t, value(s, None, t)) for t in kept if counts[lang, s][t] and p[s][t] > p[None][t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out += [(lang, s, part, item, v, rank) for rank, (item, v) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("slice_bytes", [source_audit.SLICE_BYTES, 400])
def test_same_values_as_plain_counting(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(source_audit, "SLICE_BYTES", slice_bytes)
    rng = random.Random(3)
    words = ["a", "Éa", "the", "eightlet", "ninelette", "sixteenletters--", "sixteenlettersxy", "seventeenletterss", "éé" * 9, "漢字", "x" * 5000, "b1c"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "É", None]), " ".join(rng.choices(words, k=rng.randrange(40)))) for _ in range(60)]
    rows += rows[:3] + [("xx", "only", None), ("xx", "two", "12 34"), ("en", "none", ""), ("yy", "alone", "the")]
    docs = spark.createDataFrame([(*r, "t") for r in rows], "lang string, source string, text string, term string").repartition(3)
    assert sorted(map(tuple, source_audit.audit_sources(docs, top=4).collect())) == brute_force(rows, top=4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    data_dir = os.path.join(DATA_ROOT, folder)
    rows = [tuple(r.values()) for r in pq.read_table(f"{data_dir}/documents.parquet", columns=["lang", "source", "text"]).to_pylist()]
    assert sorted(map(tuple, source_audit.source_divergence(spark, data_dir).collect())) == brute_force(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_audit.audit_sources(docs).count() == 0
