"""The fraud desk's jobs against plain Python over the same tables."""

import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.functions import html
from riskloom.plans import feed, monitoring


@pytest.fixture(scope="module")
def listings(spark, tiny_dir):
    rows = {}
    for r in spark.read.parquet(f"{tiny_dir}/listings.parquet").collect():
        rows.setdefault(r.object_id, r)
    return rows


@pytest.fixture(scope="module")
def live(spark, tiny_dir):
    df = feed.ingest_live_feed(spark, tiny_dir)
    return df.select("*", html.html_to_text("description").alias("visible")).collect()


def fraud(r):
    return "fraud" in (r.acct_type or "")


def test_payout_history(spark, tiny_dir, listings):
    for r in monitoring.payout_fraud_history(spark, tiny_dir).collect():
        payouts = listings[r.object_id].previous_payouts or []
        earlier = {p.event for p in payouts} - {None, r.object_id}
        known = {e for e in earlier if e in listings}
        bad = {e for e in known if fraud(listings[e])}
        amount = sum(p.amount or 0 for p in payouts if p.event in bad)
        assert (r.earlier_listings, r.known_listings, r.fraud_listings) == (len(earlier), len(known), len(bad))
        assert r.fraud_share == (len(bad) / len(known) if known else 0) and r.fraud_amount == pytest.approx(amount)


def test_domain_velocity(spark, tiny_dir, listings):
    times = defaultdict(list)
    for r in listings.values():
        if (r.email_domain or "").strip() and r.event_created is not None:
            times[r.email_domain.strip().lower()].append(r.event_created)
    rows = monitoring.domain_listing_velocity(spark, tiny_dir).collect()
    assert len(rows) == len(listings)
    for r in rows:
        t, domain = listings[r.object_id].event_created, (listings[r.object_id].email_domain or "").strip().lower()
        before = [x for x in times.get(domain, []) if t is not None and x < t]
        want = [None if t is None else sum(x >= t - d * 86400 for x in before) for d in (1, 7, 30)]
        assert [r.created_1d, r.created_7d, r.created_30d] == want
        assert r.hours_since_previous == (pytest.approx((t - max(before)) / 3600) if before else None)


def test_domain_velocity_of_crowded_days(spark, tmp_path):
    """Many listings of one domain within an hour take hardly longer than as many spread over years."""
    n, seconds = 30_000, {}
    for gap in (100_000.0, 0.125, 100_000.0):
        folder = tmp_path / str(len(seconds))
        spark.range(n).select(F.col("id").alias("object_id"), F.lit("a.test").alias("email_domain"), (F.col("id") * gap).alias("event_created")).write.mode(
            "overwrite").parquet(f"{folder}/listings.parquet")
        began = time.perf_counter()
        rows = monitoring.domain_listing_velocity(spark, str(folder)).collect()
        seconds[gap] = time.perf_counter() - began
        for r in rows:
            assert [r.created_1d, r.created_7d, r.created_30d] == [min(r.object_id, int(d * 86400 // gap)) for d in (1, 7, 30)]
    assert seconds[0.125] < 4 * seconds[100_000.0] + 3


def test_reposted_texts(spark, tiny_dir, listings, live):
    tidy = lambda text: re.sub(r"\s+", " ", (text or "").lower()).strip()
    rows = spark.read.parquet(f"{tiny_dir}/listings.parquet").select("object_id", html.html_to_text("description").alias("t")).distinct().collect()
    known = defaultdict(set)
    for r in rows:
        known[tidy(r.t)].add(r.object_id)
    found = {r.seq: r for r in monitoring.reposted_fraud_texts(spark, tiny_dir).collect()}
    assert len(found) == len(live)
    for r in live:
        same = known[tidy(r.visible)] - {r.object_id} if tidy(r.visible) else set()
        bad = {i for i in same if fraud(listings[i])}
        f = found[r.seq]
        assert (f.same_text, f.same_text_fraud, f.first_fraud_id) == (len(same), len(bad), min(bad, default=None))


def test_drift(spark, tiny_dir, listings, live):
    def missing(x):
        return x is None or x != x

    for r in monitoring.feed_drift(spark, tiny_dir).collect():
        sides = [[row[r.column_name] for row in rows] for rows in (listings.values(), live)]
        kept = [[x for x in side if not missing(x)] for side in sides]
        assert [r.listings_null_share, r.feed_null_share] == pytest.approx([1 - len(k) / len(s) for k, s in zip(kept, sides)])
        a, b = (Counter(k) for k in kept)
        if r.kind == "category":
            want = sum(abs(a[v] / len(kept[0]) - b[v] / len(kept[1])) for v in {*a, *b}) / 2
        else:
            want = max(abs(sum(y <= v for y in kept[0]) / len(kept[0]) - sum(y <= v for y in kept[1]) / len(kept[1])) for v in {*a, *b})
        assert r.distance == pytest.approx(want), r.column_name


def test_current_listings_in_any_order_of_batches(spark, tiny_dir, listings, live):
    rows = {r.object_id: r for r in monitoring.current_listings(spark, tiny_dir).collect()}
    versions = defaultdict(list)
    for r in live:
        versions[r.object_id].append((r.received_at, r.seq, r.gts))
    assert set(rows) == set(listings) | set(versions)
    for i, r in rows.items():
        newest = max(versions[i], key=lambda v: v[:2]) if versions[i] else (None, None, listings[i].gts)
        assert (r.received_at, r.seq, r.gts) == newest and r.versions == len(versions[i]) + (i in listings)
        assert r.acct_type == (listings[i].acct_type if i in listings else None)
    records = feed.ingest_live_feed(spark, tiny_dir)
    base = monitoring.exported_versions(spark.read.parquet(f"{tiny_dir}/listings.parquet").dropDuplicates(["object_id"]))
    first, second = records.where("seq % 2 = 0"), records.where("seq % 2 = 1")
    merged = []
    for batches in ((first, second), (second, first, second)):
        table = base
        for batch in batches:
            table = monitoring.merge_feed(table, batch)
        merged.append(sorted((r.object_id, r.seq or -1, tuple(r.seqs)) for r in table.select("object_id", "seq", "seqs").collect()))
    assert merged[0] == merged[1]
