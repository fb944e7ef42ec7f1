"""Feed streams across stops and restarts, and saved models that reload."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.plans import feed as feed_jobs
from riskloom.plans import models
from riskloom.streaming import feed as stream


def _split_feed(spark, data_dir, parts: int) -> str:
    """Copy the feed table into several files so a stream sees several micro-batches."""
    src = spark.read.parquet(f"{data_dir}/feed_records.parquet")
    out = tempfile.mkdtemp(prefix="feed-src-")
    ordered = src.withColumn("_b", F.ntile(parts).over(Window.orderBy("received_at", "seq")))
    for b in range(1, parts + 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{out}/part-{b:03d}")
    return out


def _stream(spark, src):
    return spark.readStream.schema(stream.FEED_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)


def test_ingest_survives_stop_and_restart(spark, small_dir):
    src = _split_feed(spark, small_dir, 4)
    root = tempfile.mkdtemp(prefix="feed-run-")
    stream.run_feed(spark, _stream(spark, src), root, max_batches=2)
    layout = stream.run_feed(spark, _stream(spark, src), root)
    got = stream.accepted(spark, layout)
    assert got.count() == got.select("seq").distinct().count()
    batch = stream.parse_records(stream.first_arrivals(spark.read.parquet(f"{small_dir}/feed_records.parquet")))
    want = batch.where(F.col("reason").isNull())
    assert sorted(r[0] for r in got.select("seq").collect()) == sorted(r[0] for r in want.select("seq").collect())
    first = {r["seq"]: r["received_at"] for r in want.select("seq", "received_at").collect()}
    assert all(first[r["seq"]] == r["received_at"] for r in got.select("seq", "received_at").collect())
    bad = stream.quarantined(spark, layout)
    assert bad is not None and bad.where(F.col("reason").isNull()).count() == 0


def test_cursor_reader_resumes(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/feed_records.parquet")
    root = tempfile.mkdtemp(prefix="cursor-")
    stream.read_by_cursor(spark, feed, root, span=40, max_batches=1)
    resumed = stream.read_by_cursor(spark, feed, root, span=40)
    full = stream.read_by_cursor(spark, feed, tempfile.mkdtemp(prefix="cursor-"), span=40)
    assert sorted(tuple(r) for r in resumed.collect()) == sorted(tuple(r) for r in full.collect())
    assert resumed.count() == feed.select("seq").distinct().count()


def test_saved_model_reloads_to_same_scores(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    first = models.train_or_load_model(spark, small_dir, path)
    again = models.train_or_load_model(spark, small_dir, path)
    a = {r["object_id"]: r["probability"] for r in first.collect()}
    b = {r["object_id"]: r["probability"] for r in again.collect()}
    assert a == b


def test_review_queue_ranks(spark, small_dir):
    q = feed_jobs.review_queue(spark, small_dir).collect()
    ranks = sorted(r["rank"] for r in q)
    assert ranks == list(range(1, len(q) + 1))
    ordered = sorted(q, key=lambda r: r["rank"])
    assert all((a["probability"], -a["seq"]) >= (b["probability"], -b["seq"]) for a, b in zip(ordered, ordered[1:]))
    assert all(r["org_label"] for r in q)


def test_lateness_profile_matches_plain_grouping(spark, small_dir):
    """Per-week delays from the ingested records equal a pandas grouping of the same records."""
    import pandas as pd

    from riskloom.plans import feed as feed_jobs

    records = feed_jobs.ingest_live_feed(spark, small_dir).select("received_at", "event_created").toPandas()
    got = feed_jobs.lateness_by_week(spark.createDataFrame(records)).toPandas()
    arrival = records["received_at"].astype("datetime64[ns]").astype("int64") / 1e9
    records["delay"] = (arrival - records["event_created"]) / 86400.0
    records["week"] = records["received_at"].dt.to_period("W-SUN").dt.start_time
    want = records.groupby("week").agg(records_n=("delay", "size"), timed=("delay", "count"),
                                       mean=("delay", "mean"), top=("delay", "max"))
    assert len(got) == len(want)
    for r, (week, w) in zip(got.itertuples(), want.iterrows()):
        assert pd.Timestamp(r.week_start) == week
        assert (r.records, r.timed) == (w.records_n, w.timed)
        assert abs(r.mean_delay_days - w["mean"]) < 1e-9 and abs(r.max_delay_days - w.top) < 1e-9
