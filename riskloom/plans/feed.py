"""Live-feed jobs: ingest, status, cursor reading, per-record features, scoring,
the review queue and the verdict log.

The feed table is read as a file stream; every job writes below a fresh run folder
of the shared work directory, so reruns never mix outputs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import labels
from riskloom.operators.ranking import global_rank
from riskloom.plans.listings import fixed_indicator_columns, lifecycle_features
from riskloom.session import new_run_dir
from riskloom.sources.tables import distinct_listings, read_listings, read_table
from riskloom.streaming import feed as stream

FEED_TABLE = "feed_records"


def feed_source(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream, stored as one file or as a folder of part files."""
    return stream.feed_stream(spark, f"{data_dir.rstrip('/')}/{FEED_TABLE}.parquet*",
                              max_files_per_trigger=max_files_per_trigger)


def ingest_live_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parsed, de-replayed valid feed records (invalid ones go to the quarantine)."""
    layout = stream.run_feed(spark, feed_source(spark, data_dir), root or new_run_dir(spark, "feed_ingest"))
    return stream.accepted(spark, layout)


def lateness_by_week(records: DataFrame) -> DataFrame:
    """Per arrival week (Monday 00:00 UTC): records, records with a creation time, and
    the mean, largest and over-7/over-30-day shares of the delay in days between a
    listing's creation (``event_created``) and its arrival in the feed.

    Weeks are few, so every map task sends one partial row per week."""
    delay = (F.unix_micros("received_at") / F.lit(1e6) - F.col("event_created")) / F.lit(86400.0)
    rows = records.select(F.date_trunc("week", "received_at").alias("week_start"), delay.alias("_d"))
    return (rows.groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("records"), F.count("_d").alias("timed"),
                 F.avg("_d").alias("mean_delay_days"), F.max("_d").alias("max_delay_days"),
                 F.try_divide(F.count_if(F.col("_d") > 7), F.count("_d")).alias("share_over_7_days"),
                 F.try_divide(F.count_if(F.col("_d") > 30), F.count("_d")).alias("share_over_30_days"))
            .orderBy("week_start"))


def feed_lateness_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How late valid live records arrive, per arrival week: the feed is ingested as a
    stream (parsed, replays dropped, bad records quarantined) and the accepted records
    are profiled."""
    layout = stream.run_feed(spark, feed_source(spark, data_dir), root or new_run_dir(spark, "feed_lateness"))
    return lateness_by_week(stream.accepted(spark, layout))


def feed_status(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running status: distinct records received, latest first arrival and that record."""
    layout = stream.run_feed(spark, feed_source(spark, data_dir), root or new_run_dir(spark, "feed_status"))
    return stream.latest_status(spark, layout)


def nth_distinct_seq(feed: DataFrame, n: int) -> int | None:
    """The ``n``-th smallest distinct ``seq`` (or the largest, if there are fewer).

    The ``k`` smallest rows by ``seq`` come from a per-partition top-k merged in
    one small task (no shuffle of the table). They hold every distinct value below
    the ``n``-th distinct one, so the answer is exact once they show ``n`` distinct
    values; replays only make ``k`` double, and ``k`` never exceeds the table.
    """
    k = 2 * n
    while True:
        seqs = [r[0] for r in feed.select("seq").where(F.col("seq").isNotNull()).orderBy("seq").limit(k).collect()]
        distinct = sorted(set(seqs))
        if len(distinct) >= n or len(seqs) < k:
            return distinct[min(n, len(distinct)) - 1] if distinct else None
        k *= 2


def head_records(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` distinct sequence numbers, each with its earliest arrival.

    Only rows up to the ``n``-th distinct ``seq`` are read (a filter pushed into
    the scan), so the grouping sees about ``n`` rows whatever the feed's size.
    """
    feed = read_table(spark, data_dir, FEED_TABLE)
    bound = nth_distinct_seq(feed, n)
    if bound is None:
        return feed.select("seq", "received_at", "payload").limit(0)
    first = (feed.where(F.col("seq") <= F.lit(bound))
             .groupBy("seq").agg(F.min_by(F.struct("received_at", "payload"),
                                          F.struct("received_at", "payload")).alias("r")))
    return first.orderBy("seq").select("seq", "r.received_at", "r.payload")


def feed_cursor_reader(spark: SparkSession, data_dir: str, root: str | None = None, span: int = 1000) -> DataFrame:
    """Records handed on in ``seq`` order from a persisted cursor."""
    feed = read_table(spark, data_dir, FEED_TABLE)
    return stream.read_by_cursor(spark, feed, root or new_run_dir(spark, "feed_cursor"), start=0, span=span)


def stream_lifecycle_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-record lifecycle features of valid live records, computed on the stream."""

    def features(records: DataFrame) -> DataFrame:
        return lifecycle_features(records, keep=("seq",))

    layout = stream.run_feed(spark, feed_source(spark, data_dir), root or new_run_dir(spark, "feed_lifecycle"),
                             on_valid=features)
    return stream.output(spark, layout)


# --------------------------------------------------------------------------- record model

def record_features(df: DataFrame) -> DataFrame:
    """Features computable from one record: the fixed indicators as doubles, a missing
    or NaN value counting as 0 (forests reject NaN)."""
    cols = fixed_indicator_columns()
    keep = [c for c in ("seq", "received_at") if c in df.columns]

    def number(v):
        return F.coalesce(F.nanvl(v.cast("double"), F.lit(None).cast("double")), F.lit(0.0))

    return df.select(*keep, *[number(v).alias(k) if k != "object_id" else v.alias(k) for k, v in cols.items()])


def record_feature_names() -> list[str]:
    return [k for k in fixed_indicator_columns() if k != "object_id"]


def train_record_model(listings: DataFrame, path: str, num_trees: int = 60, seed: int = 42) -> PipelineModel:
    """Fit and save a forest on per-record features of labelled listings."""
    data = distinct_listings(listings.where(F.col("acct_type").isNotNull()))
    data = record_features(data).join(
        data.select("object_id", labels.in_family("acct_type").cast("double").alias("label")), "object_id")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=record_feature_names(), outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=8, seed=seed),
    ])
    model = pipeline.fit(data)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def score_live_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Score each valid live record with the saved listing model into the prediction store."""
    root = root or new_run_dir(spark, "feed_scores")
    model_path = f"{root}/model"
    train_record_model(read_listings(spark, data_dir), model_path)
    model = PipelineModel.load(model_path)
    score = stream.scorer(model, record_features)
    layout = stream.run_feed(spark, feed_source(spark, data_dir), f"{root}/stream", on_valid=score)
    return stream.output(spark, layout).select("seq", "object_id", "received_at", "probability", "prediction")


def review_queue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Scored live records ranked for review: most likely fraud first, then by seq."""
    root = root or new_run_dir(spark, "review_queue")
    store = score_live_feed(spark, data_dir, root)
    records = stream.accepted(spark, stream.FeedLayout(f"{root}/stream")).select("seq", "org_name", "name")
    joined = store.join(records, "seq", "left")
    ranked = global_rank(joined, [F.col("probability").desc_nulls_last(), F.col("seq").asc()], "rank")
    org = F.when(F.coalesce(F.length("org_name"), F.lit(0)) == 0, F.lit("Missing org name")).otherwise(F.col("org_name"))
    return ranked.select(F.col("rank").cast("int"), "seq", "object_id", org.alias("org_label"), "name", "probability")


def feed_verdict_log(spark: SparkSession, data_dir: str, root: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Each stored prediction logged once with its verdict at the threshold."""
    root = root or new_run_dir(spark, "feed_verdicts")
    score_live_feed(spark, data_dir, root)
    return stream.run_verdict_log(spark, stream.FeedLayout(f"{root}/stream"), f"{root}/verdicts", threshold)



HEAD_RECORDS_SQL = """
SELECT seq, arg_min(received_at, (received_at, payload)) AS received_at, arg_min(payload, (received_at, payload)) AS payload
FROM feed_records GROUP BY seq ORDER BY seq LIMIT 100
"""

FEED_STATUS_SQL = """
WITH f AS (SELECT seq, min(received_at) AS first_at, arg_min(payload, received_at) AS payload
           FROM feed_records GROUP BY seq)
SELECT count(*) AS received, max(first_at) AS latest_received_at, arg_max(seq, (first_at, seq)) AS latest_seq,
       arg_max(payload, (first_at, seq)) AS latest_payload
FROM f
"""

FEED_CURSOR_READER_SQL = """
SELECT seq, min(received_at) AS received_at, arg_min(payload, received_at) AS payload FROM feed_records GROUP BY seq
"""
