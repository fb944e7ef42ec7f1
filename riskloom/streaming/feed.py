"""Structured Streaming jobs over the live feed of JSON listing records.

Every job reads the feed with ``readStream`` and processes micro-batches in
``foreachBatch``. Each batch writes its output to its own ``batch_id=N`` folder
with overwrite, so a batch re-run after a failure replaces its earlier attempt
instead of duplicating it; the checkpoint records which batches are done.

A batch never reads what earlier ones stored, so its cost depends on its own size alone.
Replays (the same ``seq`` again) are dropped inside a batch when it is written, and between
batches when the store is read: of all arrivals of a ``seq``, valid or not, the earliest
counts. So the rows do not depend on how the feed was dealt into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from riskloom.schema import FEED_RECORD_SCHEMA

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

_PARSE_SCHEMA = T.StructType(FEED_RECORD_SCHEMA.fields + [T.StructField("_corrupt", T.StringType())])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}

REASON_NOT_OBJECT = "not a JSON object"
REASON_MALFORMED = "malformed JSON or a field of the wrong type"
REASON_NO_ID = "missing object_id"


def feed_stream(spark: SparkSession, source_dir: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of files (Parquet) below ``source_dir``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _text_fields(schema: T.StructType) -> set[str]:
    """Names of the text fields of a record and of the records in its lists."""
    names = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            names |= _text_fields(f.dataType.elementType)
    return names


def parse_records(df: DataFrame) -> DataFrame:
    """Parse ``payload`` by the listing schema and attach a rejection ``reason``
    (null for a valid record). Epoch fields are doubles, so ``123.0`` parses.

    The typed parser turns a number or object in a text field into text and ignores what
    follows the first object, so the payload's own structure is checked as well."""
    parsed = df.withColumn("_r", F.from_json("payload", _PARSE_SCHEMA, _PARSE_OPTIONS))
    starts_obj = F.ltrim(F.col("payload")).startswith("{")
    # Parsers stop after the first value. In a list and as a field, at most one value parses both ways.
    in_list = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"r":'), "payload", F.lit("}")))
    shape = F.when(in_list.isNotNull(), F.schema_of_variant(as_field))
    mistyped = shape.rlike(rf"[<, ]`?(?:{'|'.join(sorted(_text_fields(FEED_RECORD_SCHEMA)))})`?: (?!STRING|VOID)")
    reason = (F.when(~F.coalesce(starts_obj, F.lit(False)), F.lit(REASON_NOT_OBJECT))
              .when(F.col("_r").isNull() | F.col("_r._corrupt").isNotNull() | shape.isNull() | mistyped,
                    F.lit(REASON_MALFORMED))
              .when(F.col("_r.object_id").isNull(), F.lit(REASON_NO_ID)))
    fields = [F.col(f"_r.{f.name}").alias(f.name) for f in FEED_RECORD_SCHEMA.fields]
    return parsed.select("seq", "received_at", "payload", reason.alias("reason"), *fields)


def first_arrivals(df: DataFrame) -> DataFrame:
    """Earliest arrival per ``seq``; ties go by a digest of the payload."""
    w = Window.partitionBy("seq").orderBy("received_at", F.md5("payload"))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


class FeedLayout:
    """Folders of one feed job: accepted records, quarantine, extra outputs, checkpoint."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.accepted = f"{self.root}/accepted"
        self.quarantine = f"{self.root}/quarantine"
        self.output = f"{self.root}/output"
        self.checkpoint = f"{self.root}/checkpoint"


def make_batch_handler(layout: FeedLayout, on_valid: Callable[[DataFrame], DataFrame] | None = None):
    """The ``foreachBatch`` function: parse the batch's first arrivals, quarantine invalid records,
    write accepted ones and the optional derived output, one row per record."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(first_arrivals(batch.select("seq", "received_at", "payload"))).persist()
        try:
            _write_batch(parsed.where(F.col("reason").isNull()).drop("reason"), layout.accepted, batch_id)
            _write_batch(parsed.where(F.col("reason").isNotNull()).select("seq", "received_at", "payload", "reason"),
                         layout.quarantine, batch_id)
            if on_valid is not None:
                records = batch.sparkSession.read.parquet(f"{layout.accepted}/batch_id={batch_id}").drop("payload")
                _write_batch(on_valid(records), layout.output, batch_id)
        finally:
            parsed.unpersist()

    return handle


def run_feed(spark: SparkSession, stream: DataFrame, root: str, on_valid=None,
             available_now: bool = True, max_batches: int | None = None) -> FeedLayout:
    """Run the feed job to the end of the available input (or for ``max_batches``
    micro-batches, to simulate a stop) and return its folders."""
    layout = FeedLayout(root)
    writer = (stream.writeStream.foreachBatch(make_batch_handler(layout, on_valid))
              .option("checkpointLocation", layout.checkpoint))
    if max_batches is None:
        q = writer.trigger(availableNow=True if available_now else None).start()
        q.awaitTermination()
    else:
        q = writer.trigger(processingTime="0 seconds").start()
        try:
            while q.isActive and (q.lastProgress is None or _batches_done(q) < max_batches):
                q.awaitTermination(0.2)
        finally:
            q.stop()
    if q.exception() is not None:
        raise q.exception()
    return layout


def _batches_done(q) -> int:
    return len([p for p in q.recentProgress if p.get("numInputRows", 0) > 0])


def arrivals(spark: SparkSession, layout: FeedLayout) -> DataFrame | None:
    """``seq, received_at, batch_id, valid`` of the first arrival of every ``seq``; None before any batch."""
    stores = [(_read_or_none(spark, path), valid) for path, valid in ((layout.accepted, True), (layout.quarantine, False))]
    rows = [df.select("seq", F.struct("received_at", F.md5("payload").alias("digest"), "batch_id", F.lit(valid).alias("valid")).alias("first"))
            for df, valid in stores if df is not None]
    if not rows:
        return None
    every = rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])
    return every.groupBy("seq").agg(F.min("first").alias("first")).select("seq", "first.received_at", "first.batch_id", "first.valid")


def _counting(spark: SparkSession, layout: FeedLayout, path: str, valid: bool = True) -> DataFrame | None:
    """Rows stored at ``path`` whose record is the first arrival of its ``seq``."""
    df = _read_or_none(spark, path)
    if df is None:
        return None
    first = arrivals(spark, layout).where(F.col("valid") == valid).select(F.col("seq").alias("_seq"), F.col("batch_id").alias("_batch"))
    return df.join(first, F.col("seq").eqNullSafe(F.col("_seq")) & (F.col("batch_id") == F.col("_batch")), "left_semi").drop("batch_id")


def accepted(spark: SparkSession, layout: FeedLayout) -> DataFrame:
    df = _counting(spark, layout, layout.accepted)
    return df.drop("payload") if df is not None else spark.createDataFrame(
        [], T.StructType(FEED_SCHEMA.fields[:2] + FEED_RECORD_SCHEMA.fields))


def quarantined(spark: SparkSession, layout: FeedLayout) -> DataFrame | None:
    return _counting(spark, layout, layout.quarantine, valid=False)


def output(spark: SparkSession, layout: FeedLayout) -> DataFrame | None:
    return _counting(spark, layout, layout.output)


def latest_status(spark: SparkSession, layout: FeedLayout) -> DataFrame:
    """Number of distinct records received so far, and the one whose first arrival is the latest."""
    status = arrivals(spark, layout).agg(
        F.count("seq").alias("received"), F.max(F.struct("received_at", "seq", "batch_id", "valid")).alias("latest"))
    stored = spark.read.parquet(layout.accepted).select("seq", "batch_id", "payload", F.lit(True).alias("valid")).unionByName(
        spark.read.parquet(layout.quarantine).select("seq", "batch_id", "payload", F.lit(False).alias("valid")))
    same = [stored[c].eqNullSafe(F.col(f"latest.{c}")) for c in ("seq", "batch_id", "valid")]
    return status.join(stored, same, "left").select(
        "received", F.col("latest.received_at").alias("latest_received_at"), F.col("latest.seq").alias("latest_seq"),
        F.col("payload").alias("latest_payload"))


# --------------------------------------------------------------------------- scoring

def probability_of_fraud(scored: DataFrame) -> DataFrame:
    return scored.withColumn("probability", vector_to_array("probability")[1])


def scorer(model, features: Callable[[DataFrame], DataFrame], keep=("seq", "object_id", "received_at"),
           threshold: float = 0.5):
    """A function from accepted records to the prediction-store rows."""

    def score(records: DataFrame) -> DataFrame:
        feats = features(records)
        scored = probability_of_fraud(model.transform(feats))
        return scored.select(*keep, "probability", (F.col("probability") >= F.lit(threshold)).alias("prediction"))

    return score


def verdict_columns(threshold: float) -> list:
    p = F.col("probability")
    verdict = F.when(p.isNull(), F.lit(None).cast("string")).when(p >= F.lit(threshold), F.lit("fraud")).otherwise(
        F.lit("not fraud"))
    return [F.lit(float(threshold)).alias("threshold"), p.alias("probability"), verdict.alias("verdict")]


def run_verdict_log(spark: SparkSession, scored: FeedLayout, root: str, threshold: float = 0.5) -> DataFrame:
    """Log each newly stored prediction with a verdict at ``threshold``; returns one row per record.

    The prediction store is read as a file stream, so its checkpoint tracks which stored files
    were logged. Predictions for later arrivals of a record are logged too, and left out on reading."""
    layout = FeedLayout(root)
    schema = spark.read.parquet(scored.output).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select("seq", F.col("batch_id").alias("stored_in"), "object_id", *verdict_columns(threshold)), layout.output, batch_id)

    stream = spark.readStream.schema(schema).parquet(scored.output)
    q = stream.writeStream.foreachBatch(handle).option("checkpointLocation", layout.checkpoint) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    first = arrivals(spark, scored).where("valid").select(F.col("seq").alias("_seq"), F.col("batch_id").alias("_batch"))
    log = spark.read.parquet(layout.output).drop("batch_id").dropDuplicates(["seq", "stored_in"])
    return log.join(first, F.col("seq").eqNullSafe(F.col("_seq")) & (F.col("stored_in") == F.col("_batch")), "left_semi").drop("stored_in")


# --------------------------------------------------------------------------- cursor reader

_CURSOR_SCHEMA = "cursor bigint"


def _load_cursor(spark: SparkSession, path: str, start: int) -> int:
    df = _read_or_none(spark, path)
    if df is None:
        return start
    row = df.agg(F.max("cursor")).collect()[0][0]
    return int(row) if row is not None else start


def _save_cursor(spark: SparkSession, path: str, cursor: int) -> None:
    spark.createDataFrame([(int(cursor),)], _CURSOR_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def read_by_cursor(spark: SparkSession, feed: DataFrame, root: str, start: int = 0, span: int = 1000,
                   max_batches: int | None = None) -> DataFrame:
    """Hand on feed records in ``seq`` order from a saved cursor, one seq range per batch.

    Each batch fetches ``seq`` in ``[c, c + span)`` starting at the first existing
    ``seq >= c`` (a filter that prunes Parquet row groups by their statistics), keeps
    the earliest arrival per ``seq``, writes the batch to its own folder, then saves
    the cursor as one past the largest ``seq`` fetched. After a stop, the loop resumes
    at the saved cursor; records below it are never handed on again.
    """
    root = root.rstrip("/")
    cursor_path = f"{root}/cursor"
    out = f"{root}/batches"
    cursor = _load_cursor(spark, cursor_path, start)
    done = 0
    while max_batches is None or done < max_batches:
        first = feed.where(F.col("seq") >= F.lit(cursor)).agg(F.min("seq")).collect()[0][0]
        if first is None:
            break
        page = feed.where((F.col("seq") >= F.lit(first)) & (F.col("seq") < F.lit(first + span)))
        page = first_arrivals(page.select("seq", "received_at", "payload"))
        page.write.mode("overwrite").parquet(f"{out}/from_seq={first}")
        last = spark.read.parquet(f"{out}/from_seq={first}").agg(F.max("seq")).collect()[0][0]
        cursor = (last if last is not None else first + span - 1) + 1
        _save_cursor(spark, cursor_path, cursor)
        done += 1
    try:
        return spark.read.parquet(out).drop("from_seq")
    except AnalysisException:
        return spark.createDataFrame([], FEED_SCHEMA)
