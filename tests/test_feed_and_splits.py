import datetime
import json

from pyspark.sql import functions as F

from riskloom.operators import splits
from riskloom.plans import feed
from riskloom.streaming import feed as stream


def at(second):
    return datetime.datetime(2014, 1, 1, 0, 0, second)


def record(**fields):
    return json.dumps({"object_id": 1, "name": "n"} | fields)


def test_feed_stored_as_a_folder_gives_the_same_rows(spark, tiny_dir, tmp_path):
    whole = spark.read.parquet(f"{tiny_dir}/feed_records.parquet")
    whole.repartition(3).write.parquet(str(tmp_path / "feed_records.parquet"))
    one, many = (sorted(r.seq for r in feed.ingest_live_feed(spark, d).select("seq").collect()) for d in (tiny_dir, str(tmp_path)))
    assert one and one == many


def test_only_one_json_object_with_text_in_text_fields_is_valid(spark):
    # Payloads are made up; all but the first two are damaged on purpose.
    payloads = [record(), record(name=None, gts=1), record() + " tail", record() + record(), record(name=5), record(name={"a": 1}),
                record(previous_payouts=[{"name": 7}]), "[1]", "5", None, '{"object_id": 1', record(object_id=None)]
    rows = spark.createDataFrame([(i, at(0), p) for i, p in enumerate(payloads)], stream.FEED_SCHEMA)
    valid = {r.seq for r in stream.parse_records(rows).where("reason is null").collect()}
    assert valid == {0, 1}


def feed_results(spark, folder, batches):
    """All that a feed job stores, after the batches came one after another, with a verdict log kept beside it."""
    source, root = f"{folder}/source", f"{folder}/run"

    def score(records):
        return records.select("seq", "object_id", "received_at", (F.col("object_id") % 10 / 10).alias("probability"))

    for rows in batches:
        spark.createDataFrame(rows, stream.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        layout = stream.run_feed(spark, stream.feed_stream(spark, source), f"{root}/stream", on_valid=score)
        log = stream.run_verdict_log(spark, layout, f"{root}/verdicts")
    tables = {"accepted": stream.accepted(spark, layout).select("seq", "received_at", "object_id", "name"),
              "quarantined": stream.quarantined(spark, layout).select("seq", "received_at", "payload", "reason"),
              "scores": stream.output(spark, layout), "status": stream.latest_status(spark, layout), "log": log}
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in tables.items()}


def test_rows_do_not_depend_on_the_batches(spark, tmp_path):
    # Payloads are made up; "{" and "{}" are damaged on purpose.
    rows = [(1, at(30), record(object_id=4)), (1, at(10), record(object_id=4)), (2, at(5), record(object_id=17)), (2, at(40), record(object_id=17)),
            (3, at(20), record(object_id=8)), (3, at(6), "{"), (4, at(7), "{}"), (4, at(50), record(object_id=2)), (5, at(8), record(name="x")),
            (5, at(8), record(name="y")), (6, at(45), record(object_id=6)), (6, at(45), record(object_id=6))]
    dealt = [[rows], [rows[:6], rows[6:]], [rows[::2], rows[1::2]], [rows[k::5] for k in (3, 0, 4, 2, 1)]]
    first, *others = [feed_results(spark, tmp_path / str(i), batches) for i, batches in enumerate(dealt)]
    assert [(r[0], r[1], r[2]) for r in first["accepted"]] == [(1, at(10), 4), (2, at(5), 17), (5, at(8), 1), (6, at(45), 6)]
    assert [r[0] for r in first["quarantined"]] == [3, 4] and first["status"] == [(6, at(45), 6, record(object_id=6))]
    assert [(r[0], r[-1]) for r in first["log"]] == [(1, "not fraud"), (2, "fraud"), (5, "not fraud"), (6, "fraud")]
    assert all(other == first for other in others)


def test_rows_without_a_stratum_stay_and_draws_differ(spark):
    rows = [(i, None if i % 4 == 0 else i % 4, d) for i in range(400) for d in (1, 2)]
    df = spark.createDataFrame(rows, "id bigint, g int, d int")
    out = splits.exact_random_split(df, "id", 0.2, strata="g", draw="d", bucket_rows=50).collect()
    test = {d: {r.id for r in out if r.d == d and r.split == "test"} for d in (1, 2)}
    assert len(out) == 800
    assert all(sum(i % 4 == g for i in test[d]) == 20 for d in test for g in range(4))
    assert 4 <= len(test[1] & test[2]) <= 32
