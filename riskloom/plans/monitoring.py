"""Jobs for the fraud desk: earlier frauds behind a listing, mass posting, reposted texts,
drift of the live feed, and the merged table of current listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions import html, labels
from riskloom.plans.feed import ingest_live_feed
from riskloom.schema import FEED_RECORD_SCHEMA
from riskloom.session import new_run_dir
from riskloom.sources.tables import read_listings, read_table

DAY = 86_400
#: Days before a listing in which others of its domain are counted.
WINDOWS = (1, 7, 30)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def payout_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the earlier listings that a listing was paid for are known frauds, and the money.

    Payouts are first summed per listing and earlier listing, so a long history joins as few rows.
    """
    listings = read_listings(spark, data_dir).select("object_id", "acct_type", F.transform(
        "previous_payouts", lambda p: F.struct(p["event"].alias("event"), p["amount"].alias("amount"))).alias("payouts"))
    distinct = listings.where("object_id is not null").dropDuplicates(["object_id"])
    paid = distinct.select("object_id", F.explode_outer("payouts").alias("p")).select(
        "object_id", F.when(F.col("p.event") != F.col("object_id"), F.col("p.event")).alias("event"), "p.amount")
    known = distinct.select(F.col("object_id").alias("event"), labels.contains_value().alias("fraud"))
    each = paid.groupBy("object_id", "event").agg(F.sum("amount").alias("amount")).join(known, "event", "left")
    out = each.groupBy("object_id").agg(
        F.count("event").alias("earlier_listings"), F.count("fraud").alias("known_listings"),
        F.count_if("fraud").alias("fraud_listings"),
        F.coalesce(F.sum(F.when(F.col("fraud"), F.col("amount"))), F.lit(0.0)).alias("fraud_amount"))
    share = F.coalesce(F.try_divide("fraud_listings", "known_listings"), F.lit(0.0))
    return out.select("object_id", "earlier_listings", "known_listings", "fraud_listings", share.alias("fraud_share"), "fraud_amount")


def domain_listing_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that the same e-mail domain created in the 1, 7 and 30 days before each listing.

    Listings are counted per domain and instant, and time is cut into stretches of 30 days. A
    stretch also sees the one before, which is all it needs, so a hot domain spreads over tasks.
    """
    domain = F.lower(F.regexp_replace("email_domain", r"(?U)^\s+|\s+$", ""))
    rows = read_listings(spark, data_dir, distinct=True).select(
        "object_id", F.when(domain != "", domain).alias("domain"), F.col("event_created").alias("t"))
    created = _stored(rows.dropna().groupBy("domain", "t").agg(F.count("*").alias("n"))
                      .withColumn("stretch", F.floor(F.col("t") / (30 * DAY))), "created")
    seen = created.withColumn("own", F.lit(True)).unionByName(
        created.withColumn("stretch", F.col("stretch") + 1).withColumn("own", F.lit(False)))
    # Marks are put where the days before a listing begin. A count is then the difference of two running
    # sums, which takes no longer however many listings fall into those days.
    is_listing = F.col("days") == 0
    marks = seen.withColumn("days", F.explode(F.when(F.col("own"), F.array(*[F.lit(d) for d in (0, *WINDOWS)])).otherwise(F.array(F.lit(0)))))
    earlier = (Window.partitionBy("domain", "stretch").orderBy(F.col("t") - F.col("days") * DAY, F.desc("days"))
               .rowsBetween(Window.unboundedPreceding, -1))
    sums = marks.select("domain", "stretch", "t", "own", "days", F.coalesce(F.sum(F.when(is_listing, F.col("n"))).over(earlier), F.lit(0)).alias("before"),
                        F.max(F.when(is_listing, F.col("t"))).over(earlier).alias("previous")).where("own")

    def before(days: int) -> Column:
        return F.max(F.when(F.col("days") == days, F.col("before")))

    counted = sums.groupBy("domain", "stretch", "t").agg(
        F.max(F.when(is_listing, F.col("previous"))).alias("previous"), *[(before(0) - before(d)).alias(f"created_{d}d") for d in WINDOWS])
    # The listing before can be older than 30 days: the last one of the last stretch that has any.
    last = created.groupBy("domain", "stretch").agg(F.max("t").alias("last"))
    last = last.select("domain", "stretch", F.lag("last").over(Window.partitionBy("domain").orderBy("stretch")).alias("older"))
    found = _stored(counted.join(last, ["domain", "stretch"]).drop("stretch"), "velocity")
    hours = (F.col("t") - F.coalesce("previous", "older")) / 3600
    counts = [F.when(F.col("t").isNotNull(), F.coalesce(f"created_{d}d", F.lit(0))).alias(f"created_{d}d") for d in WINDOWS]
    return rows.join(found, ["domain", "t"], "left").select("object_id", *counts, hours.alias("hours_since_previous"))


def reposted_fraud_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live listings whose description repeats the text of known listings, and of known frauds."""
    def digest() -> Column:
        text = F.lower(html.clean_text(html.html_to_text("description")))
        return F.when(text != "", F.sha2(text, 256)).alias("text")

    known = _stored(read_listings(spark, data_dir).select("object_id", digest(), labels.contains_value().alias("fraud"))
                    .where("object_id is not null").dropDuplicates(["object_id"]), "known-texts")
    frauds = known.where("fraud and text is not null")
    first = frauds.groupBy("text").agg(F.min("object_id").alias("first"))
    second = frauds.join(first, "text").where("object_id > first").groupBy("text").agg(F.min("object_id").alias("second"))
    per_text = _stored(known.where("text is not null").groupBy("text").agg(F.count("*").alias("n"), F.count_if("fraud").alias("frauds"))
                       .join(first, "text", "left").join(second, "text", "left"), "texts")
    own = known.select("object_id", F.col("text").alias("own_text"), F.col("fraud").alias("own_fraud"))
    live = ingest_live_feed(spark, data_dir).select("seq", "object_id", digest())
    matched = live.join(per_text, "text", "left").join(own, "object_id", "left")
    itself = F.coalesce(F.col("text") == F.col("own_text"), F.lit(False))  # a record's own listing does not count
    fraud_itself = itself & F.coalesce("own_fraud", F.lit(False))
    return matched.select(
        "seq", "object_id", (F.coalesce("n", F.lit(0)) - itself.cast("bigint")).alias("same_text"),
        (F.coalesce("frauds", F.lit(0)) - fraud_itself.cast("bigint")).alias("same_text_fraud"),
        F.when(fraud_itself & (F.col("first") == F.col("object_id")), F.col("second")).otherwise(F.col("first")).alias("first_fraud_id"))


def column_drift(base: DataFrame, live: DataFrame, numeric: list[str], category: list[str], ranges: int = 64) -> DataFrame:
    """Share of missing values in both tables and the distance of the rest, per column.

    Numbers: the largest gap between the two cumulative shares. Categories: half the summed
    difference of shares. Values are counted first; numbers are then cumulated in ranges.
    """
    def counted(columns: list[str], kind: str) -> DataFrame:
        def long(df: DataFrame, side: int) -> DataFrame:
            cells = [F.struct(F.lit(c).alias("column_name"), (F.nanvl(F.col(c).cast("double"), F.lit(None)) if kind == "double" else F.col(c).cast("string")).alias("v"))
                     for c in columns]
            return df.select(F.inline(F.array(*cells)), F.lit(side).alias("side"))

        return _stored(long(base, 0).unionByName(long(live, 1)).groupBy("column_name", "v").agg(
            F.count_if(F.col("side") == 0).alias("a"), F.count_if(F.col("side") == 1).alias("b")), "value-counts")

    def shares(counts: DataFrame) -> DataFrame:
        missing = F.col("v").isNull()
        return counts.groupBy("column_name").agg(*[x for side, name in (("a", "listings"), ("b", "feed")) for x in (
            F.coalesce(F.try_divide(F.sum(F.when(missing, F.col(side)).otherwise(0)), F.sum(side)), F.lit(0.0)).alias(f"{name}_null_share"),
            F.sum(F.when(~missing, F.col(side))).alias(f"all_{side}"))])

    gap = F.abs(F.try_divide("a", "all_a") - F.try_divide("b", "all_b"))
    out = []
    if numeric:
        counts = counted(numeric, "double")
        bounds = counts.groupBy("column_name").agg(F.percentile_approx("v", [i / ranges for i in range(1, ranges)]).alias("bounds"))
        placed = counts.where("v is not null").join(bounds, "column_name").withColumn(
            "range", F.size(F.filter("bounds", lambda x: x < F.col("v")))).drop("bounds")
        lower = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        offsets = placed.groupBy("column_name", "range").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
            "column_name", "range", *[F.coalesce(F.sum(s).over(lower), F.lit(0)).alias(f"below_{s}") for s in "ab"])
        upto = Window.partitionBy("column_name", "range").orderBy("v")
        steps = placed.join(offsets, ["column_name", "range"]).select(
            "column_name", *[(F.col(f"below_{s}") + F.sum(s).over(upto)).alias(s) for s in "ab"])
        total = shares(counts)
        distance = steps.join(total, "column_name").groupBy("column_name").agg(F.max(gap).alias("distance"))
        out.append(total.join(distance, "column_name", "left").withColumn("kind", F.lit("numeric")))
    if category:
        counts = counted(category, "string")
        total = shares(counts)
        distance = counts.where("v is not null").join(total, "column_name").groupBy("column_name").agg((F.sum(gap) / 2).alias("distance"))
        out.append(total.join(distance, "column_name", "left").withColumn("kind", F.lit("category")))
    both = out[0] if len(out) == 1 else out[0].unionByName(out[1])
    return both.select("column_name", "kind", "listings_null_share", "feed_null_share", "distance")


def feed_drift(spark: SparkSession, data_dir: str, card_name: str = "listings") -> DataFrame:
    """How far each feature of the live feed has moved from the labelled listings."""
    roles: dict[str, set[str]] = {}
    for r in read_table(spark, data_dir, "card_roles").where(F.col("card_name") == card_name).collect():
        roles.setdefault(r["role"], set()).add(r["column_name"])
    base = read_listings(spark, data_dir, distinct=True)
    numeric = sorted(roles.get("numeric", set()))
    category = sorted((roles.get("binary", set()) | roles.get("categorical", set())) - set(numeric))
    if absent := [c for c in numeric + category if c not in base.columns]:
        raise ValueError(f"the card names columns that the listings lack: {absent}")
    if texts := [c for c in numeric if not isinstance(base.schema[c].dataType, NumericType)]:
        raise ValueError(f"the card calls these columns numeric: {texts}")
    return column_drift(base, ingest_live_feed(spark, data_dir), numeric, category)


# --------------------------------------------------------------------------- current listings

FIELDS = [f.name for f in FEED_RECORD_SCHEMA.fields if f.name != "object_id"]


def exported_versions(listings: DataFrame) -> DataFrame:
    """The labelled export as a table of current listings; ``seqs`` lists the feed records merged so far."""
    return listings.select("object_id", F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp").alias("received_at"),
                           F.array().cast("array<bigint>").alias("seqs"), F.lit(True).alias("exported"), "acct_type", *FIELDS)


def merge_feed(current: DataFrame, records: DataFrame) -> DataFrame:
    """``current`` with a batch of feed records merged in.

    Each listing keeps the version that arrived last. Merging batches in another order, or one
    of them twice, gives the same table, since every row knows the records it stands for.
    """
    batch = records.where("object_id is not null").select(
        "object_id", "seq", "received_at", F.array("seq").alias("seqs"), F.lit(False).alias("exported"),
        F.lit(None).cast("string").alias("acct_type"), *FIELDS)
    version = F.struct("seq", "received_at", *FIELDS)
    merged = current.unionByName(batch).groupBy("object_id").agg(
        F.max_by(version, F.struct("received_at", "seq")).alias("newest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seqs")))).alias("seqs"),
        F.max("exported").alias("exported"), F.max("acct_type").alias("acct_type"))
    return merged.select("object_id", "newest.seq", "newest.received_at", "seqs", "exported", "acct_type",
                         *[F.col(f"newest.{name}") for name in FIELDS])


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing once, in its newest version, with its label; the whole table is written."""
    merged = _stored(merge_feed(exported_versions(read_listings(spark, data_dir, distinct=True)), ingest_live_feed(spark, data_dir)),
                     "current-listings")
    return merged.select(
        "object_id", F.when(F.col("seq").isNull(), "export").otherwise("feed").alias("source"), "seq", "received_at",
        (F.size("seqs") + F.col("exported").cast("int")).cast("bigint").alias("versions"), "acct_type", "email_domain", "gts", "num_payouts")
