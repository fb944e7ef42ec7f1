"""Jobs over the listing table: loading and splitting, rollups, labels, flags and
feature tables. Each job takes ``(spark, data_dir)`` and returns a DataFrame.

Everything that can be computed inside one listing row is a projection (one
whole-stage-codegen stage, no shuffle). Only the few jobs that need whole-table
statistics (value frequencies, top domains, category sets) aggregate, and those
aggregates are partial on the map side.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import arrays, flags, html, labels, temporal
from riskloom.functions.hashing import split_by_crc32, split_by_crc32_sql
from riskloom.operators import encoders, rollups
from riskloom.operators.evaluation import binary_metrics
from riskloom.schema import EPOCH_FIELDS, FRACTIONAL_TYPES, INTEGRAL_TYPES
from riskloom.session import new_run_dir
from riskloom.sources.tables import distinct_listings, read_listings, read_table, require_rows

TEST_RATIO = 0.2
HOLDOUT_RATIO = 0.1


# --------------------------------------------------------------------------- splits

def split_listings(listings: DataFrame, test_ratio: float = TEST_RATIO, holdout_ratio: float = HOLDOUT_RATIO) -> DataFrame:
    """Distinct listings with a ``split`` column from the CRC-32 id hash."""
    return distinct_listings(listings).withColumn("split", split_by_crc32("object_id", test_ratio, holdout_ratio))


def write_splits(df: DataFrame, out_dir: str, fmt: str = "parquet") -> str:
    """Write one folder per split (``split=train`` ...), all columns kept."""
    writer = df.write.mode("overwrite").partitionBy("split")
    if fmt == "parquet":
        writer.parquet(out_dir)
    elif fmt == "json":
        writer.json(out_dir)
    else:
        raise ValueError(f"unsupported split format {fmt!r}")
    return out_dir


def load_split_listings(spark: SparkSession, data_dir: str, test_ratio: float = TEST_RATIO,
                        holdout_ratio: float = HOLDOUT_RATIO, out_dir: str | None = None) -> DataFrame:
    """Validate, split by id hash and write the splits; returns the written rows
    (every source column except the label ``acct_type``, plus ``split``)."""
    raw = require_rows(read_listings(spark, data_dir), "listings")
    split = split_listings(raw, test_ratio, holdout_ratio)
    out_dir = out_dir or new_run_dir(spark, "listing_splits")
    write_splits(split, out_dir)
    back = spark.read.parquet(out_dir)
    cols = [c for c in raw.columns if c != "acct_type"]
    return back.select(*cols, "split")


def split_fraud_summary(spark: SparkSession, data_dir: str, test_ratio: float = TEST_RATIO,
                        holdout_ratio: float = HOLDOUT_RATIO) -> DataFrame:
    """Per (split, fraud): listings, mean payout count, mean weighted cost, mean fraction sold."""
    df = split_listings(read_listings(spark, data_dir), test_ratio, holdout_ratio)
    per = df.select(
        "split",
        labels.in_family("acct_type").alias("fraud"),
        arrays.array_count(arrays.field_values("previous_payouts", "amount")).alias("payout_count"),
        arrays.weighted_cost("ticket_types").alias("weighted_cost"),
        arrays.fraction_sold("ticket_types").alias("fraction_sold"),
    )
    return (per.groupBy("split", "fraud")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.avg("payout_count").alias("mean_payout_count"),
                 F.avg("weighted_cost").alias("mean_weighted_cost"),
                 F.avg("fraction_sold").alias("mean_fraction_sold"))
            .orderBy("split", "fraud"))


# --------------------------------------------------------------------------- rollups

def enriched_table(listings: DataFrame) -> DataFrame:
    """One row per listing id with payout and ticket rollups (no explode, no join).

    Rollups are computed in each row before repeated listings are dropped, so the
    de-duplicating shuffle moves the rollup numbers, not the payout and tier lists.
    """
    return distinct_listings(rollups.with_rollups(listings).select("object_id", *rollups.ROLLUP_COLUMNS))


def enriched_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the enriched listing table, write it as Parquet for later jobs, return it."""
    out_dir = out_dir or new_run_dir(spark, "enriched_listings")
    enriched_table(read_listings(spark, data_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def payout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payout of every distinct listing, with its parent id."""
    return rollups.explode_children(read_listings(spark, data_dir, distinct=True), "previous_payouts",
                                    rollups.PAYOUT_FIELDS)


def ticket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticket tier of every distinct listing, with its parent id."""
    return rollups.explode_children(read_listings(spark, data_dir, distinct=True), "ticket_types",
                                    rollups.TICKET_FIELDS)


def concat_tier_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tier lists of all listing rows concatenated, without parent keys."""
    return rollups.explode_children(read_listings(spark, data_dir), "ticket_types", rollups.TICKET_FIELDS, parent=None)


def listing_list_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics inside each listing's payout and tier lists, per listing row."""
    df = read_listings(spark, data_dir)
    cols = {"mean_payout_amount": arrays.mean_amount_with_nulls_as_zero("previous_payouts")}
    cols.update(arrays.ticket_list_stats("ticket_types"))
    cols["blank_address_share"] = arrays.blank_share("previous_payouts", "address")
    return df.select("object_id", *[v.alias(k) for k, v in cols.items()])


def user_payout_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payout history rolled up per paying user across all distinct listings."""
    return rollups.user_payout_rollup(payout_rows(spark, data_dir))


def domain_key(col: str = "email_domain") -> Column:
    """E-mail domain lower-cased with surrounding white space removed (null stays null)."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def listing_risk_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate, listing count, payout and gross-sales totals per e-mail domain.

    Each row is reduced to a few numbers first, so dropping repeated listings
    shuffles only those (by listing id, which spreads evenly); every figure per domain is then a sum or count, so each map task sends
    one partial row per domain and a domain holding a tenth of all listings costs
    no more than any other.
    """
    df = distinct_listings(read_listings(spark, data_dir).select(
        "object_id",
        domain_key().alias("domain_key"),
        F.col("acct_type").isNotNull().alias("_labelled"),
        labels.contains_value("acct_type").alias("_fraud"),
        F.coalesce(arrays.array_sum(arrays.field_values("previous_payouts", "amount")), F.lit(0.0)).alias("_paid"),
        F.col("gts")))
    return df.groupBy("domain_key").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if("_labelled").alias("labelled"),
        F.count_if("_fraud").alias("fraud_listings"),
        F.try_divide(F.count_if("_fraud"), F.count_if("_labelled")).alias("fraud_rate"),
        F.sum("_paid").alias("payout_total"),
        F.coalesce(F.sum("gts"), F.lit(0.0)).alias("gts_total"))


def domain_listing_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids per normalised e-mail domain, ascending, repeats kept."""
    key = domain_key()
    df = read_listings(spark, data_dir).select("email_domain", "object_id")
    grouped = rollups.group_elements(df, key, "object_id", "object_id", key_name="domain_key")
    return grouped.select("domain_key", F.size("object_ids").cast("bigint").alias("n"), "object_ids")


#: The example spec: column -> aggregate names (one column is deliberately absent).
DEFAULT_SPEC = {
    "gts": ["sum", "mean", "max"],
    "num_order": ["sum", "min"],
    "user_age": ["mean", "median"],
    "no_such_column": ["sum"],
}


def aggregate_by_spec(spark: SparkSession, data_dir: str, key: str = "currency", spec: dict | None = None) -> DataFrame:
    """Group listings by ``key`` and apply a column-to-functions spec."""
    df = read_listings(spark, data_dir)
    with warnings.catch_warnings():
        warnings.simplefilter("default")
        out = rollups.aggregate_by_spec(df, key, spec or DEFAULT_SPEC)
    return out


# --------------------------------------------------------------------------- labels and flags

def fraud_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four label definitions side by side, one row per listing row."""
    df = read_listings(spark, data_dir)
    return df.select("object_id", "acct_type",
                     labels.label_not_value("acct_type").alias("label_not_premium"),
                     labels.in_family("acct_type").alias("in_fraud_family"),
                     labels.fraud_prefix("acct_type").alias("fraud_prefix"),
                     labels.contains_value("acct_type").alias("contains_fraud"))


def presence_flags(df: DataFrame) -> DataFrame:
    return df.select(
        "object_id",
        flags.flag_not_value("payout_type", "").alias("payout_type_set"),
        flags.replace_sentinel("venue_name").alias("venue_name_clean"),
        flags.flag_mismatch("country", "venue_country").alias("country_mismatch"),
        flags.flag_blank("country").alias("country_blank"),
        flags.flag_truthy("org_name").alias("has_org_name"),
        flags.flag_truthy("org_desc").alias("has_org_desc"),
        flags.flag_truthy("payee_name").alias("has_payee"),
        arrays.list_size("previous_payouts").alias("num_previous_payouts"),
        arrays.is_empty_list("previous_payouts").alias("payouts_empty"),
        arrays.is_empty_list("ticket_types").alias("tickets_empty"),
    )


def listing_presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence_flags(read_listings(spark, data_dir))


CURRENCIES = ["AUD", "CAD", "EUR", "GBP", "NZD", "USD"]
COUNTRIES = ["US", "GB", "CA", "AU", "NZ", "IE"]


def value_indicator_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir)
    cols = {}
    cols.update(flags.value_indicators("currency", CURRENCIES))
    cols.update(flags.value_indicators("country", COUNTRIES))
    return df.select("object_id", *[v.alias(k) for k, v in cols.items()])


ABSENT_VALUES = {"org_facebook": [0], "org_twitter": [0], "payee_name": [""], "venue_state": [""]}


def flag_present_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir).select("object_id", *ABSENT_VALUES)
    return flags.flag_present(df, ABSENT_VALUES)


def frequent_value_flags(spark: SparkSession, data_dir: str,
                         thresholds: dict[str, int] | None = None) -> DataFrame:
    """0 when a value occurs at most ``threshold`` times in the whole table, else 1; null gives 1.

    Value counts are a partial-aggregated group-by. They are written, so that joining them
    back is a join of two plain tables: adaptive execution broadcasts the counts if they are
    small, and else splits the rows of a hot value over several tasks.
    """
    thresholds = thresholds or {"email_domain": 50, "venue_state": 20}
    df = read_listings(spark, data_dir).select("object_id", *thresholds)
    out = df
    for col, limit in thresholds.items():
        counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(f"_{col}_n"))
        path = new_run_dir(spark, f"counts-{col}")
        counts.write.parquet(path)
        out = out.join(spark.read.parquet(path), col, "left")
    return out.select("object_id", *[
        F.when(F.col(c).isNull() | (F.col(f"_{c}_n") > F.lit(t)), F.lit(1)).otherwise(F.lit(0)).alias(f"{c}_frequent")
        for c, t in thresholds.items()])


def top_domain_buckets(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    df = read_listings(spark, data_dir)
    top = encoders.top_k_values(df, "email_domain", k)
    return df.select("object_id", "email_domain", encoders.bucket_top_k("email_domain", top).alias("domain_bucket"))


def fill_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and NaN to -999 (integers), -999.0 (floats) or 'None' (text); lists dropped."""
    df = read_listings(spark, data_dir)
    scalar = [f for f in df.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    out = df.select(*[f.name for f in scalar])
    ints = [f.name for f in scalar if isinstance(f.dataType, INTEGRAL_TYPES)]
    floats = [f.name for f in scalar if isinstance(f.dataType, FRACTIONAL_TYPES)]
    texts = [f.name for f in scalar if isinstance(f.dataType, T.StringType)]
    return out.na.fill(-999, ints).na.fill(-999.0, floats).na.fill("None", texts)


def encode_ordinal(spark: SparkSession, data_dir: str, columns=("payout_type", "currency")) -> DataFrame:
    df = read_listings(spark, data_dir)
    cats = {c: encoders.fit_categories(df, c) for c in columns}
    return df.select("object_id", *[encoders.ordinal_code(c, cats[c]).alias(f"{c}_n") for c in columns])


# --------------------------------------------------------------------------- time

def listing_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir)
    cols = []
    for field, stem in EPOCH_FIELDS.items():
        cols.append(temporal.epoch_to_timestamp(field).alias(f"{field}_ts"))
        for name, c in temporal.date_time_parts(field, stem).items():
            cols.append(c.alias(name))
    return df.select("object_id", *cols)


def lag_columns() -> dict:
    cols = temporal.lifecycle_lags()
    cols["sale_duration_neg"] = flags.flag_predicate("sale_duration", lambda c: c < 0)
    return cols


def lifecycle_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir)
    return df.select("object_id", *[v.alias(k) for k, v in lag_columns().items()])


REFERENCE_EPOCH = 1388534400.0  # 2014-01-01 00:00:00 UTC


def account_age_at_reference(spark: SparkSession, data_dir: str, reference: float = REFERENCE_EPOCH,
                             columns=("user_created", "event_created", "event_published")) -> DataFrame:
    df = read_listings(spark, data_dir).select("object_id", *columns)
    return df.withColumns(temporal.elapsed_since(reference, list(columns)))


# --------------------------------------------------------------------------- HTML

def description_text(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir, distinct=True)
    return df.select("object_id", html.html_to_text("description").alias("description_text"),
                     html.html_to_text("org_desc").alias("org_desc_text"))


def text_measures(df: DataFrame) -> dict:
    return {
        "desc_link_count": html.link_count("description"),
        "org_link_count": html.link_count("org_desc"),
        "venue_name_length": F.coalesce(F.length("venue_name"), F.lit(0)).cast("int"),
        "org_name_length": F.coalesce(F.length("org_name"), F.lit(0)).cast("int"),
        "description_length": F.coalesce(F.length("description"), F.lit(0)).cast("int"),
    }


def description_link_count(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir)
    return df.select("object_id", *[v.alias(k) for k, v in text_measures(df).items()])


def dominant_span_style(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir, distinct=True)
    styles = df.select("object_id", "description", html.span_styles("description").alias("_styles"))
    return styles.select("object_id", html.most_common_first_seen(F.col("_styles")).alias("font"),
                         html.link_count("description").alias("link_count"))


def letters_only_text(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir, distinct=True)
    return df.select("object_id", html.letters_only(html.html_to_text("description")).alias("letters"))


def nonblank_description_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir)
    out = df.select("object_id", html.html_to_text("description").alias("text"),
                    labels.label_not_value("acct_type").alias("label"))
    return out.where(F.col("text") != F.lit(""))


# --------------------------------------------------------------------------- dataset card

class CardError(ValueError):
    """A dataset card that does not fit the table."""


SELECTED_ROLES = ("numeric", "binary", "categorical", "datetime", "geospatial")


def apply_card(df: DataFrame, roles: list[tuple[str, str]]) -> DataFrame:
    """Select the id, the target (as ``label``) and the feature columns named by a card.

    ``roles`` holds ``(column, role)`` pairs. The id and target roles must name one
    column each; every named column must exist in ``df``.
    """
    present = set(df.columns)
    for column, _ in roles:
        if column not in present:
            raise CardError(f"card names column {column!r}, which the table lacks")
    by_role: dict[str, list[str]] = {}
    for column, role in roles:
        by_role.setdefault(role, []).append(column)
    for required in ("id", "target"):
        named = sorted(set(by_role.get(required, [])))
        if len(named) != 1:
            raise CardError(f"card must name exactly one {required} column, got {named}")
    id_col, target = by_role["id"][0], by_role["target"][0]
    dropped = set(by_role.get("drop", []))
    wanted = {c for r in SELECTED_ROLES for c in by_role.get(r, [])} - dropped - {id_col, target}
    features = [c for c in df.columns if c in wanted]
    return df.select(id_col, F.col(target).alias("label"), *features)


def select_with_card(spark: SparkSession, data_dir: str, card_name: str = "listings") -> DataFrame:
    card = read_table(spark, data_dir, "card_roles").where(F.col("card_name") == card_name)
    roles = [(r["column_name"], r["role"]) for r in card.select("column_name", "role").collect()]
    if not roles:
        raise CardError(f"no card named {card_name!r}")
    return apply_card(read_listings(spark, data_dir), roles)


# --------------------------------------------------------------------------- metrics of a fixed rule

def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the rule "payout type blank or no payouts" per split."""
    df = distinct_listings(read_listings(spark, data_dir).where(F.col("acct_type").isNotNull()))
    scored = df.select(
        split_by_crc32("object_id", TEST_RATIO, 0.0).alias("split"),
        labels.contains_value("acct_type").alias("actual"),
        (F.coalesce(F.col("payout_type") == "", F.lit(False))
         | F.coalesce(F.col("num_payouts") == 0, F.lit(False))).alias("predicted"))
    return (binary_metrics(scored, "actual", "predicted", ["split"])
            .select("split", "rows", "accuracy", "recall", "precision", "false_negative_rate", "auc")
            .orderBy("split"))


# --------------------------------------------------------------------------- feature tables

def lifecycle_features(df: DataFrame, keep: tuple = ()) -> DataFrame:
    """Lags, lengths, payout mean, tier statistics and presence flags from one record;
    categorical codes as text; raw text, HTML and list columns dropped. Row-local,
    so it runs unchanged on a stream."""
    lags = temporal.lifecycle_lags()
    measures = text_measures(df)
    derived = {
        **lags,
        "venue_name_length": measures["venue_name_length"],
        "org_name_length": measures["org_name_length"],
        "description_length": measures["description_length"],
        "mean_payout_amount": arrays.mean_amount_with_nulls_as_zero("previous_payouts"),
        **arrays.ticket_list_stats("ticket_types"),
        "has_org_name": flags.flag_truthy("org_name"),
        "has_org_desc": flags.flag_truthy("org_desc"),
        "has_payee": flags.flag_truthy("payee_name"),
        "channels": F.col("channels").cast("string"),
        "delivery_method": F.col("delivery_method").cast("string"),
        "user_type": F.col("user_type").cast("string"),
    }
    keep_raw = [c for c in ("body_length", "fb_published", "gts", "has_analytics", "has_header", "has_logo",
                            "name_length", "num_order", "num_payouts", "org_facebook", "org_twitter",
                            "sale_duration", "sale_duration2", "show_map", "user_age") if c in df.columns]
    return df.select(*keep, "object_id", *[v.alias(k) for k, v in derived.items()], *keep_raw)


def features_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle_features(read_listings(spark, data_dir))


def features_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir, distinct=True)
    p = arrays.payout_rollups("previous_payouts", "payout")
    t = arrays.ticket_rollups("ticket_types", "ticket")
    return df.select(
        "object_id",
        flags.flag_predicate("sale_duration", lambda c: c < 0).alias("sale_duration_neg"),
        F.coalesce(F.col("country"), F.lit("")).alias("country"),
        F.coalesce(F.nanvl("delivery_method", F.lit(None)), F.lit(4.0)).alias("delivery_method"),
        F.coalesce(F.nanvl("has_header", F.lit(None)), F.lit(2.0)).alias("has_header"),
        F.coalesce(F.nanvl("org_facebook", F.lit(None)), F.lit(0.0)).alias("org_facebook"),
        F.coalesce(F.nanvl("org_twitter", F.lit(None)), F.lit(0.0)).alias("org_twitter"),
        F.coalesce(F.nanvl("sale_duration", F.lit(None)), F.lit(0.0)).alias("sale_duration"),
        labels.contains_value("acct_type").alias("fraud"),
        labels.label_not_value("acct_type").alias("label_not_premium"),
        temporal.epoch_to_date("event_created").alias("event_created_date"),
        temporal.epoch_to_date("user_created").alias("user_create_date"),
        arrays.is_empty_list("ticket_types").alias("ticket_types_empty"),
        arrays.is_empty_list("previous_payouts").alias("previous_payouts_empty"),
        p["payout_amt_count"].alias("payout_amt_count"),
        t["ticket_total_sold"].alias("ticket_total_sold"),
    )


def text_rollup_features(df: DataFrame) -> DataFrame:
    """Rollups, link counts and cleaned description and organiser text per listing."""
    out = rollups.with_rollups(df)
    return out.select(
        "object_id", *rollups.ROLLUP_COLUMNS,
        html.link_count("description").alias("desc_link_count"),
        html.link_count("org_desc").alias("org_link_count"),
        html.clean_text(html.html_to_text("description")).alias("clean_description"),
        html.clean_text(html.html_to_text("org_desc")).alias("clean_org"),
    )


def features_text_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_rollup_features(read_listings(spark, data_dir, distinct=True))


# Fixed indicator levels of the tabular fraud model.
FIXED_COUNTRY_FLAGS = [("is_us", "US"), ("is_gb", "GB"), ("is_ca", "CA"), ("is_au", "AU"), ("is_nz", "NZ"),
                       ("is_blank", "")]
# The twenty e-mail domains that get their own flag, in alphabetical order.
FIXED_EMAIL_DOMAINS = [
    "aol.com", "claytonislandtours.com", "comcast.net", "generalassemb.ly", "gmail.com",
    "greatworldadventures.com", "hotmail.co.uk", "hotmail.com", "improvboston.com", "kineticevents.com",
    "lidf.co.uk", "live.com", "live.fr", "me.com", "racetonowhere.com",
    "sippingnpainting.com", "yahoo.ca", "yahoo.co.uk", "yahoo.com", "ymail.com",
]
FIXED_DELIVERY_METHODS = [0.0, 1.0]
FIXED_CHANNELS = [0, 4, 5, 6, 8, 9, 10, 11, 12, 13]
FIXED_USER_TYPES = [1, 2, 3, 4, 5]


def _domain_flag_name(domain: str) -> str:
    return "domain_" + domain.replace(".", "_")


def fixed_indicator_columns() -> dict:
    """The 67 fixed indicator columns (object_id first). Stateless, so it runs on a stream."""
    c = F.col
    cols = {
        "object_id": c("object_id"),
        "fb_published": c("fb_published"),
        "has_analytics": c("has_analytics"),
        "has_header": F.coalesce(F.nanvl("has_header", F.lit(None)), F.lit(0.0)),
        "has_logo": c("has_logo"),
        "num_order": c("num_order"),
        "show_map": c("show_map"),
        "user_age": c("user_age"),
        "has_venue_address": flags.flag_not_value("venue_address", ""),
        "has_venue_name": flags.flag_not_value("venue_name", ""),
        "has_payee_name": flags.flag_not_value("payee_name", ""),
        "gts_bin": flags.flag_not_value("gts", 0.0),
        "body_length_bin": flags.flag_not_value("body_length", 0),
        "num_payouts_bin": flags.flag_not_value("num_payouts", 0),
        "name_length_bin": flags.flag_predicate("name_length", lambda x: x < 18),
        "sale_duration_bin": flags.flag_predicate("sale_duration2", lambda x: (x < 10) | (x == 40)),
        "mismatch_country": flags.flag_mismatch("country", "venue_country"),
    }
    for name, value in FIXED_COUNTRY_FLAGS:
        cols[name] = c("country").eqNullSafe(F.lit(value))
    for domain in FIXED_EMAIL_DOMAINS:
        cols[_domain_flag_name(domain)] = c("email_domain").eqNullSafe(F.lit(domain))
    for m in FIXED_DELIVERY_METHODS:
        cols[f"delivery_method_{int(m)}"] = c("delivery_method").eqNullSafe(F.lit(m))
    for ch in FIXED_CHANNELS:
        cols[f"channel_{ch}"] = c("channels").eqNullSafe(F.lit(ch))
    for cur in CURRENCIES:
        cols[f"currency_{cur}"] = c("currency").eqNullSafe(F.lit(cur))
    for ut in FIXED_USER_TYPES:
        cols[f"user_type_{ut}"] = c("user_type").eqNullSafe(F.lit(ut))
    cols["prop_has_address"] = arrays.blank_share("previous_payouts", "address")
    return cols


def fixed_indicator_features(df: DataFrame, with_label: bool = False) -> DataFrame:
    cols = [v.alias(k) for k, v in fixed_indicator_columns().items()]
    if with_label:
        cols.append(labels.in_family("acct_type").alias("fraud"))
    return df.select(*cols)


def features_fixed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed indicator table for each listing row, with the fraud-family label."""
    return fixed_indicator_features(read_listings(spark, data_dir), with_label=True)


# --------------------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what some jobs return, over the tables registered as
# views under their names; the tests compare the jobs with them.

DISTINCT_LISTINGS_SQL = "SELECT DISTINCT ON (object_id) * FROM listings WHERE object_id IS NOT NULL"

SPLIT_FRAUD_SUMMARY_SQL = f"""
WITH l AS ({DISTINCT_LISTINGS_SQL}),
per AS (
  SELECT {split_by_crc32_sql('object_id', 0.2, 0.1)} AS split,
         COALESCE(acct_type IN ('fraudster', 'fraudster_event', 'fraudster_att', 'spammer_limited',
                  'spammer_noinvite', 'spammer_web', 'spammer', 'spammer_warn', 'tos_warn', 'tos_lock',
                  'locked'), false) AS fraud,
         COALESCE((SELECT count(p.amount) FROM (SELECT unnest(previous_payouts) AS p)), 0) AS payout_count,
         COALESCE((SELECT sum(t.cost * t.quantity_sold) / NULLIF(sum(t.quantity_sold), 0)
                   FROM (SELECT unnest(ticket_types) AS t)), 0) AS weighted_cost,
         COALESCE((SELECT sum(t.quantity_sold)::DOUBLE / NULLIF(sum(t.quantity_total), 0)
                   FROM (SELECT unnest(ticket_types) AS t)), 0) AS fraction_sold
  FROM l)
SELECT split, fraud, count(*) AS listings, avg(payout_count) AS mean_payout_count,
       avg(weighted_cost) AS mean_weighted_cost, avg(fraction_sold) AS mean_fraction_sold
FROM per GROUP BY split, fraud
"""

ENRICHED_LISTINGS_SQL = f"""
WITH l AS ({DISTINCT_LISTINGS_SQL}),
p AS (SELECT object_id, unnest(previous_payouts) AS p FROM l),
pa AS (SELECT object_id, sum(p.amount) AS s, min(p.amount) AS mn, max(p.amount) AS mx, avg(p.amount) AS av,
              count(p.amount) AS n, stddev_samp(p.amount) AS sd, count(DISTINCT p.country) AS nc,
              count(DISTINCT p.state) AS ns, min(p.created) AS c0, max(p.created) AS c1
       FROM p GROUP BY object_id),
t AS (SELECT object_id, unnest(ticket_types) AS t FROM l),
ta AS (SELECT object_id, sum(t.quantity_sold) AS sold, min(t.cost) AS mn, median(t.cost) AS md, max(t.cost) AS mx,
              avg(t.cost) AS av, stddev_samp(t.cost) AS sd, count(t.cost) AS opts,
              count(DISTINCT t.event_id) AS ev, sum(t.cost * t.quantity_sold) AS wnum,
              sum(t.quantity_total) AS total
       FROM t GROUP BY object_id)
SELECT l.object_id,
       COALESCE(pa.s, 0) AS payout_amt_sum, COALESCE(pa.mn, 0) AS payout_amt_min, COALESCE(pa.mx, 0) AS payout_amt_max,
       COALESCE(pa.av, 0) AS payout_amt_mean, COALESCE(pa.n, 0) AS payout_amt_count,
       COALESCE(pa.sd, 0) AS payout_amt_std, COALESCE(pa.nc, 0) AS payout_country_count,
       COALESCE(pa.ns, 0) AS payout_state_count, pa.c0 AS payout_created_min, pa.c1 AS payout_created_max,
       COALESCE(ta.sold, 0) AS ticket_total_sold, COALESCE(ta.mn, 0) AS ticket_cost_min,
       COALESCE(ta.md, 0) AS ticket_cost_median, COALESCE(ta.mx, 0) AS ticket_cost_max,
       COALESCE(ta.av, 0) AS ticket_cost_mean, COALESCE(ta.sd, 0) AS ticket_cost_std,
       COALESCE(ta.opts, 0) AS ticket_options, COALESCE(ta.ev, 0) AS ticket_unique_events,
       COALESCE(ta.wnum / NULLIF(ta.sold, 0), 0) AS weighted_cost,
       COALESCE(ta.sold::DOUBLE / NULLIF(ta.total, 0), 0) AS fraction_sold
FROM l LEFT JOIN pa USING (object_id) LEFT JOIN ta USING (object_id)
"""

USER_PAYOUT_ROLLUP_SQL = f"""
WITH l AS ({DISTINCT_LISTINGS_SQL}),
p AS (SELECT object_id, unnest(previous_payouts) AS p FROM l)
SELECT p.uid AS uid, count(DISTINCT object_id) AS listings, count(*) AS payouts,
       COALESCE(sum(p.amount), 0) AS amt_sum, COALESCE(min(p.amount), 0) AS amt_min,
       COALESCE(max(p.amount), 0) AS amt_max, COALESCE(avg(p.amount), 0) AS amt_mean,
       COALESCE(stddev_samp(p.amount), 0) AS amt_std, count(DISTINCT p.country) AS country_count,
       count(DISTINCT p.state) AS state_count, min(p.created) AS created_min, max(p.created) AS created_max
FROM p WHERE p.uid IS NOT NULL GROUP BY p.uid
"""

FRAUD_LABEL_VARIANTS_SQL = """
SELECT object_id, acct_type,
       CASE WHEN acct_type IS NOT DISTINCT FROM 'premium' THEN 0 ELSE 1 END AS label_not_premium,
       COALESCE(acct_type IN ('fraudster', 'fraudster_event', 'fraudster_att', 'spammer_limited',
                'spammer_noinvite', 'spammer_web', 'spammer', 'spammer_warn', 'tos_warn', 'tos_lock',
                'locked'), false) AS in_fraud_family,
       CASE WHEN starts_with(acct_type, 'fraud') THEN 1 WHEN acct_type = 'premium' THEN 0 END AS fraud_prefix,
       COALESCE(contains(acct_type, 'fraud'), false) AS contains_fraud
FROM listings
"""

TOP_DOMAIN_BUCKETS_SQL = """
WITH top AS (SELECT email_domain FROM listings WHERE email_domain IS NOT NULL GROUP BY email_domain
             ORDER BY count(*) DESC, email_domain LIMIT 20)
SELECT object_id, email_domain,
       CASE WHEN email_domain IN (SELECT email_domain FROM top) THEN email_domain ELSE 'other.com' END
         AS domain_bucket
FROM listings
"""

LIFECYCLE_LAGS_SQL = """
SELECT object_id, event_created - user_created AS create_lag, event_start - event_created AS start_lag,
       approx_payout_date - event_created AS payout_lag, event_start - approx_payout_date AS start_payout_lag,
       (event_end - event_start) / 3600.0 AS event_duration_h, COALESCE(sale_duration < 0, false) AS sale_duration_neg
FROM listings
"""

AGGREGATE_BY_SPEC_SQL = """
SELECT currency, COALESCE(sum(gts), 0) AS gts_sum, COALESCE(avg(gts), 0) AS gts_mean,
       COALESCE(max(gts), 0) AS gts_max, COALESCE(sum(num_order), 0) AS num_order_sum,
       COALESCE(min(num_order), 0) AS num_order_min, COALESCE(avg(user_age), 0) AS user_age_mean,
       COALESCE(median(user_age), 0) AS user_age_median
FROM listings WHERE currency IS NOT NULL GROUP BY currency
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH l AS ({DISTINCT_LISTINGS_SQL}),
s AS (SELECT {split_by_crc32_sql('object_id', 0.2, 0.0)} AS split, COALESCE(contains(acct_type, 'fraud'), false) AS y,
             (COALESCE(payout_type = '', false) OR COALESCE(num_payouts = 0, false)) AS p
      FROM l WHERE acct_type IS NOT NULL),
c AS (SELECT split, count(*) AS rows, count(*) FILTER (WHERE y AND p) AS tp, count(*) FILTER (WHERE NOT y AND p) AS fp,
             count(*) FILTER (WHERE y AND NOT p) AS fn, count(*) FILTER (WHERE NOT y AND NOT p) AS tn
      FROM s GROUP BY split)
SELECT split, rows, COALESCE((tp + tn)::DOUBLE / NULLIF(rows, 0), 0) AS accuracy,
       COALESCE(tp::DOUBLE / NULLIF(tp + fn, 0), 0) AS recall, COALESCE(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS precision,
       COALESCE(fn::DOUBLE / NULLIF(tp + fn, 0), 0) AS false_negative_rate,
       (COALESCE(tp::DOUBLE / NULLIF(tp + fn, 0), 0) + COALESCE(tn::DOUBLE / NULLIF(tn + fp, 0), 0)) / 2 AS auc
FROM c
"""

PAYOUT_ROWS_SQL = f"""
WITH l AS ({DISTINCT_LISTINGS_SQL}),
p AS (SELECT object_id, unnest(previous_payouts) AS p FROM l)
SELECT object_id, p.address AS address, p.amount AS amount, p.country AS country, p.created AS created,
       p.event AS event, p.name AS name, p.state AS state, p.uid AS uid, p.zip_code AS zip_code
FROM p
"""

TICKET_ROWS_SQL = f"""
WITH l AS ({DISTINCT_LISTINGS_SQL}),
t AS (SELECT object_id, unnest(ticket_types) AS t FROM l)
SELECT object_id, t.availability AS availability, t.cost AS cost, t.event_id AS event_id,
       t.quantity_sold AS quantity_sold, t.quantity_total AS quantity_total
FROM t
"""

CONCAT_TIER_LISTS_SQL = """
WITH t AS (SELECT unnest(ticket_types) AS t FROM listings)
SELECT t.availability AS availability, t.cost AS cost, t.event_id AS event_id,
       t.quantity_sold AS quantity_sold, t.quantity_total AS quantity_total
FROM t
"""

LISTING_PRESENCE_FLAGS_SQL = """
SELECT object_id,
       payout_type IS DISTINCT FROM '' AS payout_type_set,
       CASE WHEN venue_name = 'null' THEN '' ELSE venue_name END AS venue_name_clean,
       COALESCE(country <> venue_country, true) AS country_mismatch,
       COALESCE(country = '', false) AS country_blank,
       CASE WHEN length(org_name) > 0 THEN '1' ELSE '0' END AS has_org_name,
       CASE WHEN length(org_desc) > 0 THEN '1' ELSE '0' END AS has_org_desc,
       CASE WHEN length(payee_name) > 0 THEN '1' ELSE '0' END AS has_payee,
       COALESCE(len(previous_payouts), 0)::INTEGER AS num_previous_payouts,
       CASE WHEN COALESCE(len(previous_payouts), 0) = 0 THEN 1 ELSE 0 END AS payouts_empty,
       CASE WHEN COALESCE(len(ticket_types), 0) = 0 THEN 1 ELSE 0 END AS tickets_empty
FROM listings
"""

VALUE_INDICATOR_FLAGS_SQL = """
SELECT object_id,
       COALESCE(currency = 'AUD', false) AS currency_AUD, COALESCE(currency = 'CAD', false) AS currency_CAD,
       COALESCE(currency = 'EUR', false) AS currency_EUR, COALESCE(currency = 'GBP', false) AS currency_GBP,
       COALESCE(currency = 'NZD', false) AS currency_NZD, COALESCE(currency = 'USD', false) AS currency_USD,
       COALESCE(country = 'US', false) AS country_US, COALESCE(country = 'GB', false) AS country_GB,
       COALESCE(country = 'CA', false) AS country_CA, COALESCE(country = 'AU', false) AS country_AU,
       COALESCE(country = 'NZ', false) AS country_NZ, COALESCE(country = 'IE', false) AS country_IE
FROM listings
"""

ACCOUNT_AGE_AT_REFERENCE_SQL = """
SELECT object_id, 1388534400 - user_created AS user_created, 1388534400 - event_created AS event_created,
       1388534400 - event_published AS event_published
FROM listings
"""

LISTING_LIST_STATS_SQL = """
WITH c AS (
  SELECT object_id, previous_payouts AS p, list_filter([t.cost FOR t IN ticket_types], lambda x: x IS NOT NULL) AS costs,
         ticket_types AS t
  FROM listings)
SELECT object_id,
       CASE WHEN COALESCE(len(p), 0) = 0 THEN 0.0
            ELSE list_sum([COALESCE(x.amount, 0.0) FOR x IN p]) / len(p) END AS mean_payout_amount,
       COALESCE(list_max(costs), 0) AS max_cost, COALESCE(list_min(costs), 0) AS min_cost,
       COALESCE(list_avg(costs), 0) AS mean_cost, COALESCE(list_aggregate(costs, 'var_pop') ^ 0.5, 0) AS std_cost,
       COALESCE(list_sum([x.quantity_sold FOR x IN t]), 0) AS tickets_sold,
       COALESCE(list_sum([x.quantity_total FOR x IN t]), 0) AS total_tickets,
       CASE WHEN COALESCE(len(p), 0) = 0 THEN 0.0
            ELSE len(list_filter(p, lambda x: regexp_replace(x.address, '\\s', '', 'g') = ''))::DOUBLE / len(p)
       END AS blank_address_share
FROM c
"""

FREQUENT_VALUE_FLAGS_SQL = """
WITH d AS (SELECT email_domain, count(*) AS n FROM listings GROUP BY email_domain),
s AS (SELECT venue_state, count(*) AS n FROM listings GROUP BY venue_state)
SELECT l.object_id,
       CASE WHEN l.email_domain IS NULL OR d.n > 50 THEN 1 ELSE 0 END AS email_domain_frequent,
       CASE WHEN l.venue_state IS NULL OR s.n > 20 THEN 1 ELSE 0 END AS venue_state_frequent
FROM listings l LEFT JOIN d ON l.email_domain = d.email_domain LEFT JOIN s ON l.venue_state = s.venue_state
"""

# Epoch-second fields and the stems of their date and time-of-day columns.
_EPOCH_STEMS = [("approx_payout_date", "approx_payout_date"), ("event_created", "event_created"),
                ("event_end", "event_end"), ("event_published", "event_publish"), ("event_start", "event_start"),
                ("user_created", "user_create")]

LISTING_TIMESTAMPS_SQL = "WITH t AS (SELECT object_id, " + ", ".join(
    f"make_timestamp(CAST(trunc({f}) AS BIGINT) * 1000000) AS {f}_ts" for f, _ in _EPOCH_STEMS
) + " FROM listings)\nSELECT object_id, " + ", ".join(
    f"{f}_ts, CAST({f}_ts AS DATE) AS {s}_date, strftime({f}_ts, '%H:%M:%S') AS {s}_time" for f, s in _EPOCH_STEMS
) + "\nFROM t\n"


# Scalar listing columns in table order with their fill kind (integer, floating, text).
_SCALAR_LISTING_COLUMNS = [
    ("object_id", "i"), ("acct_type", "t"), ("approx_payout_date", "f"), ("body_length", "i"), ("channels", "i"),
    ("country", "t"), ("currency", "t"), ("delivery_method", "f"), ("description", "t"), ("email_domain", "t"),
    ("event_created", "f"), ("event_end", "f"), ("event_published", "f"), ("event_start", "f"),
    ("fb_published", "i"), ("gts", "f"), ("has_analytics", "i"), ("has_header", "f"), ("has_logo", "i"),
    ("listed", "t"), ("name", "t"), ("name_length", "i"), ("num_order", "i"), ("num_payouts", "i"),
    ("org_desc", "t"), ("org_facebook", "f"), ("org_name", "t"), ("org_twitter", "f"), ("payee_name", "t"),
    ("payout_type", "t"), ("sale_duration", "f"), ("sale_duration2", "i"), ("show_map", "i"), ("user_age", "i"),
    ("user_created", "f"), ("user_type", "i"), ("venue_address", "t"), ("venue_country", "t"),
    ("venue_latitude", "f"), ("venue_longitude", "f"), ("venue_name", "t"), ("venue_state", "t"),
]
_FILLS = {"i": "COALESCE({c}, -999)", "t": "COALESCE({c}, 'None')",
          "f": "CASE WHEN {c} IS NULL OR isnan({c}) THEN -999.0 ELSE {c} END"}

FILL_BY_TYPE_SQL = "SELECT " + ",\n       ".join(
    _FILLS[k].format(c=c) + f" AS {c}" for c, k in _SCALAR_LISTING_COLUMNS) + "\nFROM listings\n"

ENCODE_ORDINAL_SQL = """
WITH p AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS code
           FROM (SELECT DISTINCT payout_type AS v FROM listings WHERE payout_type IS NOT NULL)),
c AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS code
      FROM (SELECT DISTINCT currency AS v FROM listings WHERE currency IS NOT NULL))
SELECT l.object_id, p.code AS payout_type_n, c.code AS currency_n
FROM listings l LEFT JOIN p ON l.payout_type = p.v LEFT JOIN c ON l.currency = c.v
"""

FLAG_PRESENT_CODES_SQL = """
SELECT object_id,
       CASE WHEN org_facebook IS NULL OR org_facebook = 0 THEN 0 ELSE 1 END AS org_facebook,
       CASE WHEN org_twitter IS NULL OR org_twitter = 0 THEN 0 ELSE 1 END AS org_twitter,
       CASE WHEN payee_name = '' THEN 0 ELSE 1 END AS payee_name,
       CASE WHEN venue_state = '' THEN 0 ELSE 1 END AS venue_state
FROM listings
"""

DOMAIN_LISTING_LISTS_SQL = """
SELECT lower(regexp_replace(email_domain, '^\\s+|\\s+$', '', 'g')) AS domain_key, count(*) AS n, list_sort(list(object_id)) AS object_ids
FROM listings GROUP BY 1
"""

FEATURES_LIFECYCLE_SQL = """
WITH c AS (SELECT *, list_filter([t.cost FOR t IN ticket_types], lambda x: x IS NOT NULL) AS costs FROM listings)
SELECT object_id, event_created - user_created AS create_lag, event_start - event_created AS start_lag,
       approx_payout_date - event_created AS payout_lag, event_start - approx_payout_date AS start_payout_lag,
       (event_end - event_start) / 3600.0 AS event_duration_h,
       COALESCE(length(venue_name), 0)::INTEGER AS venue_name_length,
       COALESCE(length(org_name), 0)::INTEGER AS org_name_length,
       COALESCE(length(description), 0)::INTEGER AS description_length,
       CASE WHEN COALESCE(len(previous_payouts), 0) = 0 THEN 0.0
            ELSE list_sum([COALESCE(x.amount, 0.0) FOR x IN previous_payouts]) / len(previous_payouts)
       END AS mean_payout_amount,
       COALESCE(list_max(costs), 0) AS max_cost, COALESCE(list_min(costs), 0) AS min_cost,
       COALESCE(list_avg(costs), 0) AS mean_cost, COALESCE(list_aggregate(costs, 'var_pop') ^ 0.5, 0) AS std_cost,
       COALESCE(list_sum([x.quantity_sold FOR x IN ticket_types]), 0) AS tickets_sold,
       COALESCE(list_sum([x.quantity_total FOR x IN ticket_types]), 0) AS total_tickets,
       CASE WHEN length(org_name) > 0 THEN '1' ELSE '0' END AS has_org_name,
       CASE WHEN length(org_desc) > 0 THEN '1' ELSE '0' END AS has_org_desc,
       CASE WHEN length(payee_name) > 0 THEN '1' ELSE '0' END AS has_payee,
       CAST(channels AS VARCHAR) AS channels, CAST(delivery_method AS VARCHAR) AS delivery_method,
       CAST(user_type AS VARCHAR) AS user_type,
       body_length, fb_published, gts, has_analytics, has_header, has_logo, name_length, num_order, num_payouts,
       org_facebook, org_twitter, sale_duration, sale_duration2, show_map, user_age
FROM c
"""

LISTING_RISK_BY_DOMAIN_SQL = f"""
WITH l AS ({DISTINCT_LISTINGS_SQL}),
d AS (SELECT lower(regexp_replace(email_domain, '^\\s+|\\s+$', '', 'g')) AS domain_key, acct_type, gts,
             COALESCE((SELECT sum(p.amount) FROM (SELECT unnest(previous_payouts) AS p)), 0.0) AS paid
      FROM l)
SELECT domain_key, count(*) AS listings, count(acct_type) AS labelled,
       count(*) FILTER (WHERE contains(acct_type, 'fraud')) AS fraud_listings,
       count(*) FILTER (WHERE contains(acct_type, 'fraud'))::DOUBLE / NULLIF(count(acct_type), 0) AS fraud_rate,
       sum(paid) AS payout_total, COALESCE(sum(gts), 0.0) AS gts_total
FROM d GROUP BY domain_key
"""

LOAD_SPLIT_LISTINGS_SQL = f"""
SELECT * EXCLUDE (acct_type), {split_by_crc32_sql('object_id', 0.2, 0.1)} AS split
FROM ({DISTINCT_LISTINGS_SQL})
"""


def _filled(c: str, value: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {value} ELSE {c} END AS {c}"


FEATURES_EXPLORATION_SQL = f"""
WITH l AS ({DISTINCT_LISTINGS_SQL})
SELECT object_id, COALESCE(sale_duration < 0, false) AS sale_duration_neg, COALESCE(country, '') AS country,
       {_filled('delivery_method', '4.0')}, {_filled('has_header', '2.0')}, {_filled('org_facebook', '0.0')},
       {_filled('org_twitter', '0.0')}, {_filled('sale_duration', '0.0')},
       COALESCE(contains(acct_type, 'fraud'), false) AS fraud,
       CASE WHEN acct_type IS NOT DISTINCT FROM 'premium' THEN 0 ELSE 1 END AS label_not_premium,
       CAST(make_timestamp(CAST(trunc(event_created) AS BIGINT) * 1000000) AS DATE) AS event_created_date,
       CAST(make_timestamp(CAST(trunc(user_created) AS BIGINT) * 1000000) AS DATE) AS user_create_date,
       CASE WHEN COALESCE(len(ticket_types), 0) = 0 THEN 1 ELSE 0 END AS ticket_types_empty,
       CASE WHEN COALESCE(len(previous_payouts), 0) = 0 THEN 1 ELSE 0 END AS previous_payouts_empty,
       COALESCE(len(list_filter(previous_payouts, lambda p: p.amount IS NOT NULL)), 0) AS payout_amt_count,
       COALESCE(list_sum([t.quantity_sold FOR t IN ticket_types]), 0) AS ticket_total_sold
FROM l
"""
