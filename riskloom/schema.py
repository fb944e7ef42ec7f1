"""The listing record: schema, label values and column groups."""

from __future__ import annotations

from pyspark.sql import types as T

TICKET_TYPE = T.StructType([
    T.StructField("availability", T.LongType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("quantity_sold", T.LongType()),
    T.StructField("quantity_total", T.LongType()),
])

PAYOUT_TYPE = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("event", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("uid", T.LongType()),
    T.StructField("zip_code", T.StringType()),
])

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()

#: The 44-column listing record in table order. Epoch fields are doubles so a
#: JSON ``123.0`` parses; every field is nullable.
LISTING_SCHEMA = T.StructType([
    T.StructField("object_id", _L),
    T.StructField("acct_type", _S),
    T.StructField("approx_payout_date", _D),
    T.StructField("body_length", _L),
    T.StructField("channels", _L),
    T.StructField("country", _S),
    T.StructField("currency", _S),
    T.StructField("delivery_method", _D),
    T.StructField("description", _S),
    T.StructField("email_domain", _S),
    T.StructField("event_created", _D),
    T.StructField("event_end", _D),
    T.StructField("event_published", _D),
    T.StructField("event_start", _D),
    T.StructField("fb_published", _L),
    T.StructField("gts", _D),
    T.StructField("has_analytics", _L),
    T.StructField("has_header", _D),
    T.StructField("has_logo", _L),
    T.StructField("listed", _S),
    T.StructField("name", _S),
    T.StructField("name_length", _L),
    T.StructField("num_order", _L),
    T.StructField("num_payouts", _L),
    T.StructField("org_desc", _S),
    T.StructField("org_facebook", _D),
    T.StructField("org_name", _S),
    T.StructField("org_twitter", _D),
    T.StructField("payee_name", _S),
    T.StructField("payout_type", _S),
    T.StructField("previous_payouts", T.ArrayType(PAYOUT_TYPE)),
    T.StructField("sale_duration", _D),
    T.StructField("sale_duration2", _L),
    T.StructField("show_map", _L),
    T.StructField("ticket_types", T.ArrayType(TICKET_TYPE)),
    T.StructField("user_age", _L),
    T.StructField("user_created", _D),
    T.StructField("user_type", _L),
    T.StructField("venue_address", _S),
    T.StructField("venue_country", _S),
    T.StructField("venue_latitude", _D),
    T.StructField("venue_longitude", _D),
    T.StructField("venue_name", _S),
    T.StructField("venue_state", _S),
])

#: A live record is a listing without its label.
FEED_RECORD_SCHEMA = T.StructType([f for f in LISTING_SCHEMA.fields if f.name != "acct_type"])

# Account types of the label column, premium first, then the eleven non-premium
# values (three fraudster kinds, five spammer kinds, two terms-of-service kinds, locked).
PREMIUM = "premium"
FRAUD_FAMILY = [
    "fraudster", "fraudster_event", "fraudster_att",
    "spammer_limited", "spammer_noinvite", "spammer_web", "spammer", "spammer_warn",
    "tos_warn", "tos_lock",
    "locked",
]
FRAUDSTER_TYPES = ["fraudster", "fraudster_event", "fraudster_att"]
SPAMMER_TYPES = ["spammer_limited", "spammer_noinvite", "spammer_web", "spammer", "spammer_warn"]
TOS_TYPES = ["tos_warn", "tos_lock"]
LOCKED_TYPES = ["locked"]

#: Epoch-second fields and the stems used for their date and time parts.
EPOCH_FIELDS = {
    "approx_payout_date": "approx_payout_date",
    "event_created": "event_created",
    "event_end": "event_end",
    "event_published": "event_publish",
    "event_start": "event_start",
    "user_created": "user_create",
}

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(schema: T.StructType, exclude: tuple = ()) -> list[str]:
    """Top-level numeric columns in table order."""
    return [f.name for f in schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]
