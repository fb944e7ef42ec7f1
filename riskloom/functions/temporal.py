"""Epoch seconds, date parts, lags and whole-day interpolation.

Date and time parts are computed arithmetically from epoch seconds, so they are
UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_whole_seconds(col) -> Column:
    """Epoch seconds truncated toward zero to a whole second (bigint), NaN as null."""
    c = _c(col)
    return F.when(~F.isnan(c), c.try_cast("bigint"))


def epoch_to_timestamp(col) -> Column:
    """UTC instant of epoch seconds; fractions truncate to the second."""
    return F.timestamp_seconds(epoch_whole_seconds(col))


def epoch_to_date(col) -> Column:
    """UTC calendar date of epoch seconds."""
    s = F.timestamp_seconds(epoch_whole_seconds(col))
    return F.date_from_unix_date(F.floor(F.unix_seconds(s) / SECONDS_PER_DAY).cast("int"))


def epoch_time_of_day(col) -> Column:
    """``HH:mm:ss`` of the UTC time of day."""
    secs = F.pmod(F.unix_seconds(F.timestamp_seconds(epoch_whole_seconds(col))), F.lit(SECONDS_PER_DAY))
    hh = F.lpad(F.floor(secs / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0")
    return F.when(secs.isNotNull(), F.concat_ws(":", hh, mm, ss))


def date_time_parts(col: str, stem: str) -> dict[str, Column]:
    return {f"{stem}_date": epoch_to_date(col), f"{stem}_time": epoch_time_of_day(col)}


def lifecycle_lags() -> dict[str, Column]:
    """Signed lags in seconds between account creation, listing, start, end and payout."""
    c = F.col
    return {
        "create_lag": c("event_created") - c("user_created"),
        "start_lag": c("event_start") - c("event_created"),
        "payout_lag": c("approx_payout_date") - c("event_created"),
        "start_payout_lag": c("event_start") - c("approx_payout_date"),
        "event_duration_h": (c("event_end") - c("event_start")) / F.lit(3600.0),
    }


def elapsed_since(reference: float, cols: list[str]) -> dict[str, Column]:
    """In place: ``column := reference - column`` (seconds); null stays null."""
    return {name: F.lit(float(reference)) - F.col(name) for name in cols}


def floor_days(seconds: Column) -> Column:
    """Whole days of an elapsed time in seconds, floored (not midnights crossed)."""
    return F.floor(seconds / F.lit(float(SECONDS_PER_DAY)))


def interpolate_segment(v0: Column, v1: Column, t0: Column, t1: Column, t: Column) -> Column:
    """``v0 + (v1 - v0) * days(t - t0) / days(t1 - t0)`` in floored whole days;
    null when the segment is shorter than a day. Times are timestamps."""
    def secs(a: Column) -> Column:
        return F.unix_micros(a) / F.lit(1e6)

    span = floor_days(secs(t1) - secs(t0))
    part = floor_days(secs(t) - secs(t0))
    return F.when(span != 0, v0 + (v1 - v0) * part / span)
