"""Rollups of nested payouts and tiers, grouped rollups and spec-driven aggregation."""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import arrays

PAYOUT_FIELDS = ["address", "amount", "country", "created", "event", "name", "state", "uid", "zip_code"]
TICKET_FIELDS = ["availability", "cost", "event_id", "quantity_sold", "quantity_total"]

ROLLUP_COLUMNS = [
    "payout_amt_sum", "payout_amt_min", "payout_amt_max", "payout_amt_mean", "payout_amt_count", "payout_amt_std",
    "payout_country_count", "payout_state_count", "payout_created_min", "payout_created_max",
    "ticket_total_sold", "ticket_cost_min", "ticket_cost_median", "ticket_cost_max", "ticket_cost_mean",
    "ticket_cost_std", "ticket_options", "ticket_unique_events", "weighted_cost", "fraction_sold",
]


def with_rollups(df: DataFrame, payouts: str = "previous_payouts", tickets: str = "ticket_types") -> DataFrame:
    """Attach payout and ticket rollups to each listing.

    Each listing row already holds its children, so this is a single projection:
    no explode, no regrouping, no join, and a listing without children gets 0.
    """
    cols = {}
    cols.update(arrays.payout_rollups(payouts, "payout"))
    cols.update(arrays.ticket_rollups(tickets, "ticket"))
    return df.withColumns(cols)


def explode_children(df: DataFrame, array_col: str, fields: list[str], parent: str | None = "object_id") -> DataFrame:
    """One row per list element with the parent key; null and empty lists give no rows,
    a null element gives a row of null fields (``explode`` keeps null elements)."""
    keep = [parent] if parent else []
    e = df.select(*keep, F.explode(array_col).alias("_e"))
    return e.select(*keep, *[F.col("_e")[f].alias(f) for f in fields])


def user_payout_rollup(payouts: DataFrame) -> DataFrame:
    """Per paying user: distinct listings, payout count, amount statistics, distinct
    countries and states, first and last ``created``.

    ``payouts`` has one row per payout with its parent ``object_id``. All aggregates
    are partial-aggregated on the map side, so a user holding a third of all payouts
    still reaches the final stage as one partial row per map task; the distinct counts
    are expanded into (uid, value) keys that spread that user over many tasks.
    """
    zero = F.lit(0.0)
    n_amt = F.count("amount")
    out = (payouts.filter(F.col("uid").isNotNull())
           .groupBy("uid")
           .agg(F.count_distinct("object_id").alias("listings"),
                F.count(F.lit(1)).alias("payouts"),
                F.sum("amount").alias("amt_sum"),
                F.min("amount").alias("amt_min"),
                F.max("amount").alias("amt_max"),
                F.avg("amount").alias("amt_mean"),
                F.when(n_amt >= 2, F.stddev_samp("amount")).alias("amt_std"),
                F.count_distinct("country").alias("country_count"),
                F.count_distinct("state").alias("state_count"),
                F.min("created").alias("created_min"),
                F.max("created").alias("created_max")))
    return out.na.fill(0.0, ["amt_sum", "amt_min", "amt_max", "amt_mean", "amt_std"]).select(
        "uid", "listings", "payouts",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["amt_sum", "amt_min", "amt_max", "amt_mean", "amt_std"]],
        "country_count", "state_count", "created_min", "created_max")


AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "mean": F.avg,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "median": F.median,
    "std": F.stddev_samp,
    "var": F.var_samp,
    "nunique": F.count_distinct,
    "first": lambda c: F.first(c, ignorenulls=True),
    "last": lambda c: F.last(c, ignorenulls=True),
}


def aggregate_by_spec(df: DataFrame, key: str | Column, spec: dict[str, list[str | Callable]],
                      fill_value=0) -> DataFrame:
    """Group by ``key`` and apply a column-to-functions spec in one ``agg``.

    Outputs are named ``{column}_{function}``. Columns absent from ``df`` are warned
    about and skipped; rows with a null key are dropped; null results become
    ``fill_value``. A function may be a name from :data:`AGGREGATES` or any
    ``Column -> Column`` aggregate callable (its ``__name__`` names the output).
    """
    present = set(df.columns)
    exprs = []
    for column, funcs in spec.items():
        if column not in present:
            warnings.warn(f"aggregate spec column {column!r} is not in the table; skipped", stacklevel=2)
            continue
        for fn in funcs:
            name = fn if isinstance(fn, str) else fn.__name__
            agg = AGGREGATES[fn] if isinstance(fn, str) else fn
            exprs.append(agg(F.col(column)).alias(f"{column}_{name}"))
    if not exprs:
        raise ValueError("aggregate spec names no column of the table")
    key_col = F.col(key) if isinstance(key, str) else key
    grouped = df.filter(key_col.isNotNull()).groupBy(key_col).agg(*exprs)
    return grouped.na.fill(fill_value)


def group_elements(df: DataFrame, key: Column, value: str, order: str, key_name: str = "key") -> DataFrame:
    """Collect ``value`` per computed key, ordered by ``order`` (repeats kept).

    ``collect_list`` is partially aggregated per map task; only the final sort
    sees a whole group.
    """
    pairs = F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    return (df.groupBy(key.alias(key_name))
            .agg(F.transform(F.array_sort(pairs), lambda s: s["v"]).alias(value + "s")))
