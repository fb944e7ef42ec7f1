"""Statistics computed inside a row's nested lists.

Every rollup of a listing's payouts and ticket tiers is a higher-order function
over the row's own arrays, so attaching rollups to listings needs no explode, no
shuffle and no join: each listing already holds all of its children.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def field_values(arr, field: str) -> Column:
    """Non-null values of ``field`` over the array's non-null elements (null array stays null)."""
    return F.filter(F.transform(_c(arr), lambda e: e[field]), lambda x: x.isNotNull())


def list_size(arr) -> Column:
    """Element count, 0 for a null list."""
    return F.coalesce(F.array_size(_c(arr)), F.lit(0))


def is_empty_list(arr) -> Column:
    """1 when the list is null or empty, else 0."""
    return F.when(list_size(arr) == 0, F.lit(1)).otherwise(F.lit(0))


def array_sum(values: Column, zero=0.0) -> Column:
    """Sum of a null-free array; 0 for an empty or null array."""
    z = F.lit(zero).cast("bigint") if isinstance(zero, int) else F.lit(float(zero))
    return F.coalesce(F.aggregate(values, z, lambda acc, x: acc + x), z)


def array_count(values: Column) -> Column:
    return F.coalesce(F.array_size(values), F.lit(0))


def array_mean(values: Column) -> Column:
    """Mean of a null-free array, null when empty."""
    n = array_count(values)
    return F.when(n > 0, array_sum(values) / n)


def array_std(values: Column, ddof: int = 1) -> Column:
    """Standard deviation of a null-free array by one Welford pass; null below
    ``ddof + 1`` values."""
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))

    def step(acc, x):
        n = acc["n"] + 1
        delta = x - acc["mean"]
        mean = acc["mean"] + delta / n
        return F.struct(n.alias("n"), mean.alias("mean"), (acc["m2"] + delta * (x - mean)).alias("m2"))

    def finish(acc):
        return F.when(acc["n"] > ddof, F.sqrt(acc["m2"] / (acc["n"] - F.lit(ddof))))

    return F.aggregate(values, zero, step, finish)


def array_median(values: Column) -> Column:
    """Exact median of a null-free array (mean of the two middle values); null when empty."""
    s = F.array_sort(values)
    n = array_count(values)
    lo = F.try_element_at(s, F.floor((n + 1) / 2).cast("int"))
    hi = F.try_element_at(s, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2.0)


def distinct_count(values: Column) -> Column:
    return array_count(F.array_distinct(values))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def weighted_cost(tickets="ticket_types") -> Column:
    """``sum(cost * sold) / sum(sold)`` over tiers, nulls skipped; 0 when the denominator is 0 or absent."""
    t = _c(tickets)
    products = F.filter(F.transform(t, lambda e: e["cost"] * e["quantity_sold"]), lambda x: x.isNotNull())
    sold = field_values(t, "quantity_sold")
    return ratio_or_zero(array_sum(products), array_sum(sold, 0).cast("double"))


def fraction_sold(tickets="ticket_types") -> Column:
    """``sum(sold) / sum(total)`` over tiers, nulls skipped; 0 when the denominator is 0 or absent."""
    t = _c(tickets)
    return ratio_or_zero(array_sum(field_values(t, "quantity_sold"), 0).cast("double"),
                         array_sum(field_values(t, "quantity_total"), 0).cast("double"))


def payout_rollups(payouts="previous_payouts", prefix: str = "payout") -> dict[str, Column]:
    """Amount sum, min, max, mean, count and sample std; distinct countries and states;
    first and last ``created`` text. Missing numeric values become 0."""
    p = _c(payouts)
    amounts = field_values(p, "amount")
    zero = F.lit(0.0)
    return {
        f"{prefix}_amt_sum": array_sum(amounts),
        f"{prefix}_amt_min": F.coalesce(F.array_min(amounts), zero),
        f"{prefix}_amt_max": F.coalesce(F.array_max(amounts), zero),
        f"{prefix}_amt_mean": F.coalesce(array_mean(amounts), zero),
        f"{prefix}_amt_count": array_count(amounts).cast("bigint"),
        f"{prefix}_amt_std": F.coalesce(array_std(amounts, 1), zero),
        f"{prefix}_country_count": distinct_count(field_values(p, "country")).cast("bigint"),
        f"{prefix}_state_count": distinct_count(field_values(p, "state")).cast("bigint"),
        f"{prefix}_created_min": F.array_min(field_values(p, "created")),
        f"{prefix}_created_max": F.array_max(field_values(p, "created")),
    }


def ticket_rollups(tickets="ticket_types", prefix: str = "ticket") -> dict[str, Column]:
    """Total sold; cost min, exact median, max, mean, sample std; tiers with a cost; distinct events;
    weighted cost and fraction sold. Missing values become 0."""
    t = _c(tickets)
    costs = field_values(t, "cost")
    zero = F.lit(0.0)
    return {
        f"{prefix}_total_sold": array_sum(field_values(t, "quantity_sold"), 0).cast("bigint"),
        f"{prefix}_cost_min": F.coalesce(F.array_min(costs), zero),
        f"{prefix}_cost_median": F.coalesce(array_median(costs), zero),
        f"{prefix}_cost_max": F.coalesce(F.array_max(costs), zero),
        f"{prefix}_cost_mean": F.coalesce(array_mean(costs), zero),
        f"{prefix}_cost_std": F.coalesce(array_std(costs, 1), zero),
        f"{prefix}_options": array_count(costs).cast("bigint"),
        f"{prefix}_unique_events": distinct_count(field_values(t, "event_id")).cast("bigint"),
        "weighted_cost": weighted_cost(t),
        "fraction_sold": fraction_sold(t),
    }


def mean_amount_with_nulls_as_zero(payouts="previous_payouts") -> Column:
    """Sum of amounts over the element count; a null amount counts as 0 and stays in
    the count; a null or empty list gives 0."""
    p = _c(payouts)
    amounts = F.transform(p, lambda e: F.coalesce(e["amount"], F.lit(0.0)))
    return ratio_or_zero(array_sum(amounts), list_size(p).cast("double"))


def ticket_list_stats(tickets="ticket_types") -> dict[str, Column]:
    """Per-listing tier statistics with population std; each 0 when no value is present."""
    t = _c(tickets)
    costs = field_values(t, "cost")
    zero = F.lit(0.0)
    return {
        "max_cost": F.coalesce(F.array_max(costs), zero),
        "min_cost": F.coalesce(F.array_min(costs), zero),
        "mean_cost": F.coalesce(array_mean(costs), zero),
        "std_cost": F.coalesce(array_std(costs, 0), zero),
        "tickets_sold": array_sum(field_values(t, "quantity_sold"), 0).cast("bigint"),
        "total_tickets": array_sum(field_values(t, "quantity_total"), 0).cast("bigint"),
    }


def blank_share(arr, field: str = "address") -> Column:
    """Share of elements whose ``field`` is non-null and empty after removing all
    white space; 0.0 for an empty or null list."""
    a = _c(arr)
    blank = F.filter(a, lambda e: F.coalesce(F.regexp_replace(e[field], r"(?U)\s+", "") == F.lit(""), F.lit(False)))
    return ratio_or_zero(array_count(blank).cast("double"), list_size(a).cast("double"))
