"""Null-aware flags with the project's missing-value rules.

The rules differ on purpose: "not equal" treats null as different (true), "is blank"
treats null as not blank (false), and truthiness treats null and ``""`` as absent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.schema import NUMERIC_TYPES


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag_predicate(col, predicate: Callable[[Column], Column]) -> Column:
    """Any predicate on one column; a null result counts as false."""
    return F.coalesce(predicate(_c(col)), F.lit(False))


def flag_not_value(col, value) -> Column:
    """``col != value`` where null is different, so null gives true."""
    return ~_c(col).eqNullSafe(F.lit(value))


def flag_mismatch(a, b) -> Column:
    """Two columns differ; true when either or both are null."""
    return F.coalesce(_c(a) != _c(b), F.lit(True))


def flag_blank(col) -> Column:
    """Exactly ``""`` (no trimming); null is not blank."""
    return _c(col).eqNullSafe(F.lit(""))


def flag_truthy(col) -> Column:
    """``"1"`` for non-null, non-empty text, else ``"0"``."""
    return F.when(F.length(_c(col)) > 0, F.lit("1")).otherwise(F.lit("0"))


def value_indicators(col: str, values: Iterable, prefix: str | None = None) -> dict[str, Column]:
    """One flag per listed value, named ``{prefix}_{value}``; case-sensitive, null is false."""
    prefix = col if prefix is None else prefix
    return {f"{prefix}_{v}": _c(col).eqNullSafe(F.lit(v)) for v in values}


def replace_sentinel(col, sentinel: str = "null", replacement: str = "") -> Column:
    """Blank the literal text ``null``; real nulls stay null."""
    c = _c(col)
    return F.when(c == F.lit(sentinel), F.lit(replacement)).otherwise(c)


def flag_present(df: DataFrame, absent_values: dict[str, list]) -> DataFrame:
    """Recode listed columns in place: 0 for a listed absent value, else 1.

    Numeric columns also map null to 0; text columns map null to 1 unless null is
    listed. Columns missing from ``df`` are skipped. The branch is taken on the
    schema type, so every row follows the same rule.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = {}
    for name, values in absent_values.items():
        if name not in types:
            continue
        c = F.col(name)
        listed = c.isin(list(values)) if values else F.lit(False)
        if isinstance(types[name], NUMERIC_TYPES):
            nan_or_null = c.isNull() | (F.isnan(c) if isinstance(types[name], (T.FloatType, T.DoubleType)) else F.lit(False))
            exprs[name] = F.when(nan_or_null | listed, F.lit(0)).otherwise(F.lit(1))
        else:
            exprs[name] = F.when(F.coalesce(listed, F.lit(False)), F.lit(0)).otherwise(F.lit(1))
    return df.withColumns(exprs) if exprs else df
