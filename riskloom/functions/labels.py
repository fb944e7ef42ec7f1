"""The four coexisting fraud-label definitions.

* :func:`label_not_value` - 0 for the reference value (``premium``), else 1, null included.
* :func:`in_family` - membership in a list of account types; null and unknown are false.
* :func:`fraud_prefix` - 1 for ``fraud*``, 0 for ``premium``, null for all others.
* :func:`contains_value` - substring test; null is false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.schema import FRAUD_FAMILY, PREMIUM


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def label_not_value(col="acct_type", value: str = PREMIUM) -> Column:
    return (~_c(col).eqNullSafe(F.lit(value))).cast("int")


def in_family(col="acct_type", values: list[str] = FRAUD_FAMILY) -> Column:
    return F.coalesce(_c(col).isin(list(values)), F.lit(False))


def fraud_prefix(col="acct_type", prefix: str = "fraud", negative: str = PREMIUM) -> Column:
    c = _c(col)
    return F.when(c.startswith(prefix), F.lit(1)).when(c == F.lit(negative), F.lit(0)).otherwise(F.lit(None).cast("int"))


def contains_value(col="acct_type", needle: str = "fraud") -> Column:
    return F.coalesce(_c(col).contains(needle), F.lit(False))
