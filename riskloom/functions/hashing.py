"""Id hashes for reproducible splits.

A row's split depends only on its id, never on other rows or partitioning.
"""

from __future__ import annotations

import math
import warnings
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


class SplitRatioError(ValueError):
    """A split ratio outside [0, 1]."""


def check_ratios(test_ratio: float, holdout_ratio: float = 0.0) -> None:
    """Validate split ratios; the message names the offending ratio."""
    for name, value in (("test_ratio", test_ratio), ("holdout_ratio", holdout_ratio)):
        if value is None or not (0.0 <= float(value) <= 1.0) or math.isnan(float(value)):
            raise SplitRatioError(f"{name} must lie in [0, 1], got {value!r}")
    if test_ratio + holdout_ratio > 0.75:
        warnings.warn(f"test_ratio + holdout_ratio = {test_ratio + holdout_ratio} leaves little training data",
                      stacklevel=3)


def crc32_le64(id_col) -> Column:
    """CRC-32 of the id as 8 little-endian two's-complement bytes (0 .. 2^32-1).

    ``hex`` of a bigint is its unsigned two's-complement form; the byte pairs are
    reversed into little-endian order before ``unhex``.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    h = F.lpad(F.hex(c.cast("bigint")), 16, "0")
    little = F.concat(*[F.substring(h, 2 * i + 1, 2) for i in reversed(range(8))])
    return F.crc32(F.unhex(little))


def split_by_crc32(id_col, test_ratio: float, holdout_ratio: float = 0.0) -> Column:
    """``test`` if u < t, ``holdout`` if t <= u < t + h, else ``train``; u = crc / 2^32."""
    check_ratios(test_ratio, holdout_ratio)
    u = crc32_le64(id_col).cast("double") / F.lit(4294967296.0)
    return (F.when(u < F.lit(float(test_ratio)), F.lit("test"))
            .when(u < F.lit(float(test_ratio) + float(holdout_ratio)), F.lit("holdout"))
            .otherwise(F.lit("train")))


def _hex_bound(ratio: float) -> str:
    """Smallest 256-bit integer not below ratio * 2^256, as 64 lower-case hex digits."""
    bound = Fraction(ratio) * (1 << 256)
    value = math.ceil(bound)
    if value >= (1 << 256):
        return "g" * 64  # above every hex digest
    return f"{value:064x}"


def split_by_sha256(id_col, test_ratio: float, holdout_ratio: float = 0.0) -> Column:
    """Interval test on SHA-256 of the id's decimal text, read as a big-endian integer.

    Fixed-width lower-case hex compares like the integer it encodes, so the bounds
    are computed once on the driver and compared as strings.
    """
    check_ratios(test_ratio, holdout_ratio)
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    h = F.sha2(c.cast("bigint").cast("string"), 256)
    lo, hi = _hex_bound(test_ratio), _hex_bound(test_ratio + holdout_ratio)
    return (F.when(h < F.lit(lo), F.lit("test"))
            .when(h < F.lit(hi), F.lit("holdout"))
            .otherwise(F.lit("train")))


def hash_fold(id_col, n_folds: int, seed: int = 0) -> Column:
    """Fold number 0 .. n_folds-1 from a seeded 64-bit hash of the id."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.pmod(F.xxhash64(c.cast("bigint"), F.lit(int(seed))), F.lit(int(n_folds))).cast("int")


def _crc32_bit_constants() -> list[int]:
    """``crc32(le8(2^b)) xor crc32(le8(0))`` for each bit b of a 64-bit id.

    CRC-32 is affine over fixed-length input, so the CRC of any id is ``crc32(le8(0))``
    xor the constants of its set bits; this lets plain SQL compute the same split."""
    import struct
    import zlib

    zero = zlib.crc32(struct.pack("<q", 0))
    return [zlib.crc32(struct.pack("<Q", 1 << b)) ^ zero for b in range(64)]


def crc32_le64_sql(col: str) -> str:
    """A DuckDB expression for :func:`crc32_le64` of a BIGINT column."""
    import struct
    import zlib

    expr = str(zlib.crc32(struct.pack("<q", 0)))
    for b, k in enumerate(_crc32_bit_constants()):
        expr = f"xor({expr}, CASE WHEN (({col} >> {b}) & 1) = 1 THEN {k} ELSE 0 END)"
    return f"({expr})"


def split_by_crc32_sql(col: str, test_ratio: float, holdout_ratio: float = 0.0) -> str:
    u = f"({crc32_le64_sql(col)} / 4294967296.0)"
    return (f"(CASE WHEN {u} < {float(test_ratio)!r} THEN 'test' "
            f"WHEN {u} < {float(test_ratio) + float(holdout_ratio)!r} THEN 'holdout' ELSE 'train' END)")
