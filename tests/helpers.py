import math
import os

import duckdb

#: The folder that holds the test tables, one folder per size.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def duck(data_dir: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    return v


def same_rows(spark_rows, duck_rows, key_len: int, rel: float = 1e-6) -> list:
    """Compare two row sets by their first ``key_len`` fields; returns mismatches."""
    a = {tuple(r[:key_len]): tuple(r[key_len:]) for r in spark_rows}
    b = {tuple(r[:key_len]): tuple(r[key_len:]) for r in duck_rows}
    bad = []
    if set(a) != set(b):
        bad.append(("keys", len(set(a) ^ set(b))))
    for k in set(a) & set(b):
        for x, y in zip(a[k], b[k]):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x != y:
                        bad.append((k, x, y))
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    bad.append((k, x, y))
            elif x != y:
                bad.append((k, x, y))
    return bad


def _bag_value(v):
    import datetime

    import numpy as np

    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_bag_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_bag_value(x) for x in v.values())
    if isinstance(v, float):
        if v != v:
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def same_bag(spark_rows, duck_rows) -> list:
    """Compare two row multisets (floats to nine significant digits); returns the
    first few rows found on one side only."""
    from collections import Counter

    a = Counter(tuple(_bag_value(v) for v in r) for r in spark_rows)
    b = Counter(tuple(_bag_value(v) for v in r) for r in duck_rows)
    only_a, only_b = a - b, b - a
    return [("spark", r) for r in list(only_a)[:3]] + [("duckdb", r) for r in list(only_b)[:3]]
