"""Piecewise-linear interpolation of keyed series at probe times (an as-of join).

Knots and probes are unioned into one time-ordered stream per series; the
previous knot comes from a running ``last(..., ignorenulls)`` over ascending time
and the next knot from the same frame over descending time. Both frames are
running frames, so each series is scanned once in sorted order with no pairing
of probes against knots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.temporal import interpolate_segment


def dedupe_knots(knots: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Drop knots with a null value; repeated (key, ts) keep the smallest value."""
    return (knots.where(F.col(value).isNotNull() & F.col(ts).isNotNull())
            .groupBy(key, ts).agg(F.min(value).alias(value)))


def interpolate_at(knots: DataFrame, probes: DataFrame, key: str = "series_id", knot_ts: str = "knot_ts",
                   value: str = "value", probe_id: str = "probe_id", probe_ts: str = "probe_ts") -> DataFrame:
    """Value of each probe's series at its time: constant before the first and from the
    last knot on; otherwise linear in floored whole days on the segment ``[t0, t1)``
    holding the probe (null when that segment is shorter than a day)."""
    k = dedupe_knots(knots, key, knot_ts, value)
    knot_rows = k.select(F.col(key).alias("_k"), F.col(knot_ts).alias("_t"), F.lit(0).alias("_kind"),
                         F.lit(None).cast("bigint").alias("_pid"),
                         F.struct(F.col(knot_ts).alias("t"), F.col(value).alias("v")).alias("_knot"))
    valid = probes.where(F.col(probe_ts).isNotNull())
    probe_rows = valid.select(F.col(key).alias("_k"), F.col(probe_ts).alias("_t"), F.lit(1).alias("_kind"),
                              F.col(probe_id).cast("bigint").alias("_pid"),
                              F.lit(None).cast(knot_rows.schema["_knot"].dataType).alias("_knot"))
    both = knot_rows.unionByName(probe_rows)
    up = Window.partitionBy("_k").orderBy(F.col("_t").asc(), F.col("_kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy("_k").orderBy(F.col("_t").desc(), F.col("_kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    located = (both.withColumn("_prev", F.last("_knot", ignorenulls=True).over(up))
               .withColumn("_next", F.last("_knot", ignorenulls=True).over(down))
               .where(F.col("_kind") == 1))
    prev, nxt = F.col("_prev"), F.col("_next")
    interpolated = (F.when(prev.isNull(), nxt["v"])
                    .when(nxt.isNull(), prev["v"])
                    .otherwise(interpolate_segment(prev["v"], nxt["v"], prev["t"], nxt["t"], F.col("_t"))))
    values = located.select(F.col("_pid").alias(probe_id), interpolated.alias(value))
    return probes.select(probe_id, key, probe_ts).join(values, probe_id, "left")
