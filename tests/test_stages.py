"""Column-routing pipeline stages against direct aggregates."""

import math
import os

from pyspark.ml.feature import Imputer, MinMaxScaler, StandardScaler
from pyspark.sql import functions as F

from helpers import DATA_ROOT
from riskloom.operators.stages import ColumnStage, FunctionStage, column_pipeline, sql_stage

COLS = ["total_rooms", "population", "median_income"]


def _districts(spark, folder="sf0.01"):
    return spark.read.parquet(os.path.join(DATA_ROOT, folder, "districts.parquet"))


def test_column_stage_scales_in_place(spark):
    df = _districts(spark)
    model = ColumnStage(COLS, StandardScaler(withMean=True, withStd=True)).fit(df)
    out = model.transform(df)
    assert out.columns == df.columns
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in COLS], *[F.stddev_samp(c).alias(f"s_{c}") for c in COLS]).first()
    got = out.select("district_id", *COLS).orderBy("district_id").collect()
    raw = df.select("district_id", *COLS).orderBy("district_id").collect()
    for g, r in zip(got, raw):
        for c in COLS:
            assert math.isclose(g[c], (r[c] - stats[f"m_{c}"]) / stats[f"s_{c}"], rel_tol=1e-9, abs_tol=1e-12)


def test_column_pipeline_imputes_then_scales_and_assembles(spark):
    df = _districts(spark, "odd")
    cols = ["total_bedrooms", "households"]
    pipe = column_pipeline([(cols, [Imputer(strategy="median"), MinMaxScaler(min=-1.0, max=1.0)]),
                            (["median_income"], [FunctionStage(lambda d: d.withColumn("median_income",
                                                                                      F.log("median_income")))])],
                           remainder="passthrough", keep=["latitude"])
    fitted = pipe.fit(df)
    out = fitted.transform(df)
    rows = out.select("features").collect()
    assert all(len(r["features"]) == 4 for r in rows)
    first = [r["features"].toArray() for r in rows]
    assert all(-1 - 1e-12 <= v[0] <= 1 + 1e-12 and -1 - 1e-12 <= v[1] <= 1 + 1e-12 for v in first)
    assert out.where(F.col("total_bedrooms").isNull()).count() == 0


def test_sql_stage_projects(spark):
    df = _districts(spark, "sf0.001")
    out = sql_stage("district_id, total_rooms / households AS rooms_per_house").transform(df)
    assert out.columns == ["district_id", "rooms_per_house"]
