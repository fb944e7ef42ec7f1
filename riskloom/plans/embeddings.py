"""Neighbour and centroid jobs over the embedding table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.hashing import split_by_crc32, split_by_crc32_sql
from riskloom.operators import neighbors
from riskloom.sources.tables import read_table

TEST_RATIO = 0.2


def clean_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vec"), "label")
    return neighbors.clean_vectors(df, "vec")


def embedding_neighbors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The exact ``k`` nearest other vectors of every vector (Euclidean, ties by id)."""
    vecs = clean_embeddings(spark, data_dir).select("vec_id", "vec").cache()
    index = vecs.select(F.col("vec_id").alias("neighbor_id"), "vec")
    return neighbors.knn_join(vecs, index, k, q_id="vec_id", r_id="neighbor_id", vec="vec", exclude_self=True)


def approx_embedding_neighbors(spark: SparkSession, data_dir: str, k: int = 10, eps: float = 0.25) -> DataFrame:
    """(1 + eps)-approximate ``k`` nearest neighbours: cells that cannot beat the
    current k-th distance divided by ``1 + eps`` are not searched."""
    vecs = clean_embeddings(spark, data_dir).select("vec_id", "vec").cache()
    index = vecs.select(F.col("vec_id").alias("neighbor_id"), "vec")
    return neighbors.knn_join(vecs, index, k, q_id="vec_id", r_id="neighbor_id", vec="vec", exclude_self=True,
                              approximate=True, eps=eps)


def _labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean_embeddings(spark, data_dir).where(F.col("label").isNotNull())
    return df.withColumn("split", split_by_crc32("vec_id", TEST_RATIO, 0.0)).cache()


def knn_classifier(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Test vectors classified by their ``k`` nearest train vectors, in two settings."""
    data = _labelled_split(spark, data_dir)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    out = None
    for setting, metric, weighting in (("uniform_euclidean", "euclidean", "uniform"),
                                       ("distance_manhattan", "manhattan", "distance")):
        nb = neighbors.knn_join(test.select("vec_id", "vec"), train.select(F.col("vec_id").alias("rid"), "vec"), k,
                                q_id="vec_id", r_id="rid", vec="vec", metric=metric)
        pred = neighbors.weighted_vote(nb, train.select(F.col("vec_id").alias("rid"), "label"), "vec_id", "rid",
                                       "label", weighting)
        pred = pred.select(F.lit(setting).alias("setting"), "vec_id", F.col("predicted").cast("int"))
        out = pred if out is None else out.unionByName(pred)
    return out


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test vector gets the label of the nearest class mean of train vectors."""
    data = _labelled_split(spark, data_dir)
    train = data.where(F.col("split") == "train")
    dims = train.select(F.posexplode("vec").alias("i", "x"), "label")
    means = dims.groupBy("label", "i").agg(F.avg("x").alias("m"))
    cents = (means.groupBy("label").agg(F.sort_array(F.collect_list(F.struct("i", "m"))).alias("c"))
             .select("label", F.transform("c", lambda s: s["m"]).alias("centroid")).collect())
    test = data.where(F.col("split") == "test")
    scored = F.array(*[F.struct(neighbors.distance(F.col("vec"), F.array(*[F.lit(float(v)) for v in r["centroid"]]))
                                .alias("d"), F.lit(int(r["label"])).alias("l")) for r in cents])
    best = F.array_min(scored)
    return test.select("vec_id", F.col("label").cast("int"), best["l"].alias("predicted"), best["d"].alias("distance"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)
# Brute force over all pairs: fine for checking small tables, not how the jobs run.

VALID_VECTORS_SQL = """
e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v, label FROM embeddings),
ok AS (SELECT * FROM e WHERE v IS NOT NULL AND len(list_filter(v, lambda x: x IS NULL OR isnan(x))) = 0),
common AS (SELECT len(v) AS n FROM ok GROUP BY 1 ORDER BY count(*) DESC, n LIMIT 1),
vecs AS (SELECT ok.*, """ + split_by_crc32_sql("ok.vec_id", 0.2) + """ AS split
         FROM ok, common WHERE len(ok.v) = common.n)"""

EMBEDDING_NEIGHBORS_SQL = "WITH" + VALID_VECTORS_SQL + """,
pairs AS (SELECT a.vec_id, b.vec_id AS neighbor_id, list_distance(a.v, b.v) AS distance
          FROM vecs a JOIN vecs b ON a.vec_id <> b.vec_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbor_id)::INTEGER AS rank
           FROM pairs)
SELECT vec_id, rank, neighbor_id, distance FROM ranked WHERE rank <= 10
"""

NEAREST_CENTROID_SQL = "WITH" + VALID_VECTORS_SQL + """,
labelled AS (SELECT * FROM vecs WHERE label IS NOT NULL),
parts AS (SELECT label, unnest(v) AS x, unnest(range(1, len(v) + 1)) AS i FROM labelled WHERE split = 'train'),
cent AS (SELECT label, list(m ORDER BY i) AS c FROM (SELECT label, i, avg(x) AS m FROM parts GROUP BY label, i)
         GROUP BY label),
d AS (SELECT t.vec_id, t.label, cent.label AS cl, list_distance(t.v, cent.c) AS dist
      FROM labelled t, cent WHERE t.split = 'test')
SELECT vec_id, CAST(label AS INTEGER) AS label, CAST(arg_min(cl, (dist, cl)) AS INTEGER) AS predicted,
       min(dist) AS distance
FROM d GROUP BY vec_id, label
"""

KNN_CLASSIFIER_SQL = "WITH" + VALID_VECTORS_SQL + """,
labelled AS (SELECT * FROM vecs WHERE label IS NOT NULL),
pairs AS (SELECT q.vec_id, r.vec_id AS rid, r.label, list_distance(q.v, r.v) AS de,
                 list_sum([abs(p[1] - p[2]) FOR p IN list_zip(q.v, r.v)]) AS dm
          FROM labelled q JOIN labelled r ON q.split = 'test' AND r.split = 'train'),
ue AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY de, rid) AS k FROM pairs) WHERE k <= 5),
dm AS (SELECT *, max(CASE WHEN dm = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY vec_id) AS z
       FROM (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY dm, rid) AS k FROM pairs) WHERE k <= 5),
votes AS (SELECT 'uniform_euclidean' AS setting, vec_id, label, count(*)::DOUBLE AS w FROM ue GROUP BY ALL
          UNION ALL
          SELECT 'distance_manhattan', vec_id, label,
                 sum(CASE WHEN z = 1 THEN CASE WHEN dm = 0 THEN 1.0 ELSE 0.0 END ELSE 1.0 / dm END)
          FROM dm GROUP BY ALL)
SELECT setting, vec_id, CAST(arg_max(label, (w, -label)) AS INTEGER) AS predicted FROM votes GROUP BY setting, vec_id
"""
