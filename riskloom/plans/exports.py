"""Round trips through the record file layouts: split folders as CSV, the
column-oriented JSON layout, ranked term lists and the enriched feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.hashing import hash_fold
from riskloom.functions.temporal import epoch_to_timestamp
from riskloom.plans.listings import enriched_table, split_listings
from riskloom.schema import EPOCH_FIELDS, LISTING_SCHEMA
from riskloom.session import new_run_dir
from riskloom.sources import records
from riskloom.sources.tables import read_listings, read_table


def splits_csv_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write each split as CSV, read it back typed, and flag rows that changed."""
    root = root or new_run_dir(spark, "splits_csv")
    split = split_listings(read_listings(spark, data_dir))
    path = f"{root}/splits.csv"
    records.write_records(split, path, partition_by=["split"])
    schema = T.StructType(list(LISTING_SCHEMA.fields) + [T.StructField("split", T.StringType())])
    back = records.read_records(spark, path, schema)
    back = back.withColumns({f"{c}_ts": epoch_to_timestamp(c) for c in EPOCH_FIELDS})
    columns = [f.name for f in LISTING_SCHEMA.fields if f.name != "object_id"]
    eq = records.rows_equal(split, back, "object_id", columns + ["split"])
    return eq.join(split.select("object_id", "split"), "object_id").select("object_id", "split", "equal")


def _scalar_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) and f.name != "object_id"]


def splits_column_json_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None,
                                 chunk_rows: int = 1000) -> DataFrame:
    """Save each split in the ``{column: {row_label: value}}`` layout and read it back.

    A split is a folder of such documents, one per id-hash chunk of up to about
    ``chunk_rows`` rows, so documents do not grow with the table."""
    root = root or new_run_dir(spark, "splits_columns")
    split = split_listings(read_listings(spark, data_dir))
    columns = _scalar_columns(split.drop("split"))
    chunked = split.withColumn("chunk", hash_fold("object_id", 1 + split.count() // chunk_rows))
    docs = records.column_layout(chunked, F.col("object_id"), columns, ["split", "chunk"])
    path = f"{root}/splits.json"
    records.write_column_layout(docs, path, columns, ["split", "chunk"])
    schema = T.StructType([split.schema[c] for c in columns])
    back = records.read_column_layout(spark, path, schema, "object_id", T.LongType())
    return back.drop("chunk").select("object_id", "split", *columns)


def vocabulary_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ranked term lists written as ``{list_name: [terms]}`` and read back as ranked rows."""
    root = root or new_run_dir(spark, "vocabulary")
    lists = read_table(spark, data_dir, "vocab_lists")
    path = records.write_term_lists(lists, f"{root}/lists")
    return records.ranked_terms(records.read_term_lists(spark, path))


def export_feature_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The enriched listing table exported as JSON lines and CSV, reloaded and compared."""
    root = root or new_run_dir(spark, "export_features")
    table = enriched_table(read_listings(spark, data_dir)).cache()
    columns = [c for c in table.columns if c != "object_id"]
    out = None
    for fmt, path in (("json", f"{root}/enriched.json"), ("csv", f"{root}/enriched.csv")):
        records.write_records(table, path)
        back = records.read_records(spark, path, table.schema)
        eq = records.rows_equal(table, back, "object_id", columns).select(F.lit(fmt).alias("format"), "*")
        out = eq if out is None else out.unionByName(eq)
    return out


VOCABULARY_ROUNDTRIP_SQL = """
SELECT list_name, CAST(i - 1 AS INTEGER) AS rank, terms[i] AS term
FROM vocab_lists, range(1, len(terms) + 1) AS r(i)
"""
