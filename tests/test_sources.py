"""Record readers: JSON array documents, missing files and struct flattening."""

import json
import os
import tempfile
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from riskloom.sources.records import flatten_structs, read_column_layout, read_records


def test_json_array_document_reads_back_every_listing(spark, tiny_dir):
    """Listings written as one JSON array per file read back equal, nested lists included."""
    src = spark.read.parquet(f"{tiny_dir}/listings.parquet")
    rows = [r.asDict(recursive=True) for r in src.collect()]
    folder = tempfile.mkdtemp(prefix="array-doc-")
    path = os.path.join(folder, "listings.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(rows, fh, ensure_ascii=False, indent=1)
    back = read_records(spark, path, src.schema, array_document=True)
    assert back.count() == len(rows)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_missing_record_file_is_an_error(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="none-"), "absent.json")
    with pytest.raises(AnalysisException):
        read_records(spark, missing, spark.range(1).schema).collect()


def test_flatten_structs_keeps_lists(spark):
    # Made-up nested row for the test.
    df = spark.createDataFrame(
        [(1, ("Hall", ("Main St", "12")), [1, 2])],
        "id bigint, venue struct<name string, address struct<street string, number string>>, tiers array<int>")
    flat = flatten_structs(df)
    assert flat.columns == ["id", "venue.name", "venue.address.street", "venue.address.number", "tiers"]
    assert tuple(flat.first()) == (1, "Hall", "Main St", "12", [1, 2])


def test_column_documents_with_other_labels_and_many_rows(spark, tmp_path):
    """Labels may be missing or in another order, and a large document is read in time by its length."""
    schema = T.StructType([T.StructField(c, T.LongType()) for c in "abcd"])
    (tmp_path / "few.json").write_text(json.dumps({"a": {"1": 10, "2": 20}, "b": {"3": 33, "1": 11}, "c": {"2": None, "1": 12}}))
    few = read_column_layout(spark, str(tmp_path / "few.json"), schema, "id", T.LongType()).collect()
    assert sorted(map(tuple, few)) == [(1, 10, 11, 12, None), (2, 20, None, None, None), (3, None, 33, None, None)]
    n = 40_000
    (tmp_path / "many.json").write_text(json.dumps({c: {str(i): i + k for i in range(n)} for k, c in enumerate("abcd")}))
    began = time.perf_counter()
    many = read_column_layout(spark, str(tmp_path / "many.json"), schema, "id", T.LongType()).collect()
    assert time.perf_counter() - began < 10
    assert sorted(map(tuple, many)) == [(i, i, i + 1, i + 2, i + 3) for i in range(n)]
