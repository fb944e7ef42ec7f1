import corpus_pipeline
from pyspark.sql import functions as F


def prose(seed, words=80):
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 99991}" for i in range(words))


def test_each_stage_takes_effect(spark, tmp_path):
    # The address is made up for the test.
    texts = {1: prose(1), 2: prose(1) + " extra", 3: prose(3), 4: "too short", 5: prose(5) + " " + prose(50, 12),
             6: prose(6) + " write to someone@mail.example now", 7: None, 8: prose(8), 9: prose(8)}
    docs = spark.createDataFrame([(i, t, "row") for i, t in texts.items()] + [(3, texts[3], "row")], "doc_id bigint, text string, row string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(50, 12))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "row"]
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert left == [[1, 2, 3, 3, 5, 6, 8, 9], [1, 3, 5, 6, 8], [1, 3, 6, 8], [1, 3, 6, 8]]
    assert docs.filter(F.col("text").contains("write to [EMAIL] now")).count() == 1
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.collect()) == [1, 3, 6, 8]
    assert {"ids", "sequence_id", "offset"} <= set(packed.columns)
