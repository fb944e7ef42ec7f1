"""Small tables with odd rows, shared by the operator tests."""


def odd_documents(spark, texts, **more):
    """``doc_id, text`` rows and further columns, one of them named like an internal column."""
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string, length int")
