"""Exact token counts, also for documents too long to encode in one piece.

Documents up to ``chunk_chars`` characters are encoded whole. Longer ones are cut into
overlapping chunks that any executor can encode. Neighbouring chunks are spliced where
both start a word at the same character. The tokenizer splits a text into words from left
to right and merges bytes only inside a word, so from a shared word start on both chunks
hold the same tokens as the whole text. If an overlap has no shared word start (one very
long word, say), the document is encoded again with a wider overlap, in the end whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import new_run_dir, ship_package
from riskloom.sources.tables import read_table

#: Words this close to the end of a chunk may continue beyond it, or belong to a cut
#: special token, and so are no places to splice.
EDGE_CHARS = 32
LONG_CHARS = 65_536
#: How byte-level BPE splits a text into words; possessive loops keep it from backtracking.
BYTE_LEVEL_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """A tokenizer from its JSON text, which travels with the task: workers need no file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


@lru_cache(maxsize=2)
def token_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Whole text to token ids, as ``tokenizers`` gives them.

    Plain byte-level BPE vocabularies run in ``tiktoken``, which is about three times as fast
    and gives the same ids; its pattern engine has limits on long runs, so texts over
    ``LONG_CHARS`` characters and other kinds of tokenizers use ``tokenizers`` itself.
    """
    def exact(text: str) -> np.ndarray:
        return np.array(load_tokenizer(definition).encode(text, add_special_tokens=False).ids, np.uint32)

    spec = json.loads(definition)
    split = spec.get("pre_tokenizer") or {}
    byte_level = (spec["model"]["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                  and not split.get("add_prefix_space") and not spec.get("normalizer") and not spec.get("post_processor")
                  and not spec.get("truncation") and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))
    if not byte_level:
        return exact
    import tiktoken

    # The vocabulary shows bytes as characters: printable ones as they are, others from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: exact(text) if len(text) > LONG_CHARS else fast.encode_to_numpy(text, allowed_special="all")


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _append_counts(definition: str):
    def run(batches):
        encode = token_encoder(definition)
        for batch in batches:
            counts = [len(encode(text.as_py())) for text in batch.column("text")]
            kept = batch.select(["doc_id", "n_bytes"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])
    return run


def _word_starts(encoding, first: int) -> list[tuple[int, int]]:
    """(character in the document, tokens before it) of each word of a chunk at ``first``."""
    words, offsets = encoding.word_ids, encoding.offsets
    return [(first + offsets[i][0], i) for i in range(len(words)) if i == 0 or words[i] != words[i - 1]]


def _encode_chunks(definition: str, step: int, overlap: int):
    """Per chunk: its tokens, and the word starts it shares with the chunks before and after."""
    def run(batches):
        import pandas as pd

        tokenizer = load_tokenizer(definition)
        for pdf in batches:
            rows = []
            for digest, chunk, last, text in zip(pdf["digest"], pdf["chunk"], pdf["last"], pdf["text"]):
                encoding = tokenizer.encode(text, add_special_tokens=False)
                first, total = int(chunk) * step, len(encoding)
                starts = _word_starts(encoding, first)
                head = [{"at": p, "n": n} for p, n in starts if p < first + overlap] if chunk else []
                tail = [] if last else [{"at": p, "n": total - n} for p, n in starts
                                        if first + step <= p < first + len(text) - EDGE_CHARS]
                rows.append((digest, chunk, bool(last), total, head, tail))
            yield pd.DataFrame(rows, columns=["digest", "chunk", "last", "n_tokens", "head", "tail"])
    return run


def _count_long(long_docs: DataFrame, definition: str, chunk_chars: int, overlap: int) -> DataFrame:
    """(digest, n_tokens) of distinct long texts; one Spark job per widening of the overlap."""
    spark = long_docs.sparkSession
    starts = "array<struct<at:bigint,n:bigint>>"
    pending, done = long_docs.select("digest", "text").dropDuplicates(["digest"]), []
    while True:
        step = chunk_chars - overlap
        chunks = (pending.withColumn("chars", F.length("text"))
                  .withColumn("last_chunk", F.greatest(F.lit(0), F.ceil((F.col("chars") - overlap) / step) - 1))
                  .select("digest", "text", "last_chunk",
                          F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last_chunk").cast("bigint"))).alias("chunk"))
                  .select("digest", "chunk", (F.col("chunk") == F.col("last_chunk")).alias("last"),
                          F.col("text").substr((F.col("chunk") * step + 1).cast("int"), F.lit(chunk_chars)).alias("text"))
                  .repartition("digest", "chunk"))
        path = new_run_dir(spark, "token-chunks")
        chunks.mapInPandas(_encode_chunks(definition, step, overlap),
                           f"digest string, chunk bigint, last boolean, n_tokens bigint, head {starts}, tail {starts}"
                           ).write.parquet(path)
        encoded = spark.read.parquet(path)
        left = encoded.filter(~F.col("last")).select("digest", (F.col("chunk") + 1).alias("chunk"),
                                                    F.col("tail").alias("left_tail"))
        shared = F.array_min(F.array_intersect(F.transform("left_tail", lambda x: x["at"]),
                                               F.transform("head", lambda x: x["at"])))
        # Tokens of the left chunk from the splice on, and of the right chunk before it, count twice.
        surplus = (F.aggregate(F.filter("left_tail", lambda x: x["at"] == F.col("splice")), F.lit(0).cast("bigint"), lambda a, x: a + x["n"])
                   + F.aggregate(F.filter("head", lambda x: x["at"] == F.col("splice")), F.lit(0).cast("bigint"), lambda a, x: a + x["n"]))
        seams = (encoded.join(left, ["digest", "chunk"], "left").withColumn("splice", shared)
                 .withColumn("failed", (F.col("chunk") > 0) & F.col("splice").isNull())
                 .groupBy("digest").agg(F.max("failed").alias("failed"),
                                        F.sum(F.col("n_tokens") - F.coalesce(surplus, F.lit(0))).alias("n_tokens")))
        done.append(seams.filter(~F.col("failed")).select("digest", "n_tokens"))
        failed = seams.filter("failed").select("digest")
        if failed.isEmpty():
            break
        pending = pending.join(failed, "digest", "left_semi")
        overlap, chunk_chars = overlap * 8, chunk_chars * 8
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = LONG_CHARS, overlap: int = 2_048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``, as encoding the whole text gives.

    No begin, end or other token is added; special tokens written in a text count as the
    tokenizer's default has it. A null text has 0 bytes and 0 tokens. Repeated rows each
    return a row, and ids may be null. An empty table returns no rows.
    """
    if overlap * 2 > chunk_chars or overlap <= EDGE_CHARS:
        raise ValueError("overlap must exceed the edge and be at most half of chunk_chars")
    spark = docs.sparkSession
    ship_package(spark)
    definition = read_definition(tokenizer_path)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    is_long = (F.col("n_bytes") > chunk_chars) & (F.length("text") > chunk_chars)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    short = rows.filter(~is_long).mapInArrow(_append_counts(definition),
                                             f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
    long_docs = rows.filter(is_long).withColumn("digest", F.sha2("text", 256))
    if long_docs.isEmpty():
        return short
    counted = _count_long(long_docs, definition, chunk_chars, overlap)
    return short.unionByName(long_docs.select("doc_id", "n_bytes", "digest").join(counted, "digest")
                             .select("doc_id", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
