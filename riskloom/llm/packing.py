"""Best-fit packing of tokenised documents into fixed-length training sequences.

The plan is made over the length histogram, not over documents: best-fit decreasing puts
whole counts of equal pieces into whole ranges of equally full sequences. Pieces then take
the planned slots by their rank within their length. The histogram has at most
``capacity`` rows. A range's free space at least halves each time it is filled, so the plan
has at most some 4 x capacity x log2(capacity) entries, however many documents there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tokens import default_tokenizer, read_definition, token_encoder
from riskloom.session import new_run_dir, ship_package
from riskloom.sources.tables import read_table

#: Rows of one length ranked by one task; longer lists are split and ranked in parts.
RANK_ROWS = 4096


@dataclass
class SlotPlan:
    """Ranges of slots, sorted by (length, first rank): ``per`` pieces go into each sequence
    from ``sequence`` on, the first of them at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    per: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Ranges of a length are contiguous; find the last one that starts at or before the rank.
        sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
        for value in np.unique(length):
            rows = np.flatnonzero(length == value)
            lo, hi = np.searchsorted(self.length, [value, value + 1])
            run = lo + np.searchsorted(self.rank[lo:hi], rank[rows], side="right") - 1
            nth = rank[rows] - self.rank[run]
            sequence[rows] = self.sequence[run] + nth // self.per[run]
            offset[rows] = self.offset[run] + nth % self.per[run] * value
        return sequence, offset


def plan_slots(histogram: dict[int, int], capacity: int) -> SlotPlan:
    """Best-fit decreasing over counts: each length goes to the fullest sequences it fits in."""
    free: dict[int, list[tuple[int, int]]] = {}  # free tokens -> ranges (first sequence, how many)
    runs, sequences = [], 0

    def keep(room: int, first: int, count: int) -> None:
        if room and count:
            free.setdefault(room, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        fits = sorted(room for room in free if room >= length)
        while left:
            if not fits:
                opened = -(-left // (capacity // length))
                keep(capacity, sequences, opened)
                sequences += opened
                fits = [capacity]
            room = fits[0]
            first, count = free[room].pop()
            if not free[room]:
                del free[room]
                fits.pop(0)
            per = room // length
            full = min(count, left // per)
            rest = left - full * per if full < count else 0
            for n, take in ((full, per), (1 if rest else 0, rest)):
                if n:
                    runs.append((length, rank, first, capacity - room, take))
                    keep(room - take * length, first, n)
                    first, count, rank, left = first + n, count - n, rank + n * take, left - n * take
            keep(room, first, count)
    runs.sort()
    return SlotPlan(*np.array(runs, np.int64).reshape(-1, 5).T)


def _cut(definition: str, capacity: int, end_id: int):
    """Token ids of each document and ``end_id``, cut into pieces of at most ``capacity``."""
    def run(batches):
        encode = token_encoder(definition)
        for batch in batches:
            source, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                tokens = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                first = len(tokens) % capacity or capacity  # a shorter piece comes first
                cuts = [0, *range(first, len(tokens) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    source.append(row), piece.append(k), start.append(a), length.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])
    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document, ready to be packed.

    ``ids`` holds little-endian unsigned 32-bit token ids, ``end_id`` last. Only documents
    longer than ``capacity`` are cut. A null or empty text is one piece of ``end_id`` alone.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_cut(read_definition(tokenizer_path), capacity, end_id),
                           f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (``length``).

    The pieces are first written to the session's shared folder, so ranks stay the same when
    a task is repeated. Slots of a sequence follow each other without gaps from 0. Equal rows
    take different slots, null ids are packed like others, and an empty table stays empty.
    """
    spark = pieces.sparkSession
    path = new_run_dir(spark, "pieces")
    pieces.write.parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.groupBy("length").agg(F.count("*").alias("of_length"))
    histogram = {r["length"]: r["of_length"] for r in counts.collect()}  # at most `capacity` rows
    if histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    plan = plan_slots(histogram, capacity)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(np.int64), rank.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    # A length can hold a third of all pieces: rank it in parts, then add the parts before.
    # Each piece travels as one struct, so its columns may have any names.
    sizes = spark.createDataFrame(list(histogram.items()), "length bigint, of_length bigint")
    parts = (stored.select(F.struct("*").alias("row"), F.col("length").cast("bigint").alias("length")).join(F.broadcast(sizes), "length")
             .withColumn("part", F.pmod(F.xxhash64("row"), F.lit(1) + F.floor(F.col("of_length") / RANK_ROWS))))
    before = (parts.groupBy("length", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
              .drop("n"))
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("row")))
    return (ranked.join(before, ["length", "part"])
            .withColumn("slot", slot("length", F.col("before") + F.col("rank") - 1)).select("row.*", "slot.*"))


def packed_documents(spark: SparkSession, data_dir: str, capacity: int = 2048) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), default_tokenizer(), capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
