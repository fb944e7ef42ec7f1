"""Remove long passages that occur earlier in the corpus, wherever they start.

Strings are named by bucket-pointer refinement: a byte's name is its value, and a string of
2k bytes is named by the names of its halves, so each level reuses the one before. Of every
``LENGTH``-byte string only the 32-byte part with the smallest name is looked up. Equal
strings choose the same part, so they share its bucket, and about three positions in a
hundred are enough to find every repeat.

Buckets with one member, by far most, are done. The others are refined by the names of the
text around their members: where the whole surroundings occurred before, all strings there are
repeats; where surroundings differ, the names of the single strings decide. A bucket is compared
in one task up to ``CROWD`` members; beyond, its strings are spread over the cluster by name.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.near_duplicates import whole_groups
from riskloom.operators.ranking import global_rank
from riskloom.session import new_run_dir, ship_package
from riskloom.sources.tables import read_table

#: Bytes of a string that counts as repeated, and of the part by which it is looked up.
LENGTH, PART = 100, 32
PARTS = LENGTH - PART + 1
#: Members of a bucket that one task compares.
CROWD = 100_000
#: String starts handled at a time; a place must fit 16 bits together with a string's length.
SLICE = 60_000

_RANDOM = np.random.default_rng(100)
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LEFT, _RIGHT = _RANDOM.integers(1, 2**62, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * _LEFT + (b ^ (b >> np.uint64(31))) * _RIGHT
    return h ^ (h >> np.uint64(32))


def part_names(data: np.ndarray) -> np.ndarray:
    """Name of the ``PART`` bytes from each position on."""
    names, size = _BYTES[data], 1
    while size < PART:
        names = _pair(names[:-size], names[size:])
        size *= 2
    return names


def string_names(parts: np.ndarray) -> np.ndarray:
    """Name of the ``LENGTH`` bytes from each position on, from the names of their parts."""
    double = _pair(parts[:-PART], parts[PART:])
    rest = LENGTH - 2 * PART
    return _pair(double[:-rest], double[rest:])


def _anchors(data: np.ndarray, ends: np.ndarray):
    """(first string start, last one, bucket, name of the surroundings) for each part looked up.

    ``ends`` are the ends of the documents that ``data`` joins; no string crosses them.
    """
    for at in range(0, len(data) - LENGTH + 1, SLICE):
        piece = data[at:at + SLICE + LENGTH - 1]
        names = part_names(piece)
        lowest, size = (names & ~np.uint64(0xFFFF)) | np.arange(len(names), dtype=np.uint64), 1
        while size * 2 <= PARTS:
            lowest = np.minimum(lowest[:-size], lowest[size:])
            size *= 2
        lowest = np.minimum(lowest[:len(lowest) - PARTS + size], lowest[PARTS - size:])
        starts = np.arange(at, at + len(lowest))
        inside = np.flatnonzero(starts + LENGTH <= ends[np.searchsorted(ends, starts, "right")])
        if not len(inside):
            continue
        chosen = (lowest[inside] & np.uint64(0xFFFF)).astype(np.int64)
        new = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(inside, prepend=-9) != 1))
        first, last, part = inside[new], inside[np.append(new[1:], len(inside)) - 1], chosen[new]
        strings = string_names(names)
        place = ((part - first) * 128 + last - first).astype(np.uint64)
        yield at + first, at + last, names[part], _pair(_pair(strings[first], strings[last]), place)


def _find_anchors(batches):
    for pdf in batches:
        raw = pdf["data"].tolist()
        ends = np.cumsum([len(r) for r in raw])
        for first, last, bucket, around in _anchors(np.frombuffer(b"".join(raw), np.uint8), ends):
            doc = np.searchsorted(ends, first, "right")
            begin = first - np.where(doc > 0, ends[doc - 1], 0)
            yield pd.DataFrame({"bucket": bucket.astype(np.int64), "around": around.astype(np.int64),
                                "doc": pdf["doc"].to_numpy()[doc], "place": begin * 128 + last - first})


def _cut_surroundings(batches):
    """The text around each undecided part: all bytes of the strings that look it up."""
    for pdf in batches:
        for doc, data, open_places in zip(pdf["doc"], pdf["data"], pdf["open"]):
            rows = [(p["bucket"], doc, p["place"], p["crowded"], data[p["place"] // 128:p["place"] // 128 + p["place"] % 128 + LENGTH])
                    for p in open_places]
            yield pd.DataFrame(rows, columns=["bucket", "doc", "place", "crowded", "data"])


def _strings(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, name, document and start of every string in the surroundings."""
    place = pdf["place"].to_numpy()
    count = place % 128 + 1
    sizes = count + LENGTH - 1
    names = string_names(part_names(np.frombuffer(b"".join(pdf["data"]), np.uint8)))
    row = np.repeat(np.arange(len(pdf)), count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return row, names[np.repeat(np.cumsum(sizes) - sizes, count) + nth], pdf["doc"].to_numpy()[row], place[row] // 128 + nth


def _name_strings(batches):
    for pdf in batches:
        if len(pdf):
            _, name, doc, start = _strings(pdf)
            yield pd.DataFrame({"name": name.astype(np.int64), "doc": doc, "start": start})


def _find_repeats(batches):
    """Runs of strings that occurred before, from surroundings that share a bucket."""
    for pdf in whole_groups(batches, "bucket"):
        row, name, doc, start = _strings(pdf)
        order = np.lexsort((start, doc, name))
        repeat = np.zeros(len(order), bool)
        repeat[order[1:]] = name[order[1:]] == name[order[:-1]]
        found = np.flatnonzero(repeat)
        if len(found):
            new = np.flatnonzero((np.diff(found, prepend=-9) != 1) | (np.diff(row[found], prepend=-1) != 0))
            last = found[np.append(new[1:], len(found)) - 1]
            yield pd.DataFrame({"doc": doc[found[new]], "start": start[found[new]], "end": start[last] + LENGTH})


def _remove(batches):
    for pdf in batches:
        removed, spans, kept = [], [], []
        for data, repeats in zip(pdf["data"], pdf["repeats"]):
            keep, at, n = [], 0, 0
            for start, end in sorted((r["start"], r["end"]) for r in repeats) if repeats is not None else ():
                if start > at or not n:
                    keep.append(data[at:start])
                    n += 1
                at = max(at, end)
            kept.append(b"".join([*keep, data[at:]]))
            removed.append(len(data) - len(kept[-1]))
            spans.append(n)
        yield pd.DataFrame({"doc_id": pdf["doc_id"], "n_bytes": pdf["data"].map(len), "n_removed": removed, "n_spans": spans, "kept": kept})


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes left once every byte inside a ``LENGTH``-byte string that
    also starts earlier (in a smaller id, or before in the same text) is gone; it may end
    inside a character. Repeats are judged on the input. Null texts are empty. Rows without an
    id come first, and rows that share an id follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    ids = rows.agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("ids")).first()
    if ids["n"] == ids["ids"] and rows.schema["doc_id"].dataType.simpleString() in ("int", "bigint"):
        rows = rows.withColumn("doc", F.col("doc_id").cast("bigint"))
    else:
        path = new_run_dir(spark, "ordered-texts")
        global_rank(rows, [F.col("doc_id").asc_nulls_first(), F.col("data")], "doc").write.parquet(path)
        rows = spark.read.parquet(path)
    # One shuffle by bucket serves both: is it the first with its surroundings, do others differ?
    anchors = rows.select("doc", "data").mapInPandas(_find_anchors, "bucket bigint, around bigint, doc bigint, place bigint")
    bucket = Window.partitionBy("bucket")
    path = new_run_dir(spark, "shared-parts")
    (anchors.repartition("bucket")
     .withColumn("nth", F.row_number().over(Window.partitionBy("bucket", "around").orderBy("doc", "place")))
     .withColumn("differ", F.min("around").over(bucket) != F.max("around").over(bucket))
     .withColumn("crowded", F.count("*").over(bucket) > CROWD)
     .filter("nth > 1 or differ").select("bucket", "doc", "place", "crowded", (F.col("nth") > 1).alias("repeat")).write.parquet(path))
    shared = spark.read.parquet(path)
    # Both joins with the texts are in one query and share their shuffle.
    texts = rows.select("doc", "data", "doc_id")
    undecided = shared.filter("not repeat").groupBy("doc").agg(F.collect_list(F.struct("bucket", "place", "crowded")).alias("open"))
    around = texts.join(undecided, "doc").mapInPandas(_cut_surroundings, "bucket bigint, doc bigint, place bigint, crowded boolean, data binary")
    single = around.filter("not crowded").repartition("bucket").sortWithinPartitions("bucket").mapInPandas(_find_repeats, "doc bigint, start bigint, end bigint")
    if not shared.filter("crowded and not repeat").isEmpty():
        path = new_run_dir(spark, "crowded-strings")
        around.filter("crowded").mapInPandas(_name_strings, "name bigint, doc bigint, start bigint").write.parquet(path)
        strings = spark.read.parquet(path)
        path = new_run_dir(spark, "first-strings")
        strings.groupBy("name").agg(F.min(F.struct("doc", "start")).alias("first")).write.parquet(path)
        later = strings.join(spark.read.parquet(path), "name").filter(F.struct("doc", "start") > F.col("first"))
        single = single.unionByName(later.select("doc", "start", (F.col("start") + LENGTH).alias("end")))
    start = F.floor(F.col("place") / 128)
    runs = shared.filter("repeat").select("doc", start.alias("start"), (start + F.col("place") % 128 + LENGTH).alias("end"))
    repeats = runs.unionByName(single).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return texts.join(repeats, "doc", "left").select("doc_id", "data", "repeats").mapInPandas(
        _remove, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    found = remove_repeated_text(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
