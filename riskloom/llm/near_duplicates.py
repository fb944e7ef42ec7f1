"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A signature has 64 symbols of 16 bits. Two shingle sets of Jaccard similarity J differ in
about a 1 - J share of them; ``allowed_errors`` is the distance that a linked pair exceeds
with a chance below 1e-6. Signatures are cut into so many chunks that a pair within that
distance has a chunk with at most one error. Each chunk is indexed once per symbol left out,
so such a pair shares a key for certain.

Pairs are never listed. Within a key, a search from signature to signature gives the
connected groups; joined over all keys these are candidate groups, and all links lie inside
them. Each group's full shingle sets then meet, and exact comparison confirms the links.
Documents with equal sets count as one throughout. Keys and groups too large for one task are
cut into blocks, and each pair of blocks meets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.components import connected
from riskloom.llm.decontaminate import SLICE_BYTES, split_words
from riskloom.session import new_run_dir, ship_package
from riskloom.sources.tables import read_table

SYMBOLS = 64
#: Signatures and shingle sets that meet in one task, at most twice that many.
SIGNATURE_BLOCK, SET_BLOCK = 8192, 2048

#: Words end at white space (0x20, 0x09 to 0x0D); A-Z count as a-z.
SPACES = np.arange(256, dtype=np.uint8)
SPACES[[0x20, *range(0x09, 0x0E)]] = 0
SPACES[ord("A"):ord("Z") + 1] += 32

_RANDOM = np.random.default_rng(64)
_MULTIPLIERS = _RANDOM.integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, SYMBOLS, dtype=np.uint64)
_PLACES = _RANDOM.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def allowed_errors(similarity: float, miss: float = 1e-6) -> int:
    """Fewest symbol errors that a pair of this similarity exceeds with a chance below ``miss``."""
    p, below = 1 - similarity, 0.0
    for errors in range(SYMBOLS):
        below += comb(SYMBOLS, errors) * p**errors * (1 - p) ** (SYMBOLS - errors)
        if 1 - below < miss:
            return errors
    return SYMBOLS


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(33))


def shingle_sets(texts: list[str], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    at = 0
    while at < len(texts):
        to, total = at, 0
        while to < len(texts) and (to == at or total + len(texts[to]) <= SLICE_BYTES):
            total += len(texts[to])
            to += 1
        # A NUL is a letter here: move it away from 0, which marks the gaps.
        raw = [t.encode().replace(b"\0", b"\xff") for t in texts[at:to]]
        words = split_words(np.frombuffer(b" ".join(raw), np.uint8), SPACES)
        bounds = np.searchsorted(words.first, np.cumsum([0, *(len(r) + 1 for r in raw)]))
        grams = words.hash[:max(0, len(words.hash) - size + 1)] * _PLACES[0]
        for k in range(1, size):
            grams = grams + words.hash[k:len(words.hash) - size + 1 + k] * _PLACES[k]
        grams = _mix(grams)
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= size:
                yield np.unique(grams[a:b - size + 1])
            else:
                yield _mix(np.array([(words.hash[a:b] * _PLACES[size:size + b - a]).sum()] if b > a else [], np.uint64))
        at = to


def signature(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):  # bounds the memory for long texts
        part = shingles[at:at + 4096, None] * _MULTIPLIERS + _OFFSETS
        lowest = np.minimum(lowest, part.min(axis=0))
    return (_mix(lowest) >> np.uint64(48)).astype("<u2")


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketch(size: int):
    def run(batches):
        for pdf in batches:
            n, nodes, signatures = [], [], []
            for s in shingle_sets(pdf["text"].tolist(), size):
                n.append(len(s))
                nodes.append(_digest(s) if len(s) else None)
                signatures.append(signature(s).tobytes() if len(s) else None)
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "text_hash": pdf["text_hash"], "n_shingles": n,
                                "node": nodes, "signature": signatures})
    return run


def _keys(errors: int):
    """One key per symbol: the rest of its chunk, for chunks of which one has at most one error."""
    chunks = np.array_split(np.arange(SYMBOLS), errors // 2 + 1)

    def run(batches):
        for pdf in batches:
            symbols = np.frombuffer(b"".join(pdf["signature"]), "<u2").reshape(-1, SYMBOLS).astype(np.uint64) + np.uint64(1)
            weighed = symbols * _PLACES[:SYMBOLS]
            keys = np.empty(weighed.shape, np.uint64)
            for chunk in chunks:
                keys[:, chunk] = weighed[:, chunk].sum(axis=1)[:, None] - weighed[:, chunk] + _PLACES[SYMBOLS + chunk]
            yield pd.DataFrame({"key": _mix(keys).astype(np.int64).ravel(), "node": np.repeat(pdf["node"].to_numpy(), SYMBOLS)})
    return run


def in_blocks(rows: DataFrame, key: str, count: str, size: int) -> DataFrame:
    """Copy rows of keys with over ``size`` rows so that every two blocks of a key meet in one ``task``."""
    blocks = F.ceil(F.col(count) / size).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.least(own, j), F.greatest(own, j)))
    return rows.withColumn("task", F.explode(F.transform(pairs, lambda p: F.xxhash64(F.col(key), p)))).drop(count)


def whole_groups(batches, column: str):
    """Regroup sorted batches so that no value of ``column`` is cut."""
    held: list[pd.DataFrame] = []
    for pdf in batches:
        if not len(pdf):
            continue
        values = pdf[column].to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut or (held and held[-1][column].iloc[-1] != values[0]):
            if not cut:  # one value fills the batch and differs from what is held
                yield pd.concat(held, ignore_index=True)
                held = []
            else:
                yield pd.concat([*held, pdf[:cut]], ignore_index=True)
                held = []
        held.append(pdf[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def spread(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """First member of each one's connected group; ``near(x, others)`` tells which others touch x."""
    root, unseen = np.arange(n), np.arange(1, n)
    start, queue = 0, [0]
    while len(unseen):
        if not queue:
            start, unseen = int(unseen[0]), unseen[1:]
            queue.append(start)
            continue
        touched = near(queue.pop(), unseen)
        root[unseen[touched]] = start
        queue.extend(unseen[touched].tolist())
        unseen = unseen[~touched]
    return root


def _link_signatures(errors: int):
    """Links between each signature and the first one of its group within a key."""
    def run(batches):
        for pdf in whole_groups(batches, "task"):
            symbols = np.frombuffer(b"".join(pdf["signature"]), "<u2").reshape(-1, SYMBOLS)
            nodes = pdf["node"].to_numpy()
            edges = np.flatnonzero(np.diff(pdf["task"].to_numpy(), prepend=np.nan, append=np.nan) != 0)
            root = np.arange(len(pdf))
            sizes = np.diff(edges)
            two = edges[:-1][sizes == 2]
            near = (symbols[two] != symbols[two + 1]).sum(axis=1) <= errors
            root[two[near] + 1] = two[near]
            for a, n in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
                own = symbols[a:a + n]
                root[a:a + n] = a + spread(n, lambda x, others: (own[others] != own[x]).sum(axis=1) <= errors)
            linked = np.flatnonzero(root != np.arange(len(pdf)))
            yield pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]}).drop_duplicates()
    return run


def similar_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """First member of each one's group of sets linked by Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    percent = round(similarity * 100)
    marked = np.zeros(codes.max() + 1, bool)
    packed = {"rows": np.arange(len(sets)), "codes": codes, "starts": starts}

    def near(x: int, others: np.ndarray) -> np.ndarray:
        if len(others) < len(packed["rows"]) // 2:  # leave out sets that are settled
            packed["rows"] = others
            packed["codes"] = np.concatenate([codes[starts[i]:starts[i] + sizes[i]] for i in others])
            packed["starts"] = np.cumsum(sizes[others]) - sizes[others]
        own = codes[starts[x]:starts[x] + sizes[x]]
        marked[own] = True
        shared = np.add.reduceat(marked[packed["codes"]], packed["starts"], dtype=np.int64)
        marked[own] = False
        shared = shared[np.searchsorted(packed["rows"], others)]
        return 100 * shared >= percent * (sizes[others] + sizes[x] - shared)

    return spread(len(sets), near)


def _link_texts(size: int, similarity: float):
    """Confirmed links between members of each candidate group, from their whole texts."""
    def run(batches):
        for pdf in whole_groups(batches, "task"):
            for _, group in pdf.drop_duplicates(["task", "node"]).groupby("task", sort=False):
                nodes = group["node"].to_numpy()
                root = similar_sets(list(shingle_sets(group["text"].tolist(), size)), similarity)
                yield pd.DataFrame({"a": nodes, "b": nodes[root]})
    return run


def _families(docs: DataFrame, words: int, similarity: float, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, family`` of every row; no family without shingles."""
    spark = docs.sparkSession
    ship_package(spark)
    errors = allowed_errors(similarity)

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = new_run_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sketched = stored(rows.mapInPandas(_sketch(words), f"doc_id {id_type}, text_hash bigint, n_shingles bigint, "
                                                       "node binary, signature binary"), "sketches")
    distinct = stored(sketched.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("row"), F.min("signature").alias("signature")), "distinct-sets")
    # Signatures meet by key; keys of a single set, by far most, are dropped first.
    shared = (distinct.select("node", "signature").mapInPandas(_keys(errors), "key bigint, node binary")
              .withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1"))
    meeting = in_blocks(shared, "key", "n", SIGNATURE_BLOCK).join(distinct.select("node", "signature"), "node")
    groups = connected(meeting.repartition("task").sortWithinPartitions("task", "node")
                       .mapInPandas(_link_signatures(errors), "a binary, b binary"))
    # Full sets meet by candidate group.
    sizes = groups.groupBy("root").agg(F.count("*").alias("n"))
    members = (in_blocks(groups.join(sizes, "root"), "root", "n", SET_BLOCK)
               .join(distinct.select("node", "row.*"), "node").select("task", "node", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")))
    texts = rows.join(members, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    links = stored(texts.select("task", "node", "text").repartition("task").sortWithinPartitions("task", "node")
                   .mapInPandas(_link_texts(words, similarity), "a binary, b binary"), "links")
    if (sizes.agg(F.max("n")).first()[0] or 0) > SET_BLOCK:
        links = connected(links).select(F.col("node").alias("a"), F.col("root").alias("b"))
    labelled = distinct.select("node", "first_id").join(links.withColumnRenamed("a", "node"), "node", "left")
    labelled = labelled.withColumn("root", F.coalesce("b", "node"))
    lowest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = stored(labelled.join(lowest, "root").select("node", "component_id", F.col("root").alias("family")), "components")
    return (sketched.join(components, "node", "left")
            .select("doc_id", "text_hash", "n_shingles", "family", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def find_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Texts are lower-cased (A-Z) and cut into shingles of ``words`` words; shorter texts are one
    shingle. Documents are linked from the Jaccard ``similarity`` (whole percent) on;
    ``component_id`` is the smallest id reached over links. Null, empty and blank texts have no
    shingles and stay alone. Rows without an id take part, and have no ``component_id`` unless
    linked with rows that have one. Repeated rows are linked with each other.
    """
    return _families(docs, words, similarity, id_col, text_col).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row of each family of near-copies, the one with the smallest id, with all its columns.

    Texts without words have no copies, so only repeats of the same id are dropped there.
    """
    found = _families(docs, words, similarity, id_col, text_col)
    alone = F.concat_ws("/", "doc_id", "text_hash").cast("binary")
    chosen = found.groupBy(F.coalesce("family", alone)).agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("hash"))
    kept = rows.join(chosen, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left_semi")
    repeat = F.row_number().over(Window.partitionBy("id", "hash").orderBy("hash"))
    return kept.withColumn("repeat", repeat).filter("repeat = 1").select("row.*")


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """The family of near-copies of every document, by three-word shingles, and whether it is kept."""
    found = find_near_duplicates(read_table(spark, data_dir, "documents"), words=3, similarity=0.85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
