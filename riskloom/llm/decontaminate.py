"""Benchmark decontamination by Wu-Manber search for many word patterns at once.

Every run of ``window`` words of a benchmark item is a pattern. A table over hashed pairs of
words tells how far a search position may jump: a pair found in no pattern skips almost a
whole window. Where the jump is zero, the pair ends a pattern; the patterns in the pair's
bucket are then compared word by word, and the bytes of what is left are compared directly.
Many stretches of text advance together, as NumPy arrays.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from riskloom.session import new_run_dir, ship_package
from riskloom.sources.tables import read_table

#: Text hashed at a time, in bytes, and word positions that one search lane covers.
SLICE_BYTES, LANE_WORDS = 1 << 20, 512

#: Words are runs of digits, a-z (A-Z count as a-z) and non-ASCII characters; in UTF-8 every
#: byte of such a character is 0x80 or more, so words can be told byte by byte.
FOLD = np.zeros(256, np.uint8)
FOLD[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
FOLD[ord("a"):ord("z") + 1] = FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
FOLD[0x80:] = np.arange(0x80, 0x100)

_FACTORS = np.random.default_rng(20).integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """Folded text with the byte range and 64-bit hash of every word."""

    text: np.ndarray
    first: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def joined(self, a: int, b: int) -> list[bytes]:
        return [self.text[i:j].tobytes() for i, j in zip(self.first[a:b], self.end[a:b])]


def split_words(raw: np.ndarray, fold: np.ndarray = FOLD) -> Words:
    """Words of UTF-8 bytes, hashed in slices that end between words; ``fold`` maps bytes between words to 0."""
    text = fold[raw]
    edge = np.flatnonzero(np.diff(text != 0, prepend=False, append=False))
    first, end = edge[::2], edge[1::2]
    hashes = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(end, first[at] + SLICE_BYTES)))
        sizes = end[at:to] - first[at:to]
        offsets = np.cumsum(sizes) - sizes
        inside = np.arange(sizes.sum()) - np.repeat(offsets, sizes)
        byte = text[np.repeat(first[at:to], sizes) + inside].astype(np.uint64)
        h = np.add.reduceat((byte + np.uint64(1)) * _FACTORS[inside % len(_FACTORS)], offsets)
        hashes[at:to] = h ^ (h >> np.uint64(29))
        at = to
    return Words(text, first, end, hashes)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Hash of each word with the word before it."""
    out = hashes * _FACTORS[0]
    out[1:] += hashes[:-1] * _FACTORS[1]
    return out ^ (out >> np.uint64(31))


class PatternSet:
    """Patterns of equally many words with their jump table and suffix buckets."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list[str]], size: int):
        self.size, self.block = size, min(2, size)
        self.words = list(patterns)
        self.items = list(patterns.values())
        flat = split_words(np.frombuffer(b" ".join(w for p in self.words for w in p), np.uint8))
        self.hashes = flat.hash.reshape(-1, size)
        blocks = np.stack([self._blocks(row) for row in self.hashes])[:, self.block - 1:]
        order = np.argsort(blocks[:, -1], kind="stable")
        self.words, self.items = [self.words[i] for i in order], [self.items[i] for i in order]
        self.hashes, blocks = self.hashes[order], blocks[order]
        self.suffix = blocks[:, -1]
        self.mask = np.uint64((1 << max(12, int(8 * blocks.size).bit_length())) - 1)
        self.jump = np.full(int(self.mask) + 1, size - self.block + 1, np.int32)
        for k in range(blocks.shape[1]):  # later blocks allow shorter jumps and overwrite longer ones
            self.jump[(blocks[:, k] & self.mask).astype(np.int64)] = blocks.shape[1] - 1 - k

    def _blocks(self, hashes: np.ndarray) -> np.ndarray:
        return _pairs(hashes) if self.block == 2 else hashes

    def find(self, text: Words, bounds: np.ndarray):
        """(last word, pattern) of each occurrence; ``bounds`` are documents' word ranges."""
        blocks = self._blocks(text.hash)
        low, high = bounds[:-1] + self.size - 1, bounds[1:]
        lanes = np.maximum(0, -(-(high - low) // LANE_WORDS))
        nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(low, lanes) + nth * LANE_WORDS
        stop = np.minimum(at + LANE_WORDS, np.repeat(high, lanes))
        found = []
        while len(at):
            jump = self.jump[(blocks[at] & self.mask).astype(np.int64)]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            alive = at < stop
            at, stop = at[alive], stop[alive]
        last = np.concatenate(found) if found else at
        lo, hi = (np.searchsorted(self.suffix, blocks[last], side) for side in ("left", "right"))
        last, pattern = np.repeat(last, hi - lo), np.repeat(lo - (np.cumsum(hi - lo) - (hi - lo)), hi - lo) + np.arange((hi - lo).sum())
        for k in range(self.size):
            same = text.hash[last - k] == self.hashes[pattern, -1 - k]
            last, pattern = last[same], pattern[same]
        for e, p in zip(last.tolist(), pattern.tolist()):
            if tuple(text.joined(e - self.size + 1, e + 1)) == self.words[p]:
                yield e, p


def compile_patterns(items: list[tuple[str, str]], window: int) -> list[PatternSet]:
    """Pattern sets by number of words; an item shorter than ``window`` is one pattern."""
    by_size: dict[int, dict[tuple[bytes, ...], list[str]]] = defaultdict(lambda: defaultdict(list))
    for item, text in items:
        words = split_words(np.frombuffer(text.encode(), np.uint8))
        n = len(words.first)
        for at in range(max(1, n - window + 1) if n else 0):
            owners = by_size[min(n, window)][tuple(words.joined(at, min(n, at + window)))]
            if item not in owners:
                owners.append(item)
    return [PatternSet(patterns, size) for size, patterns in sorted(by_size.items())]


def _scan(shared, more: bool):
    """Add one block of patterns' hits to each row; keep the text if more blocks follow."""
    def search(texts, hits, items):
        raw = [t.encode() for t in texts]
        words = split_words(np.frombuffer(b" ".join(raw), np.uint8))
        edges = np.cumsum([0, *(len(r) + 1 for r in raw)])
        bounds = np.searchsorted(words.first, edges)
        delta = np.zeros(len(words.first) + 1, np.int64)
        names = [set(i or ()) for i in items]
        for patterns in shared.value:
            for last, p in patterns.find(words, bounds):
                delta[last - patterns.size + 1] += 1
                delta[last + 1] -= 1
                names[np.searchsorted(bounds, last, "right") - 1].update(patterns.items[p])
        hit = np.cumsum(delta[:-1]) > 0
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            own = hit[a:b]
            if hits[k]:
                own = own | np.unpackbits(np.frombuffer(hits[k], np.uint8), count=b - a).astype(bool)
            yield int(b - a), int(own.sum()), np.packbits(own).tobytes() if more else None, sorted(names[k])

    def run(batches):
        for batch in batches:
            texts, hits, items = (batch.column(c).to_pylist() for c in ("text", "hits", "items"))
            out, at = [], 0
            while at < len(texts):
                to, size = at, 0
                while to < len(texts) and (to == at or size + len(texts[to]) <= SLICE_BYTES):
                    size += len(texts[to])
                    to += 1
                out += search(texts[at:to], hits[at:to], items[at:to])
                at = to
            n_words, n_hit, bits, names = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text") if more else pa.nulls(len(out), pa.string()),
                 pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(bits, pa.binary()),
                 pa.array(names, pa.list_(pa.string()))],
                names=["row", "text", "n_words", "n_hit", "hits", "items"])
    return run


def _search(rows: DataFrame, benchmark: DataFrame, window: int, item_col: str, item_text_col: str, block_bytes: int) -> DataFrame:
    """``row, n_words, n_hit, items`` from rows of ``row, text``; ``row`` may be any column."""
    spark = rows.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("words")).dropna()
    total = items.agg(F.coalesce(F.sum(F.octet_length("words")), F.lit(0))).first()[0]
    blocks = 1 + total // block_bytes
    state = rows.withColumns({"hits": F.lit(None).cast("binary"), "items": F.lit(None).cast("array<string>")})
    schema = (StructType([rows.schema["row"]]).add("text", "string").add("n_words", "long").add("n_hit", "long")
              .add("hits", "binary").add("items", ArrayType(StringType())))
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        patterns = compile_patterns([tuple(r) for r in own.collect()], window)
        more = block + 1 < blocks
        state = state.mapInArrow(_scan(spark.sparkContext.broadcast(patterns), more), schema)
        if more:
            path = new_run_dir(spark, "contamination")
            state.write.parquet(path)
            state = spark.read.parquet(path)
    return state.select("row", "n_words", "n_hit", "items")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       block_bytes: int = 16 << 20) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, ``items`` names
    the items found, each once. Benchmark text is sent to the tasks in blocks of about
    ``block_bytes``; with more than one block the state so far is written between them.
    Null and empty texts have no words; items without an id or words match nothing.
    Repeated documents each return a row; an empty table returns none.
    """
    rows = docs.select(F.col(id_col).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return _search(rows, benchmark, window, item_col, item_text_col, block_bytes).withColumnRenamed("row", "doc_id")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = 16 << 20) -> DataFrame:
    """Rows of ``docs``, with all their columns, that hold no window of a benchmark item."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = _search(rows, benchmark, window, item_col, item_text_col, block_bytes)
    return found.filter("n_hit = 0").select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str, window: int = 10) -> DataFrame:
    """How much of every document repeats benchmark text, and a digest of the items found."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
