"""Score texts with a probabilistic suffix tree over words.

A state of the tree is a context of no, one or two words before the next. What follows a
context is mixed half and half with what follows its next shorter state. A context stays in the
tree only if its own counts predict the words after it better than the shorter state does, each
occurrence judged without itself. A word is scored from the longest context that stayed.

The tree grows with the corpus and is never held in one place. Texts are coded in blocks of
some hundred thousand words. A block sums up what it knows of each word, pair and triple; these numbers meet
in buckets of keys, are added up over all blocks and handed back. What contains a word or pair
that no other block has stays in its block. The blocks lie in a bucketed table and never move.
"""

from __future__ import annotations

import uuid
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontaminate import split_words
from riskloom.llm.near_duplicates import SPACES
from riskloom.session import new_run_dir, ship_package, shuffles_removed
from riskloom.sources.tables import read_table

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Tokens per bucket of keys.
BUCKET_TOKENS = 2_000_000
#: Most buckets of the tables that hold the blocks.
MOST_BUCKETS = 50_000
#: Stands for the end of a text, and before its first word for the start.
END = np.uint64(1)
#: Factors that keep words, pairs, triples and the two kinds of contexts apart.
WORD, PAIR, TRIPLE, SHORT, LONG = np.random.default_rng(12).integers(1, 2**63, 5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: What a block holds: its texts in codes, then what it learned about words, pairs and triples.
NUMBERS = {"lengths": np.int64, "learn": np.bool_, "vocabulary": np.uint64, "codes": np.uint32, "word_n": np.int64, "pair_n": np.int64,
           "word_alone": np.bool_, "pair_alone": np.bool_, "pair_own": np.bool_, "word_kept": np.bool_, "triple_n": np.int64, "triple_own": np.bool_}
#: The least number of times that a context must occur.
LEAST = 2


def _pack(values: np.ndarray) -> bytes:
    """How many bytes a value needs, then the highest bytes of all values, then the next ones: what repeats lies together."""
    if values.dtype == np.bool_:
        return bytes([-len(values) % 8]) + np.packbits(values).tobytes()
    low, high = (int(values.min()), int(values.max())) if len(values) else (0, 0)
    width = (max(high, -1 - low).bit_length() + (values.dtype.kind == "i") + 7) // 8 or 1
    return bytes([width]) + b"".join([(values >> shift).astype(np.uint8).tobytes() for shift in range(8 * width - 8, -1, -8)])


def _unpack(data: bytes, kind) -> np.ndarray:
    if kind is np.bool_:
        return np.unpackbits(np.frombuffer(data, np.uint8, offset=1), count=8 * (len(data) - 1) - data[0]).view(np.bool_)
    width, size = data[0], np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1)
    out = np.zeros((planes.shape[1], size), np.uint8)
    for i, plane in enumerate(planes):
        out[:, size - 1 - i] = plane
    return out.view(kind).ravel() >> 8 * (size - width)  # keeps the sign


def _mix(h: np.ndarray, factor: np.uint64) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * factor
    return h ^ (h >> np.uint64(29))


def _sort(numbers: np.ndarray):
    """The order of whole numbers, and which of them differ from the one before."""
    bits = len(numbers).bit_length()
    if len(numbers) and int(numbers.max()) >> 64 - bits:
        order = np.argsort(numbers, kind="stable")
        numbers = numbers[order]
    else:  # with the places in their last bits they are sorted as plain numbers, which is faster
        numbers = numbers << np.uint64(bits) | np.arange(len(numbers), dtype=np.uint64)
        numbers.sort()
        order = (numbers & np.uint64((1 << bits) - 1)).view(np.int64)
        numbers >>= np.uint64(bits)
    new = np.ones(len(numbers), bool)
    np.not_equal(numbers[1:], numbers[:-1], out=new[1:])
    return order, new


def _distinct(numbers: np.ndarray):
    """One place of each distinct number, and which of them is at each place."""
    order, new = _sort(numbers)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


class Block:
    """Some texts as one stream of words, each text with an end."""

    def __init__(self, row):
        for name, kind in NUMBERS.items():
            setattr(self, name, _unpack(row[name], kind) if name in row else None)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.inner = np.ones(len(self.codes), bool)  # has a word of the same text before it
        self.inner[self.starts] = False
        self.before = np.roll(self.codes, 1)
        self.before[self.starts] = np.flatnonzero(self.vocabulary == END)
        self.learned = np.repeat(self.learn, self.lengths)
        kinds = np.uint64(len(self.vocabulary))
        self.pair_at, self.pair = _distinct(self.before * kinds + self.codes)
        self.pairs = _mix(_mix(self.vocabulary[self.before[self.pair_at]], PAIR) + self.vocabulary[self.codes[self.pair_at]], PAIR)
        if self.pair_n is not None:
            # Triples matter where the two words before are a context that occurs often enough.
            context = np.roll(self.pair, 1)
            self.third = np.flatnonzero(self.inner & (self.pair_n >= LEAST)[context])
            self.triple_at, self.triple = _distinct(context[self.third].view(np.uint64) * kinds + self.codes[self.third])
            at = self.third[self.triple_at]
            self.triples = _mix(_mix(self.pairs[context[at]], TRIPLE) + self.vocabulary[self.codes[at]], TRIPLE)

    def root(self, codes: np.ndarray, total: int, kinds: int) -> np.ndarray:
        return (self.word_n[codes] + 0.5) / (total + 0.5 * (kinds + 1))

    def after_one(self, at: np.ndarray, total: int, kinds: int) -> np.ndarray:
        """Probability of the words at some places, from the state of the word before them."""
        p, before = self.root(self.codes[at], total, kinds), self.before[at]
        return np.where(self.word_kept[before], 0.5 * self.pair_n[self.pair[at]] / np.maximum(self.word_n[before], 1) + 0.5 * p, p)


def _gain(n: np.ndarray, context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """By how much a context improves the log-probability of ``n`` equal words after it, in thousandths."""
    return np.where(n > 0, 1000 * n * np.log(0.5 * np.maximum(n - 1, 0) / np.maximum(context - 1, 1) / shorter + 0.5), 0.0)


def _shared(keys: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Places of the keys that other blocks may have, in the order of the keys' first bits."""
    at = np.flatnonzero(elsewhere)
    # The place takes the last bits of each key, so that plain numbers are sorted.
    last = np.uint64((1 << len(at).bit_length()) - 1)
    return at[np.sort(keys[at] & ~last | np.arange(len(at), dtype=np.uint64)) & last]


def _questions(ask, bits: int, batches):
    """Rows of a block's sorted keys and numbers, one for each bucket of keys."""
    for pdf in batches:
        for row in pdf.to_dict("records"):
            keys, n, elsewhere = ask(Block(row))
            order = _shared(keys, elsewhere)
            keys, n = keys[order], n[order]
            buckets = (keys >> np.uint64(64 - bits)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
            yield pd.DataFrame([(row["block"], buckets[a], _pack(keys[a:b]), _pack(n[a:b])) for a, b in zip(cuts, cuts[1:])],
                               columns=["block", "bucket", "keys", "n"])


def _add_up(bucket: pd.DataFrame) -> pd.DataFrame:
    """For each block's keys the sum over all blocks, whether it is the first to have a number, and whether no other has the key."""
    parts = [_unpack(x, np.int64) for x in bucket["n"]]
    n, keys = np.concatenate(parts), np.concatenate([_unpack(x, np.uint64) for x in bucket["keys"]])
    at, key = _distinct(keys)
    blocks = np.bincount(key)
    some = np.flatnonzero(n)[::-1]
    first = np.full(len(at), -1)
    first[key[some]] = some
    answers = {"total": np.rint(np.bincount(key, n)).astype(np.int64)[key], "own": first[key] == np.arange(len(key)), "alone": blocks[key] == 1}
    ends = np.cumsum([len(x) for x in parts])[:-1]
    return bucket[["block", "bucket"]].assign(**{name: [_pack(x) for x in np.split(values, ends)] for name, values in answers.items()})


# Each of these gives keys, a number for each, and whether another block may have the key too.


def count_words_and_pairs(b: Block):
    keys = np.concatenate([_mix(b.vocabulary, WORD), b.pairs])
    n = np.concatenate([np.bincount(b.codes, b.learned, len(b.vocabulary)), np.bincount(b.pair, b.learned, len(b.pairs))])
    return keys, n.astype(np.int64), np.ones(len(keys), bool)


def judge_words_count_triples(b: Block, total: int, kinds: int):
    before, at = b.before[b.pair_at], b.third[b.triple_at]
    gains = _gain(b.pair_n, b.word_n[before], b.root(b.codes[b.pair_at], total, kinds)) * b.pair_own
    n = np.concatenate([np.bincount(before, gains, len(b.vocabulary)), np.bincount(b.triple, b.learned[b.third], len(b.triples))])
    return (np.concatenate([_mix(b.vocabulary, SHORT), b.triples]), np.rint(n).astype(np.int64),
            np.concatenate([(b.word_n >= LEAST) & ~b.word_alone, ~(b.pair_alone[b.pair[at - 1]] | b.pair_alone[b.pair[at]])]))


def judge_pairs(b: Block, total: int, kinds: int):
    at = b.third[b.triple_at]
    context = b.pair[at - 1]
    gains = _gain(b.triple_n, b.pair_n[context], b.after_one(at, total, kinds)) * b.triple_own
    used = np.bincount(context, minlength=len(b.pairs)) > 0
    return _mix(b.pairs, LONG), np.rint(np.bincount(context, gains, len(b.pairs))).astype(np.int64), used & ~b.pair_alone


def _settle(asked, answers: pd.DataFrame):
    """For each key the sum over all blocks, whether this block is the first that has it, and whether it is the only one."""
    keys, total, elsewhere = asked
    own, alone = np.ones(len(keys), bool), ~elsewhere
    if elsewhere.any():
        order, answers = _shared(keys, elsewhere), answers.sort_values("bucket")
        for values, name, kind in ((total, "total", np.int64), (own, "own", np.bool_), (alone, "alone", np.bool_)):
            values[order] = np.concatenate([_unpack(x, kind) for x in answers[name]])
    return total, own, alone


def _with(blocks: pd.DataFrame, **more) -> pd.DataFrame:
    return blocks.assign(**{name: [_pack(value.astype(NUMBERS[name]))] for name, value in more.items()})


def _take_counts(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    b = Block(blocks.iloc[0])
    (n, own, alone), words = _settle(count_words_and_pairs(b), answers), len(b.vocabulary)
    return _with(blocks[["block"]], word_n=n[:words], pair_n=n[words:], word_alone=alone[:words], pair_alone=alone[words:], pair_own=own[words:]).assign(
        tokens=b.learned.sum(), kinds=np.count_nonzero(own[:words] & (n[:words] > 0)))


def _take_words(total: int, kinds: int):
    def take(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        b = Block(blocks.iloc[0])
        (n, own, _), words = _settle(judge_words_count_triples(b, total, kinds), answers), len(b.vocabulary)
        return _with(blocks[["block"]], word_kept=(n[:words] > 0) & (b.word_n >= LEAST), triple_n=n[words:], triple_own=own[words:])
    return take


def _take_scores(total: int, kinds: int):
    def take(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        b = Block(blocks.iloc[0])
        kept = _settle(judge_pairs(b, total, kinds), answers)[0] > 0
        p, context = b.after_one(np.arange(len(b.codes)), total, kinds), b.pair[b.third - 1]
        p[b.third] = np.where(kept[context], 0.5 * b.triple_n[b.triple] / b.pair_n[context] + 0.5 * p[b.third], p[b.third])
        return pd.DataFrame({
            "doc_id": blocks["doc_ids"].iloc[0], "held_out": ~b.learn, "n_tokens": b.lengths,
            "n_known": np.add.reduceat(b.word_n[b.codes] > 0, b.starts, dtype=np.int64), "train_tokens": total,
            "base_score": np.add.reduceat(np.log10(b.root(b.codes, total, kinds)), b.starts), "score": np.add.reduceat(np.log10(p), b.starts)})
    return take


def _encode(batches):
    task, number = TaskContext.get().partitionId(), 0
    for pdf in batches:
        # A NUL is a letter here: move it away from 0, which marks the gaps.
        raw = [t.encode().replace(b"\0", b"\xff") for t in pdf["text"]]
        ends = np.cumsum([len(r) for r in raw])
        for part in np.split(np.arange(len(raw)), np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1):
            if not len(part):
                continue
            texts = raw[part[0]:part[-1] + 1]
            words = split_words(np.frombuffer(b" ".join(texts), np.uint8), SPACES)
            bounds = np.searchsorted(words.first, np.cumsum([len(t) + 1 for t in texts]))
            vocabulary, codes, n = np.unique(np.insert(words.hash, bounds, END), return_inverse=True, return_counts=True)
            order = np.argsort(-n)  # small codes for frequent words
            yield _with(pd.DataFrame({"block": [(task << 32) + number], "size": len(codes), "doc_ids": [pdf["doc_id"].iloc[part].tolist()]}),
                        lengths=np.diff(bounds, prepend=0) + 1, learn=~pdf["held_out"].to_numpy(bool)[part], vocabulary=vocabulary[order], codes=np.argsort(order)[codes])
            number += 1


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The tree learns from the rows where ``held_out`` is false or null. Words end at white space,
    A-Z are lower-cased, and each text has an end that counts as a token; a null text has only
    that. ``n_known`` counts tokens that occur in training, ``train_tokens`` is the size of the
    training texts. ``score`` is the log10 probability of the text, ``base_score`` that from
    the smoothed frequencies of single tokens. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(2 * (size // BLOCK_BYTES) + 1, MOST_BUCKETS)

    def stored(df: DataFrame) -> DataFrame:
        """The rows as a table in buckets of blocks. Only reading it takes the catalog, so its name goes at once."""
        name = f"text_blocks_{uuid.uuid4().hex}"
        with shuffles_removed(spark):
            df.write.bucketBy(buckets, "block").option("compression", "zstd").option("path", new_run_dir(spark, "text-blocks")).saveAsTable(name)
        table = spark.table(name)
        spark.sql(f"DROP TABLE {name}")  # the files stay
        return table

    def exchange(blocks: DataFrame, ask, take, schema: str) -> DataFrame:
        """Add up what ``ask`` gives for each key over all blocks, and let every block ``take`` the sums."""
        asked = blocks.drop("doc_ids").mapInPandas(partial(_questions, ask, bits), "block bigint, bucket bigint, keys binary, n binary")
        answers = asked.groupBy("bucket").applyInPandas(_add_up, "block bigint, bucket bigint, total binary, own binary, alone binary")
        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(take, schema)

    coded = rows.mapInPandas(_encode, f"block bigint, size bigint, doc_ids array<{id_type}>, lengths binary, learn binary, vocabulary binary, codes binary")
    blocks = stored(coded)
    tokens = blocks.agg(F.sum("size")).first()[0] or 0
    bits = 1 + (tokens // BUCKET_TOKENS).bit_length()
    counts = stored(exchange(blocks, count_words_and_pairs, _take_counts, "block bigint, word_n binary, pair_n binary, word_alone binary, "
                             "pair_alone binary, pair_own binary, tokens bigint, kinds bigint"))
    sizes = [n or 0 for n in counts.agg(F.sum("tokens"), F.sum("kinds")).first()]
    blocks = blocks.join(counts.drop("tokens", "kinds"), "block")
    judged = stored(exchange(blocks, lambda b: judge_words_count_triples(b, *sizes), _take_words(*sizes),
                             "block bigint, word_kept binary, triple_n binary, triple_own binary"))
    return exchange(blocks.join(judged, "block"), lambda b: judge_pairs(b, *sizes), _take_scores(*sizes),
                    f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; one in five is held out from training."""
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return score_texts(read_table(spark, data_dir, "documents"), F.crc32(name) % 5 == 1)
