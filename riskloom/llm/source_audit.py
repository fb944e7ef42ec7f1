"""How far each source's vocabulary departs from its language and from other sources.

Terms are counted where the texts are read. A term of up to 8 bytes is packed into one 64-bit
number, one of up to 16 bytes into two; these are sorted by radix and counted as runs. Longer
terms go to buckets of equal length and are sorted as bytes. Every sort is stable, so the
documents of a term stay in order and are counted in the same pass.

Only counts per term and source leave the tasks. Shares are whole billionths, and every value
is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import new_run_dir, ship_package
from riskloom.sources.tables import read_table

#: Bytes of text counted at a time.
SLICE_BYTES = 16 << 20
#: Terms are runs of a-z (A-Z count as a-z) and non-ASCII characters; other bytes are gaps.
FOLD = np.zeros(256, np.uint8)
FOLD[ord("a"):ord("z") + 1] = FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
FOLD[0x80:] = np.arange(0x80, 0x100)
#: Keeps the first 0 to 8 bytes of a little-endian word.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
SHARES = 1_000_000_000


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """Stable order of rows by 64-bit keys; NumPy sorts 16-bit digits by radix."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 64, 16):
            digit = (key >> np.uint64(shift)).astype(np.uint16)[order]
            if (digit != digit[0]).any():
                order = order[np.argsort(digit, kind="stable")]
    return order


def count_runs(changes: np.ndarray, group: np.ndarray, doc: np.ndarray):
    """First row, rows and documents of each run of one term and group; ``changes`` marks new terms."""
    starts = np.flatnonzero(changes | (np.diff(group, prepend=-1) != 0))
    new_doc = changes | (np.diff(doc, prepend=-1) != 0)
    return starts, np.diff(starts, append=len(group)), np.add.reduceat(new_doc, starts, dtype=np.int64)


def count_terms(texts: list[bytes], group: np.ndarray):
    """(terms, group, occurrences, documents) by kind of term, for texts ordered by ``group``."""
    text = FOLD[np.frombuffer(b" ".join(texts) + bytes(17), np.uint8)]
    edge = np.flatnonzero(np.diff(text != 0, prepend=False))
    first, size = edge[::2], edge[1::2] - edge[::2]
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), first, "right")
    eight = np.lib.stride_tricks.sliding_window_view(text, 8)
    for low, high in ((1, 8), (9, 16)):
        own = np.flatnonzero((size >= low) & (size <= high))
        if len(own):
            at, n = first[own], size[own]
            keys = [eight[at + k].view(np.uint64)[:, 0] & FIRST_BYTES[np.clip(n - k, 0, 8)] for k in range(0, high, 8)]
            order = radix_order(keys)
            keys, own = [k[order] for k in keys], doc[own][order]
            changes = np.any([np.diff(k, prepend=~k[:1]) != 0 for k in keys], axis=0)
            starts, n, docs = count_runs(changes, group[own], own)
            yield np.stack([k[starts] for k in keys], axis=1).view(f"S{high}")[:, 0], group[own][starts], n, docs
    for length in np.unique(size[size > 16]):
        own = np.flatnonzero(size == length)
        terms = np.array([text[a:a + length].tobytes() for a in first[own]], f"S{length}")
        order = np.argsort(terms, kind="stable")
        terms, own = terms[order], doc[own][order]
        starts, n, docs = count_runs(np.append(True, terms[1:] != terms[:-1]), group[own], own)
        yield terms[starts], group[own][starts], n, docs


def _count(batches):
    for batch in batches:
        sizes = np.array(batch.column("size"))
        langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        codes = np.array(langs.indices, np.int64) * len(sources.dictionary) + np.array(sources.indices)
        for piece in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1):
            piece = piece[np.argsort(codes[piece], kind="stable")]
            texts = [t.as_py().encode() for t in batch.column("text").take(pa.array(piece))]
            for terms, group, n, docs in count_terms(texts, codes[piece]) if texts else ():
                lang, source = np.divmod(group, len(sources.dictionary))
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
                     pa.array(terms.tolist(), pa.binary()), pa.array(n), pa.array(docs)],
                    names=["lang", "source", "term", "n", "docs"])


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; never 0."""
    return F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(SHARES).cast("decimal(10,0)"),
                           (total + terms).cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _add_pairs(batches):
    """Divergence of every source from every other one, summed over a batch's terms."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in dict.fromkeys(langs):
            shares = np.stack(batch.column("shares").filter(pa.array(langs == lang)).to_numpy(zero_copy_only=False))
            sums = [((own[:, None] - shares) ** 2 // shares).sum(axis=0).tolist() for own in shares.T]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(sums)), pa.array(range(len(sums)), pa.int32()), pa.array(sums)],
                                             names=["lang", "own", "sums"])


def audit_sources(docs: DataFrame, least_docs: int = 3, top: int = 200, text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Terms in at least ``least_docs`` documents of a language count. In part ``pair`` the items
    are the language's other sources, and ``value`` sums (p - q)^2 / q over all terms, where p
    and q are a term's shares in the two sources. In part ``term`` the items are the ``top``
    terms that the source uses more than its language does. Null texts, languages and sources
    count as empty ones. A source without terms has pairs only; no documents give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = new_run_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name)
                         for name, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    counted = rows.withColumn("size", F.octet_length("text")).mapInArrow(
        _count, "lang string, source string, term binary, n bigint, docs bigint")
    # One shuffle serves both sums: a term's counts per source, and their list per language.
    kept = stored(counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                  .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
                  .filter(F.col("docs") >= least_docs).select("lang", F.col("term").cast("string").alias("term"), "n", "sources"), "terms")
    by_source = kept.select("lang", "term", F.col("n").alias("lang_n"), F.explode("sources").alias("own")).select("lang", "term", "lang_n", "own.*")
    groups = stored(rows.select("lang", "source").distinct()
                    .join(by_source.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                    .join(kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms")), "lang", "left").na.fill(0), "sources")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    terms = by_source.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")).filter("p > q")
    terms = (terms.select("lang", "source", F.lit("term").alias("part"), "item", divergence(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top))

    members = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("members"), F.first("terms").alias("terms"))
    shares = kept.withColumn("counts", F.map_from_entries("sources")).join(members, "lang").select("lang", F.transform(
        "members", lambda m: share(F.coalesce(F.try_element_at("counts", m["source"]), F.lit(0)), m["total"], F.col("terms"))).alias("shares"))
    sums = (shares.mapInArrow(_add_pairs, "lang string, own int, sums array<bigint>")
            .select("lang", "own", F.posexplode("sums").alias("other", "value")).groupBy("lang", "own", "other").agg(F.sum("value").alias("value")))
    pairs = (members.select("lang", "members", F.posexplode("members").alias("own", "m")).select("lang", "own", F.col("m.source").alias("source"), F.posexplode("members").alias("other", "m"))
             .filter("own != other").join(sums, ["lang", "own", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("m.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
             .withColumn("rank", F.row_number().over(best)))
    return pairs.unionByName(terms)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of ``documents``, and the terms that set each one apart."""
    return audit_sources(read_table(spark, data_dir, "documents"))
