"""Spelling variants: words one letter apart, found through a dictionary of trie-node pairs.

Every prefix of a word is a node of the forward trie, every suffix one of the reversed trie. A
node's number is computed from its parent's number and its letter, so tasks number alike
without sharing a trie. Leaving out a letter gives a pair (prefix node, suffix node), and so
does every gap between letters. Two words that differ in one letter share the pair that leaves
it out; if a word has a letter more, its pair without that letter is a gap pair of the other.

All words with one pair differ in a single letter, so no group outgrows the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import global_rank
from riskloom.session import new_run_dir, ship_package

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Start and factor of the node numbers in the forward and the reversed trie.
FORWARD, REVERSED = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93), (0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F)


def _count_words(batches):
    for pdf in batches:
        seen = Counter()
        for text in pdf["text"]:
            seen.update(LETTERS.findall(text.encode().lower().decode()))  # bytes lower-case A-Z only
        yield pd.DataFrame({"word": pd.Series([*seen], dtype=object), "n": [*seen.values()]})


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` for every run of Latin letters in ``docs``; only A-Z are lower-cased."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text")).filter("text is not null")
    return texts.mapInPandas(_count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def trie_nodes(letters: np.ndarray, start: int, factor: int) -> np.ndarray:
    """Numbers of the nodes on the way along each row of code points, the root first."""
    nodes = np.empty((len(letters), letters.shape[1] + 1), np.uint64)
    nodes[:, 0] = start
    for i in range(letters.shape[1]):
        h = (nodes[:, i] ^ letters[:, i]) * np.uint64(factor)
        nodes[:, i + 1] = h ^ (h >> np.uint64(32))
    return nodes


def _node_pairs(batches):
    """Rows of ``prefix, suffix, id, n, gap, first`` for every letter left out and every gap.

    ``first`` is false for a letter that repeats the one before: leaving out either of them
    gives the same word.
    """
    for pdf in batches:
        for size, words in pdf.groupby(pdf["word"].str.len()):
            letters = np.frombuffer("".join(words["word"]).encode("utf-32-le"), "<u4").reshape(-1, size).astype(np.uint64)
            prefix = trie_nodes(letters, *FORWARD)
            suffix = trie_nodes(letters[:, ::-1], *REVERSED)[:, ::-1]
            first = np.ones(letters.shape, bool)
            first[:, 1:] = letters[:, 1:] != letters[:, :-1]
            for a, b, gap in ((prefix[:, :-1], suffix[:, 1:], False), (prefix, suffix, True)):
                yield pd.DataFrame({
                    "prefix": a.ravel().view(np.int64), "suffix": b.ravel().view(np.int64),
                    "id": np.repeat(words["id"].to_numpy(), a.shape[1]), "n": np.repeat(words["n"].to_numpy(), a.shape[1]),
                    "gap": gap, "first": True if gap else first.ravel()})


def _neighbours(member: Column) -> Column:
    """How many words of the same pair are one letter from ``member``, and the most frequent of them."""
    near = F.filter("members", lambda other: (other["id"] != member["id"]) & F.when(
        other["gap"] == member["gap"], ~member["gap"]).otherwise(other["first"] & member["first"]))
    return F.struct(member["id"].alias("id"), F.size(near).alias("n_near"), F.array_min(
        F.transform(near, lambda other: F.struct((-other["n"]).alias("n"), other["id"].alias("id")))).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``id, root`` from ``id, form``: the end of each chain of forms. Every round halves the chains."""
    spark = forms.sparkSession
    links = forms.select("id", F.col("form").alias("root"))
    while True:
        path = new_run_dir(spark, "word-forms")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        further = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        joined = links.join(further, "root", "left")
        if joined.filter("next is not null").isEmpty():
            return links
        links = joined.select("id", F.coalesce("next", "root").alias("root"))


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``word, n``; words must be distinct.

    ``n_near`` counts the words exactly one inserted, deleted or replaced letter away. ``form``
    is the most frequent of them (ties: the first in code-point order) if it is at least
    ``ratio`` (2 or more) times as frequent as the word; ``root`` follows forms to the last one
    and is the word itself without a form. Empty words and nulls are left out; no rows give none.
    """
    spark = words.sparkSession
    ship_package(spark)
    path = new_run_dir(spark, "words")
    # Numbers follow the code-point order, so they can break ties.
    global_rank(words.filter("word != '' and n is not null").select("word", F.col("n").cast("bigint").alias("n")),
                [F.col("word")], "id").write.parquet(path)
    numbered = spark.read.parquet(path)
    pairs = numbered.mapInPandas(_node_pairs, "prefix bigint, suffix bigint, id bigint, n bigint, gap boolean, first boolean")
    groups = (pairs.repartition("prefix", "suffix").groupBy("prefix", "suffix")
              .agg(F.collect_list(F.struct("id", "n", "gap", "first")).alias("members")).filter(F.size("members") > 1))
    near = (groups.select(F.explode(F.transform("members", _neighbours)).alias("m")).select("m.*").filter("n_near > 0")
            .groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))
    path = new_run_dir(spark, "near-words")
    numbered.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best")).alias("best")).write.parquet(path)
    found = spark.read.parquet(path)
    roots = last_forms(found.filter("best is not null").select("id", F.col("best.id").alias("form")))
    spelled = numbered.select("id", "word")
    return (found.join(roots, "id", "left")
            .join(spelled.select(F.col("id").alias("form_id"), F.col("word").alias("form")), F.col("best.id") == F.col("form_id"), "left")
            .join(spelled.select(F.col("id").alias("root_id"), F.col("word").alias("root_word")), F.col("root") == F.col("root_id"), "left")
            .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", (-F.col("best.n")).alias("form_n")))


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5, text_col: str = "text") -> DataFrame:
    """:func:`group_spellings` of the words in ``docs`` with enough letters and occurrences."""
    frequent = count_words(docs, text_col).filter((F.col("n") >= least_count) & (F.length("word") >= least_letters))
    return group_spellings(frequent, ratio)
