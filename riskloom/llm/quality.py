"""Document quality rules, tried in the order that rejects most per second.

Each rule is a Boolean expression over the text. On a sample we time every rule and see how
many documents it rejects; the cascade then tries rules by rejection per cost and stops at
the first that rejects. The order changes the time taken, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import new_run_dir
from riskloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Words of a window whose repetition counts.
WINDOW = 8
#: The rules that make up the base failure.
BASE_RULES = {"short", "repetitive"}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_list(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("bigint")


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOL)).cast("bigint")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur more than once in the list.

    Windows are compared by 64-bit hash. A list without a repeated window ends at the
    distinct count; otherwise windows are sorted by hash, and the places of equal
    neighbours give the covered words.
    """
    nothing = F.lit(0).cast("bigint")

    def covered(starts: Column) -> Column:
        reach = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                           lambda at, following: F.least(F.lit(WINDOW), F.coalesce(following - at, F.lit(WINDOW))))
        return F.aggregate(reach, nothing, lambda total, n: total + n)

    def places(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        compared = let(ranked, lambda r: F.zip_with(r, F.slice(r, 2, F.size(r)), lambda x, y: F.struct(
            x["i"].alias("i"), F.coalesce(x["h"] == y["h"], F.lit(False)).alias("same"))))
        repeated = let(compared, lambda c: F.zip_with(
            c, F.concat(F.array(F.lit(False)), F.transform(c, lambda x: x["same"])),
            lambda x, before: F.when(x["same"] | before, x["i"])))
        return F.sort_array(F.filter(repeated, lambda i: i.isNotNull()))

    def of(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
        return F.when(F.size(w) <= WINDOW, nothing).otherwise(let(windows, lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), nothing).otherwise(let(places(h), covered))))

    return let(words, of)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or more than 30 % of the words repeat."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def rules(text: Column) -> dict[str, Column]:
    """Name and condition of rejection. Limits leave room for prose of any language."""
    return {
        "short": word_count(text) < 20,
        "repetitive": let(word_list(text), lambda w: 100 * repeated_words(w) > 30 * F.size(w)),
        "symbols": 10 * symbol_count(text) > 2 * word_count(text),
        "repeated lines": let(F.split(text, "\n", -1), lambda x: F.size(x) > 4) & (
            10 * duplicate_lines(text) > 5 * F.regexp_count(text, F.lit(r"(?m)^.*[^\x20\x09-\x0D]"))),
        "exclamations": 10 * F.regexp_count(text, F.lit("!")) > 5 * word_count(text),
        "long words": word_chars(text) > 40 * word_count(text),
    }


def order_rules(docs: DataFrame, text_col: str = "text", sample_rows: int = 400, seed: int = 7) -> list[str]:
    """Rule names by rejected share per second, measured on about ``sample_rows`` documents."""
    spark = docs.sparkSession
    conditions = rules(F.col("text"))
    total = docs.count()
    if not total:
        return list(conditions)
    path = new_run_dir(spark, "rule-sample")
    (docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
     .sample(min(1.0, sample_rows / total), seed).write.parquet(path))
    sample = spark.read.parquet(path)

    def measure(condition: Column) -> tuple[int, float]:
        began = time.perf_counter()
        return sample.agg(F.count_if(condition)).first()[0], time.perf_counter() - began

    idle = measure(F.length("text") < 0)[1]  # reading the sample, which every rule has to do
    worth = {}
    for name, condition in conditions.items():
        rejected, seconds = measure(condition)
        worth[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(conditions, key=lambda name: -worth[name])


def rejected_by(text: Column, order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects, else null; later rules are not evaluated."""
    conditions = rules(text)
    verdict = F.when(conditions[order[0]], order[0])
    for name in order[1:]:
        verdict = verdict.when(conditions[name], name)
    return verdict


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that no rule rejects, with all their columns. Null texts are rejected as short."""
    order = order_rules(docs, text_col)
    return docs.filter(rejected_by(F.coalesce(F.col(text_col), F.lit("")), order).isNull())


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every row: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``.

    A null text has no words and fails. Repeated rows each return a row, an empty table none.
    """
    # The base failure covers two of the rules, so the verdict on the rest needs only the others.
    order = [name for name in order_rules(docs, text_col) if name not in BASE_RULES]
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    measured = rows.select(
        "doc_id", "text", word_chars(text).alias("word_chars"), symbol_count(text).alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        let(word_list(text), lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"),
                                                repeated_words(w).alias("n_repeat_words"))).alias("words"))
    failed = base_failed(F.col("words.n_words"), F.col("words.n_repeat_words"))
    return measured.select("doc_id", "words.n_words", "word_chars", "n_symbols", "n_dup_lines", "words.n_repeat_words",
                           failed.alias("base_failed"),
                           F.when(failed, False).otherwise(rejected_by(text, order).isNull()).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it belongs in a training corpus."""
    return judge_documents(read_table(spark, data_dir, "documents"))
