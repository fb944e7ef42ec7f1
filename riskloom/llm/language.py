"""Language of web pages from several sources of evidence.

A character model gives the likelihood of a page's visible text in each language. What the
markup declares and the suffix of the address add their own likelihoods, learned from how
they go with the texts. The prior is the mix of languages on the page's host, smoothed by
that of its site, smoothed by that of all pages. All of these are grouped sums over the whole
table, so a page with little text is judged by its surroundings.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import new_run_dir, ship_package
from riskloom.sources.tables import read_table

#: Hashed triples of letters, and how many pages' worth of belief each prior level has.
BUCKETS, STRENGTH = 1 << 15, 5.0

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"<[^<>]*>")


def triples(text: str) -> np.ndarray:
    """Hashed triples of UTF-8 bytes of the lower-cased text; runs of other characters are one gap."""
    data = np.frombuffer(re.sub(r"[\W\d_]+", " ", f" {text.lower()} ").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) >> np.uint32(17)


def fit_language_models(docs: DataFrame, per_language: int = 500, seed: int = 3, text_col: str = "text",
                        lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of triples, from labelled documents.

    Every language that occurs is known. One with up to ``per_language`` documents is learned
    from all of them, others from a random sample of about that many. Without labelled
    documents there are no languages.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    sample = labelled.join(F.broadcast(sizes), "lang").filter(F.rand(seed) * F.col("n") < per_language)
    counts: dict[str, np.ndarray] = {}
    for r in sample.select("lang", "text").toLocalIterator():
        counts.setdefault(r["lang"], np.ones(BUCKETS))
        np.add.at(counts[r["lang"]], triples(r["text"]), 1)
    if not counts:
        return [], np.zeros((0, BUCKETS))
    languages = sorted(counts)
    table = np.stack([counts[x] for x in languages])
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def _score(models: np.ndarray):
    def text_probabilities(html: pd.Series) -> pd.Series:
        out = []
        for page in html:
            found = triples(TAG.sub(" ", HIDDEN.sub(" ", page)))
            # Neighbouring triples overlap, so evidence grows with the root of their number.
            score = models[:, found].mean(axis=1) * len(found) ** 0.5 if len(found) else np.zeros(len(models))
            p = np.exp(score - score.max())
            out.append(p / p.sum())
        return pd.Series(out)
    return text_probabilities


def detect_languages(pages: DataFrame, languages: list[str], models: np.ndarray, id_col: str = "page_id",
                     url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, language, probability, declared`` for every row of ``pages``.

    Pages without text, markup or address get the most likely language of what is known.
    Ties go to the first language by name. Repeated rows each return a row. If no languages are
    known, language and probability are null.
    """
    spark = pages.sparkSession
    ship_package(spark)
    k = len(languages)
    html = F.coalesce(F.col(html_col), F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"://([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html[^>]*\slang=[\"']?([A-Za-z]{2,3})", 1))
    if not languages:
        return pages.select(F.col(id_col).alias("page_id"), F.lit(None).cast("string").alias("language"),
                            F.lit(None).cast("double").alias("probability"), F.nullif(declared, F.lit("")).alias("declared"))
    path = new_run_dir(spark, "page-languages")
    (pages.select(F.col(id_col).alias("page_id"), host.alias("host"),
                  F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"), F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1).alias("site"),
                  declared.alias("declared"),
                  F.pandas_udf(_score(models), "array<double>")(html).alias("text")).write.parquet(path))
    scored = spark.read.parquet(path)

    def vector(value) -> Column:
        return F.array(*[value(i) for i in range(k)])

    def sums(key: str) -> DataFrame:
        """Pages of each language per key, a few numbers for each."""
        own = new_run_dir(spark, f"languages-by-{key}")
        scored.groupBy(key).agg(vector(lambda i: F.sum(F.col("text")[i])).alias(f"of_{key}")).write.parquet(own)
        return spark.read.parquet(own)

    totals = scored.agg(*[F.sum(F.col("text")[i]) for i in range(k)]).first()
    totals = [x or 0.0 for x in totals]
    joined = scored
    for key in ("host", "site", "suffix", "declared"):
        joined = joined.join(sums(key), key)

    def log_posterior(i: int) -> Column:
        own = F.col("text")[i]
        others = {key: F.greatest(F.col(f"of_{key}")[i] - own, F.lit(0.0)) for key in ("host", "site", "suffix", "declared")}

        def size(key: str) -> Column:
            return F.aggregate(f"of_{key}", F.lit(0.0), lambda a, x: a + x) - 1

        prior = F.lit((totals[i] + 1) / (sum(totals) + k))
        for key in ("site", "host"):
            prior = (others[key] + STRENGTH * prior) / (F.greatest(size(key), F.lit(0.0)) + STRENGTH)
        signals = [F.ln((others[key] + 0.5) / (totals[i] + 1)) for key in ("suffix", "declared")]
        return F.ln(own + 1e-12) + F.ln(prior) + signals[0] + signals[1]

    posterior = joined.withColumn("score", vector(log_posterior)).withColumn("best", F.array_max("score"))
    return posterior.select(
        "page_id", F.element_at(F.array(*map(F.lit, languages)), F.array_position("score", F.col("best")).cast("int")).alias("language"),
        (1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))).alias("probability"),
        F.nullif("declared", F.lit("")).alias("declared"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, learned from the labelled documents."""
    languages, models = fit_language_models(read_table(spark, data_dir, "documents"))
    return detect_languages(read_table(spark, data_dir, "pages"), languages, models)
