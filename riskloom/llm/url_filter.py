"""URL filter: site rules first, character language models for the rest.

Pages that a rule allows or blocks are labelled examples. From them we count which character
follows which one or two others, separately for accepted and rejected addresses. The counts
give two Markov models whose context length varies: each longer context is trusted as far as
it was seen, the rest falls to the shorter one (Witten-Bell smoothing). An address is judged
by its mean log-likelihood ratio against a threshold calibrated on labelled addresses that
were held out. The whole model is one array of ``SYMBOLS`` ** 3 numbers.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.quality import let
from riskloom.session import new_run_dir
from riskloom.sources.tables import read_table

#: Letters, one symbol for all digits, some marks; any other character is the last symbol.
ALPHABET = string.ascii_lowercase + "0/.-?"
SYMBOLS = len(ALPHABET) + 1

#: host and path prefixes; the longest that fits an address decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, address, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, address, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a parent domain whose path starts the address's path, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        site, slash, start = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def gram_codes(url: Column) -> Column:
    """A number below ``SYMBOLS`` ** 3 for each character of the address with the two before it."""
    text = F.regexp_replace(F.lower(F.regexp_replace(url, r"(?s)^.*?://", "")), "[0-9]", "0")
    characters = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    # 0 stands for characters outside the alphabet and for the two places before the text.
    symbols = F.transform(characters, lambda c: F.instr(F.lit(ALPHABET), c))
    start = F.array(F.lit(0), F.lit(0))
    return let(F.concat(start, symbols), lambda s: F.zip_with(
        F.slice(s, 1, F.size(s) - 2),
        F.zip_with(F.slice(s, 2, F.size(s) - 2), F.slice(s, 3, F.size(s)), lambda b, c: b * SYMBOLS + c),
        lambda a, bc: a * SYMBOLS**2 + bc))


def likelihood_ratios(labelled: DataFrame) -> list[float]:
    """Log P(accepted) - log P(rejected) of each gram, from rows of ``accepted, codes``."""
    spark = labelled.sparkSession
    path = new_run_dir(spark, "url-grams")
    labelled.select("accepted", F.explode("codes").alias("code")).groupBy("accepted", "code").agg(
        F.count("*").alias("n")).write.parquet(path)
    seen = spark.read.parquet(path)  # at most 2 * SYMBOLS ** 3 rows
    code = F.col("code")
    grid = (spark.range(SYMBOLS**3).select(F.col("id").cast("int").alias("code"), F.explode(F.array(F.lit(True), F.lit(False))).alias("accepted"))
            .join(seen, ["accepted", "code"], "left").na.fill(0, ["n"])
            .withColumns({"context": F.floor(code / SYMBOLS), "last": F.floor(code / SYMBOLS) % SYMBOLS, "next": code % SYMBOLS}))

    def total(*by: str) -> Column:
        return F.sum("n").over(Window.partitionBy("accepted", *by))

    # Counts of the character alone, after one character and after two, with each context's total.
    counted = grid.withColumns({"n1": total("next"), "all1": total(), "n2": total("last", "next"), "all2": total("last"), "all3": total("context")})
    kinds = counted.withColumns({  # how many different characters follow each context
        "kinds3": F.count_if(F.col("n") > 0).over(Window.partitionBy("accepted", "context")),
        "kinds2": F.size(F.collect_set(F.when(F.col("n2") > 0, F.col("next"))).over(Window.partitionBy("accepted", "last")))})
    p = (F.col("n1") + 1) / (F.col("all1") + SYMBOLS)
    for n, everything, different in (("n2", "all2", "kinds2"), ("n", "all3", "kinds3")):
        p = F.when(F.col(everything) > 0, (F.col(n) + F.col(different) * p) / (F.col(everything) + F.col(different))).otherwise(p)
    ratios = kinds.groupBy("code").agg(F.sum(F.when(F.col("accepted"), F.ln(p)).otherwise(-F.ln(p))).alias("ratio"))
    return [r["ratio"] for r in ratios.orderBy("code").collect()]


def score(codes: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character; null for an address without characters."""
    table = F.from_json(F.lit(json.dumps([round(x, 4) for x in ratios])), "array<double>")
    return F.try_divide(F.aggregate(codes, F.lit(0.0), lambda total, code: total + F.element_at(table, code + 1)), F.size(codes))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best separates held-out rows of ``accepted, score``, at equal weight of both kinds."""
    binned = scored.groupBy(F.round("score", 2).alias("score")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    below = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)  # over some hundred bins
    everyone = Window.partitionBy()
    gain = (F.try_divide(F.sum("bad").over(below), F.sum("bad").over(everyone))
            - F.try_divide(F.sum("good").over(below), F.sum("good").over(everyone)))
    best = binned.dropna().select("score", gain.alias("gain")).dropna().orderBy(F.desc("gain"), "score").first()
    return best["score"] if best else 0.0


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    The verdict is the rule's, else ``allow`` if the language models find the address at least
    as much like the allowed ones as the calibrated threshold, else ``block``. Addresses that
    are null or empty have no score and are blocked. Without examples of both kinds every
    score is near 0 and the threshold is 0. Repeated rows each return a row.
    """
    url = F.col(url_col)
    host, path = split_url(url)
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), F.coalesce(url, F.lit("")).alias("url"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    decided = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()])
    rows = rows.withColumn("rule", rule).withColumn("decided", decided).withColumn("codes", gram_codes(F.col("url")))
    labelled = rows.filter("decided is not null").withColumn("accepted", F.col("decided") == "allow")
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    ratios = likelihood_ratios(labelled.filter(~held_out))
    threshold = calibrated_threshold(labelled.filter(held_out).select("accepted", score(F.col("codes"), ratios).alias("score")))
    judged = rows.withColumn("score", score(F.col("codes"), ratios))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "decided", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"), "score")


def filtered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is worth crawling into the corpus."""
    return judge_urls(read_table(spark, data_dir, "pages"))
