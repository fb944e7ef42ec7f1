"""Personal data: fixed shapes first, then identifiers found by their context.

E-mail and IP addresses, card and phone numbers have shapes that expressions can match.
Other identifiers (customer numbers, access keys) are found by bootstrapping: the words
before known entities become patterns; a pattern most of whose values are known entities is
trusted, its other values become known too, and patterns are scored again. The pattern-value
graph is a table, so every round is a few joins and grouped counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.quality import let
from riskloom.session import new_run_dir
from riskloom.sources.tables import read_table


def running_totals(values: Column) -> Column:
    """Inclusive sums of an array of numbers, in blocks of about the root of its size."""
    zero = F.lit(0).cast("bigint")

    def naive(a: Column) -> Column:  # copies the array at every step, so only for short ones
        return F.aggregate(a, F.array().cast("array<bigint>"), lambda done, x: F.concat(
            done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), zero) + x)))

    def blocked(a: Column) -> Column:
        step = F.ceil(F.sqrt(F.size(a))).cast("int")
        return let(F.transform(F.sequence(F.lit(1), F.size(a), step), lambda i: naive(F.slice(a, i, step))), lambda blocks: let(
            naive(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda totals: F.flatten(F.transform(
                blocks, lambda b, j: F.transform(b, lambda x: x + F.when(j > 0, F.element_at(totals, F.greatest(j, F.lit(1)))).otherwise(zero))))))

    return let(values, lambda a: F.when(F.size(a) == 0, F.array().cast("array<bigint>")).otherwise(blocked(a)))


def find_all(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of ``{start, end, value, before}``.

    Positions count code points, ``end`` is exclusive, ``before`` is the text since the
    match before. Splitting at the matches gives what lies between, and so the positions.
    """
    def located(pieces: Column) -> Column:
        ends = running_totals(F.transform(pieces, lambda p: (F.length(p["before"]) + F.length(p["value"])).cast("bigint")))
        return F.zip_with(ends, pieces, lambda end, p: F.struct(
            (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"), p["before"].alias("before")))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: let(
        F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)),
                   lambda value, before: F.struct(value.alias("value"), before.alias("before"))), located))


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[ -]", ""))

    def add(total: Column, i: Column, d: Column) -> Column:
        digit = F.ascii(d.substr(i, F.lit(1))) - 48
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.length(digits).between(12, 19) & let(digits, lambda d: F.aggregate(
        F.sequence(F.lit(1), F.length(d)), F.lit(0), lambda total, i: add(total, i, d)) % 10 == 0)


@dataclass(frozen=True)
class Shape:
    pattern: str
    valid: object
    trigger: str  # a text without it has no match


#: Possessive loops match what plain ones do here, without recursion on very long runs. A
#: match can only start where a run starts or where the match before ended.
SHAPES = {
    "email": Shape(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                   lambda v: F.lit(True), "@"),
    "ip": Shape(r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
                lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"), "."),
    "card": Shape(r"[0-9](?:[ -]?[0-9])++", _luhn, ""),
    "phone": Shape(r"\+[0-9][ ().0-9-]+[0-9]",
                   lambda v: F.length(F.regexp_replace(v, "[^0-9]", "")).between(9, 15), "+"),
}
#: Identifier-like words: letters, digits and hyphens with a digit, and how many digits they need.
IDENTIFIER, LEAST_DIGITS = r"(?<![0-9A-Za-z-])[A-Za-z-]*+[0-9][0-9A-Za-z-]*+", 5
#: Access keys that start the search beside the fixed shapes.
KEY = r"^[0-9A-Fa-f]{32,}$"
#: What contexts are cut at: e-mail and IP addresses as a whole, else single words with a digit.
UNIT = (SHAPES["email"].pattern + r"|(?<![0-9A-Za-z-])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9A-Za-z-])|" + IDENTIFIER)
#: What stands in contexts for the start of the text and for earlier units.
START, EARLIER = "^ ", "0"
#: The last two words and what is joined to the next one. Of long words the end counts, and the
#: plus sign belongs to the phone number after it.
CONTEXT, NOT_CONTEXT = r"(?<!\S)((?:\S++ ){0,2}\S*+)$", r"\S+(?=\S{24})|\+$"
#: The last word with a letter, and what follows it.
LAST_WORD = r"(\S*\p{L}[^\p{L}]*)$"

SPAN = "array<struct<start:bigint,end:bigint,value:string,before:string>>"


def shaped_entities(text: Column, kind: str) -> Column:
    shape = SHAPES[kind]
    hits = F.filter(find_all(text, shape.pattern), lambda x: shape.valid(x["value"]))
    return F.when(F.contains(text, F.lit(shape.trigger)), hits).otherwise(F.array().cast(SPAN)) if shape.trigger else hits


def with_contexts(units: Column) -> Column:
    """``units`` of one text, with the lower-cased words before each in ``before``.

    Every unit has a context, also at the start of the text. The members of a list, which have
    only punctuation with a separator between them, share the one of the first.
    """
    def starts_list(u: Column, i: Column) -> Column:
        return (i == 0) | ~u["before"].rlike(r"[,;|/\n]") | u["before"].rlike(r"[\p{L}\p{N}]")

    def context(gaps: Column, gap: Column, i: Column) -> Column:
        before = F.concat(F.when(i >= 2, F.concat(F.get(gaps, i - 2), F.lit(EARLIER))).otherwise(F.lit(START)),
                          F.when(i >= 1, F.concat(F.get(gaps, i - 1), F.lit(EARLIER))).otherwise(F.lit("")), gap)
        return F.regexp_extract(F.regexp_replace(F.lower(before), NOT_CONTEXT, ""), CONTEXT, 1)

    def gaps(units: Column) -> Column:
        return F.transform(F.filter(units, starts_list), lambda u: F.right(F.regexp_replace(u["before"], r"\s+", " "), F.lit(80)))

    return let(units, lambda units: let(let(gaps(units), lambda g: F.transform(g, lambda gap, i: context(g, gap, i))), lambda contexts: F.zip_with(
        units, running_totals(F.transform(units, lambda u, i: starts_list(u, i).cast("bigint"))),
        lambda u, list_number: u.withField("before", F.get(contexts, (list_number - 1).cast("int"))))))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _is_word(unit: Column) -> Column:
    return ~F.contains(unit["value"], F.lit(".")) & (F.length(F.regexp_replace(unit["value"], "[^0-9]", "")) >= LEAST_DIGITS)


def learn_contexts(candidates: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 3) -> DataFrame:
    """Trusted patterns, as rows of ``pattern``, from ``pattern, value, known`` rows.

    A pattern is trusted if at least ``support`` different values and a ``confidence`` share
    of all its different values are known.
    """
    spark = candidates.sparkSession
    graph = candidates.groupBy("pattern", "value").agg(F.max("known").alias("known"))
    for _ in range(rounds):
        path = new_run_dir(spark, "contexts")
        graph.write.parquet(path)  # every round reads it several times
        graph = spark.read.parquet(path)
        known = graph.groupBy("value").agg(F.max("known").alias("seen"))
        scored = graph.join(known, "value")
        trusted = (scored.groupBy("pattern").agg(F.count("*").alias("n"), F.count_if("seen").alias("hits"))
                   .filter((F.col("hits") >= support) & (F.col("hits") >= confidence * F.col("n"))).select("pattern"))
        graph = (graph.join(trusted.withColumn("trusted", F.lit(True)), "pattern", "left")
                 .select("pattern", "value", (F.col("known") | F.coalesce("trusted", F.lit(False))).alias("known")))
    return trusted


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, key, email, ip, card, phone, other`` for every row of ``docs``.

    The five lists hold ``{start, end, value, before}``; ``other`` has what contexts gave and
    no fixed shape covers. ``key`` names the text and id; equal rows have equal keys. A null
    or empty text has empty lists; an empty table returns no rows.
    """
    spark = docs.sparkSession
    text, shaped = F.col("text"), F.flatten(F.array(*SHAPES))
    path = new_run_dir(spark, "entities")
    (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
     .select("doc_id", F.concat_ws("/", F.md5("text"), F.col("doc_id").cast("string")).alias("key"),
             *[shaped_entities(text, kind).alias(kind) for kind in SHAPES], find_all(text, UNIT).alias("units"))
     .select("doc_id", "key", *[F.transform(k, lambda x: x.withField("before", F.lit(""))).alias(k) for k in SHAPES],
             F.when((F.size(shaped) > 0) | F.exists("units", _is_word), with_contexts(F.col("units")))
             .otherwise(F.array().cast(SPAN)).alias("units"))
     .withColumn("units", let(shaped, lambda known: F.filter("units", lambda u: _is_word(u) | F.exists(known, lambda s: _overlap(s, u)))))
     .write.parquet(path))
    found = spark.read.parquet(path)
    # An entity of a fixed shape takes the context of the unit it starts with.
    candidates = (found.filter(F.size("units") > 0).select("key", shaped.alias("shaped"), F.explode("units").alias("word"))
                  .select("key", "word", F.filter("shaped", lambda s: _overlap(s, F.col("word"))).alias("entities"))
                  .withColumn("first", F.get(F.filter("entities", lambda s: s["start"] + 1 >= F.col("word.start")), F.lit(0)))
                  .select("key", "word", F.col("word.before").alias("pattern"), (F.size("entities") > 0).alias("is_shaped"),
                          F.when(F.size("entities") == 0, F.col("word.value")).otherwise(F.col("first.value")).alias("value"))
                  .filter(F.col("value").isNotNull()))
    trusted = learn_contexts(candidates.select("pattern", "value", (F.col("is_shaped") | F.col("value").rlike(KEY)).alias("known")))
    # A last word is trusted alone if most of its values follow trusted patterns. So a short
    # context, like that of a text's first word, is judged by the longer ones that end like it.
    last = F.regexp_extract("pattern", LAST_WORD, 1)
    last_words = learn_contexts(candidates.join(trusted.withColumn("trusted", F.lit(True)), "pattern", "left").filter(last != "")
                                .select(last.alias("pattern"), "value", F.coalesce("trusted", F.lit(False)).alias("known")), rounds=1)
    words = candidates.filter(~F.col("is_shaped"))
    other = (words.join(trusted, "pattern", "left_semi").select("key", "word")
             .union(words.withColumn("pattern", last).join(last_words, "pattern", "left_semi").select("key", "word"))
             .groupBy("key").agg(F.array_sort(F.collect_set("word")).alias("other")))
    return (found.join(other, "key", "left")
            .select("doc_id", "key", *SHAPES, F.coalesce("other", F.array().cast(SPAN)).alias("other")))


def span_list(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans by start, then by the order of ``kinds``, joined by commas."""
    def named(place: int, kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(x["start"].alias("start"), F.lit(place).alias("place"), F.concat_ws(
            ":", F.lit(kind), x["start"].cast("string"), x["end"].cast("string")).alias("span")))

    spans = F.flatten(F.array(*[named(place, kind) for place, kind in enumerate(kinds)]))
    return F.array_join(F.transform(F.sort_array(spans), lambda x: x["span"]), ",")


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text_col`` replaced by its kind in brackets, like ``[EMAIL]``.

    All columns and rows stay, null texts stay null.
    """
    found = find_personal_data(docs, id_col, text_col).select(
        F.col("key").alias("_key"), F.transform("other", lambda x: x["value"]).alias("_other")).filter(
        F.size("_other") > 0).dropDuplicates(["_key"])

    def replace(text: Column, pattern: str, chosen, label: str) -> Column:
        return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.concat(F.array_join(F.zip_with(
            F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
            lambda gap, v: F.concat(gap, F.when(chosen(v), F.lit(f"[{label}]")).otherwise(v))), ""),
            F.element_at(F.split(text, pattern, -1), -1)))

    # The row travels as one struct, so its columns may have any names.
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (docs.select(F.struct("*").alias("row"), F.col(text_col).alias("masked"),
                        F.concat_ws("/", F.md5(text), F.col(id_col).cast("string")).alias("_key")).join(found, "_key", "left"))
    rows = rows.withColumn("masked", F.when(F.col("_other").isNull(), F.col("masked")).otherwise(
        replace(F.col("masked"), IDENTIFIER, lambda v: F.array_contains("_other", v), "ID")))
    for kind, shape in SHAPES.items():
        rows = rows.withColumn("masked", F.when(F.col("masked").rlike(shape.pattern), replace(
            F.col("masked"), shape.pattern, shape.valid, kind.upper())).otherwise(F.col("masked")))
    return rows.select(F.col("row").withField(text_col, F.col("masked")).alias("row")).select("row.*")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[F.size(k).cast("bigint").alias(f"n_{k}") for k in SHAPES],
                        F.sha2(span_list([*SHAPES]), 256).alias("base_sha256"),
                        span_list([*SHAPES, "other"]).alias("spans"))
