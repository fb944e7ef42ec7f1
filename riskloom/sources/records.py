"""Record files: JSON lines, CSV with nested lists as JSON text, the column-oriented
JSON layout ``{column: {row_label: value}}`` and ranked term lists.

CSV and JSON are written and read by Spark's own sources with an explicit schema,
so reads split across files and never infer types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quotes are doubled inside values, an empty string is written as "" and null as the
# marker \N, and white space is kept, so null, "" and the text "null" all survive the
# round trip. (A value that is exactly the two characters \N reads back as null.)
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}


class UnsupportedFormatError(ValueError):
    """A record file that is neither CSV nor JSON."""


def detect_format(path: str) -> str:
    """``csv`` or ``json`` from the file or folder name; anything else is rejected."""
    name = path.rstrip("/").rsplit("/", 1)[-1].lower()
    for fmt, suffixes in (("csv", (".csv", ".csv.gz")), ("json", (".json", ".jsonl", ".json.gz", ".jsonl.gz"))):
        if name.endswith(suffixes):
            return fmt
    raise UnsupportedFormatError(f"{path}: only CSV and JSON record files are supported")


def nested_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]


def flat_schema(schema: T.StructType) -> T.StructType:
    """The schema with nested columns replaced by JSON text."""
    return T.StructType([T.StructField(f.name, T.StringType()) if f.name in nested_columns(schema) else f
                         for f in schema.fields])


def to_flat(df: DataFrame) -> DataFrame:
    nested = set(nested_columns(df.schema))
    return df.select(*[F.to_json(F.col(c)).alias(c) if c in nested else F.col(c) for c in df.columns])


def from_flat(df: DataFrame, schema: T.StructType) -> DataFrame:
    nested = {f.name: f.dataType for f in schema.fields if f.name in nested_columns(schema)}
    return df.select(*[F.from_json(F.col(f.name), nested[f.name]).alias(f.name) if f.name in nested else F.col(f.name)
                       for f in schema.fields])


def write_records(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write as CSV (nested lists as JSON text) or JSON lines, chosen by ``path``."""
    fmt = detect_format(path)
    if fmt == "csv":
        writer = to_flat(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.csv(path)
    else:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.json(path)
    return path


def read_records(spark: SparkSession, path: str, schema: T.StructType, array_document: bool = False) -> DataFrame:
    """Read CSV or JSON records with a declared schema (format from ``path``).

    JSON is read as JSON Lines, which splits across tasks. ``array_document=True``
    reads files that each hold one JSON array of records (a whole file is then one
    task's work, so large exports should be converted to JSON Lines once). A path
    that does not exist is an error.
    """
    fmt = detect_format(path)
    if fmt == "csv":
        flat = spark.read.schema(flat_schema(schema)).options(**CSV_READ_OPTIONS).csv(path)
        return from_flat(flat, schema)
    return spark.read.schema(schema).option("multiLine", str(array_document).lower()).json(path)


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become top-level columns named ``parent.child`` (any
    depth); lists and maps stay as they are. One projection, no shuffle."""
    def leaves(prefix: list[str], dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                yield from leaves(prefix + [f.name], f.dataType)
        else:
            yield prefix

    cols = []
    for f in df.schema.fields:
        for path in leaves([f.name], f.dataType):
            c = F.col(f"`{path[0]}`")
            for part in path[1:]:
                c = c.getField(part)
            cols.append(c.alias(sep.join(path)))
    return df.select(*cols)


def rows_equal(a: DataFrame, b: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key: true when every column matches null-safely (NaN equals NaN)."""
    left = a.select(key, F.struct(*columns).alias("_a"))
    right = b.select(key, F.struct(*columns).alias("_b"))
    joined = left.join(right, key, "full_outer")
    eq = F.lit(True)
    for c in columns:
        eq = eq & F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}"))
    present = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    return joined.select(key, (present & eq).alias("equal"))


# --------------------------------------------------------------------------- column-oriented JSON

def column_layout(df: DataFrame, label: Column, columns: list[str], group: list[str]) -> DataFrame:
    """One document per group in the layout ``{column: {row_label: value}}``.

    ``group`` should include a bounded chunk key, so that no document (and no task)
    has to hold an unbounded number of rows."""
    keyed = df.select(*group, label.cast("string").alias("_label"), *columns)
    aggs = [F.map_from_entries(F.collect_list(F.struct("_label", F.col(c)))).alias(c) for c in columns]
    return keyed.groupBy(*group).agg(*aggs)


def write_column_layout(docs: DataFrame, path: str, columns: list[str], partition_by: list[str]) -> str:
    docs.select(*partition_by, F.to_json(F.struct(*columns)).alias("value")).write.mode("overwrite") \
        .partitionBy(*partition_by).text(path)
    return path


def read_column_layout(spark: SparkSession, path: str, schema: T.StructType, label_name: str,
                       label_type: T.DataType) -> DataFrame:
    """Rows back from column-oriented documents: one row per label found in any column."""
    map_schema = T.StructType([T.StructField(f.name, T.MapType(T.StringType(), f.dataType)) for f in schema.fields])
    docs = spark.read.text(path).withColumn("_d", F.from_json("value", map_schema))
    keys = F.array_distinct(F.flatten(F.array(*[F.coalesce(F.map_keys(F.col(f"_d.{f.name}")),
                                                           F.array().cast("array<string>")) for f in schema.fields])))
    extra = [c for c in docs.columns if c not in ("value", "_d")]

    def values(name: str) -> Column:
        # Columns that list the same labels in the same order are read by place: finding each label
        # in each map would take time by the square of a document's rows.
        cells = F.col(f"_d.{name}")
        return F.when(F.map_keys(cells) == F.col("_labels"), F.map_values(cells)).otherwise(F.transform("_labels", lambda label: cells[label]))

    names = [f.name for f in schema.fields]
    columns = docs.select(*extra, "_d", keys.alias("_labels")).select(*extra, "_labels", *[values(n).alias(f"_{i}") for i, n in enumerate(names)])
    rows = columns.select(*extra, F.explode(F.arrays_zip("_labels", *[f"_{i}" for i in range(len(names))])).alias("_row"))
    return rows.select(F.col("_row._labels").cast(label_type).alias(label_name), *extra, *[F.col(f"_row._{i}").alias(n) for i, n in enumerate(names)])


# --------------------------------------------------------------------------- ranked term lists

def ranked_terms(lists: DataFrame) -> DataFrame:
    """``(list_name, terms)`` rows to ``(list_name, rank, term)`` with zero-based ranks."""
    return lists.select("list_name", F.posexplode("terms").alias("rank", "term")).select(
        "list_name", F.col("rank").cast("int"), "term")


def write_term_lists(lists: DataFrame, path: str) -> str:
    """Write each list as one JSON line ``{"list_name": [terms]}``."""
    lists.select(F.to_json(F.create_map(F.col("list_name"), F.col("terms"))).alias("value")).write.mode(
        "overwrite").text(path)
    return path


def read_term_lists(spark: SparkSession, path: str) -> DataFrame:
    parsed = spark.read.text(path).select(
        F.from_json("value", T.MapType(T.StringType(), T.ArrayType(T.StringType()))).alias("m"))
    return parsed.select(F.explode("m").alias("list_name", "terms"))
