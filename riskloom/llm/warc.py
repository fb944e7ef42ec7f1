"""Write pages as WARC archives and read archives back by verifying the chain of records.

Spark's text reader splits an archive at every ``WARC/1.1`` line, in parallel and at any
block size. A page can hold that line too, so each piece is only a candidate record, and its
Content-Length says where the record after it would start. From the start of a file we follow
these successors; candidates not reached are payload. A run of candidates that each end where
the next begins is one step, and steps are doubled (pointer jumping), so a file takes as many
rounds as the logarithm of the number of pages in it that hold the line.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import new_run_dir
from riskloom.sources.tables import read_table

MAGIC, GAP = "WARC/1.1\r\n", "\r\n\r\n"
BASE32 = string.ascii_uppercase + "234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in bare upper-case base 32; every five hexadecimal digits make four characters."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), string.digits + string.ascii_uppercase[:22], BASE32)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` below ``path``, compressed, one file per partition.

    Of equal payloads of at least ``min_bytes`` bytes the smallest id is the response and the
    others revisit it, keeping its HTTP header. A null payload is empty. Rows that repeat an
    id with its payload are all responses or all revisits; null ids revisit known ones.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"), html.alias("html"),
                        F.regexp_replace(F.col(url_col), r"[\x00-\x20\x7F]", "").alias("url"),
                        sha1_base32(html).alias("digest"), F.octet_length(html).alias("bytes"))
    # Only repeated payloads need a look-up. The table is written, so a hot payload's join can be split.
    first_path = new_run_dir(spark, "first-payloads")
    (rows.filter(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.min("order").alias("first"), F.count("*").alias("n"))
     .filter("n > 1").select("digest", F.col("first").cast("string").alias("first")).write.parquet(first_path))
    rows = rows.join(spark.read.parquet(first_path), "digest", "left")
    revisit = (F.col("bytes") >= min_bytes) & F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"), line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">"))), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first", F.lit(">"))), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", GAP).option("compression", "gzip").text(path)


def _fields(record: Column) -> dict[str, Column]:
    """What a record without its first line says; sizes count bytes."""
    head, both = F.substring_index(record, GAP, 1), F.substring_index(record, GAP, 2)
    http = F.substring_index(both, GAP, -1)

    def value(text: Column, name: str, pattern: str) -> Column:
        found = F.regexp_extract(text, rf"(?im)^{name}: *{pattern} *\r?$", 1)
        return F.when(found != "", found)

    length = value(head, "Content-Length", "([0-9]{1,18})").cast("bigint")
    size = length - F.octet_length(both) + F.octet_length(head)
    payload = F.substring(record.cast("binary"), F.octet_length(both) + F.lit(len(GAP) + 1), F.greatest(size, F.lit(0)).cast("int"))
    kind = value(head, "WARC-Type", r"(\S+)")
    return {
        "declared": F.octet_length(head) + len(GAP) + length + len(GAP), "record_type": kind,
        "page_id": value(head, "WARC-Record-ID", "<urn:page:([^>]*)>"), "refers_to": value(head, "WARC-Refers-To", "<urn:page:([^>]*)>"),
        "payload_bytes": F.when(kind == "revisit", value(http, "Content-Length", "([0-9]{1,18})").cast("bigint")).otherwise(F.octet_length(payload).cast("bigint")),
        "payload_digest": F.when(kind == "revisit", value(head, "WARC-Payload-Digest", "sha1:([A-Z2-7]+)")).otherwise(sha1_base32(payload)),
    }


def reachable_runs(runs: DataFrame, jumps: DataFrame) -> DataFrame:
    """``file, run, landing`` of the runs reached from each file's first, by pointer jumping.

    ``jumps`` holds ``file, run, target, landing``: where the end of a run leads.
    """
    spark = runs.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = new_run_dir(spark, "chains")
        df.write.parquet(path)
        return spark.read.parquet(path)

    reached, jumps = runs, stored(jumps)
    while not jumps.isEmpty():
        ahead = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("target").alias("run"), "landing")
        reached = stored(reached.unionByName(ahead).distinct())
        further = jumps.select("file", F.col("run").alias("target"), F.col("target").alias("last"), F.col("landing").alias("end"))
        jumps = stored(jumps.join(further, ["file", "target"]).select("file", "run", F.col("last").alias("target"), F.col("end").alias("landing")))
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of the records below ``path``.

    Digests and sizes of responses are computed from what is read. Ids are strings. A file
    whose chain breaks gives the records before the break.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("nth"))
    stored = new_run_dir(spark, "record-candidates")
    pieces.select("*", F.octet_length("value").alias("size"), *[c.alias(n) for n, c in _fields(F.col("value")).items()]).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    # `at` is where a piece starts, after its first line; sizes alone are sorted, not texts.
    in_file = Window.partitionBy("file").orderBy("block", "nth")
    placed = (pieces.select("file", "block", "nth", "size", "declared")
              .withColumn("at", F.sum(F.col("size") + len(MAGIC)).over(in_file) - F.col("size") - len(MAGIC))
              .filter("at > 0")  # what precedes the first record
              .withColumn("to", F.col("at") + F.col("declared") + len(MAGIC))
              .withColumn("regular", F.coalesce(F.col("declared") == F.col("size"), F.lit(False)))
              .withColumn("run", F.coalesce(F.sum(F.when(F.col("regular"), 0).otherwise(1)).over(
                  in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    chain = new_run_dir(spark, "record-places")
    placed.write.parquet(chain)
    placed = spark.read.parquet(chain)
    jumps = (placed.filter(~F.col("regular")).select("file", "run", F.col("to").alias("landing"))
             .join(placed.select("file", F.col("at").alias("landing"), F.col("run").alias("target")), ["file", "landing"]))
    starts = placed.filter(F.col("at") == len(MAGIC)).select("file", "run", F.col("at").alias("landing"))
    reached = placed.join(reachable_runs(starts, jumps.select("file", "run", "target", "landing")), ["file", "run"], "left")
    record = F.when(F.col("at") >= F.col("landing"), F.struct("at", "to", "regular"))
    owned = (reached.withColumn("record", F.max(record).over(Window.partitionBy("file").orderBy("at")))
             .filter(F.col("at") < F.col("record.to")).select("file", "block", "nth", "at", "record"))
    fields = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    whole = owned.filter("record.regular").join(pieces.select("file", "block", "nth", *fields), ["file", "block", "nth"])
    # Records with the magic line inside are put together again from their pieces. Their places
    # are written first: a known small table is broadcast, and the texts stay where they are.
    torn = new_run_dir(spark, "torn-records")
    owned.filter("not record.regular").select("file", "block", "nth", "at", F.col("record.at").alias("start")).write.parquet(torn)
    parts = spark.read.parquet(torn).join(pieces.select("file", "block", "nth", "value"), ["file", "block", "nth"])
    mended = (parts.groupBy("file", "start").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
              .select(F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC).alias("value")))
    return whole.select(*fields).unionByName(mended.select(*[c.alias(n) for n, c in _fields(F.col("value")).items() if n in fields]))


def archive_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, storing equal payloads once, and report the records as read back."""
    pages = read_table(spark, data_dir, "pages")
    path = new_run_dir(spark, "archives")
    write_archives(pages, path)
    id_type = pages.schema["page_id"].dataType
    records = read_archives(spark, path)
    return records.withColumns({"page_id": F.col("page_id").cast(id_type), "refers_to": F.col("refers_to").cast(id_type)})
