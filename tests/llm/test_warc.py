import base64
import hashlib
import random

import pytest

from riskloom.llm import warc

FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
HTML = ["<p>one</p>", None, "", "<p>one</p>", "é🙂\r\n\r\nx", "WARC/1.1\r\n", FAKE, "a" + FAKE * 3 + "b", "a" + FAKE * 3 + "b",
        "WARC/1.1\r\nContent-Length: 9999999\r\n\r\n", "\n", "end", FAKE[:60], "<p>one</p>"]


def expected(htmls):
    first, rows = {}, {}
    for i, html in enumerate(htmls):
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        owner = first.setdefault(data, i)
        rows[i] = (len(data), digest, "response" if owner == i else "revisit", None if owner == i else str(owner))
    return rows


@pytest.mark.parametrize("files,compressed", [(1, True), (3, True), (1, False)])
def test_roundtrip_rejects_records_inside_pages(spark, tmp_path, files, compressed):
    htmls = HTML * 3
    random.Random(3).shuffle(htmls)
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nX: 1", h, 0) for i, h in enumerate(htmls)],
                                  "page_id bigint, url string, html string, digest int").coalesce(files)
    path = str(tmp_path / "out")
    warc.write_archives(pages, path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if not compressed:  # the same bytes as plain files, read in small blocks
        import gzip

        plain = tmp_path / "plain"
        plain.mkdir()
        for k, f in enumerate((tmp_path / "out").glob("*.gz")):
            (plain / f"{k}.warc").write_bytes(gzip.decompress(f.read_bytes()))
        path = str(plain)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = [tuple(r) for r in warc.read_archives(spark, path).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == len(htmls) and {int(r[0]): r[1:] for r in rows} == expected(htmls)


def test_empty_table_and_missing_ids(spark, tmp_path):
    pages = spark.createDataFrame([(None, None, None), (4, None, "")], "page_id bigint, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"))
    rows = {(r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert rows == {(None, "revisit", "4"), ("4", "response", None)}
    warc.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0
