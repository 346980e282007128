"""Archives written and read back. The pages are made up; some hold record headers on purpose."""

from __future__ import annotations

import base64
import hashlib

from salesmart.llm import warc
from salesmart.session import new_run_dir

FAKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [(4, "http://a/", "<p>é</p>", "x"), (2, None, "<p>é</p>", "x"), (9, "http://b/", None, None), (8, "u\r\nv", "", "y"),
         (1, "http://c/", f"before {FAKE} after WARC/1.0\r\n", "y"), (7, "http://d/", FAKE * 3, "y"), (None, "n", "<p>é</p>", "z"),
         (6, "http://e/", "x" * 300_000, "z"), (6, "http://e/", "x" * 300_000, "z")]


def _expected(pages):
    out = []
    for page, _, html, _ in pages:
        body = (html or "").encode()
        first = min((p for p, _, h, _ in pages if (h or "") == (html or "") and p is not None), default=None)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        kind = "response" if page == first else "revisit"
        out.append((page, len(body), digest, kind, first if kind == "revisit" else None))
    return sorted(out, key=str)


def test_round_trip_with_magic_in_payloads(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string")
    for size in ("64m", "50000"):  # whole files, and splits smaller than some records
        path = new_run_dir(spark, "archives")
        warc.write_archives(pages.repartition(2), path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found = warc.read_archives(spark, path).drop("url").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted(map(tuple, found), key=str) == _expected(PAGES)


def test_chain_of_records(spark):
    links = [("a", i * 10, i * 10 + 10) for i in range(37)] + [("a", 15, 20), ("a", 400, 410), ("b", 0, 7), ("b", 5, 7)]
    found = warc.reached(spark.createDataFrame(links, "file string, at long, next long")).collect()
    assert {(r.file, r.at) for r in found} == {("a", i * 10) for i in range(37)} | {("b", 0)}


def test_no_pages(spark):
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_bytes_behind_a_damaged_length_are_reported(spark):
    pages = spark.createDataFrame([(i, "http://a/", f"page {i}") for i in range(20)], "page_id long, url string, html string")
    path = new_run_dir(spark, "archives")
    warc.write_archives(pages.coalesce(1), path)
    assert warc.unread(spark, path).count() == 0
    whole = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    records = [warc.MAGIC + part for part in whole.split(warc.MAGIC)[1:]]
    # The length of the twelfth record is damaged on purpose.
    head, length, rest = records[11].partition("msgtype=response\r\nContent-Length: ")
    for digits, n_read in (("1", 12), ("x", 11)):
        damaged = "".join(records[:11]) + head + length + digits + rest[rest.index("\r"):] + "".join(records[12:])
        broken = new_run_dir(spark, "archives")
        spark.createDataFrame([(damaged,)], "value string").coalesce(1).write.option("lineSep", warc.GAP).text(broken)
        assert warc.read_archives(spark, broken).count() == n_read
        left = warc.unread(spark, broken).collect()
        assert len(left) == 1 and left[0].bytes > sum(map(len, records[12:]))
