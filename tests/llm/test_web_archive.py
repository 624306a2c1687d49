"""Pages written to WARC files come back with their sizes, digests and copies."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest

from tests.llm import corpus
from trackflow.llm import web_archive

SEPARATORS = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb\r\n\r\n"
PAGES = "page_id long, html string, url string, value string, stored long, payload string"


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def _expected(rows):
    largest = {}
    for page, html in rows:
        if page is not None:
            largest[_digest(html)] = max(page, largest.get(_digest(html), page))
    out = Counter()
    for page, html in rows:
        top = largest.get(_digest(html))
        again = top is not None and page != top
        out[page, len((html or "").encode()), _digest(html), "revisit" if again else "response", top if again else None] += 1
    return out


@pytest.mark.parametrize("chunk", [16, 1 << 20])
def test_round_trip(spark, tmp_path, chunk):
    rows = [
        (1, None), (2, ""), (3, "<p>short</p>"), (4, "<p>short</p>"), (5, "<p>short</p>"), (6, SEPARATORS), (7, SEPARATORS * 3), (8, "\r\n\r\n"),
        (9, "WARC/1.1\r\n"), (10, "漢字🙂é" * 40), (11, "x" * 16), (12, "x" * 17), (13, "x" * 5000), (13, "x" * 5000), (None, "no id"), (None, "<p>short</p>"), (14, "\x00\x01\x85"),
    ]
    pages = spark.createDataFrame([(i, h, None if i == 3 else "http://example.com/a\r\nb", "v", None, "p") for i, h in rows], PAGES).repartition(3)
    path = str(tmp_path / "archives")
    web_archive.write_archives(pages, path, chunk)
    assert Counter(map(tuple, web_archive.read_archives(spark, path).collect())) == _expected(rows)


def test_chunks_carry_running_digests(spark, tmp_path):
    path = str(tmp_path / "archives")
    html = corpus.prose(random.Random(2), 100)
    web_archive.write_archives(spark.createDataFrame([(1, html, "u", "", 0, "")], PAGES), path, 64)
    chunks = web_archive.read_chunks(spark, path).orderBy("number").collect()
    body = b""
    for n, chunk in enumerate(chunks, 1):
        body += bytes(chunk.body)
        assert chunk.number == n and chunk.digest == _digest(body.decode()) and len(chunk.body) <= 64
    assert body.decode() == html


def test_revisits_name_a_stored_record(spark, tmp_path):
    path = tmp_path / "archives"
    rows = [(i, text, "u", "", 0, "") for i, text in enumerate(["same", "x" * 200, "other", "same", "x" * 200, "same", None, ""])]
    web_archive.write_archives(spark.createDataFrame(rows, PAGES).repartition(4), str(path), 64)
    records = {}
    for file in path.glob("*.gz"):
        for record in gzip.decompress(file.read_bytes()).decode().split("WARC/1.1\r\n")[1:]:
            fields = dict(line.split(": ", 1) for line in record.split("\r\n\r\n")[0].split("\r\n"))
            assert fields["WARC-Record-ID"] not in records
            records[fields["WARC-Record-ID"]] = fields
    revisits = [f for f in records.values() if f["WARC-Type"] == "revisit"]
    assert sorted((int(f["X-Page-ID"]), int(records[f["WARC-Refers-To"]]["X-Page-ID"])) for f in revisits) == [(0, 5), (1, 4), (3, 5), (6, 7)]
    assert {records[f["WARC-Refers-To"]]["WARC-Type"] for f in revisits} == {"response"}


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "archives")
    web_archive.write_archives(spark.createDataFrame([], PAGES), path)
    assert web_archive.read_archives(spark, path).count() == 0
