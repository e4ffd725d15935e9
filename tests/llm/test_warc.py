"""Archives return every page as it was, and lookups read the wanted captures alone."""

import datetime as dt
import gzip
import hashlib
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cxlens.llm import warc

SCHEMA = "page_id long, url string, html string, key string, digest int"
LONG = "<p>" + "ü" * 600


@pytest.fixture(scope="module")
def pages():
    return [(1, "https://a.example/x", LONG, "k", 1), (2, "https://b.example/x", LONG, None, None), (9, "http://A.example/x#top", LONG, "", 0),
            (3, "https://a.example/y?q=1 2\r\nWARC-Type: none", "<p>\r\n\r\n</p>", "", 0), (4, None, None, "", 0), (5, "not a url", "", "", 0),
            (6, "https://a.example/x", "y" * 999, "", 0), (7, "https://a.example/z", "y" * 999, "", 0),
            (8, "https://long.example/", "z" * 3_000_000, "", 0), (None, "https://none.example/", "no id", "", 0),
            *[(100 + k, f"https://many.example/{k % 50}", f"page {k}", "", 0) for k in range(200)]]


@pytest.fixture(scope="module")
def folder(spark, pages):
    folder = tempfile.mkdtemp(prefix="cxlens-archives-") + "/new"
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), folder, dt.datetime(2024, 1, 2))
    return folder


def test_every_page_comes_back(spark, pages, folder):
    urls = spark.createDataFrame(pages, SCHEMA).select("url")
    got = {r.page_id: r for r in warc.read_captures(spark, folder, urls).collect()}
    assert len(got) == len(pages)
    for page_id, _, html, *_ in pages:
        payload, row = (html or "").encode(), got[page_id]
        copy = page_id in (1, 2)
        assert (row.record_type, row.refers_to) == (("revisit", 9) if copy else ("response", None))
        assert row.payload is None if copy else bytes(row.payload) == payload
        assert (row.stated_bytes, row.stated_digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_a_lookup_finds_all_captures_of_a_url_and_no_others(spark, folder):
    urls = spark.createDataFrame([("http://A.EXAMPLE/x#y",), ("http://A.EXAMPLE/x",), ("https://a.example/X",), ("https://none/",)], "url string")
    assert sorted(r.page_id for r in warc.find_captures(spark, folder, urls).collect()) == [1, 6, 9]


def test_captures_of_one_url_may_fill_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_ROWS", 4)
    rows = [(k, f"https://same.example/{k // 30}", f"page {k}", "", 0) for k in range(90)]
    folder = tempfile.mkdtemp(prefix="cxlens-archives-") + "/new"
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), folder, dt.datetime(2024, 1, 2))
    urls = spark.createDataFrame([("https://same.example/1",)], "url string")
    assert sorted(r.page_id for r in warc.find_captures(spark, folder, urls).collect()) == list(range(30, 60))


def test_archives_are_plain_gzip_files_of_records(folder):
    data = b"".join(gzip.decompress(path.read_bytes()) for path in Path(folder, "archives").iterdir())
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: ") and data.count(b"WARC/1.1\r\n") == 210


def test_an_empty_table_has_no_captures(spark):
    folder = tempfile.mkdtemp(prefix="cxlens-archives-") + "/new"
    none = spark.createDataFrame([], SCHEMA)
    warc.write_archives(none, folder, dt.datetime(2024, 1, 2))
    assert warc.read_captures(spark, folder, none.select("url")).collect() == []
    assert warc.read_captures(spark, folder, none.select(F.lit("https://a.example/").alias("url"))).collect() == []
