"""WARC archives: round trips and damaged archives, on pages made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random

from farpoint.llm import queries, warc

LONG = "é" * 40_000


def test_pages_survive_the_round_trip(spark, tmp_path):
    rng = random.Random(3)
    texts = ["", None, "short", "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 400, LONG, "x" * 999, "y" * 1000, "日本\r\n\r\n0\r\n\r\n" * 3000]
    texts += ["".join(rng.choices("ab<>\r\n😀", k=rng.randint(1, 30_000))) for _ in range(30)]
    rows = [(i, None if i == 2 else f"http://a.example/{i} \n", t, "x") for i, t in enumerate(texts)]
    rows += [(100 + i, "u", t, "x") for i, t in enumerate(texts)] + [(200 + i, "u", "y" * 1000, "x") for i in range(50)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, payload string").repartition(4)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in queries.archived_pages(spark, str(tmp_path), f"{tmp_path}/warc").collect()}
    assert len(found) == len(rows)
    original = {}
    for key, _, text, _ in rows:
        original[text or ""] = max(key, original.get(text or "", -1))
    for key, _, text, _ in rows:
        payload, row = (text or "").encode(), found[key]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisits = len(payload) >= 1000 and original[text] != key
        assert (row.record_type, row.refers_to) == (("revisit", original[text]) if revisits else ("response", None))
    back = {r.record_id.split(":")[2]: r for r in warc.read_pages(spark, f"{tmp_path}/warc").collect()}
    assert back["104"].payload.decode() == LONG and back["0"].target_uri == "http://a.example/0%20%0A"


def test_odd_rows_and_an_empty_table(spark, tmp_path):
    rows = [(None, "u", "z" * 2000), (5, "u", "z" * 2000), (5, "u", "z" * 2000), (5, "u", "other")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/a", "2026-01-01T00:00:00Z")
    kinds = sorted((r.record_type, r.record_id.split(":")[2]) for r in warc.read_pages(spark, f"{tmp_path}/a").collect())
    assert kinds == [("response", "5")] * 3 + [("revisit", "")]
    warc.write_archives(pages.limit(0), f"{tmp_path}/b", "2026-01-01T00:00:00Z")
    assert warc.read_pages(spark, f"{tmp_path}/b").count() == 0


def test_missing_segments_and_broken_framing_give_no_payload():
    records = warc._page_records("urn:page:1:x", None, "2026-01-01T00:00:00Z", b"x", b"p" * 50_000, None, 8192)
    parsed = list(warc.parse_archive(b"\r\n\r\n".join(records) + b"\r\n\r\n"))
    assert len(parsed) == 7 and {p["origin_id"] for p in parsed} == {"urn:page:1:x"}
    assert warc.http_payload(warc.join_segments(parsed[::-1] + parsed[:2])) == b"p" * 50_000
    assert all(warc.join_segments(parsed[:i] + parsed[i + 1 :]) is None for i in range(7))
    cut = list(warc.parse_archive(gzip.compress(b"\r\n\r\n".join(records)[:-10])))
    assert not cut[-1]["whole"] and warc.join_segments(cut) is None
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert warc.http_payload(head + b"3;name=x\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert [warc.http_payload(head + b) for b in (b"", b"3\r\nabcd\r\n0\r\n\r\n", b"zz\r\nabc\r\n", b"3\r\nabc\r\n")] == [None] * 4
    assert warc.http_payload(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain" and warc.http_payload(None) is None
