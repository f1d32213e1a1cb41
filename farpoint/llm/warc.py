"""Web pages in WARC archives: written with copies as revisits, and read back whole.

A page is stored as the HTTP answer that delivered it, in chunked transfer framing. Answers longer than
a segment are cut into a first record and continuation records. Reading brings the segments of a record
together by the id of their first one, puts them in order, checks that none is missing and that they have
the stated length together, and then takes the page out of its framing.

Archives are written by Spark's own text writer, one record a line with the blank lines between records
as the separator, so a lost task leaves no half archive behind. They are read one archive at a time and
should not exceed a few hundred megabytes.
"""

from __future__ import annotations

import base64
import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.skew import look_up
from farpoint.llm.text_arrays import text_udf

SEGMENT_BYTES, CHUNK_BYTES, BATCH_BYTES = 8192, 4096, 1 << 22
REVISIT_BYTES = 1000  # shorter pages are not worth a revisit
END = b"\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, date string,"
    " segment int, origin_id string, total_bytes bigint, block binary, whole boolean"
)


# --- writing ---------------------------------------------------------------------------------


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part) for part in (payload[i : i + size] for i in range(0, len(payload), size))]
    return b"".join(parts) + b"0\r\n\r\n"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return END.join([b"WARC/1.1", *(line.encode() for line in lines), b"Content-Length: %d" % len(block), b"", block])


def _page_records(record_id: str, url: str | None, date: str, sha1: bytes, payload: bytes, original_id: str | None, size: int) -> list[bytes]:
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id:
        return [_record(fields | {"WARC-Refers-To": f"<{original_id}>", "WARC-Profile": SAME_PAYLOAD}, HTTP_HEAD + END)]
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= size:
        return [_record(fields, block)]
    parts = [block[i : i + size] for i in range(0, len(block), size)]
    records = [_record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        more = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{record_id}:{number}>",
            "WARC-Date": date,
            "WARC-Segment-Origin-ID": f"<{record_id}>",
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
        }
        records.append(_record(more, part))
    return records


def record_id(key: Column, sha1: Column) -> Column:
    """The id of a page's record, from its key and the SHA-1 of its payload."""
    return F.concat(F.lit("urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(":"), sha1)


def write_archives(
    pages: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html", segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Writes each page as a response, or as a revisit of the page with the largest key and the same payload.

    ``date`` is the crawl's, as in ``2026-01-31T00:00:00Z``. Texts are stored in UTF-8; a null payload is
    empty. Payloads under 1,000 bytes are always stored themselves. Rows with equal keys give a record
    each. A page without a key revisits a copy that has one. No page gives an empty archive.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    rows = rows.withColumn("same", F.when(F.length("payload") >= REVISIT_BYTES, F.sha2("payload", 256)))
    copies = rows.filter("same is not null").groupBy("same").agg(F.max("key").alias("original"), F.count(F.lit(1)).alias("uses")).filter("uses > 1")
    rows = look_up(rows, copies, "same", "uses", F.struct("key", "url")).withColumn("sha1", F.sha1("payload"))
    refers = F.when(F.coalesce(F.col("key") < F.col("original"), F.col("original").isNotNull()), record_id(F.col("original"), F.col("sha1")))

    @text_udf("array<binary>")
    def records(ids: pa.Array, urls: pa.Array, sha1: pa.Array, payloads: pa.Array, originals: pa.Array) -> pa.Array:
        columns = [c.to_pylist() for c in (ids, urls, sha1, payloads, originals)]
        return pa.array([_page_records(i, u, date, bytes.fromhex(s), p, o, segment_bytes) for i, u, s, p, o in zip(*columns)], pa.list_(pa.binary()))

    lines = rows.select(F.explode(records(record_id(F.col("key"), F.col("sha1")), "url", "sha1", "payload", refers)).alias("value"))
    lines.select(F.col("value").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


# --- reading ---------------------------------------------------------------------------------


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of an archive, plain or compressed; one that breaks off is not ``whole``."""
    stream = io.BytesIO(content)
    stream = gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields.get("content-length", 0))
        block = stream.read(size)
        number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        ids = [fields[f].strip("<>") if f in fields else None for f in ("warc-record-id", "warc-refers-to", "warc-segment-origin-id")]
        yield {
            "record_id": ids[0],
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": ids[1],
            "date": fields.get("warc-date"),
            "segment": int(number) if number else None,
            "origin_id": ids[2] or (ids[0] if number else None),
            "total_bytes": int(total) if total else None,
            "block": block,
            "whole": len(block) == size,
        }


def read_records(spark: SparkSession, path: str, segmented: bool | None = None) -> DataFrame:
    """All records of the archives under ``path``, or only those that are (or are not) segments."""
    types = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in RECORD_SCHEMA.split(","))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch.column(0):
                for row in parse_archive(content.as_py()):
                    if segmented is None or segmented == (row["segment"] is not None):
                        rows.append(row)
                        size += len(row["block"])
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def join_segments(segments: list[dict]) -> bytes | None:
    """The block that ``segments`` (``segment, block, total_bytes, whole``) make up; None if any part is missing.

    A segment found twice counts once.
    """
    parts = {s["segment"]: s for s in segments if s["whole"]}
    totals = {s["total_bytes"] for s in parts.values()} - {None}
    block = b"".join(parts[number]["block"] for number in sorted(parts))
    return block if sorted(parts) == list(range(1, len(parts) + 1)) and totals == {len(block)} else None


def http_payload(block: bytes | None) -> bytes | None:
    """What an HTTP answer delivers, out of its chunks; None where the framing is broken."""
    head, gap, body = (block or b"").partition(b"\r\n\r\n")
    if not gap:
        return None
    if not any(line.lower().replace(b" ", b"") == b"transfer-encoding:chunked" for line in head.split(END)):
        return body
    parts, at = [], 0
    while (end := body.find(END, at)) > 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if size < 0 or body[at : at + 2] != END:
            return None
        parts.append(body[end + 2 : at])
        at += 2
    return None


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits: ``record_id, record_type, target_uri, refers_to, date, payload``.

    The payload is null for revisits, for records with missing or damaged segments and for broken framing.
    A record archived twice is returned twice, unless it came in segments, which count once.
    """

    @text_udf("binary")
    def payloads(blocks: pa.Array) -> pa.Array:
        return pa.array([http_payload(b.as_py()) for b in blocks], pa.binary())

    @text_udf("binary")
    def joined(segments: pa.Array) -> pa.Array:
        return pa.array([http_payload(join_segments(s.as_py())) for s in segments], pa.binary())

    about = ("record_type", "target_uri", "refers_to", "date")
    page = F.col("record_type").isin("response", "revisit")
    single = read_records(spark, path, segmented=False).filter(page)
    single = single.select("record_id", *about, payloads(F.when(F.col("whole") & (F.col("record_type") == "response"), F.col("block"))).alias("payload"))
    parts = read_records(spark, path, segmented=True).groupBy(F.col("origin_id").alias("record_id"))
    first = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in about]
    parts = parts.agg(*first, F.collect_list(F.struct("segment", "block", "total_bytes", "whole")).alias("segments")).filter(page)
    return single.unionByName(parts.select("record_id", *about, joined("segments").alias("payload")))
