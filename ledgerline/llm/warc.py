"""Web archives (WARC 1.1): writing pages as records, and reading them back with segments reassembled.

Files are written and read by Spark, so they can be in any store that Spark reaches. Long records
are cut into segments, which keeps files and the memory to read them bounded: a file holds at most
FILE_RECORDS segments of SEGMENT_BYTES each.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.workers import arrow_udf, share_package

SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
FILE_RECORDS = 4096
# The Spark writer ends every row with this, as the format asks for after each record.
RECORD_END = "\r\n\r\n"
# Larger tables of copied payloads are joined by a shuffle instead of being sent to every task.
BROADCAST_ROWS = 100_000

_ID = "<urn:page:{}>"
_SEGMENT_ID = "<urn:page:{}:segment:{}>"
_DATE = "2000-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _head(fields: dict) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode()


def _header_text(value: str | None) -> str | None:
    """A header value cannot hold line breaks; they are percent-encoded."""
    return None if value is None else value.replace("\r", "%0D").replace("\n", "%0A")


def chunked(payload: bytes) -> bytes:
    """HTTP/1.1 chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Undo chunked transfer framing; chunk extensions and trailers are skipped."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 2 + size + 2


def records(page: int, url: str | None, payload: bytes, original: int | None) -> list[bytes]:
    """The segments of one page's record, without their record ends.

    A page whose payload an `original` page holds is a revisit: headers only.
    """
    fields = {"WARC-Record-ID": _ID.format(page), "WARC-Date": _DATE, "WARC-Target-URI": _header_text(url),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original is not None:
        block = http + b"Content-Length: %d\r\n\r\n" % len(payload)
        return [_head({"WARC-Type": "revisit", **fields, "WARC-Refers-To": _ID.format(original),
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}) + block]
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    first = {"WARC-Type": "response", **fields, "Content-Type": "application/http; msgtype=response"}
    if len(parts) == 1:
        return [_head({**first, "Content-Length": len(block)}) + block]
    out = [_head({**first, "WARC-Segment-Number": 1, "Content-Length": len(parts[0])}) + parts[0]]
    for n, part in enumerate(parts[1:], 2):
        out.append(_head({
            "WARC-Type": "continuation", "WARC-Record-ID": _SEGMENT_ID.format(page, n), "WARC-Date": _DATE,
            "WARC-Segment-Origin-ID": _ID.format(page), "WARC-Segment-Number": n,
            "WARC-Segment-Total-Length": len(block) if n == len(parts) else None,
            "Content-Length": len(part)}) + part)
    return out


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   revisit_bytes: int = 0) -> None:
    """Write one record for every page with an id to gzipped WARC files under the new folder `path`.

    The payload is the html in UTF-8, a null one being empty. Of pages with equal payloads of at least
    `revisit_bytes` bytes, the one with the largest id is the response and the others revisit it.
    Ids are expected to be unique. A null url has no header.
    """
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    copied = rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
    if copied.count() <= BROADCAST_ROWS:  # rows of fixed width
        copied = F.broadcast(copied)

    @arrow_udf("array<binary>")
    def segments(ids: pa.Array, urls: pa.Array, payloads: pa.Array, originals: pa.Array) -> pa.Array:
        cells = zip(ids.to_pylist(), urls.to_pylist(), payloads, originals.to_pylist())
        return pa.array([records(i, u, p.as_py().encode(), o) for i, u, p, o in cells], pa.list_(pa.binary()))

    original = F.when(F.col("original") != F.col("id"), F.col("original"))
    rows.join(copied, "digest", "left").select(
        F.explode(segments("id", "url", "html", original)).alias("value")
    ).select(F.col("value").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of every record in a plain or gzipped archive."""
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        head = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
        start = end + 4
        stop = start + int(head["content-length"])
        yield head, data[start:stop]
        at = stop + 4


def http_payload(block: bytes) -> tuple[dict[str, str], bytes]:
    """HTTP headers with lower-case names and the body, its transfer framing decoded."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("latin-1").split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    return fields, unchunked(body) if fields.get("transfer-encoding") == "chunked" else body


def _page(reference: str | None) -> int | None:
    return int(reference.removeprefix("<urn:page:").removesuffix(">")) if reference else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest) of every response and revisit.

    Continuation records are joined to their origin in the order of their segment numbers. A record
    whose segments are missing or do not add up to the stated total length, or whose payload does not
    have the stated digest, raises an error. A revisit has no payload of its own; its length and digest
    are those it states of the full payload.
    """
    share_package()
    raw = "origin string, number int, total bigint, head map<string, string>, block binary"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()),
                          ("head", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for head, block in parse_archive(content.as_py()):
                    number, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
                    rows.append({"origin": head.get("warc-segment-origin-id", head["warc-record-id"]),
                                 "number": int(number) if number else None, "total": int(total) if total else None,
                                 "head": list(head.items()), "block": block})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kind)

    @arrow_udf("struct<page_id: bigint, url: string, record_type: string, refers_to: bigint, payload: binary, "
               "payload_bytes: bigint, payload_digest: string>")
    def decode(heads: pa.Array, blocks: pa.Array) -> pa.Array:
        out = []
        for pairs, block in zip(heads, blocks):
            head = dict(pairs.as_py())
            fields, payload = http_payload(block.as_py())
            stated = head["warc-payload-digest"].removeprefix("sha1:")
            response = head["warc-type"] == "response"
            if response and payload_digest(payload) != stated:
                raise ValueError(f"{head['warc-record-id']}: the payload does not have its stated digest")
            out.append({"page_id": _page(head["warc-record-id"]), "url": head.get("warc-target-uri"),
                        "record_type": head["warc-type"], "refers_to": _page(head.get("warc-refers-to")),
                        "payload": payload if response else None, "payload_digest": stated,
                        "payload_bytes": len(payload) if response else int(fields["content-length"])})
        return pa.array(out, pa.struct([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]))

    files = spark.read.format("binaryFile").load(path).select("content")
    found = files.mapInArrow(parse, raw)
    whole = found.where(F.col("number").isNull()).select("head", "block")
    parts = found.where(F.col("number").isNotNull()).groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total"),
        F.max(F.when(F.col("number") == 1, F.map_entries("head"))).alias("head"))
    block = F.aggregate("parts", F.lit(b"").cast("binary"), lambda all_, p: F.concat(all_, p["block"]))
    joined = parts.select("origin", "total", F.map_from_entries("head").alias("head"), block.alias("block"))
    complete = F.col("head").isNotNull() & F.coalesce(F.octet_length("block") == F.col("total"), F.lit(False))
    checked = joined.select("head", F.when(complete, F.col("block")).otherwise(F.raise_error(
        F.concat("origin", F.lit(": segments are missing"))).cast("binary")).alias("block"))
    return whole.union(checked).select(decode("head", "block").alias("r")).select("r.*")
