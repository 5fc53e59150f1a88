"""Write web pages to WARC files and read them back, with segmented records and chunked bodies."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.context import work_dir
from orderlake.sources.tables import read_table

SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 16 * 1024
# Archives are read whole, so their size is kept down.
RECORDS_PER_FILE = 2000
ARCHIVE_DATE = "2025-01-01T00:00:00Z"
RECORD_SCHEMA = ("record_id string, record_type string, uri string, page_id long, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary, segment int, total_length long")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """HTTP chunked transfer framing of a body."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The body inside chunked framing, or None if the framing is broken or cut off."""
    parts, at = [], 0
    while True:
        stop = body.find(b"\r\n", at)
        try:
            size = int(body[at:stop].split(b";")[0], 16) if stop >= 0 else -1
        except ValueError:
            size = -1
        if size < 0:
            return None
        at = stop + 2
        if not size:
            return b"".join(parts)
        if body[at + size:at + size + 2] != b"\r\n":
            return None
        parts.append(body[at:at + size])
        at += size + 2


def headers(lines: bytes) -> dict[str, str]:
    pairs = (x.partition(b":") for x in lines.split(b"\r\n")[1:])
    return {k.decode("latin-1").strip().lower(): v.decode("utf-8", "replace").strip() for k, _, v in pairs}


def record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_records(name: str, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> list[bytes]:
    """One record for a page, or its segments if it is long."""
    revisit = refers_to is not None
    same = {"WARC-Target-URI": " ".join((url or "").split()), "WARC-Date": ARCHIVE_DATE}
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{name}>", **same,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "X-Page-ID": page_id, "X-Refers-To-Page-ID": refers_to,
              "Content-Type": "application/http; msgtype=response"}
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [record(fields, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        return [record(fields, block)]
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    out = [record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for i, part in enumerate(parts[1:], 2):
        out.append(record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{i}>", **same,
                           "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": i,
                           "WARC-Segment-Total-Length": len(block) if i == len(parts) else None}, part))
    return out


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to gzip files under ``path``.

    Of rows with equal html of at least ``least_bytes`` bytes, the one with
    the largest page_id is a response and the others are revisits that name
    it; rows that share that largest id are all responses. A null html is an
    empty payload; rows without page_id are never named. Long records are
    split into segments.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    key = F.sha1("payload")
    latest = (rows.where(F.octet_length("payload") >= least_bytes).groupBy(key.alias("key"))
              .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    named = rows.withColumn("key", key).join(latest, "key", "left").select(
        "page_id", "url", "payload",
        F.when(F.col("page_id").isNull() | (F.col("latest") > F.col("page_id")), F.col("latest")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for r in batch.to_pylist():
                n += 1
                found = page_records(f"urn:page:{task}-{n}", r["page_id"], r["url"], r["payload"], r["refers_to"])
                yield pa.record_batch({"value": pa.array([b"".join(found)[:-1]], pa.binary())})

    # The text writer copies bytes as they are and ends each row with the record's own last line feed.
    named.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip", lineSep="\n")


def payload_of(block: bytes) -> bytes | None:
    """Body of an HTTP response, without its transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if headers(head).get("transfer-encoding", "").lower() == "chunked" else body


def parse(data: bytes) -> Iterator[dict[str, object]]:
    """Records of one archive, by their declared lengths. Segments keep their raw block."""
    at = 0
    while (stop := data.find(b"\r\n\r\n", at)) >= 0:
        h = headers(data[at:stop])
        size = int(h["content-length"])
        block = data[stop + 4:stop + 4 + size]
        at = stop + 8 + size
        number = lambda name: int(h[name]) if h.get(name) else None
        row = {"record_id": h.get("warc-segment-origin-id", h.get("warc-record-id")), "record_type": h["warc-type"],
               "uri": h.get("warc-target-uri"), "page_id": number("x-page-id"), "refers_to": number("x-refers-to-page-id"),
               "payload_digest": h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "segment": number("warc-segment-number"), "total_length": number("warc-segment-total-length")}
        if row["segment"] is not None:
            row["payload"] = block
        elif h["warc-type"] == "revisit":
            row["payload_bytes"] = int(headers(block.partition(b"\r\n\r\n")[0]).get("content-length", 0))
        else:
            row |= complete(payload_of(block))
        yield row


def complete(payload: bytes | None) -> dict[str, object]:
    return {"payload": payload} if payload is None else {
        "payload": payload, "payload_bytes": len(payload), "payload_digest": digest(payload)}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the archives under ``path``.

    (record_id, record_type, uri, page_id, refers_to, payload_bytes,
    payload_digest, payload). Length and digest are computed from what was
    read; for revisits, which carry no payload, they are those declared.
    Segments are gathered by the record that they continue, put in order and
    joined if none is missing and their length is the declared total. A record
    that fails this, or whose chunks are broken, has a null payload and length.
    """
    schema = RECORD_SCHEMA
    names = [x.split()[0] for x in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = content.as_py()
                rows, size = [], 0
                for row in parse(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(row)
                    size += len(row.get("payload") or b"")
                    if size > 8_000_000:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    def table(rows: list[dict[str, object]]) -> pa.RecordBatch:
        kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
        return pa.record_batch({n: pa.array([r.get(n) for r in rows], kinds[k]) for n, k in (
            x.split() for x in schema.split(", "))})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                parts = r.pop("parts")
                block = b"".join(p["payload"] for p in parts)
                whole = [p["segment"] for p in parts] == [*range(1, len(parts) + 1)] and len(block) == r["total_length"]
                r |= complete(payload_of(block) if whole else None)
                yield table([r])

    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)
    first = [F.max_by(n, F.col("segment") == 1).alias(n) for n in ("record_type", "uri", "page_id", "refers_to", "payload_digest")]
    pieces = records.where("segment is not null").groupBy("record_id").agg(
        *first, F.max("total_length").alias("total_length"),
        F.sort_array(F.collect_list(F.struct("segment", "payload"))).alias("parts"))
    whole = records.where("segment is null").unionByName(pieces.mapInArrow(join, schema))
    return whole.select(*names[:8])


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pages under ``root`` in the shared work folder and say what the archives hold of each."""
    path = work_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
