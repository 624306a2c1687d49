"""Web pages as WARC records, in chunks, and back.

A payload longer than a chunk becomes several records: the standard's segments, each
with the record it belongs to, its number, and the digest of the payload so far.  So no step
builds a record larger than a chunk, and a reader can check a payload as it streams by.
Of pages with equal payloads one is stored and the others are revisit records of it.

Archives are written and read by Spark's text source with record separators instead of line
ends.  A chunk never holds a separator: payloads are cut inside it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.session import checkpoint_root

CHUNK = 1 << 20
_END = "\r\n\r\n"
_NEXT = _END + "WARC/1.1\r\n"
PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_CHUNKS = "record string, number int, last boolean, page_id long, record_type string, refers_to long, size long, digest string, body binary"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def chunks(payload: bytes | memoryview, size: int) -> Iterator[bytes]:
    """The payload in order, in parts of at most ``size`` bytes that end between characters; only a part is copied."""
    at, mark = 0, _NEXT.encode()
    while at < len(payload):
        end = min(at + size, len(payload))
        while end < len(payload) and end > at + 1 and payload[end] & 0xC0 == 0x80:
            end -= 1
        # What stands around the chunk can complete a separator too.
        body = bytes(payload[at:end])
        found = (_END.encode() + body + b"\r\n").find(mark)
        if found >= 0:
            body = body[: found + 2]
        yield body
        at += len(body)
    if not payload:
        yield b""


def _record(kind: str, name: str, fields: dict[str, object], body: bytes) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{name}>", **fields, "Content-Length": len(body)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None).encode() + b"\r\n" + body


def _written(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    # Rows only have to differ within one set of archives; a task that runs again writes its file again.
    part, n = TaskContext.get().partitionId(), 0
    for batch in batches:
        for r in range(len(batch)):
            page, stored, url, date, sha1 = (batch.column(c)[r].as_py() for c in ("page_id", "stored", "url", "date", "payload"))
            payload = memoryview(batch.column("html")[r].as_buffer())
            row = f"{part}:{n}"
            n += 1
            # Revisits in any file can name the record that is stored for a payload.
            shared = f"payload:{sha1.hex()}"
            name = shared if stored is not None and stored == page else f"page:{row}"
            digest = hashlib.sha1()
            common = {"WARC-Date": date, "WARC-Target-URI": url, "X-Page-ID": page, "X-Row": row}
            if stored is not None and stored != page:
                common |= {"WARC-Refers-To": f"<urn:{shared}>", "X-Refers-To-Page": stored, "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                records = [_record("revisit", name, common | {"WARC-Payload-Digest": f"sha1:{_base32(sha1)}", "X-Payload-Length": len(payload)}, b"")]
                yield pa.RecordBatch.from_pydict({"value": pa.array(records, pa.binary()).cast(pa.string())})
                continue
            at = number = 0
            for body in chunks(payload, size):
                digest.update(body)
                at, number = at + len(body), number + 1
                fields = common | {"WARC-Payload-Digest": f"sha1:{_base32(digest.digest())}"}
                if number > 1 or at < len(payload):
                    fields |= {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": at if at == len(payload) else None, "WARC-Segment-Origin-ID": f"<urn:{name}>" if number > 1 else None}
                record = _record("response" if number == 1 else "continuation", name if number == 1 else f"{name}:{number}", fields, body)
                yield pa.RecordBatch.from_pydict({"value": pa.array([record], pa.binary()).cast(pa.string())})


def write_archives(pages: DataFrame, path: str, chunk: int = CHUNK) -> None:
    """Write one WARC record (or its segments) per row of ``page_id``, ``url``, ``html`` below ``path``.

    Null payloads are empty.  Of equal payloads the row with the largest page id is stored,
    and revisits name its record; a null id is smaller than any other.  Rows that repeat both that
    id and the payload are stored too, as copies of one record with its name.
    Files are compressed as a whole with gzip.
    """
    checkpoint_root(pages.sparkSession)
    url = F.regexp_replace(F.col("url").cast("string"), r"[\r\n]", "") if "url" in pages.columns else F.lit(None).cast("string")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    rows = rows.withColumn("payload", F.unhex(F.sha1("html")))
    copies = rows.groupBy("payload").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copies = copies.checkpoint()  # a plain table, so that Spark can split a payload that very many rows share
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = rows.join(copies, "payload", "left").select("page_id", "url", "html", "payload", "stored", now.alias("date"))
    records = rows.mapInArrow(lambda batches: _written(batches, chunk), "value string")
    records.write.option("lineSep", _END).option("compression", "gzip").text(path)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for value in batch.column("value").cast(pa.binary()).to_pylist():
            head, _, body = value.partition(_END.encode())
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
            if "WARC-Type" not in fields:
                continue
            body = body[: int(fields["Content-Length"])]
            page = int(fields["X-Page-ID"]) if "X-Page-ID" in fields else None
            number = int(fields.get("WARC-Segment-Number", 1))
            last = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
            digest, size, refers = fields["WARC-Payload-Digest"].removeprefix("sha1:"), len(body), None
            if fields["WARC-Type"] == "revisit":
                refers, size = int(fields["X-Refers-To-Page"]), int(fields["X-Payload-Length"])
            elif number == 1 and last and digest != _base32(hashlib.sha1(body).digest()):
                raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
            whole = number == 1 and last
            kind = "response" if fields["WARC-Type"] == "continuation" else fields["WARC-Type"]
            out.append((fields["X-Row"], number, last, page, kind, refers, size, digest, None if whole else body))
        names = ("record", "number", "last", "page_id", "record_type", "refers_to", "size", "digest", "body")
        kinds = (pa.string(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 9, kinds)], names=list(names))


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of archives that :func:`write_archives` wrote.

    One row per chunk: record (the row it was written from), number (from 1), last, page_id, record_type, refers_to, size,
    digest (of the payload up to here) and body, which is null where a payload is a single
    chunk and its digest is already checked.
    """
    return spark.read.option("lineSep", _NEXT).text(path).mapInArrow(_parsed, _CHUNKS)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Check the chunks of each record one after the other; nothing but a running digest is held."""
    record, number, size, digest = None, 0, 0, hashlib.sha1()
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["record"] != record:
                record, number, size, digest = row["record"], 0, 0, hashlib.sha1()
            number, size = number + 1, size + row["size"]
            digest.update(row["body"])
            if row["number"] != number or row["digest"] != _base32(digest.digest()):
                raise ValueError(f"chunk {number} of {record} is missing or doesn't match its digest")
            if row["last"]:
                done.append({"page_id": row["page_id"], "payload_bytes": size, "payload_digest": row["digest"], "record_type": row["record_type"], "refers_to": row["refers_to"]})
        yield pa.RecordBatch.from_pylist(done, schema=pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to of each page in the archives.

    Every payload is compared with its digest; a damaged one raises an error.
    """
    found = read_chunks(spark, path)
    whole = found.where("body is null").select("page_id", F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
    long = found.where("body is not null").repartition("record").sortWithinPartitions("record", "number")
    return whole.unionByName(long.mapInArrow(_joined, PAGES))
