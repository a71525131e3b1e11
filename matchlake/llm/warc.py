"""Web archives: one gzip member per record, written once per payload and read back in sequence."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import IO, Any
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import ROWS_PER_BATCH, as_bytes, small_batches, stored

GZIP = 31
CHUNK = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_member(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit of the response of another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    gzip = zlib.compressobj(wbits=GZIP)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + gzip.flush()


def _members(stream: IO[bytes]) -> Iterator[bytes]:
    """The content of each gzip member; one is in memory at a time."""
    data = stream.read(CHUNK)
    while data:
        member, parts = zlib.decompressobj(wbits=GZIP), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(data))
            data = member.unused_data if member.eof else stream.read(CHUNK)
        data = data or stream.read(CHUNK)
        yield b"".join(parts)


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_records(stream: IO[bytes]) -> Iterator[dict[str, Any]]:
    """Records of an archive in sequence.

    Each has page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload (null for a
    revisit) and intact: whether the payload has the digest that its record states. A record whose length
    differs from its Content-Length raises ValueError.
    """
    for content in _members(stream):
        lines, _, rest = content.partition(b"\r\n\r\n")
        head = _headers(lines)
        length = int(head["content-length"])
        if rest[length:] != b"\r\n\r\n":
            raise ValueError(f"the record {head['warc-record-id']} isn't as long as it says")
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        digest, revisit = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"] == "revisit"
        yield {
            "page_id": _page(head["warc-record-id"]),
            "url": unquote(head["warc-target-uri"]) if "warc-target-uri" in head else None,
            "record_type": head["warc-type"], "refers_to": _page(head.get("warc-refers-to")),
            "payload_bytes": int(_headers(http)["content-length"]), "payload_digest": digest,
            "payload": None if revisit else payload, "intact": revisit or payload_digest(payload) == digest,
        }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) to archives in ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest page_id is a
    response and the others revisit it. Null html is an empty payload. A page without a page_id is a
    response that none refers to, unless it shares its payload with a page that has one. Rows that repeat a
    page_id get a record each, and payloads decide what they revisit. ``folder`` must
    be reachable from every executor.

    Returns the archives: path and n_records. Each task attempt writes a file of its own name, and only
    those of successful attempts are returned, so a lost executor leaves no half archive in the result.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keys = pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("n")).where(F.col("n") >= least_bytes)
    first = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = keys.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest")).join(revisits, ["page_id", "digest"], "left") \
        .select("page_id", "url", "html", "refers_to")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        name, n, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if batch.num_rows and out is None:
                storage.create_dir(root)
                out = storage.open_output_stream(f"{root}/{name}", compression=None)
            columns = [batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_bytes(batch.column(2)), batch.column(3).to_pylist()]
            for page_id, url, html, refers_to in zip(*columns, strict=True):
                out.write(record_member(page_id, url, html or b"", refers_to, date))
                n += 1
        if out is not None:
            out.close()
            yield pa.record_batch({"path": pa.array([f"{folder}/{name}"]), "n_records": pa.array([n], pa.int64())})

    small_batches(pages.sparkSession)
    return stored(rows.mapInArrow(write, "path string, n_records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the archives named in the column path, each in sequence by one task, without the payloads."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            storage, place = fs.FileSystem.from_uri(path)
            with storage.open_input_stream(place, compression=None) as stream:
                rows = []
                for record in read_records(stream):
                    del record["payload"]
                    rows.append(record)
                    if len(rows) == ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, intact boolean")
