"""Writing crawled pages to WARC archives and reading them back in sequence.

Every record is a gzip member of its own. The reader takes an archive in
chunks, decompresses member by member, frames each record by its content
length and verifies its digest, so its memory follows the largest record, not
the archive. Pages whose payload was stored before are written as revisits.

Executors write through Arrow's file systems to a folder that all of them
share. A task names its file anew each time it runs and reports the name, so
files of failed attempts are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.text import saved

CHUNK = 1 << 20
BLANK = b"\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_BROADCAST_DIGESTS = 500_000
RECORD = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a Hadoop path."""
    uri = re.sub(r"^file:/+", "file:///", uri).replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(uri)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit holds the headers of the response only."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + BLANK
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        # A line break in a URL would end the header.
        headers.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + BLANK + block + BLANK) + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time."""
    unpacker, parts, data = zlib.decompressobj(31), [], b""
    while data or (data := stream.read(CHUNK)):
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def parse(member: bytes) -> tuple:
    """The columns of RECORD from one decompressed record, after checking its frame and digests.

    Records of other writers are read too: header names in any case, optional headers missing, and
    types such as ``warcinfo``, whose whole block is the payload. Digests other than SHA-1 in base 32
    aren't checked.
    """
    head, _, rest = member.partition(BLANK)
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    name, length = fields.get("warc-record-id"), int(fields["content-length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != BLANK:
        raise ValueError(f"{name}: content length does not fit")

    def differs(field: str, data: bytes) -> bool:
        stated = re.fullmatch("sha1:([A-Z2-7]{32})", fields.get(field, ""))
        return bool(stated) and stated[1] != digest(data)

    if differs("warc-block-digest", block):
        raise ValueError(f"{name}: digest does not fit")
    is_http = fields.get("content-type", "").startswith("application/http")
    http, _, payload = block.partition(BLANK) if is_http else (b"", b"", block)
    revisit = fields["warc-type"] == "revisit"
    if not revisit and differs("warc-payload-digest", payload):
        raise ValueError(f"{name}: payload digest does not fit")
    size = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    page = lambda field: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(field, ""))) else None
    return (
        page("warc-record-id"),
        fields.get("warc-target-uri"),
        fields["warc-type"],
        page("warc-refers-to"),
        int(size[1]) if size else len(payload),
        fields.get("warc-payload-digest", f"sha1:{digest(payload)}").removeprefix("sha1:"),
        None if revisit else payload,
    )


def with_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Rows (page_id, url, payload, refers_to): the smallest page with an equal payload, if it is another.

    Payloads are compared by SHA-1 and length. Only digests that occur more than once are joined back.
    """
    data = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    given = pages.select(F.col(key).alias("page_id"), "url", data.alias("payload"), F.sha1(data).alias("digest"))
    long_enough = F.octet_length("payload") >= least_bytes
    first = (
        given.where(long_enough)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    first = saved(first, "repeated-payloads")
    if first.count() <= MAX_BROADCAST_DIGESTS:
        first = F.broadcast(first)
    refers = F.when(F.col("page_id") > F.col("first"), F.col("first"))
    return given.join(first, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition; returns the table of their paths."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(k) for k in range(4)), strict=True):
                    page_id, url, payload, refers_to = (value.as_py() for value in row)
                    out.write(record(page_id, url, payload, refers_to, date))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return records.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "path string")


def read_archives(paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives, each archive read by one task."""
    names = [field.split()[0] for field in RECORD.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            for path in given.column(0).to_pylist():
                system, name = _open(path)
                rows, held = [], 0
                with system.open_input_stream(name, compression=None) as stream:
                    for member in members(stream):
                        row = parse(member)
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += len(member)
                        if held > 16 * CHUNK:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    return paths.repartition(max(1, paths.count())).mapInArrow(run, RECORD)
