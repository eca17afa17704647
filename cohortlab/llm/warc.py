"""Web archives: write pages as WARC records and read archives in splits.

Every record is a gzip member of its own, so an archive can be read from any
byte on. A reading task gets a byte range, looks for the gzip magic number in
it and decodes the first bytes behind each hit: only a member that begins with
a WARC header is a record. A task owns the records that start in its range and
reads the last one to its end, also beyond the range.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import work_dir

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
FEED = 1 << 15
HEADER = b"WARC/1."
RECORDS = (
    "path string, position long, record_type string, record_id string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit without.

    Both carry the HTTP header with the payload's length, and its digest.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page}")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Target-URI: {uri}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        lines += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
        payload = b""
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    return _gzip("\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n")


def parse(raw: bytes) -> tuple:
    """``record_type`` to ``payload`` of ``RECORDS`` from a decoded member."""
    head, _, block = raw.partition(b"\r\n\r\n")
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    found = {k.strip().lower(): v.strip().decode() for k, _, v in pairs}
    block = block[: int(found.get(b"content-length", 0))]
    kind, payload, size = found.get(b"warc-type"), block, len(block)
    if found.get(b"content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(length[1]) if kind == "revisit" and length else len(payload)
    digest = found.get(b"warc-payload-digest", "").rpartition(":")[2]
    if kind != "revisit":
        digest = hashlib.sha256(payload).hexdigest()
    return kind, found.get(b"warc-record-id"), found.get(b"warc-refers-to"), found.get(b"warc-target-uri"), digest, size, payload


class _Archive:
    """An open archive and the chunk of it that was read last."""

    def __init__(self, file):
        self.file, self.base, self.data = file, 0, b""

    def load(self, at: int, need: int) -> None:
        """Make ``need`` bytes from ``at`` on available, if the file has them."""
        if not self.base <= at <= self.base + len(self.data) - need:
            self.file.seek(at)
            self.base, self.data = at, self.file.read(CHUNK)

    def next_magic(self, at: int, end: int) -> int:
        """Where the next gzip magic number before ``end`` begins, or ``end``."""
        while at < end:
            self.load(at, len(MAGIC))
            hit = self.data.find(MAGIC, at - self.base)
            if hit >= 0:
                return min(self.base + hit, end)
            if len(self.data) < len(MAGIC):
                return end
            at = self.base + len(self.data) - len(MAGIC) + 1
        return end

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The decoded record at ``at`` and where it ends, or none if no record starts there."""
        unpack, out, head = zlib.decompressobj(31), [], b""
        while not unpack.eof:
            self.load(at, 1)
            part = self.data[at - self.base : at - self.base + FEED]
            try:
                out.append(unpack.decompress(part))
            except zlib.error:
                return None
            head += out[-1][: len(HEADER) - len(head)]
            if not part or not HEADER.startswith(head):
                return None
            at += len(part) - len(unpack.unused_data)
        return (b"".join(out), at) if head == HEADER else None


def read_range(path: str, start: int, end: int) -> Iterator[tuple]:
    """The records of an archive whose first byte lies in ``start`` to ``end``.

    Bytes that belong to no whole record, as in a damaged archive, are skipped.
    """
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        archive = _Archive(file)
        at = archive.next_magic(start, end)
        while at < end:
            if found := archive.member(at):
                yield path, at, *parse(found[0])
            at = archive.next_magic(found[1] if found else at + 1, end)


def read_archives(spark: SparkSession, files: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """Records of the archives in ``files`` (``path, size``), by byte ranges.

    Returns the columns of ``RECORDS``; ``payload_digest`` is the bare SHA-256
    of the payload. No archive is read whole by one task unless it is smaller
    than ``split_bytes``. Empty files give no rows.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, end in batch.itertuples(index=False):
                rows, held = [], 0
                for row in read_range(path, start, end):
                    rows.append(row)
                    held += len(row[-1])
                    if held > 8 * CHUNK:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    names = [x.split()[0] for x in RECORDS.split(", ")]
    start = F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    splits = files.select("path", "size", start.alias("start")).select(
        "path", "start", F.least("size", F.col("start") + split_bytes).alias("end")
    )
    dealt = splits.repartition(spark.sparkContext.defaultParallelism * 4, "path", "start")
    return dealt.mapInPandas(read, RECORDS)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page to archives in ``folder``; returns their ``path, size``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest ``page_id`` is written whole and the others as revisits
    of it. A null html is an empty payload, a null url becomes a page URN.
    ``folder`` must be a URI or path that every executor can write to. The
    returned table names only archives of finished tasks, whatever else
    repeated tasks left in the folder.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    large = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    work = work_dir(spark, "revisits")
    large.join(firsts, "digest").where("page_id > first").select("page_id", "first").distinct().write.parquet(work)
    # Read back so that its true size decides how it is joined.
    rows = pages.join(spark.read.parquet(work), "page_id", "left").select("page_id", "url", "payload", "digest", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, payload, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                    size += out.write(record(page, url, payload, digest, first, date))
        yield pa.record_batch([[f"{folder.rstrip('/')}/{name}"], [size]], ["path", "size"])

    listing = work_dir(spark, "archives")
    rows.mapInArrow(write, "path string, size long").write.parquet(listing)
    return spark.read.parquet(listing)
