"""WARC records in ZIP-packaged archives, written and range-read by Spark tasks.

An archive is a ZIP file with two stored members: the records and an index with the
place of each.  A reader finds the members through the central directory, ZIP64 fields
included, and then reads single records by their byte ranges; nothing is unpacked.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared_files import opened, writable
from ledgerflow.llm.tasks import slices
from ledgerflow.session import work_dir
from ledgerflow.udf import ship_by_value

RECORDS, INDEX = "archive/records.warc", "indexes/records.idx"
#: Payload bytes after which a task starts another archive.
ARCHIVE_BYTES = 64 << 20
#: Smaller payloads are always stored in full.
LEAST_REVISIT = 1000

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


@dataclass(frozen=True)
class Member:
    """A file inside a ZIP archive."""

    name: str
    method: int
    size: int
    header: int


def _zip64(extra: bytes, size: int, packed: int, header: int) -> tuple[int, int]:
    """Size and header offset, from the ZIP64 extra field where the short fields are full."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            size = next(wide) if size == 0xFFFFFFFF else size
            packed = next(wide) if packed == 0xFFFFFFFF else packed
            header = next(wide) if header == 0xFFFFFFFF else header
        at += 4 + length
    return size, header


def members(archive: BinaryIO) -> dict[str, Member]:
    """Reads a ZIP archive's central directory."""
    archive.seek(0, 2)
    end = archive.tell()
    archive.seek(max(0, end - 65_557))
    tail = archive.read()
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("not a ZIP archive: it has no end of central directory")
    count, size, start = struct.unpack_from("<HII", tail, at + 10)
    if count == 0xFFFF or size == 0xFFFFFFFF or start == 0xFFFFFFFF:
        archive.seek(end - len(tail) + at - 20)
        mark, _, place, _ = struct.unpack("<4sIQI", archive.read(20))
        if mark != b"PK\6\7":
            raise ValueError("the ZIP64 locator is missing")
        archive.seek(place)
        count, size, start = struct.unpack_from("<QQQ", archive.read(56), 32)
    archive.seek(start)
    raw, at, found = archive.read(size), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", raw, at + 10)
        packed, full, name, extra, note = struct.unpack_from("<IIHHH", raw, at + 20)
        header, = struct.unpack_from("<I", raw, at + 42)
        text = raw[at + 46:at + 46 + name].decode()
        fields = raw[at + 46 + name:at + 46 + name + extra]
        full, header = _zip64(fields, full, packed, header)
        found[text] = Member(text, method, full, header)
        at += 46 + name + extra + note
    return found


def stored_range(archive: BinaryIO, member: Member) -> tuple[int, int]:
    """Where a stored member's bytes begin and end in the archive."""
    if member.method:
        raise ValueError(f"{member.name} is compressed; only stored members have byte ranges")
    archive.seek(member.header + 26)
    name, extra = struct.unpack("<HH", archive.read(4))
    start = member.header + 30 + name + extra
    return start, start + member.size


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None, moment: str) -> bytes:
    """One WARC record; a revisit names the response that holds its payload."""
    revisit = refers_to is not None
    block = _HTTP if revisit else _HTTP + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {moment}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        safe = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
        lines.append(f"WARC-Target-URI: {safe}")
    if revisit:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>",
                  f"X-Payload-Length: {len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields, by lower-case name, and its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in
              (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    block = rest[:int(fields["content-length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


class ArchiveWriter:
    """Streams records into one archive and remembers their places for its index."""

    def __init__(self, folder: str):
        system, path = writable(folder)
        self.name, self.places, self.bytes = f"{uuid.uuid4().hex}.zip", [], 0
        self.stream = system.open_output_stream(f"{path}/{self.name}")
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)

    def add(self, record: bytes) -> None:
        self.records.write(record)
        self.places.append((self.bytes, len(record)))
        self.bytes += len(record)

    def close(self) -> dict[str, list]:
        self.records.close()
        self.zip.writestr(INDEX, np.array(self.places, "<i8").tobytes())
        self.zip.close()
        self.stream.close()
        return {"archive": [self.name], "records": [len(self.places)]}


def with_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, refers_to) of pages (page_id, url, html).

    Of equal payloads of at least ``LEAST_REVISIT`` bytes the page with the largest id
    holds the payload, and the others refer to it.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary")
                        .alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = (rows.where(F.length("payload") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    other = ~F.col("page_id").eqNullSafe(F.col("holder"))
    return rows.join(copies, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(other, F.col("holder")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, moment: str = "2026-01-01T00:00:00Z"
                   ) -> DataFrame:
    """Writes a WARC record for each page row and returns the archives (archive, records).

    ``folder`` must be one that all executors share.  A null html is an empty payload,
    repeated rows get a record each, and an empty table makes no archive.  The list of
    archives is stored beside them, so a later loss of executors writes nothing again;
    archives of failed attempts are in no list and are never read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for part in (part for batch in batches for part in slices(batch, "payload")):
            for row in part.to_pylist():
                writer = writer or ArchiveWriter(folder)
                writer.add(record_bytes(moment=moment, **row))
                if writer.bytes >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict(writer.close())
                    writer = None
        if writer:
            yield pa.RecordBatch.from_pydict(writer.close())

    spark = pages.sparkSession
    made = with_revisits(pages).mapInArrow(run, "archive string, records long")
    made.write.parquet(f"{folder}/archives")
    return spark.read.parquet(f"{folder}/archives")


def read_archives(archives: DataFrame, folder: str, per_task: int = 5_000) -> DataFrame:
    """Reads every record of the archives through their indexes.

    Returns page_id, payload_bytes, payload_digest (SHA-1 in lower-case hex), record_type,
    refers_to, url and payload (null for revisits).  Each task reads up to ``per_task``
    records by their byte ranges.
    """
    ranges = archives.select("archive", F.explode(
        F.sequence(F.lit(0), F.col("records") - 1, F.lit(per_task))).alias("first"))
    tasks = ranges.repartition(max(1, ranges.count()), "archive", "first")

    def records(archive: str, first: int) -> Iterator[dict]:
        system, path = opened(folder)
        with system.open_input_file(f"{path}/{archive}") as file:
            held = members(file)
            start, _ = stored_range(file, held[RECORDS])
            index, _ = stored_range(file, held[INDEX])
            last = min(held[INDEX].size // 16, first + per_task)
            file.seek(index + first * 16)
            places = np.frombuffer(file.read((last - first) * 16), "<i8").reshape(-1, 2)
            for offset, length in places.tolist():
                file.seek(start + offset)
                fields, payload = parse_record(file.read(length))
                own = fields["warc-record-id"][len("<urn:page:"):-1]
                refers = fields.get("warc-refers-to")
                yield {"page_id": int(own) if own else None,
                       "payload_bytes": len(payload) if refers is None
                       else int(fields["x-payload-length"]),
                       "payload_digest": hashlib.sha1(payload).hexdigest() if refers is None
                       else fields["warc-payload-digest"].removeprefix("sha1:"),
                       "record_type": fields["warc-type"],
                       "refers_to": refers and int(refers[len("<urn:page:"):-1]),
                       "url": fields.get("warc-target-uri"),
                       "payload": payload if refers is None else None}

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("url", pa.string()),
                        ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (row for batch in batches for row in batch.to_pylist()):
            rows, size = [], 0
            for record in records(task["archive"], task["first"]):
                rows.append(record)
                size += len(record["payload"] or b"")
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return tasks.mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, url string, payload binary")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Writes the pages to archives and returns what is read back, without the payloads."""
    folder = work_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder).drop("payload")


ship_by_value(__name__)
