"""WARC archives in seekable Zstandard files.

Records are grouped into frames that decompress on their own.  Each file ends with the seek table
of the Zstandard seekable format, and an index maps every record to its frame and to its place in
the decompressed frame, so one record can be read without the rest of the file.  Repeated payloads
are stored once and revisited.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.common import saved

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_id string, archive string, frame_start bigint, frame_bytes bigint, offset bigint, length bigint"
RECORD = "record_id string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _urn(record_id: str | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def _from_urn(urn: str | None) -> str | None:
    return urn[len("<urn:record:") : -1] or None if urn else None


def encode_record(record_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A WARC record.  A revisit keeps the HTTP header, with the payload's length, and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def decode_record(data: bytes, at: int = 0) -> tuple[dict[str, str], int, bytes, int]:
    """WARC fields, full payload length, stored payload, and where the next record starts."""
    body = data.index(b"\r\n\r\n", at) + 4
    fields = dict(x.split(": ", 1) for x in data[at : body - 4].decode().split("\r\n")[1:])
    end = body + int(fields["Content-Length"])
    payload = data.index(b"\r\n\r\n", body) + 4
    length = int(data[body:payload].rpartition(b"Content-Length: ")[2])
    return fields, length, data[payload:end], end + 4


class ArchiveWriter:
    """Writes one file, frame by frame, and its seek table at the end."""

    def __init__(self, folder: str) -> None:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.path, self.file = f"{folder}/{name}", files.open_output_stream(f"{root}/{name}", compression=None)
        self.frames, self.written, self.compressor = [], 0, zstandard.ZstdCompressor(level=3)

    def frame(self, records: list[bytes]) -> tuple[int, int]:
        """Start and size of the new frame."""
        plain = b"".join(records)
        packed, start = self.compressor.compress(plain), self.written
        self.file.write(packed)
        self.frames.append(struct.pack("<II", len(packed), len(plain)))
        self.written += len(packed)
        return start, len(packed)

    def close(self) -> None:
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def seek_table(archive: str) -> list[tuple[int, int, int]]:
    """(start, compressed size, plain size) of each frame, read from the end of the file."""
    files, path = FileSystem.from_uri(archive)
    with files.open_input_file(path) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{archive} has no seek table")
        entries, start, frames = file.read_at(8 * count, size - 9 - 8 * count), 0, []
    for packed, plain in struct.iter_unpack("<II", entries):
        frames.append((start, packed, plain))
        start += packed
    return frames


def read_record(archive: str, frame_start: int, frame_bytes: int, offset: int) -> tuple[dict[str, str], int, bytes]:
    """One record's fields, full payload length and stored payload, by its place in the index."""
    files, path = FileSystem.from_uri(archive)
    with files.open_input_file(path) as file:
        frame = zstandard.ZstdDecompressor().decompress(file.read_at(frame_bytes, frame_start))
    return decode_record(frame, offset)[:3]


def write_archives(pages: DataFrame, folder: str, record_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100, frame_bytes: int = 1 << 20, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write a record for each page under ``folder``, a URI that all executors share, and return the index.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is stored; the
    others become revisits that refer to it.  Rows that repeat that id are stored as well.  A null
    page has an empty payload.  Index columns: ``record_id``, ``archive``, ``frame_start``,
    ``frame_bytes``, ``offset`` and ``length`` in the decompressed frame.  Each attempt of a task
    writes files of its own, and the index names only those of attempts that ended well.
    """
    payload = F.coalesce(pages[html].cast("string"), F.lit("")).cast("binary")
    rows = pages.select(pages[record_id].alias("record_id"), pages[url].cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    copies = rows.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.min("record_id").alias("first_id"), F.count("*").alias("n"))
    copies = copies.where("n > 1 and first_id is not null").select("digest", "first_id")
    first = F.when(~F.col("record_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    records = rows.join(copies, "digest", "left").select(F.col("record_id").cast("string"), "url", "payload", "digest", first.cast("string").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, held, size = None, [], 0

        def flush() -> pa.RecordBatch:
            start, packed = archive.frame([x[1] for x in held])
            at, places = 0, []
            for key, record in held:
                places.append((key, archive.path, start, packed, at, len(record)))
                at += len(record)
            kinds = [pa.string(), pa.string(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*places), kinds)], names=["record_id", "archive", "frame_start", "frame_bytes", "offset", "length"])

        for batch in batches:
            for key, address, body, digest, refers_to in zip(*(batch.column(i).to_pylist() for i in range(5))):
                archive = archive or ArchiveWriter(folder)
                held.append((key, encode_record(key, address, body, digest, refers_to, date)))
                size += len(held[-1][1])
                if size >= frame_bytes:
                    yield flush()
                    held, size = [], 0
                    if archive.written >= archive_bytes:
                        archive.close()
                        archive = None
        if held:
            yield flush()
        if archive:
            archive.close()

    return saved(records.mapInArrow(write, INDEX))


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the indexed frames.

    Columns: ``record_id``, ``record_type`` (response or revisit), ``refers_to``, ``payload_bytes``
    and ``payload_digest`` (SHA-256) of the full payload, and ``payload``, which is null for revisits.
    """
    spread = index.sparkSession.sparkContext.defaultParallelism
    frames = index.select("archive", "frame_start", "frame_bytes").distinct()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, start, size in zip(*(x.to_pylist() for x in batch.columns)):
                files, path = FileSystem.from_uri(archive)
                with files.open_input_file(path) as file:
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(size, start))
                at, rows = 0, []
                while at < len(data):
                    fields, length, payload, at = decode_record(data, at)
                    kind = fields["WARC-Type"]
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    rows.append((_from_urn(fields["WARC-Record-ID"]), kind, _from_urn(fields.get("WARC-Refers-To")), length, digest, payload if kind == "response" else None))
                kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    return frames.repartition(4 * spread, "archive", "frame_start").mapInArrow(read, RECORD)
