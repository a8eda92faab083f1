"""Web archives in seekable Zstandard bundles.

Every page becomes a WARC record. Records are packed into independent Zstandard
frames, and each bundle ends with a seek table in a skippable frame, so that any
record can be read by decompressing one frame. An index maps record identifiers
to bundle, frame and offset inside the frame.

A payload that several pages share is stored once: the page with the smallest id
holds the response, the others are revisits that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.session import stored, work_folder
from procurelens.sources.tables import Tables

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
# Records that one task reads back, about.
READ_BYTES = 16 << 20
# Shorter payloads are stored with every page.
MIN_SHARED_BYTES = 100
INDEX = (
    "page_id long, bundle string, frame int, frame_start long, frame_bytes long, record_start long, record_bytes long")

# Seekable format: a skippable frame of (compressed, decompressed) sizes and a footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Hadoop writes local addresses with one slash, Arrow reads them with three."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri[:7] != "file://" else uri)


class BundleWriter:
    """Writes records to one bundle; ``close`` returns their places in it."""

    def __init__(self, folder: str, frame_bytes: int = FRAME_BYTES):
        self.frame_bytes = frame_bytes
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.bundle = f"{folder}/{name}"
        self.file = system.open_output_stream(f"{path}/{name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frame, self.waiting, self.places = bytearray(), [], []
        self.frames: list[tuple[int, int]] = []
        self.written = 0

    def add(self, page_id: int, record: bytes) -> None:
        self.waiting.append((page_id, len(self.frame), len(record)))
        self.frame += record
        if len(self.frame) >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.file.write(packed)
        self.places += [
            (page_id, self.bundle, len(self.frames), self.written, len(packed), start, size)
            for page_id, start, size in self.waiting]
        self.frames.append((len(packed), len(self.frame)))
        self.written += len(packed)
        self.frame, self.waiting = bytearray(), []

    def close(self) -> list[tuple]:
        if self.waiting:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.file.close()
        return self.places


def warc_record(page: dict) -> bytes:
    """A response with its payload, or a revisit without it; both state the payload's length and digest."""
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {' '.join((page['url'] or '').split())}",
        f"WARC-Payload-Digest: sha256:{page['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if revisit:
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"WARC-Refers-To: <urn:page:{page['refers_to']}>")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    warc, _, content = record.partition(b"\r\n\r\n")
    http, _, payload = content[:-4].partition(b"\r\n\r\n")
    warc_headers, http_headers = (
        dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]) for head in (warc, http))
    return warc_headers, http_headers, payload


def write_archives(
    pages: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, html)``; returns the index of the records.

    Null payloads count as empty. Rows that repeat a page are written again.
    Payloads of at least MIN_SHARED_BYTES bytes that several pages have become
    one response and revisits. Rows without a page id are always responses. An
    empty table writes no bundle. A frame ends with the record that fills it, so
    a very long page makes one long frame. Bundles of failed or repeated attempts may
    remain in the folder; the index names none of them.
    """
    payload = F.coalesce("html", F.lit(""))
    known = pages.select(
        "page_id", "url", payload.alias("html"), F.octet_length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"))
    shared = stored(
        known.where(f"payload_bytes >= {MIN_SHARED_BYTES} and page_id is not null").groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first <> last"),
        "shared-payloads")
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    records = known.join(shared, "payload_digest", "left").select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("html")).alias("html"), "payload_bytes", "payload_digest",
        refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, writer = [], None
        for batch in batches:
            for row in range(len(batch)):
                writer = writer or BundleWriter(folder, frame_bytes)
                page = {name: batch[name][row].as_py() for name in batch.schema.names}
                writer.add(page["page_id"], warc_record(page))
                if writer.written >= bundle_bytes:
                    places += writer.close()
                    writer = None
        if writer:
            places += writer.close()
        kinds = [pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4]
        columns = zip(*places) if places else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds)], [part.split()[0] for part in INDEX.split(", ")])

    return stored(records.mapInArrow(write, INDEX), "archive-index")


def read_archives(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` names, each frame read and decompressed once.

    Frames are dealt to tasks by the size of their records, as the index itself
    is tiny.

    Length and digest are those of the full payload: computed for responses,
    taken from the headers of revisits, whose ``payload`` is null.
    """
    tasks = 1 + (index.agg(F.sum("record_bytes")).first()[0] or 0) // READ_BYTES
    frames = index.repartition(tasks, "bundle", "frame").groupBy("bundle", "frame", "frame_start", "frame_bytes").agg(
        F.collect_list(F.struct("record_start", "record_bytes")).alias("records"))
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for place in range(len(batch)):
                frame = {name: batch[name][place].as_py() for name in batch.schema.names}
                system, path = _file_system(frame["bundle"])
                with system.open_input_file(path) as file:
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(frame["frame_bytes"], frame["frame_start"]))
                rows = [
                    _record_row(data[r["record_start"] : r["record_start"] + r["record_bytes"]], with_payload)
                    for r in frame["records"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                    [part.split()[0] for part in schema.split(", ")])

    return frames.mapInArrow(read, schema)


def _page_id(urn: str) -> int | None:
    number = urn.strip("<>").rpartition(":")[2]
    return None if number == "None" else int(number)


def _record_row(record: bytes, with_payload: bool) -> tuple:
    warc, http, payload = parse_record(record)
    page_id, kind = _page_id(warc["WARC-Record-ID"]), warc["WARC-Type"]
    if kind == "revisit":
        digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
        return page_id, int(http["Content-Length"]), digest, kind, _page_id(warc["WARC-Refers-To"]), None
    return page_id, len(payload), hashlib.sha256(payload).hexdigest(), kind, None, payload if with_payload else None


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives in the shared work folder, and report every record as read back."""
    index = write_archives(Tables(spark, root).read("pages"), work_folder(spark, "web-archives"))
    return read_archives(index, with_payload=False).drop("payload")
