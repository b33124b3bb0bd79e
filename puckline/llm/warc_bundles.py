"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress by themselves; a bundle ends with the seek table
of the Zstandard seekable format. An index maps every page to its bundle, frame and offset in the
frame, so one record is read by decompressing one frame. Pages whose payload was stored before
are written as revisits of it.

Bundles are written and read by the tasks themselves, through ``pyarrow.fs``, in the folder given
as a path or URI that all executors reach. A task that runs again writes new files; the index
names only those of tasks that finished.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# Numbers fixed by the seekable format.
SKIPPABLE_FRAME, SEEK_TABLE_END = 0x184D2A5E, 0x8F92EAB1
PAGE_NAME = "urn:page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "page_id long, bundle string, frame int, offset long, length long"
PAGE_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
               "refers_to long")


def warc_record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record; a revisit keeps the payload's digest and length but not the payload."""
    revisit = refers_to is not None
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head = [("WARC-Type", "revisit" if revisit else "response"),
            ("WARC-Record-ID", f"<{PAGE_NAME}{'' if page_id is None else page_id}>"),
            ("WARC-Date", date),
            ("WARC-Target-URI", " ".join((url or "").split())),
            ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("X-Payload-Length", len(payload))]
    if revisit:
        head += [("WARC-Refers-To", f"<{PAGE_NAME}{refers_to}>"),
                 ("WARC-Profile", REVISIT_PROFILE)]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"])


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers and block of the record at an offset, and the offset behind it."""
    end = data.index(b"\r\n\r\n", at)
    version, *lines = data[at:end].decode().split("\r\n")
    if version != "WARC/1.1":
        raise ValueError(f"no WARC record at offset {at}")
    headers = dict(line.split(": ", 1) for line in lines)
    start = end + 4
    stop = start + int(headers["Content-Length"])
    return headers, data[start:stop], stop + 4


class BundleWriter:
    """Writes one bundle, frame by frame, and its seek table at the end."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        # The frames are compressed here; the file system must not compress the file again.
        self.out = system.open_output_stream(path, compression=None)
        self.press = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.records: list[bytes] = []
        self.filled = self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame and offset in it at which the record will be found."""
        if self.filled >= FRAME_BYTES:
            self._end_frame()
        at = len(self.frames), self.filled
        self.records.append(record)
        self.filled += len(record)
        return at

    def _end_frame(self) -> None:
        frame = self.press.compress(b"".join(self.records))
        self.out.write(frame)
        self.frames.append((len(frame), self.filled))
        self.written += len(frame)
        self.records, self.filled = [], 0

    def close(self) -> None:
        if self.records:
            self._end_frame()
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_END)
        self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(entries) + len(footer)))
        self.out.write(entries + footer)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        system, path = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(path)
        size = self.file.size()
        count, _, end = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if end != SEEK_TABLE_END:
            raise ValueError(f"{path} has no seek table")
        entries = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, length in struct.iter_unpack("<II", entries):
            self.frames.append((at, packed, length))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, length = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), length)

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        return parse_record(self.frame(frame), offset)[:2]

    def records(self) -> Iterator[tuple[dict[str, str], bytes]]:
        for number in range(len(self.frames)):
            data, at = self.frame(number), 0
            while at < len(data):
                headers, block, at = parse_record(data, at)
                yield headers, block


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``payload``, ``digest`` and ``refers_to``, the page that first holds the same payload.

    Of equal payloads of ``least_bytes`` or more, the one with the smallest page id is stored.
    A NULL page counts as an empty payload. Rows that repeat an id and its payload are all stored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    stored = (rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
              .filter("copies > 1").select("digest", "first"))
    # Only ids and digests meet here; payloads are joined by page, where no key is hot.
    revisits = (rows.select("page_id", "digest").join(stored, "digest")
                .filter("page_id <> first").distinct()
                .select(F.col("page_id").alias("p"), F.col("digest").alias("d"),
                        F.col("first").alias("refers_to")))
    same = (F.col("page_id") == F.col("p")) & (F.col("digest") == F.col("d"))
    return rows.join(revisits, same, "left").drop("p", "d")


def write_bundles(marked: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write the records of ``mark_revisits``; returns the index, one row for each page.

    The index is lazy: write it once, then read it from where it was written.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        bundle = None
        for rows in batches:
            found = []
            for page in rows.to_pylist():
                bundle = bundle or BundleWriter(folder)
                record = warc_record(page["page_id"], page["url"], page["payload"], page["digest"],
                                     page["refers_to"], date)
                found.append((page["page_id"], bundle.path, *bundle.add(record), len(record)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (
                        pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                    ["page_id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return (marked.select("page_id", "url", "payload", "digest", "refers_to")
            .mapInArrow(write, INDEX_SCHEMA))


def read_bundles(index: DataFrame) -> DataFrame:
    """Read every record of the indexed bundles back; responses are checked by their digest."""

    def page_number(name: str | None):
        number = (name or "").removeprefix(f"<{PAGE_NAME}").rstrip(">")
        return int(number) if number else None

    def read(batches):
        for rows in batches:
            for path in rows.column(0).to_pylist():
                found = []
                for headers, block in BundleReader(path).records():
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    size, kind = int(headers["X-Payload-Length"]), headers["WARC-Type"]
                    if kind == "response":
                        payload = block[block.index(b"\r\n\r\n") + 4:]
                        if hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record in {path}")
                        size = len(payload)
                    found.append((page_number(headers["WARC-Record-ID"]), size, digest, kind,
                                  page_number(headers.get("WARC-Refers-To"))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (
                        pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return index.select("bundle").distinct().mapInArrow(read, PAGE_SCHEMA)
