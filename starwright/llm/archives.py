"""Web pages in WARC files that can be read record by record.

A file is a seekable Zstandard bundle: records are grouped into independent
frames, and a seek table at the end lists the frames' sizes in the layout of
the Zstandard seekable format.  Any Zstandard tool unpacks the whole file.
The index maps each record to its frame and its offset within the unpacked
frame, so one record costs one frame to read.

A page whose payload equals that of a page with a smaller id is written as a
revisit of that page, without the payload.

Every attempt of a task writes files of its own; only those named in the index
count.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import stored

#: Unpacked bytes after which a frame is closed, and packed bytes after which a file is.
FRAME_BYTES, FILE_BYTES = 256 << 10, 512 << 20
#: Bytes of records that one task reads back, about.
READ_BYTES = 16 << 20

# Numbers of the Zstandard seekable format: skippable frame that holds the table, end mark.
_TABLE_MAGIC, _END_MAGIC = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, path string, frame int, offset long, length long"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload string")


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record per page below ``folder`` and return the index.

    ``folder`` is any address that pyarrow can open.  Pages with equal
    payloads of at least ``least_revisit_bytes`` bytes revisit the one with the
    smallest id; a null payload is an empty one.  Pages without a URL have no
    target in their record.  Rows that repeat an id and a payload are written
    alike.  Rows without an id are left out, as nothing could refer to them.
    """
    rows = pages.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    copies = stored(rows.filter(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "copies")
    marked = rows.join(copies, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(marked.mapInArrow(lambda batches: _write(batches, folder.rstrip("/"), date), _INDEX), "index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of an index point to; other frames are not read.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to``, ``payload_digest`` (base32 SHA-1), ``payload_bytes`` and
    ``payload`` (null for revisits; digest and size are those of the page).
    Raises if a payload does not match its digest.
    """
    # The index is tiny beside the archives, so its own size says nothing about the work.
    tasks = int((index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES) + 1
    return index.repartition(tasks, "path", F.floor(F.col("frame") / 8)) \
        .sortWithinPartitions("path", "frame").mapInArrow(_read, _RECORD)


def _record(page: int, url: str | None, payload: bytes, digest: str, refers: int | None, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        # A line break would end the header, so control characters are escaped.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """A file of independent frames with a seek table at its end."""

    def __init__(self, folder: str, date: str):
        store, base = fs.FileSystem.from_uri(folder if re.match(r"\w+:", folder) else os.path.abspath(folder))
        store.create_dir(base, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        self.path, self.out = f"{folder}/{name}", store.open_output_stream(f"{base}/{name}", compression=None)
        self.packer, self.frames, self.records, self.size = zstandard.ZstdCompressor(level=3), [], [], 0
        self.add(f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid4()}>\r\n"
                 f"WARC-Date: {date}\r\nContent-Length: 0\r\n\r\n\r\n\r\n".encode())

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; its frame and the offset within it."""
        place = len(self.frames), self.size
        self.records.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self.close_frame()
        return place

    def close_frame(self) -> None:
        if self.records:
            packed = self.packer.compress(b"".join(self.records))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.records, self.size = [], 0

    def close(self) -> None:
        self.close_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _END_MAGIC)
        self.out.write(struct.pack("<II", _TABLE_MAGIC, len(table)) + table)
        self.out.close()


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    bundle = None
    for batch in batches:
        found = []
        for page, url, payload, digest, refers in zip(*(batch[c] for c in (
                "page_id", "url", "payload", "digest", "refers_to"))):
            bundle = bundle or _Bundle(folder, date)
            name = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
            record = _record(page.as_py(), url.as_py(), payload.as_buffer().to_pybytes(), name,
                             refers.as_py(), date)
            found.append((page.as_py(), bundle.path, *bundle.add(record), len(record)))
            if bundle.out.tell() >= FILE_BYTES:
                bundle.close()
                bundle = None
        if found:
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*found), (
                pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                ["page_id", "path", "frame", "offset", "length"])
    if bundle:
        bundle.close()


def _frame_places(file: pa.NativeFile) -> np.ndarray:
    """Where each frame begins, and where the last ends, from the seek table."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != _END_MAGIC:
        raise ValueError("no seek table at the end of the file")
    table = np.frombuffer(file.read_at(8 * count, size - 9 - 8 * count), "<u4").reshape(-1, 2)
    return np.append(0, np.cumsum(table[:, 0].astype(np.int64)))


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            number("WARC-Refers-To"), digest, length, None if revisit else payload.decode())


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string())
    names = [part.split()[0] for part in _RECORD.split(", ")]
    path = frame = None
    unpacker, found, size = zstandard.ZstdDecompressor(), [], 0
    batch_of = lambda rows: pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("path", "frame", "offset", "length"))):
            if row[0] != path:
                path, frame = row[0], None
                store, name = fs.FileSystem.from_uri(path)
                file = store.open_input_file(name)
                places = _frame_places(file)
            if row[1] != frame:
                frame = row[1]
                unpacked = unpacker.decompress(file.read_at(int(places[frame + 1] - places[frame]), int(places[frame])))
            found.append(_parse(unpacked[row[2]:row[2] + row[3]]))
            size += row[3]
            if size > 8 << 20:
                yield batch_of(found)
                found, size = [], 0
    if found:
        yield batch_of(found)
