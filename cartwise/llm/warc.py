"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that are compressed independently.  A bundle ends
with a seek table in a skippable frame, so ordinary Zstandard tools read bundles as
they are, while a reader that knows a record's frame and offset decompresses only
that frame.  A payload is stored once: of the records with the same payload the one
with the largest id is the response, and the others are revisit records that refer
to it.

Null payloads are empty ones.  Payloads are compared by their SHA-1 digest.  Rows
without an id are never referred to; repeated rows of the response are responses too.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartwise.llm.storage import stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# The seekable format: a skippable frame holding the sizes of all frames, then a footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
DATE = "2020-01-01T00:00:00Z"
INDEX = pa.schema([("record_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()),
                   ("length", pa.int64())])
RECORD = pa.schema([("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary())])


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 size: int) -> bytes:
    """One WARC record.  The HTTP header tells the payload's size, also where the payload itself is left out."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>", f"WARC-Date: {DATE}",
               f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}",
               "Content-Type: application/http;msgtype=response"]
    if refers_to is None:
        block += payload
    else:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers.append(f"Content-Length: {len(block)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """A record's headers by lower-case name, with its HTTP header fields and payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    fields["http"] = {k.lower(): v for k, _, v in (x.partition(": ") for x in http.decode().split("\r\n")[1:])}
    fields["payload"] = payload
    return fields


class BundleWriter:
    """Writes records to one bundle and remembers where each of them went."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        self.out, self.path = filesystem.open_output_stream(path, compression=None), path
        self.compressor = zstandard.ZstdCompressor()
        self.frames: list[tuple[int, int]] = []
        self.open_frame, self.written = bytearray(), 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame, offset in the frame's content, and length of the record."""
        place = len(self.frames), len(self.open_frame), len(record)
        self.open_frame += record
        if len(self.open_frame) >= FRAME_BYTES:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        packed = self.compressor.compress(bytes(self.open_frame))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.open_frame)))
        self.written += len(packed)
        self.open_frame.clear()

    def close(self) -> None:
        if self.open_frame:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle, found through its seek table."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        self.file = filesystem.open_input_file(path)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, end - 9 - 8 * count)
        self.frames, start = [], 0
        for packed, size in struct.iter_unpack("<II", table):
            self.frames.append((start, packed, size))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, size = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=size)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def with_origins(pages: DataFrame, record_id: str = "page_id", payload: str = "html", min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``, the id of the response that holds an equal payload, or null for responses."""
    whole = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    digests = pages.withColumn("_sha1", F.unhex(F.sha1(whole)))
    copies = (digests.where(F.octet_length(whole) >= min_bytes).groupBy("_sha1")
              .agg(F.max(record_id).alias("_first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    other = F.col("_first").isNotNull() & ~F.col(record_id).eqNullSafe(F.col("_first")) \
        & (F.octet_length(whole) >= min_bytes)
    return digests.join(copies, "_sha1", "left").withColumn("refers_to", F.when(other, F.col("_first"))) \
        .select(*pages.columns, "refers_to")


def write_archive(pages: DataFrame, folder: str, record_id: str = "page_id", url: str = "url", payload: str = "html",
                  min_bytes: int = 0) -> DataFrame:
    """Write every row as a record to bundles in ``folder`` and return the index of records.

    The index names each record's bundle, frame, offset within the frame and length.
    ``folder`` is a path or URI that all executors reach.  Every attempt of a task
    writes bundles of its own, and the index lists those of successful attempts only.
    """
    rows = with_origins(pages.select(F.col(record_id).cast("long").alias("record_id"), F.col(url).alias("url"),
                                     F.col(payload).alias("payload")), "record_id", "payload", min_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        writer, number = None, 0
        for batch in batches:
            index = []
            for record, address, text, origin in zip(*(column.to_pylist() for column in batch.columns)):
                if writer is None:
                    writer = BundleWriter(filesystem, f"{root}/{TaskContext.get().taskAttemptId()}-{number}.warc.zst")
                    number += 1
                body = (text or "").encode("utf-8", "replace")
                place = writer.add(record_bytes(record, address, body, base32_sha1(body), origin, len(body)))
                index.append((record, writer.path, *place))
                if writer.written >= BUNDLE_BYTES:
                    writer.close()
                    writer = None
            yield _batch(index, INDEX)
        if writer:
            writer.close()

    return stored(rows.mapInArrow(write, from_arrow_schema(INDEX)), "archive-index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, each frame read and decompressed once.

    Columns: ``record_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload`` (null for revisits).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(folder)
        path, number, reader, content = None, None, None, b""
        for batch in batches:
            rows = []
            for _, bundle, frame, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if bundle != path:
                    path, number, reader = bundle, None, BundleReader(filesystem, bundle)
                if frame != number:
                    number, content = frame, reader.frame(frame)
                found = parse_record(content[offset:offset + length])
                numbers = [found.get(k, "").removeprefix("<urn:page:").removesuffix(">")
                           for k in ("warc-record-id", "warc-refers-to")]
                payload = found["payload"] if found["warc-type"] == "response" else None
                digest = found["warc-payload-digest"].removeprefix("sha1:")
                if payload is not None and base32_sha1(payload) != digest:
                    raise ValueError(f"record {numbers[0]} in {path} is damaged")
                rows.append((int(numbers[0]) if numbers[0] else None, found["warc-target-uri"], found["warc-type"],
                             int(numbers[1]) if numbers[1] else None, int(found["http"]["content-length"]), digest, payload))
            yield _batch(rows, RECORD)

    # The index is small, but what its rows point at is not: do not let few rows mean few tasks.
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pointed = index.select(*INDEX.names).repartition(parts, "bundle", F.floor(F.col("frame") / 16))
    return pointed.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(read, from_arrow_schema(RECORD))
