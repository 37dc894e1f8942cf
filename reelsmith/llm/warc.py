"""Web archives (WARC) in bundles of Zstandard frames that can be read from any record on.

A bundle is a file of independent frames, each holding whole records, with a seek table at its
end, so ordinary Zstandard tools can unpack it.  An index maps record ids to a bundle, a frame
and the record's place in the unpacked frame.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Unpacked size at which a frame is closed, and packed size at which a bundle is.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 256 << 20

#: Equal payloads of at least so many bytes are stored once.
LEAST_REVISIT_BYTES = 100

#: Numbers of the Zstandard seekable format: head of the skippable frame and end of the file.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = "page_id long, bundle string, frame int, offset long, length long"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or as an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def pack_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` it is a revisit, which has no payload of its own."""
    revisit = refers_to is not None
    block = b"" if revisit else _HTTP_HEAD + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", "", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": len(payload),
        "WARC-Profile": _REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def unpack_record(record: bytes) -> dict:
    """The parts of a record written by ``pack_record``.

    Size and digest are those of the payload as read; only a revisit, which has none, states them in its head.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    page_id, refers_to = (re.sub(r"\D*(-?\d*)>$", r"\1", fields.get(name, ">")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": int(page_id) if page_id else None, "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"], "refers_to": int(refers_to) if refers_to else None,
        "payload_bytes": int(fields["X-Payload-Length"]) if payload is None else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if payload is None else hashlib.sha256(payload).hexdigest(),
        "payload": payload}


class BundleWriter:
    """Writes records to one new bundle; ``places`` tells frame, offset and length of each."""

    def __init__(self, file):
        self._file, self._frame, self._sizes = file, bytearray(), []
        self.places: list[tuple[int, int, int]] = []

    def add(self, record: bytes) -> None:
        self.places.append((len(self._sizes), len(self._frame), len(record)))
        self._frame += record
        if len(self._frame) >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        packed = zstandard.ZstdCompressor().compress(bytes(self._frame))
        self._file.write(packed)
        self._sizes.append((len(packed), len(self._frame)))
        self._frame.clear()

    def packed_bytes(self) -> int:
        return sum(packed for packed, _ in self._sizes)

    def close(self) -> None:
        if self._frame:
            self._close_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._sizes)
        footer = struct.pack("<IBI", len(self._sizes), 0, SEEKABLE_MAGIC)
        self._file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self._file.close()


class BundleReader:
    """Unpacks single frames of a bundle, which it finds by the seek table."""

    def __init__(self, file):
        self._file, size = file, file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        self._sizes = list(struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)))
        self._starts = [0]
        for packed, _ in self._sizes:
            self._starts.append(self._starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        packed, size = self._sizes[number]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, self._starts[number]), max_output_size=size)


def _write_bundles(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    files, root = _open_folder(folder)
    writer, ids, name = None, [], ""

    def finished() -> pa.RecordBatch:
        writer.close()
        frames, offsets, lengths = zip(*writer.places)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([name] * len(ids)), pa.array(frames, pa.int32()), pa.array(offsets, pa.int64()),
             pa.array(lengths, pa.int64())], ["page_id", "bundle", "frame", "offset", "length"])

    for batch in batches:
        for page_id, url, payload, digest, refers_to in zip(*(batch[i] for i in range(5))):
            if writer is None:
                name, ids = f"{uuid.uuid4().hex}.warc.zst", []  # a repeated task writes files of its own
                writer = BundleWriter(files.open_output_stream(f"{root}/{name}", compression=None))
            ids.append(page_id.as_py())
            writer.add(pack_record(page_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), refers_to.as_py(), date))
            if writer.packed_bytes() >= BUNDLE_BYTES:
                yield finished()
                writer = None
    if writer:
        yield finished()


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record and return the index.

    ``folder`` is a new one that all executors reach.  The index, kept beside the bundles, names
    only files of tasks that succeeded, so what a lost executor left behind is never read.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes, the one with the smallest
    ``page_id`` is written whole and the others refer to it.  A null payload is empty.  A row with
    a null id keeps a null id; repeated rows are written as often as they occur.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = pages.where(F.length("payload") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    # Only ids and digests are joined by payload; the payloads themselves are dealt out by id.
    revisits = (large.join(firsts, "digest").where("NOT page_id <=> first_id").distinct()
                .select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "first_id"))
    rows = pages.join(revisits, F.expr("page_id <=> revisit_id AND digest = revisit_digest"), "left")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    files, path = _open_folder(folder)
    files.create_dir(f"{path}/bundles")
    index = rows.select("page_id", "url", "payload", "digest", "first_id").mapInArrow(
        lambda batches: _write_bundles(batches, f"{folder}/bundles", date), _INDEX)
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _read_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = _open_folder(folder)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    bundle = frame = reader = data = None
    for batch in batches:
        records, size = [], 0
        for place in batch.to_pylist():
            if place["bundle"] != bundle:
                bundle, frame = place["bundle"], None
                reader = BundleReader(files.open_input_file(f"{root}/{bundle}"))
            if place["frame"] != frame:
                frame = place["frame"]
                data = reader.frame(frame)
            records.append(unpack_record(data[place["offset"] : place["offset"] + place["length"]]))
            size += place["length"]
            if size > 16 * FRAME_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of an archive's index point to; each frame is unpacked by one task.

    Revisits carry size and digest of the full payload, and a null ``payload``.
    """
    return (index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(lambda batches: _read_records(batches, f"{folder}/bundles"), _RECORD))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to an archive in the shared folder and list the records read back from it."""
    archive = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    index = write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_records(index, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
