"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each holding whole records, with a seek
table in a skippable frame at its end: for each frame its compressed and uncompressed size.
Any reader of Zstandard can unpack the file; one that reads the seek table first can fetch a
single frame. An index maps each record's id to its bundle, frame and offset in the frame.

Of pages with equal content the one with the largest id holds it; the others are revisit
records that refer to it."""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.tasks import Batches, over_batches
from trailwatch.operators.lineage import materialize
from trailwatch.session import fresh_folder
from trailwatch.tables import load

REVISIT_BYTES = 1000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# Unpacked bytes that one task reads.
TASK_BYTES = 16 << 20
_LEVEL = 3
# Format values of the seekable Zstandard format.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "id long, bundle string, frame int, offset long, length long"


def _record(kind: str, page: int | None, url: str, digest: str, refers_to: int | None, payload_bytes: int, payload: bytes) -> bytes:
    """One WARC/1.1 record; a page without an id gets a random record id. A revisit keeps the
    response's headers and leaves out the payload."""
    name = f"urn:uuid:{uuid.uuid4()}" if page is None else f"urn:page:{page}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    fields = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", "WARC-Date: 1970-01-01T00:00:00Z",
              f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if kind == "revisit":
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    fields.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The WARC header fields (names in lower case), HTTP payload length and payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    return {"fields": fields, "payload_bytes": length, "payload": payload}


def split_records(frame: bytes) -> Iterator[bytes]:
    """The records of an unpacked frame."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        length = int(frame[at:body].rpartition(b"Content-Length: ")[2].strip())
        yield frame[at: body + length + 4]
        at = body + length + 4


class BundleWriter:
    """Appends records to frames, and the seek table when closed."""

    def __init__(self, sink: BinaryIO, frame_bytes: int = FRAME_BYTES):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.pack = zstandard.ZstdCompressor(level=_LEVEL, write_checksum=True, write_content_size=True)
        self.open, self.held, self.sizes, self.written = [], 0, [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame number and offset in the unpacked frame."""
        if self.held and self.held + len(record) > self.frame_bytes:
            self._end_frame()
        place = len(self.sizes), self.held
        self.open.append(record)
        self.held += len(record)
        return place

    def _end_frame(self) -> None:
        packed = self.pack.compress(b"".join(self.open))
        self.sink.write(packed)
        self.sizes.append((len(packed), self.held))
        self.written += len(packed)
        self.open, self.held = [], 0

    def close(self) -> None:
        if self.held:
            self._end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.sink.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.sink.close()


class BundleReader:
    """Random access to the frames of a bundle through its seek table."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEKABLE:
            raise ValueError("not a seekable Zstandard file")
        source.seek(size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, unpacked in struct.iter_unpack("<II", source.read(8 * count)):
            self.frames.append((at, packed, unpacked))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, unpacked = self.frames[number]
        self.source.seek(at)
        return zstandard.ZstdDecompressor().decompress(self.source.read(packed), max_output_size=unpacked)


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pafs.LocalFileSystem(), folder)


def _write(folder: str, frame_bytes: int, bundle_bytes: int):
    def run(batches: Batches) -> Batches:
        files, root = _open(folder)
        writer, name = None, None
        for batch in batches:
            places = []
            for page, url, digest, refers_to, length, html in zip(*(batch[c] for c in ("id", "url", "digest", "refers_to", "payload_bytes", "payload"))):
                if writer is None:
                    # A new name each time: a task that runs again leaves other bundles, which no index names.
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(files.open_output_stream(f"{root}/{name}", compression=None), frame_bytes)
                source = refers_to.as_py()
                record = _record("response" if source is None else "revisit", page.as_py(), url.as_py() or "", digest.as_py(), source,
                                 length.as_py(), (html.as_py() or b"") if source is None else b"")
                places.append((page.as_py(), name, *writer.add(record), len(record)))
                if writer.written >= bundle_bytes:
                    writer.close()
                    writer = None
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*places), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                                             ["id", "bundle", "frame", "offset", "length"]) if places else pa.RecordBatch.from_pylist([], pa.schema(
                                                 [("id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]))
        if writer:
            writer.close()

    return run


def write_bundles(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                  revisit_bytes: int = REVISIT_BYTES, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write a WARC record for each page into bundles in ``folder``; returns their index.

    ``folder`` must be a new or empty one that all executors share. Pages whose payloads are
    equal and have ``revisit_bytes`` or more become revisits of the one with the largest id.
    A null html is an empty payload, a null url an empty one; rows without an id
    hold their own payload; of rows that repeat an id each gets a record. Other columns are ignored.

    The index has a row per record: ``id``, ``bundle`` (file name), ``frame``, ``offset`` in
    the unpacked frame and ``length``. It is stored, so later reads don't write again."""
    files, root = _open(folder)
    files.create_dir(root, recursive=True)
    payload = F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"),
        F.sha1(payload).alias("digest"), F.length(payload).cast("long").alias("payload_bytes"))
    # Only contents that occur twice are looked up, and a hot one is split over tasks by the join.
    holders = rows.where(F.col("payload_bytes") >= revisit_bytes).groupBy("digest").agg(F.max("id").alias("holder"), F.min("id").alias("other"))
    holders = materialize(holders.where("other < holder").select("digest", "holder"), "page_contents")
    revisits = materialize(rows.select("id", "digest", "payload_bytes").where(F.col("payload_bytes") >= revisit_bytes).join(holders, "digest")
                           .where("id < holder").select("id", "digest", "holder").distinct(), "revisits")
    # Rows without an id stay out of the join, which would put them all in one task.
    unnamed = rows.where("id is null").select("id", "url", "digest", F.lit(None).cast("long").alias("refers_to"), "payload_bytes", "payload")
    rows = rows.where("id is not null").join(revisits, ["id", "digest"], "left").select("id", "url", "digest", F.col("holder").alias("refers_to"), "payload_bytes",
                                                    F.when(F.col("holder").isNull(), F.col("payload")).alias("payload"))
    return materialize(over_batches(rows.union(unnamed), _write(folder, frame_bytes, bundle_bytes), _INDEX), "warc_index")


def _read(folder: str):
    def run(batches: Batches) -> Batches:
        files, root = _open(folder)
        for batch in batches:
            for bundle, frames in zip(batch["bundle"].to_pylist(), batch["frames"].to_pylist()):
                with files.open_input_file(f"{root}/{bundle}") as source:
                    reader = BundleReader(source)
                    for number in frames:
                        records = [parse_record(r) for r in split_records(reader.frame(number))]
                        fields = [r["fields"] for r in records]
                        page = lambda name: [int(f[name][len("<urn:page:"):-1]) if f.get(name, "").startswith("<urn:page:") else None for f in fields]
                        yield pa.RecordBatch.from_pydict({
                            "id": pa.array(page("warc-record-id"), pa.int64()), "url": [f["warc-target-uri"] for f in fields],
                            "record_type": [f["warc-type"] for f in fields], "refers_to": pa.array(page("warc-refers-to"), pa.int64()),
                            "payload_bytes": pa.array([r["payload_bytes"] for r in records], pa.int64()),
                            "payload_digest": [f["warc-payload-digest"].removeprefix("sha1:") for f in fields],
                            "stored_digest": [hashlib.sha1(r["payload"]).hexdigest() for r in records],
                            "payload": pa.array([r["payload"] for r in records], pa.binary())})

    return run


def read_bundles(index: DataFrame, folder: str, frames_at_once: int = 16) -> DataFrame:
    """Read the records that ``index`` names back from their bundles: id, url, record_type,
    refers_to, payload_bytes and payload_digest (of the full payload), stored_digest (of the
    payload as read) and payload (empty in revisits). Whole frames are read, ``frames_at_once`` of a
    bundle together, by as many tasks as the records' bytes need."""
    frames = index.select("bundle", "frame").distinct().groupBy("bundle", (F.col("frame") / frames_at_once).cast("int").alias("_run")).agg(
        F.sort_array(F.collect_set("frame")).alias("frames"))
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return over_batches(frames.select("bundle", "frames").repartition(tasks), _read(folder),
                        "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, stored_digest string, payload binary")


def fetch_record(folder: str, bundle: str, frame: int, offset: int, length: int) -> dict:
    """Read one record by its index entry, unpacking only its frame."""
    files, root = _open(folder)
    with files.open_input_file(f"{root}/{bundle}") as source:
        return parse_record(BundleReader(source).frame(frame)[offset: offset + length])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and describe the records as read back. A response's digest is taken
    from the payload in the archive, a revisit's from its header."""
    folder = fresh_folder(spark, "warc")
    records = read_bundles(write_bundles(load(spark, tables_dir, "pages"), folder), folder)
    digest = F.when(F.col("record_type") == "response", F.col("stored_digest")).otherwise(F.col("payload_digest"))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
