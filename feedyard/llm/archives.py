"""WARC archives in Zstandard, one frame per record, with a shared dictionary.

An archive begins with a skippable frame that holds the dictionary its records are compressed with. Each
record is a frame of its own, so a reader decodes one record at a time. A page whose payload equals that of
a page with a larger id is written as a revisit of it, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO
from uuid import UUID

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import text_slices
from feedyard.session import checkpoint_root, new_work_dir

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
#: Payload bytes after which a task begins another archive, and pages that teach an archive's dictionary.
ARCHIVE_BYTES, SAMPLES, DICTIONARY_BYTES = 256 << 20, 200, 16 << 10
CAPTURED = "1970-01-01T00:00:00Z"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def record_name(page_id: int | None) -> str:
    """The page's id as a record id; a page without one gets the highest."""
    return f"<urn:uuid:{UUID(int=(1 << 128) - 1 if page_id is None else page_id % (1 << 64))}>"


def page_of(name: str) -> int | None:
    number = UUID(name.strip("<>")).int
    return None if number >> 64 else number - (number >> 63 << 64)


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit with the HTTP header alone if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_name(page_id)}",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: {record_name(refers_to)}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of RECORDS; raises ValueError if a header, a length or the digest is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    needed = {"warc-type", "warc-record-id", "warc-payload-digest", "content-length"}
    if not found or not version.startswith("WARC/1.") or not needed <= fields.keys():
        raise ValueError(f"not a WARC record: {record[:80]!r}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: {len(rest) - 4} bytes where {size} were announced")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    announced = int(re.search(rb"(?im)^content-length: *(\d+)", http)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != announced or sha1_base32(payload) != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload is not the one announced")
    refers_to = fields.get("warc-refers-to")
    return {
        "page_id": page_of(fields["warc-record-id"]),
        "payload_bytes": announced,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": page_of(refers_to) if refers_to else None,
        "payload": payload,
    }


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def start_archive(file: BinaryIO, samples: list[bytes]) -> zstandard.ZstdCompressor:
    """Write the dictionary frame and return the compressor; too few samples make no dictionary."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(level=3)
    data = trained.as_bytes()
    file.write(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
    return zstandard.ZstdCompressor(level=3, dict_data=trained)


def read_frames(file: BinaryIO, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The content of each frame of an archive, one at a time."""
    data, dictionary = file.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        stored = file.read(struct.unpack("<I", data[4:])[0])
        if stored.startswith(FRAME_MAGIC):
            stored = zstandard.ZstdDecompressor().decompressobj().decompress(stored)
        dictionary, data = zstandard.ZstdCompressionDict(stored), b""
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while data := data or file.read(chunk):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not data and not (data := file.read(chunk)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) to archives in the folder; returns path and records.

    Of pages with equal payloads of at least min_revisit_bytes, the one with the largest page_id is the
    response and the others revisit it. A null html is an empty payload. Rows that repeat the largest
    page_id are all responses. The returned table lists the archives of tasks that succeeded, so files left
    by a lost executor are never read.
    """
    checkpoint_root(pages.sparkSession)
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("sha1"))
    copies = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1")
    newest = copies.agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))
    records = pages.join(newest, "sha1", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        task, file, done = TaskContext.get().taskAttemptId(), None, []
        for batch in text_slices(batches, "html"):
            rows = [
                make_record(r["page_id"], r["url"], r["html"], sha1_base32(r["html"]), r["refers_to"])
                for r in batch.to_pylist()
            ]
            if file is None or written > ARCHIVE_BYTES:
                if file:
                    file.close()
                done.append([f"{root}/{task}-{len(done)}.warc.zst", 0])
                file, written = system.open_output_stream(done[-1][0], compression=None), 0
                compressor = start_archive(file, rows[:SAMPLES])
            for record in rows:
                file.write(compressor.compress(record))
                written += len(record)
            done[-1][1] += len(rows)
        if file:
            file.close()
            paths, counts = zip(*done, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(counts, pa.int64())], ["path", "records"])

    return records.mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """Every record of the listed archives (path), validated; payload is null unless asked for.

    payload_bytes and payload_digest are those of the full payload for revisits too.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        kinds = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        kinds += [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            with system.open_input_stream(path, compression=None) as file:
                rows, size = [], 0
                for record in map(parse_record, read_frames(file)):
                    if not with_payload:
                        record["payload"] = None
                    rows.append(record)
                    size += 200 + len(record["payload"] or b"")
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    return archives.select("path").mapInArrow(read, RECORDS)


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the session's shared folder and read them back, without payloads."""
    folder = new_work_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder).drop("payload")
