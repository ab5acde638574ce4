"""Writes web pages to Zstandard-compressed WARC archives and reads such archives back.

An archive starts with a skippable frame that holds the compression dictionary;
then each record is one frame, so a reader can decode records singly.  A page
whose payload another page already carries becomes a revisit record, which
names that page instead of repeating the payload.

Archives are written by Spark's text writer, which commits the files of finished
tasks only and reaches any store that Spark does.  Its line end after each archive
is made the one-byte content of a closing skippable frame, which decoders pass
over.  Archives are read by Spark's binary file source, one file at a time.  A new
archive starts once one has ``archive_bytes``, which bounds the memory of both sides;
only a single larger record makes a larger archive.

A null payload counts as empty.  Of equal payloads the row with the largest id is
the response; if such a row repeats, each copy is.  A row without an id is a
response unless another row with an id has its payload.  An empty table gives no
archive records.  Further columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.session import run_folder, write_shared

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
#: The text writer's line end is this frame's only byte.
CLOSING_FRAME = struct.pack("<II", 0x184D2A50, 1)
DICTIONARY_BYTES, DICTIONARY_RECORDS = 32_768, 200
PAGE_URN, NO_PAGE = "urn:page:", "none"
VERSION = "WARC/1.1"


class ArchiveError(ValueError):
    """The archive breaks the format."""


# Records


def record(page_id: int | None, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names the page with the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{NO_PAGE if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<{PAGE_URN}{refers_to}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"{VERSION}\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def headers_of(lines: bytes) -> dict[str, str]:
    out = {}
    for line in lines.decode().split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon or not name or name != name.strip():
            raise ArchiveError(f"not a header: {line[:80]!r}")
        out[name.lower()] = value.strip()
    return out


def parse_record(data: bytes) -> dict:
    """Check a record's headers, lengths and digest and return what it holds."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not found or not version.startswith(b"WARC/1."):
        raise ArchiveError(f"no WARC record: {data[:20]!r}")
    headers = headers_of(lines)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ArchiveError(f"missing headers: {sorted(missing)}")
    length = headers["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"Content-Length is {length}, the block has {len(rest) - 4} bytes")
    http, found, payload = rest[:-4].partition(b"\r\n\r\n")
    size = headers_of(http.partition(b"\r\n")[2]).get("content-length", "")
    kind, digest = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind not in ("response", "revisit") or not found or not size.isdecimal():
        raise ArchiveError(f"unexpected {kind} record")
    if kind == "response" and (len(payload) != int(size) or payload_digest(payload) != digest):
        raise ArchiveError(f"payload of {headers['warc-record-id']} does not match its length and digest")
    return {
        "page_id": _page(headers["warc-record-id"]),
        "payload_bytes": int(size),
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": _page(headers.get("warc-refers-to", f"<{PAGE_URN}{NO_PAGE}>")),
        "url": headers.get("warc-target-uri"),
        "payload": payload if kind == "response" else None,
    }


def _page(urn: str) -> int | None:
    value = urn.removeprefix(f"<{PAGE_URN}").removesuffix(">")
    return None if value == NO_PAGE else int(value)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# Archives


def dictionary_for(records: list[bytes]) -> bytes:
    """A dictionary trained on some records; empty if they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def frame_length(data: memoryview) -> int:
    """Bytes of the Zstandard frame at the start of ``data``, from its block headers."""
    at = zstandard.frame_header_size(data[:18])
    checksum = zstandard.get_frame_parameters(data[:18]).has_checksum
    last = False
    while not last:
        if at + 3 > len(data):
            raise ArchiveError("the archive ends within a frame")
        block = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
    at += 4 * checksum
    if at > len(data):
        raise ArchiveError("the archive ends within a frame")
    return at


def read_records(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    data, at, decoder = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if at + 8 > len(data):
            raise ArchiveError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE_MAGICS:
            if at + 8 + size > len(data):
                raise ArchiveError("the archive ends within a frame")
            if magic == DICTIONARY_MAGIC and at == 0 and size:
                dictionary = bytes(data[8 : 8 + size])
                if dictionary.startswith(struct.pack("<I", FRAME_MAGIC)):
                    dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
        elif magic == FRAME_MAGIC:
            length = frame_length(data[at:])
            yield decoder.decompressobj().decompress(data[at : at + length])
            at += length
        else:
            raise ArchiveError(f"no frame at byte {at}")


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0, archive_bytes: int = 16 << 20) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to archives under ``path``.

    Payloads of fewer than ``min_revisit_bytes`` bytes are always written out.  Files hold an archive each.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= min_revisit_bytes
    same = pages.where(long_enough).groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("pages"))
    same = write_shared(same.where("pages > 1 AND response IS NOT NULL").drop("pages"), "repeated-payloads")
    joined = pages.join(same, "digest", "left")
    revisits = long_enough & F.col("response").isNotNull() & ~F.col("response").eqNullSafe(F.col("page_id"))
    rows = joined.select("page_id", "url", "payload", F.when(revisits, F.col("response")).alias("refers_to"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole archives: a dictionary, trained on the task's first records, and frames up to ``archive_bytes``."""
        coder, held, held_bytes, frames, size = None, [], 0, [], 0
        for batch in batches:
            for start in range(0, len(batch), 50):
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.slice(start, 50).columns)):
                    held.append(record(page_id, url, date, payload, payload_digest(payload), refers_to))
                    held_bytes += len(payload)
                    if coder is None:
                        if len(held) < DICTIONARY_RECORDS and held_bytes < archive_bytes:
                            continue  # more records first, to train the dictionary on
                        coder, dictionary = _coder(held)
                    for item in held:
                        frames.append(coder.compress(item))
                        size += len(frames[-1])
                        if size >= archive_bytes:
                            yield _archive(dictionary, frames)
                            frames, size = [], 0
                    held, held_bytes = [], 0
        if held:
            coder, dictionary = _coder(held)
            frames = [coder.compress(item) for item in held]
        if frames:
            yield _archive(dictionary, frames)

    archives = rows.mapInArrow(compress, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("compression", "none").option("lineSep", "\n").option("maxRecordsPerFile", 1).text(path)


def _coder(records: list[bytes]) -> tuple[zstandard.ZstdCompressor, bytes]:
    """A compressor and the skippable frame that holds its dictionary."""
    dictionary = dictionary_for([item[:50_000] for item in records[:DICTIONARY_RECORDS]])
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=data), struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary


def _archive(dictionary: bytes, frames: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([b"".join([dictionary, *frames, CLOSING_FRAME])], pa.binary())], names=["archive"])


RECORD = pa.schema(
    {
        "page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
        "refers_to": pa.int64(), "url": pa.string(), "payload": pa.binary(),
    }
)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the archives under ``path``; malformed archives stop the job."""
    schema = RECORD if payloads else pa.schema(list(RECORD)[:-1])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for data in read_records(archive.as_buffer()):
                    rows.append({name: value for name, value in parse_record(data).items() if name in schema.names})
                    size += len(data) if payloads else 300
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, columns + ", payload binary" * payloads)


def pages_archived(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and describe their records."""
    path = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path, date="2024-01-01T00:00:00Z")
    return read_archives(spark, path, payloads=False)
