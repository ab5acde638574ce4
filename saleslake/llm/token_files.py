"""Token-id files in patched frame-of-reference blocks, written in the order of the documents' ids.

A file is a row of segments, each with the ids of whole documents.  A segment
cuts its ids into blocks of 256.  Each block stores its smallest id, then every
difference to it in as many bits as a given share of them need; the few larger
ones keep their low bits there and their high bits in a list of exceptions.  An
index of block starts lets a reader decode any span of ids on its own.

Files are written by Spark's text writer, which commits the files of finished
tasks only and reaches any store that Spark does; its line end closes a segment.

A null text counts as empty: the document is its end id alone.  Every row is
written, repeated rows and null ids included (those come first); rows of equal
id take any order.  An empty table gives no segments.  Further columns are
ignored.  A document longer than a segment's usual size has a longer one.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.pretokens import small_parts
from saleslake.llm.vocabulary import default_vocabulary_file, read_vocabulary, vocabulary
from saleslake.session import run_folder

END_ID = 2
BLOCK = 256
#: This share of a block's ids fits the block's width.
PERCENT = 90
SEGMENT_IDS, SEGMENTS_PER_FILE = 1 << 20, 16

MAGIC = b"PFR1"
#: magic, bytes of the segment, task that wrote it, its ids before this segment, documents, ids, bytes of an exception's high bits
HEADER = "<4sQIQIQB3x"
HEADER_BYTES = struct.calcsize(HEADER)
BLOCK_HEADER = np.dtype([("least", "<u4"), ("width", "u1"), ("unused", "u1"), ("exceptions", "<u2")])
LINE_END = b"\n"


class TokenFileError(ValueError):
    """The file breaks the format."""


# Blocks


def _places(width: int) -> Iterator[tuple[int, int, int]]:
    """(value, word, shift) of 32 values packed into ``width`` words."""
    for k in range(32 if width else 0):
        yield k, *divmod(k * width, 32)


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 256 values below 2**width as rows of 8 * width words."""
    values = values.reshape(-1, BLOCK // 32, 32).astype(np.uint32)
    words = np.zeros((*values.shape[:2], width), np.uint32)
    for k, word, shift in _places(width):
        words[:, :, word] |= values[:, :, k] << np.uint32(shift)
        if shift + width > 32:
            words[:, :, word + 1] |= values[:, :, k] >> np.uint32(32 - shift)
    return words.reshape(len(values), -1)


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The rows that ``pack`` was given."""
    words = words.reshape(len(words), BLOCK // 32, width)
    values = np.zeros((*words.shape[:2], 32), np.uint32)
    for k, word, shift in _places(width):
        values[:, :, k] = words[:, :, word] >> np.uint32(shift)
        if shift + width > 32:
            values[:, :, k] |= words[:, :, word + 1] << np.uint32(32 - shift)
    return values.reshape(len(words), BLOCK) & np.uint32((1 << width) - 1)


def encode_blocks(ids: np.ndarray, percent: int = PERCENT) -> tuple[bytes, np.ndarray, int]:
    """(blocks, start of each block and the end of the last, bytes of an exception's high bits)."""
    count = -(-len(ids) // BLOCK)
    # The last block is filled up with an id that it has.
    rows = np.concatenate([ids, np.repeat(ids[-1:], count * BLOCK - len(ids))]).reshape(count, BLOCK)
    least = rows.min(axis=1, initial=np.iinfo(np.uint32).max)
    above = rows - least[:, None]
    bits = np.frexp(above.astype(np.float64))[1]
    within = min(BLOCK - 1, max(0, -(-BLOCK * percent // 100) - 1))
    width = np.partition(bits, within, axis=1)[:, within]
    row, position = np.nonzero(bits > width[:, None])
    high = above[row, position].astype(np.uint64) >> width[row].astype(np.uint64)
    size = next(size for size in (1, 2, 4) if not len(high) or int(high.max()) < 1 << 8 * size)
    headers = np.zeros(count, BLOCK_HEADER)
    headers["least"], headers["width"], headers["exceptions"] = least, width, np.bincount(row, minlength=count)
    packed: list[bytes] = [b""] * count
    for bits_used in np.unique(width).tolist():
        chosen = np.flatnonzero(width == bits_used)
        data, step = pack(above[chosen] & np.uint32((1 << bits_used) - 1), bits_used).astype("<u4").tobytes(), 32 * bits_used
        for k, block in enumerate(chosen.tolist()):
            packed[block] = data[k * step : (k + 1) * step]
    ends = np.cumsum(headers["exceptions"], dtype=np.int64)
    positions, highs, heads = position.astype(np.uint8).tobytes(), high.astype(f"<u{size}").tobytes(), headers.tobytes()
    parts, before = [], 0
    for block, end in enumerate(ends.tolist()):
        parts += heads[8 * block : 8 * block + 8], packed[block], positions[before:end], highs[size * before : size * end]
        before = end
    lengths = 8 + 32 * width.astype(np.int64) + (1 + size) * headers["exceptions"].astype(np.int64)
    return b"".join(parts), np.concatenate([[0], np.cumsum(lengths)]), size


def decode_blocks(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The ids of the blocks that start at ``starts`` in ``data``."""
    headers = data[starts[:, None] + np.arange(8)].reshape(-1).view(BLOCK_HEADER)
    rows = np.zeros((len(starts), BLOCK), np.uint32)
    width = headers["width"].astype(np.int64)
    for bits_used in np.unique(width).tolist():
        chosen = np.flatnonzero(width == bits_used)
        packed = data[starts[chosen, None] + 8 + np.arange(32 * bits_used)]
        rows[chosen] = unpack(np.ascontiguousarray(packed).view("<u4"), bits_used)
    counts = headers["exceptions"].astype(np.int64)
    row = np.repeat(np.arange(len(starts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = (starts + 8 + 32 * width)[row]
    at = (first + counts[row] + place * size)[:, None] + np.arange(size)
    high = np.ascontiguousarray(data[at]).reshape(-1).view(f"<u{size}")
    rows[row, data[first + place]] |= (high.astype(np.uint64) << width[row].astype(np.uint64)).astype(np.uint32)
    return (rows + headers["least"][:, None]).reshape(-1)


# Segments


class Segment(NamedTuple):
    """Some documents' ids, still encoded."""

    task: int
    before: int  # ids of the same task before this segment
    doc_ids: list[int | None]
    first: np.ndarray  # ids first[i]:first[i + 1] of the segment are document i's
    data: np.ndarray
    starts: np.ndarray
    size: int

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to ``end``; only the blocks that hold them are decoded."""
        if start >= end:
            return np.zeros(0, np.uint32)
        block = start // BLOCK
        found = decode_blocks(self.data, self.starts[block : -(-end // BLOCK)], self.size)
        return found[start - block * BLOCK : end - block * BLOCK]


def write_segment(task: int, before: int, doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    ids = np.frombuffer(b"".join(documents), "<u4")
    blocks, starts, size = encode_blocks(ids)
    lengths = np.array([len(document) // 4 for document in documents], "<u8").tobytes()
    known = np.packbits([doc_id is not None for doc_id in doc_ids]).tobytes()
    keys = np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes()
    body = keys + known + lengths + starts.astype("<u8").tobytes() + blocks
    return struct.pack(HEADER, MAGIC, HEADER_BYTES + len(body), task, before, len(documents), len(ids), size) + body


def segment_headers(file: memoryview) -> Iterator[tuple[int, tuple]]:
    """(place, header fields) of each segment of a file."""
    at = 0
    while at < len(file):
        if at + HEADER_BYTES > len(file):
            raise TokenFileError("the file ends within a segment")
        fields = struct.unpack_from(HEADER, file, at)
        end = at + fields[1]
        if fields[0] != MAGIC or file[end : end + 1] != LINE_END:
            raise TokenFileError(f"no whole segment at byte {at}")
        yield at, fields
        at = end + 1


def read_segments(file: memoryview) -> Iterator[Segment]:
    for at, (_, length, task, before, documents, count, size) in segment_headers(file):
        body = np.frombuffer(file[at + HEADER_BYTES : at + length], np.uint8)
        blocks = -(-count // BLOCK)
        ends = np.cumsum([8 * documents, -(-documents // 8), 8 * documents, 8 * (blocks + 1)])
        keys, known, lengths, index, data = np.split(body, ends)
        first = np.concatenate([[0], np.cumsum(lengths.view("<u8"), dtype=np.int64)])
        starts = index.view("<u8").astype(np.int64)
        if first[-1] != count or starts[-1] != len(data):
            raise TokenFileError(f"the lengths of the segment at byte {at} disagree")
        present = np.unpackbits(known, count=documents).tolist()
        doc_ids = [key if there else None for key, there in zip(keys.view("<i8").tolist(), present)]
        yield Segment(task, before, doc_ids, first, data, starts[:-1], size)


# Tables


def write_token_files(df: DataFrame, vocabulary_file: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of every document (doc_id, text), each closed by ``end_id``, to files under ``path``."""
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = vocabulary(shared.value).encode, TaskContext.get().partitionId()
        doc_ids, documents, held, before = [], [], 0, 0
        for batch in batches:
            for part in small_parts(batch, text=1):
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    doc_ids.append(doc_id)
                    documents.append(encode(text.as_py() or "") + end)
                    held += len(documents[-1]) // 4
                    if held >= SEGMENT_IDS:
                        yield _row(write_segment(task, before, doc_ids, documents))
                        doc_ids, documents, held, before = [], [], 0, before + held
        if documents:
            yield _row(write_segment(task, before, doc_ids, documents))

    # The row's own number parts rows of equal id, however many there are.
    rows = df.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    segments = ordered.mapInArrow(write, "segment binary").select(F.col("segment").cast("string"))
    writer = segments.write.option("compression", "none").option("lineSep", LINE_END.decode())
    writer.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path)


def _row(segment: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([segment], pa.binary())], names=["segment"])


def task_starts(spark: SparkSession, path: str) -> dict[int, int]:
    """Ids before those of each writing task: a number for each task, from the segments' headers."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                found = [(fields[2], fields[5]) for _, fields in segment_headers(memoryview(file.as_buffer()))]
                yield pa.RecordBatch.from_pylist([{"task": task, "n": n} for task, n in found], pa.schema({"task": pa.int32(), "n": pa.int64()}))

    files = spark.read.format("binaryFile").load(path).select("content")
    rows = files.mapInArrow(totals, "task int, n long").groupBy("task").agg(F.sum("n").alias("n")).collect()
    starts, total = {}, 0
    for row in sorted(rows):
        starts[row.task] = total
        total += row.n
    return starts


DOCUMENT = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64(), "ids": pa.binary()})


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """Each document of the files: doc_id, ids of all documents before it, their number, their checksum and the ids (little-endian uint32)."""
    starts = spark.sparkContext.broadcast(task_starts(spark, path))
    schema = DOCUMENT if ids else pa.schema(list(DOCUMENT)[:-1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                for segment in read_segments(memoryview(file.as_buffer())):
                    data, first = segment.ids(0, int(segment.first[-1])).astype("<u4").tobytes(), segment.first
                    documents = [data[4 * a : 4 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                    columns = [
                        segment.doc_ids, first[:-1] + starts.value[segment.task] + segment.before, np.diff(first), [*map(zlib.crc32, documents)], documents
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * ids)


def documents_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids to files, read the files back and describe what they hold of each document."""
    path = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), default_vocabulary_file(), path)
    return read_token_files(spark, path, ids=False)
