"""Fill-in-middle transformation: documents rearranged so that a model learns to fill a gap from both sides.

A text is cut in three at characters that a digest of its id chooses, so the
same document is always cut alike.  Its bytes stay in one buffer: the marks
go in before their segments, and the segments change places by a rotation
made of three reversals.  The inverse rotation restores the exact text.

``prefix-suffix-middle`` order (psm) gives ``<P>prefix<S>suffix<M>middle``;
``suffix-prefix-middle`` (spm) gives ``<S>suffix<P>prefix<M>middle``.  Other
documents stay plain, among them all empty ones and those that hold a mark
already.  A null text counts as empty.  Rows are transformed singly, so repeated
rows change nothing; a null id is the empty word in the digest.  Further columns
are dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.pretokens import small_parts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Of 100 documents so many are rearranged; of 100 of these so many put the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20


def rotate(buffer: np.ndarray, start: int, middle: int, end: int) -> None:
    """Exchange buffer[start:middle] and buffer[middle:end] in place."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        half = (b - a) // 2
        left, right = buffer[a : a + half], buffer[b - half : b][::-1]
        kept = left.copy()
        left[:] = right
        right[:] = kept


def draws(doc_id: int | None, seed: int = 1) -> list[int]:
    """Four numbers below 2**32 that only the seed and the id decide."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4)]


def character_starts(data: bytes | bytearray) -> np.ndarray:
    """Where each character of UTF-8 text starts, and where the last one ends."""
    lead = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    return np.append(np.flatnonzero(lead), len(data))


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text, cut after ``first`` and ``second`` bytes, with marks in the order of ``form``."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    # Now: <P>prefix<M>middle<S>suffix.
    start = 0 if form == SPM else first + len(PREFIX)
    rotate(np.frombuffer(buffer, np.uint8), start, second + len(PREFIX) + len(MIDDLE), len(buffer))
    return bytes(buffer)


def restored(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given, or a plain text itself."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    # The last segments moved to the front of the rotated part; it starts at <S> and they end before the next mark.
    start = 0 if form == SPM else buffer.index(SUFFIX)
    rotate(np.frombuffer(buffer, np.uint8), start, buffer.index(PREFIX if form == SPM else MIDDLE), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


TRANSFORMED = pa.schema(
    {"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}
)


def fill_in_middle(df: DataFrame, seed: int = 1, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Every document (doc_id, text) as training text: its length and cuts in characters, its form and the output in UTF-8."""

    def transform(doc_id: int | None, text: bytes) -> tuple:
        one, two, share, order = draws(doc_id, seed)
        starts = character_starts(text)
        n = len(starts) - 1
        if not n or share % 100 >= rearranged or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            return doc_id, n, PLAIN, None, None, text
        form, (first, second) = SPM if order % 100 < suffix_first else PSM, sorted((one % (n + 1), two % (n + 1)))
        return doc_id, n, form, first, second - first, rearrange(text, int(starts[first]), int(starts[second]), form)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, text=1):
                texts = part.column(1).cast(pa.binary()).to_pylist()
                rows = [transform(doc_id, text or b"") for doc_id, text in zip(part.column(0).to_pylist(), texts)]
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), TRANSFORMED)], schema=TRANSFORMED)

    kinds = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, kinds).withColumn("output", F.col("output").cast("string"))


def restore_texts(df: DataFrame) -> DataFrame:
    """``df`` (what ``fill_in_middle`` returns) with ``text``, rebuilt from the output and its form alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("output")
            for part in small_parts(batch, text=at):
                pairs = zip(part.column(at).cast(pa.binary()).to_pylist(), part.column("form").to_pylist())
                texts = pa.array([restored(output, form) for output, form in pairs], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "text"])

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)
    return df.mapInArrow(run, f"{kinds}, text string")


def documents_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Transform every document, restore it from the result, and give digests of both texts."""
    both = restore_texts(fill_in_middle(spark.read.parquet(f"{root}/documents.parquet")))
    return both.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("restored_sha256"),
    )
