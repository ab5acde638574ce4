"""Packs tokenized documents into as few fixed-length training sequences as possible.

Documents are cut only when longer than a sequence.  Bins are filled by minimum
bin slack: a bitset subset-sum over the lengths still available finds the
fullest combination with the longest of them, and that combination is taken as
often as its lengths last.  The plan therefore depends only on how many pieces
there are of each length: it has at most one row per length and step, whatever
the size of the corpus, and every piece then finds its place from its rank
among the pieces of equal length.

A null text counts as empty: the document is its end id alone.  Every row is
packed, repeated rows and null ids included; further columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from saleslake.llm.pretokens import small_parts
from saleslake.llm.vocabulary import default_vocabulary_file, read_vocabulary, vocabulary
from saleslake.session import write_shared

SEQUENCE_TOKENS = 2048
END_ID = 0


class Slot(NamedTuple):
    """Where pieces of one length go: ranks from ``rank`` on, ``each`` of them in every sequence from ``sequence`` on."""

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The fullest feasible bin that holds the longest available length."""
    longest = max(counts)
    room = capacity - longest
    reachable = [1]  # bit s: sum s can be made from the lengths so far
    steps: list[tuple[int, int]] = []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = counts[length] - (length == longest), 1
        left = min(left, room // length)
        while left > 0:
            taken = min(times, left)
            steps.append((length, taken))
            reachable.append((reachable[-1] | reachable[-1] << length * taken) & ((1 << room + 1) - 1))
            left, times = left - taken, times * 2
        if reachable[-1] >> room:
            break
    total, bin_ = reachable[-1].bit_length() - 1, Counter({longest: 1})
    for k in range(len(steps), 0, -1):
        if not reachable[k - 1] >> total & 1:
            length, taken = steps[k - 1]
            bin_[length] += taken
            total -= length * taken
    return bin_


def pack_lengths(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Slot]:
    """Places for ``counts[length]`` pieces of every length."""
    counts = {length: n for length, n in counts.items() if n}
    used, sequence, slots = Counter(), 0, []
    while counts:
        bin_ = fullest(counts, capacity)
        repeats = min(counts[length] // each for length, each in bin_.items())
        offset = 0
        for length, each in bin_.items():
            slots.append(Slot(length, used[length], each, sequence, offset))
            used[length] += each * repeats
            offset += each * length
            counts[length] -= each * repeats
            if not counts[length]:
                del counts[length]
        sequence += repeats
    return slots


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences but for a shorter first piece."""
    start, size = 0, length % capacity or capacity
    while start < length:
        yield start, size
        start, size = start + size, capacity


PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, task int, place long"


def token_pieces(df: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document, numbered per task and length in ``place``."""
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    end = np.array([END_ID], "<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = vocabulary(shared.value).encode, TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for part in small_parts(batch, text=1):
                rows = []
                for doc_id, text in zip(*(column.to_pylist() for column in part.columns)):
                    ids = np.frombuffer(encode(text or "") + end, "<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                        crc = zlib.crc32(ids[start : start + length])
                        rows.append((doc_id, piece, start, length, crc, task, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), _ARROW_KINDS)], names=_NAMES
                )

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenize, PIECES)


_NAMES = [column.split()[0] for column in PIECES.split(", ")]
_ARROW_KINDS = [{"long": pa.int64(), "int": pa.int32()}[column.split()[1]] for column in PIECES.split(", ")]


def pack_documents(df: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with the sequence and the offset that it takes there."""
    pieces = write_shared(token_pieces(df, vocabulary_file, capacity), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = write_shared(per_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "lengths")
    counts = {row.length: row.n for row in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = sorted(pack_lengths(counts, capacity))
    # Slots are as few as there are lengths, so each task can hold them all.
    table = np.array(slots or [(0, 0, 1, 0, 0)], np.int64)
    key = table[:, 0] * (1 << 48) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            slot = table[np.searchsorted(key, length * np.int64(1 << 48) + rank, "right") - 1]
            turn, position = np.divmod(rank - slot[:, 1], slot[:, 2])
            columns = [*batch.columns[:-1], pa.array(slot[:, 3] + turn), pa.array(slot[:, 4] + position * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = pieces.join(before.select("length", "task", "before"), ["length", "task"])
    return ranked.select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", (F.col("before") + F.col("place")).alias("rank")
    ).mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def documents_packed(spark: SparkSession, root: str) -> DataFrame:
    """All documents as sequences of at most 2048 ids of the vocabulary in TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), default_vocabulary_file())
