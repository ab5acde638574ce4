"""Exact nearest neighbours by inner product, as a join of vector blocks.

A block of queries meets a block of candidates in 8-bit integers first.  The
rounding errors of both sides bound how far such a product can be off, so only
pairs that may still be among a query's nearest are computed again from the
original vectors in double precision.  Each task keeps the nearest of each of
its queries while candidate blocks stream past; a last step merges the tasks'
lists.  Results are exact, and ties go to the smaller id.

Vectors that are null, empty, zero or hold a null or non-finite component take
no part, nor do rows without an id.  Vectors of different lengths are never
compared.  Of equal vectors only the smallest ids can be among the nearest, so
further copies are set aside before the join.  A query's own id is no candidate.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from saleslake.session import write_shared

QUERY_BLOCK = 2_048
TILE = 4_096
#: Candidates that one task compares with a block of queries, at most; there are at least LEAST_STRIPES tasks a block.
STRIPE = 1 << 20
LEAST_STRIPES = 8


def usable(vector: Column | str) -> Column:
    """True for vectors that have a direction."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit steps (as float32, whose products are exact), the size of a step, and each row's rounding error."""
    step = np.abs(x).max(axis=1) / 127
    whole = np.rint(x / step[:, None])
    return whole.astype(np.float32), step, np.linalg.norm(x - whole * step[:, None], axis=1)


class Nearest:
    """The ``k`` nearest candidates so far of every query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.whole, self.step, self.error = quantised(vectors)
        self.norm = np.linalg.norm(vectors, axis=1)
        self.best: list[list[tuple[float, int]]] = [[] for _ in ids]  # (-score, id), nearest first
        self.floor = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        whole, step, error = quantised(vectors)
        product = (self.whole @ whole.T) * self.step[:, None] * step
        off = self.error[:, None] * (np.linalg.norm(vectors, axis=1) + error) + self.norm[:, None] * error
        off += 1e-9 + 1e-6 * np.abs(product)
        product[self.ids[:, None] == ids] = -np.inf
        floor = self.floor
        if len(ids) > self.k:
            floor = np.maximum(floor, np.partition(product - off, -self.k, axis=1)[:, -self.k])
        query, candidate = np.nonzero((product + off >= floor[:, None]) & np.isfinite(product))
        scores = np.concatenate(
            [
                np.einsum("ij,ij->i", self.vectors[query[a : a + 100_000]], vectors[candidate[a : a + 100_000]])
                for a in range(0, len(query), 100_000)
            ]
            or [np.zeros(0)]
        )
        order = np.lexsort((ids[candidate], -scores, query))
        found = list(zip((-scores[order]).tolist(), ids[candidate[order]].tolist()))
        ends = np.searchsorted(query[order], np.arange(len(self.ids) + 1)).tolist()
        for q, (start, end) in enumerate(zip(ends, ends[1:])):
            if start < end:
                self.best[q] = list(islice(heapq.merge(self.best[q], found[start : min(end, start + self.k)]), self.k))
                if len(self.best[q]) == self.k:
                    self.floor[q] = -self.best[q][-1][0]

    def rows(self) -> pa.RecordBatch:
        found = [(q, i, -s) for q, best in zip(self.ids.tolist(), self.best) for s, i in best]
        columns = list(zip(*found)) or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["query_id", "vec_id", "score"])


BLOCK = "part long, size int, ids binary, vectors binary"


def _blocks(vectors: DataFrame) -> DataFrame:
    """Rows (part, vec_id, embedding) as matrices of up to TILE vectors of one part and length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            column = batch.column(2)
            sizes, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for key, size in sorted(set(zip(part.tolist(), sizes.tolist()))):
                rows = np.flatnonzero((part == key) & (sizes == size))
                for a in range(0, len(rows), TILE):
                    own = rows[a : a + TILE]
                    matrix = values[starts[own][:, None] + np.arange(size)].astype(np.float64)
                    arrays = [[key], [size], [ids[own].tobytes()], [matrix.tobytes()]]
                    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, t) for v, t in zip(arrays, kinds)], names=["part", "size", "ids", "vectors"]
                    )

    return vectors.mapInArrow(pack, BLOCK)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows of each row for which ``queries`` holds."""
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    asked = rows.where(queries).select("vec_id", "embedding")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    others = rows.select("vec_id", "embedding").withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    counts = rows.agg(F.count(F.lit(1)).alias("all"), F.count(F.when(queries, 1)).alias("asked")).first()
    blocks, stripes = -(-counts["asked"] // QUERY_BLOCK) or 1, max(LEAST_STRIPES, -(-counts["all"] // STRIPE))

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    stripe = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(stripes))
    asked = write_shared(_blocks(asked.select(block.alias("part"), "vec_id", "embedding").repartition("part")), "query-blocks")
    others = write_shared(_blocks(others.select(stripe.alias("part"), "vec_id", "embedding")), "candidate-blocks")

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    meetings = (
        asked.select(F.col("part").alias("block"), every(stripes).alias("stripe"), "size", F.lit(0).alias("side"), "ids", "vectors")
    ).union(others.select(every(blocks), F.col("part"), "size", F.lit(1), "ids", "vectors"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, nearest = None, [], None
        for batch in batches:
            for b, s, size, side, ids, data in zip(*(column for column in batch.columns)):
                own = (b.as_py(), s.as_py(), size.as_py())
                tile = np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(data.as_buffer()).reshape(-1, own[2])
                if own != key:
                    if nearest:
                        yield nearest.rows()
                    key, waiting, nearest = own, [], None
                if side.as_py() == 0:
                    waiting.append(tile)
                elif waiting or nearest:
                    if nearest is None:
                        nearest = Nearest(np.concatenate([t[0] for t in waiting]), np.concatenate([t[1] for t in waiting]), k)
                        waiting = []
                    nearest.add(*tile)
        if nearest:
            yield nearest.rows()

    order = ["block", "stripe", "size", "side"]
    found = meetings.repartition("block", "stripe").sortWithinPartitions(*order)
    found = found.mapInArrow(search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all embeddings to each whose id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
