"""Embedding whitening: vectors turned to uncorrelated components of equal spread.

Components x of a vector become whole numbers, ``floor(1024 * x) + 100000``, so
sums over any number of rows are exact.  A task packs each bit of each dimension
across rows into 64-bit words; the population count of two such planes' AND,
weighted by both bits' values, adds up to the exact cross-products.  Tasks send only those
sums.  They are centred as integers before the eigenvectors are computed.

Vectors that are null, empty, or hold a null or non-finite component are dropped.
Vectors of each length are whitened on their own.  Repeated rows count each
time; ids may repeat or be missing.  A component along which the vectors do not
differ cannot be whitened: its value is null.  Whole numbers are kept within 62
bits.  An empty table gives no rows, and further columns are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.session import write_shared

STEPS, SHIFT = 1024, 100_000
COMPONENTS = 8
LARGEST = float(1 << 62)
#: Words of all planes together that a task compares at a time; they fit a core's cache.
PLANE_WORDS = 1 << 17


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.clip(np.floor(vectors * STEPS), -LARGEST, LARGEST - 1024).astype(np.int64) + SHIFT


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit b of column d of all rows, as words [d, b, :]; missing rows of the last word are zero."""
    rows = -(-len(values) // 64) * 64
    planes = np.zeros((values.shape[1], bits, rows // 8), np.uint8)
    for bit in range(bits):
        planes[:, bit, : -(-len(values) // 8)] = np.packbits((values >> np.uint64(bit)).astype(np.uint8) & 1, axis=0).T
    return planes.view(np.uint64)


class Scatter:
    """Exact sums of some vectors' whole numbers and of the products of any two dimensions (the upper triangle)."""

    def __init__(self, length: int):
        self.n, self.length = 0, length
        self.sums = np.zeros(length, object)
        self.products = np.zeros((length, length), object)

    def add(self, x: np.ndarray) -> None:
        block = 64 * max(1, PLANE_WORDS // (self.length * 12))
        for start in range(0, len(x), block):
            self._add_block(x[start : start + block])

    def _add_block(self, x: np.ndarray) -> None:
        least = x.min(axis=0)
        above = (x - least).view(np.uint64)
        bits = int(above.max()).bit_length()
        planes = bit_planes(above, bits)
        # Products of wide numbers need more than 64 bits.
        kind = np.int64 if 2 * bits + len(x).bit_length() < 63 else object
        weights = np.array([1 << bit for bit in range(bits)], kind)
        sums = np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(kind) @ weights if bits else np.zeros(self.length, kind)
        products = np.zeros((self.length, self.length), kind)
        for i in range(self.length):
            for bit in range(bits):
                both = np.bitwise_count(planes[i, bit] & planes[i:]).sum(axis=2, dtype=np.int64)
                products[i, i:] += (both.astype(kind) @ weights) * weights[bit]
        n, sums, least = len(x), sums.astype(object), least.astype(object)
        self.n += n
        self.sums += sums + n * least
        self.products += products.astype(object) + np.outer(least, sums) + np.outer(sums, least) + n * np.outer(least, least)

    def rows(self) -> Iterator[tuple[int, int, int, int, int]]:
        """(length, i, j, limb, value): sums as limbs of 32 bits, so that adding up tasks' limbs stays exact."""
        entries = [(-1, -1, self.n), *((-1, j, value) for j, value in enumerate(self.sums))]
        entries += ((i, j, self.products[i, j]) for i, j in combinations_with_replacement(range(self.length), 2))
        for i, j, value in entries:
            limb = 0
            while not -(1 << 31) <= value < 1 << 31:
                yield self.length, i, j, limb, value & 0xFFFFFFFF
                value, limb = value >> 32, limb + 1
            yield self.length, i, j, limb, value


class Fit(NamedTuple):
    """What whitening the vectors of one length takes."""

    n: int
    sums: list[int]
    components: np.ndarray  # unit eigenvectors as columns, by falling eigenvalue
    spread: np.ndarray  # standard deviation along each, nan if none
    explained: list[float | None]


def fit_components(n: int, sums: np.ndarray, products: np.ndarray, components: int) -> Fit:
    """Eigenvectors of the covariance, from exact sums and the upper triangle of the products."""
    whole = n * (np.triu(products) + np.triu(products, 1).T) - np.outer(sums, sums)
    covariance = np.array([[value / (n * n) for value in row] for row in whole.tolist()])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = float(np.trace(covariance))
    varied = values > len(sums) * np.finfo(float).eps * max(total, np.finfo(float).tiny)
    spread = np.sqrt(np.where(varied, values, np.nan))
    return Fit(n, sums.tolist(), vectors, spread, [max(float(value), 0.0) / total if total > 0 else None for value in values])


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where((F.size(vector) > 0) & finite)
    return rows.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their vectors) for each length of vectors in the batch."""
    column = batch.column(batch.schema.get_field_index("vector"))
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    lengths = np.diff(offsets)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield rows, values[offsets[rows, None] + np.arange(length)]


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Fit]:
    """The fit for every length among ``vectors`` (see ``usable_vectors``); all of them are used."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Scatter] = {}
        for batch in batches:
            for _, values in _by_length(batch):
                length = values.shape[1]
                found.setdefault(length, Scatter(length)).add(whole_numbers(values))
        names = ["length", "i", "j", "limb", "value"]
        for one in found.values():
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*one.rows())], names=names)

    limbs = vectors.select("vector").mapInArrow(scatter, "length long, i long, j long, limb long, value long")
    sums: dict[int, dict[tuple[int, int], int]] = {}
    # As many rows as there are pairs of dimensions, however many vectors there are.
    for row in limbs.groupBy("length", "i", "j", "limb").agg(F.sum("value").alias("value")).collect():
        entries = sums.setdefault(row.length, {})
        entries[row.i, row.j] = entries.get((row.i, row.j), 0) + (row.value << 32 * row.limb)
    fits = {}
    for length, entries in sums.items():
        products = np.zeros((length, length), object)
        for (i, j), value in entries.items():
            if i >= 0:
                products[i, j] = value
        totals = np.array([entries[-1, j] for j in range(length)], object)
        fits[length] = fit_components(entries[-1, -1], totals, products, components)
    return fits


def deviations(x: np.ndarray, fit: Fit) -> list[int]:
    """The exact sum over dimensions of (n * x - sum)^2 for every row."""
    n, mean, rest = fit.n, *np.array([divmod(total, fit.n) for total in fit.sums], object).T
    near = x - mean.astype(np.int64)
    widest = int(np.abs(near).max(initial=1))
    kind = np.int64 if widest * max(widest, n) * len(mean) < 1 << 62 else object
    near, rest = near.astype(kind), rest.astype(kind)
    squares, mixed, constant = (near * near).sum(axis=1).tolist(), (near * rest).sum(axis=1).tolist(), sum(int(r) ** 2 for r in rest)
    return [n * n * a - 2 * n * b + constant for a, b in zip(squares, mixed)]


def whiten(x: np.ndarray, fit: Fit) -> np.ndarray:
    """Each row's centred numbers along the components, over the spread there."""
    mean, rest = np.array([divmod(total, fit.n) for total in fit.sums], object).T
    centred = (x - mean.astype(np.int64)) - (rest / fit.n).astype(float)
    return centred @ fit.components / fit.spread


WHITENED = pa.schema({"vec_id": pa.int64(), "length": pa.int32(), "deviation": pa.decimal128(38), "whitened": pa.list_(pa.float64())})


def whiten_vectors(vectors: DataFrame, fits: dict[int, Fit]) -> DataFrame:
    """Every vector's id, length, whitened components and exact squared distance from the mean, times n^2 (null beyond 38 digits)."""
    shared = vectors.sparkSession.sparkContext.broadcast(fits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in _by_length(batch):
                x, fit = whole_numbers(values), shared.value[values.shape[1]]
                far = [Decimal(value) if value < 10**38 else None for value in deviations(x, fit)]
                flat = pa.array(whiten(x, fit).reshape(-1), from_pandas=True)
                ends = pa.array(np.arange(len(x) + 1) * len(fit.spread), pa.int32())
                columns = [batch.column(0).take(pa.array(rows)), pa.array([values.shape[1]] * len(x), pa.int32())]
                columns += pa.array(far, WHITENED.field("deviation").type), pa.ListArray.from_arrays(ends, flat)
                yield pa.RecordBatch.from_arrays(columns, schema=WHITENED)

    return vectors.mapInArrow(run, "vec_id long, length int, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int = COMPONENTS) -> float | None:
    """The largest entry by which the whitened components' covariance differs from the identity."""
    pairs = list(combinations_with_replacement(range(components), 2))
    at = lambda k: F.get("whitened", F.lit(k))
    errors = [F.abs(F.covar_pop(at(a), at(b)) - F.lit(float(a == b))) for a, b in pairs]
    per_length = whitened.groupBy("length").agg(F.array_max(F.array(*errors)).alias("error"))
    return per_length.agg(F.max("error")).first()[0]


def whitened_components(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row for every usable vector and component, with the fit's size, share of variance and error."""
    spark = df.sparkSession
    vectors = usable_vectors(df, key, vector)
    fits = learn_whitening(vectors, components)
    rows = write_shared(whiten_vectors(vectors, fits), "whitened")
    about = [(length, fit.n, fit.explained) for length, fit in fits.items()]
    known = spark.createDataFrame(about, "length int, n long, explained array<double>")
    error = F.lit(identity_error(rows, components)).cast("double")
    long = rows.join(F.broadcast(known), "length").select("*", F.posexplode("whitened").alias("at", "value"))
    return long.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("at")).alias("explained"), error.alias("identity_error"),
    )


def embeddings_whitened(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the eight strongest components; a distance beyond 64 bits is null."""
    rows = whitened_components(spark.read.parquet(f"{root}/embeddings.parquet"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
