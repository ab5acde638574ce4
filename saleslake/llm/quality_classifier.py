"""Scores text quality with a factorisation machine.

Inputs are hashed words, statistics of the text's structure and its size.  The
model adds, to a linear score, the interaction of every pair of inputs through
low-rank factors; by the sum-of-squares identity that takes time linear in the
number of inputs:  sum_{i<j} <v_i, v_j> x_i x_j = ((sum v_i x_i)^2 - sum (v_i x_i)^2) / 2.

A null text counts as empty and is scored like any other.  Unlabelled rows and
labels without a document are not learned from; with no usable label, or only
one kind, every score is that kind's share (0.5 without any).  Whole texts are
scored, whatever their length; repeated rows and further columns change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.words import split_words

BUCKETS = 1024
#: The model is fitted on so many labelled texts at most, the first by a hash of their id.
SAMPLE = 6_000
RANK, EPOCHS, BATCH, RATE, DECAY = 8, 30, 128, 0.01, 1e-4

#: Kinds of bytes whose shares describe a text's structure.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"\n", b".,;:", b"!?", b"#*$%&", b"|<>{}[]", b"/\\@_=+~^"]
_kind = np.full(256, len(KINDS), np.uint8)
for _i, _bytes in enumerate(KINDS):
    _kind[list(_bytes)] = _i
STATISTICS = len(KINDS) + 1 + 4
INPUTS = BUCKETS + STATISTICS


def text_inputs(texts: pa.Array) -> Iterator[np.ndarray]:
    """One row of inputs for each text, some texts at a time: word buckets, then statistics."""
    for words in split_words(texts, lower=True):
        rows = len(words.first) - 1
        n_words = np.diff(words.first)
        row = np.repeat(np.arange(rows), n_words)
        bucket = (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
        counts = np.bincount(row * BUCKETS + bucket, minlength=rows * BUCKETS).reshape(rows, BUCKETS)
        size = np.diff(words.offsets)
        kinds = np.bincount(np.repeat(np.arange(rows), size) * (len(KINDS) + 1) + _kind[words.data], minlength=rows * (len(KINDS) + 1))
        out = np.empty((rows, INPUTS), np.float32)
        out[:, :BUCKETS] = np.log1p(counts)
        out[:, :BUCKETS] /= np.maximum(np.linalg.norm(out[:, :BUCKETS], axis=1, keepdims=True), 1)
        out[:, BUCKETS : BUCKETS + len(KINDS) + 1] = np.sqrt(kinds.reshape(rows, -1) / np.maximum(size, 1)[:, None])
        out[:, -4] = np.log1p(size)
        out[:, -3] = np.log1p(n_words)
        out[:, -2] = np.log1p(size / np.maximum(n_words, 1))
        out[:, -1] = (counts > 0).sum(axis=1) / np.maximum(np.minimum(n_words, BUCKETS), 1)
        yield out


class FactorisationMachine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray  # of the statistics
    spread: np.ndarray

    def scaled(self, inputs: np.ndarray) -> np.ndarray:
        out = inputs.copy()
        out[:, BUCKETS:] = np.clip((out[:, BUCKETS:] - self.centre) / self.spread, -4, 4) / STATISTICS**0.5
        return out

    def score(self, inputs: np.ndarray) -> np.ndarray:
        x = self.scaled(inputs)
        return _sigmoid(_raw(self, x, x @ self.factors))


def _raw(model: FactorisationMachine, x: np.ndarray, sums: np.ndarray) -> np.ndarray:
    pairs = (sums**2).sum(axis=1) - (x**2) @ (model.factors**2).sum(axis=1)
    return model.bias + x @ model.weights + pairs / 2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(inputs: np.ndarray, labels: np.ndarray) -> FactorisationMachine:
    """Minimise the logistic loss with Adam; the order of the rows and the start are fixed."""
    random = np.random.default_rng(7)
    share = float(labels.mean()) if len(labels) else 0.5
    centre, spread = np.zeros(STATISTICS, np.float32), np.ones(STATISTICS, np.float32)
    weights, factors = np.zeros(INPUTS, np.float32), np.zeros((INPUTS, RANK), np.float32)
    if not len(labels) or not 0 < share < 1:
        bias = {0.0: -30.0, 1.0: 30.0}.get(share, 0.0)
        return FactorisationMachine(bias, weights, factors, centre, spread)
    centre, spread = inputs[:, BUCKETS:].mean(axis=0), inputs[:, BUCKETS:].std(axis=0) + 1e-3
    factors = random.normal(0, 0.05, factors.shape).astype(np.float32)
    model = FactorisationMachine(float(np.log(share / (1 - share))), weights, factors, centre, spread)
    x_all, bias = model.scaled(inputs), np.array([model.bias], np.float32)
    state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (bias, weights, factors)]
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            x, step = x_all[chosen], step + 1
            sums = x @ factors
            error = ((_sigmoid(_raw(model._replace(bias=bias[0]), x, sums)) - labels[chosen]) / len(chosen)).astype(np.float32)
            slopes = (
                np.array([error.sum()]),
                error @ x + DECAY * weights,
                x.T @ (error[:, None] * sums) - (error @ x**2)[:, None] * factors + DECAY * factors,
            )
            for (value, mean, square), slope in zip(state, slopes):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model._replace(bias=float(bias[0]))


def learn_quality(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit on a bounded sample of the texts whose doc_id has a quality in ``labels``."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_inputs(batch.column("text")):
                columns = [c.slice(start, len(part)) for c in (batch.column("doc_id"), batch.column("quality"))]
                start += len(part)
                values = pa.array([row.astype(np.float16).tobytes() for row in part], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, values], names=["doc_id", "quality", "inputs"])

    # At most SAMPLE rows reach the join and, as inputs of fixed size, the driver.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    table = sample.mapInArrow(inputs, f"doc_id {kind}, quality {labels.schema['quality'].dataType.simpleString()}, inputs binary").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("inputs", "ascending")])
    rows = [np.frombuffer(value, np.float16) for value in table["inputs"].to_pylist()]
    matrix = np.array(rows, np.float32).reshape(len(rows), INPUTS)
    return fit(matrix, table["quality"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine, keep_text: bool = False) -> DataFrame:
    """``docs`` with score, how likely the quality label is 1; it replaces a column of that name.

    The text is dropped unless ``keep_text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [field for field in docs.schema if field.name != "score" and (keep_text or field.name != "text")]
    names = [field.name for field in kept]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(part) for part in text_inputs(batch.column("text"))]
            columns = [*(batch.column(name) for name in names), pa.array(np.concatenate([*scores, np.zeros(0)]).astype(float))]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "score"])

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return docs.mapInArrow(score, f"{columns}, score double")


def held_out() -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))


def documents_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labels of the others."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))
    out = score_quality(docs.select("doc_id", "text"), model)
    return out.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
