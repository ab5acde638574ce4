"""Groups near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles.  A document's sketch is the ``k``
smallest hashes of its set.  Inverted lists are kept for short runs of
consecutive retained values: two sets as similar as the threshold always share
such a run when their sketches hold them whole, and otherwise miss one in a few
cases in a million at most.  The union of two sketches estimates their
similarity, which removes most pairs; the rest is decided on the full sets.

Documents with equal sets form one class, represented by its smallest id, so
copies are never compared.  In each list every class is first compared with the
list's hub (the class that shares most lists with others), which joins most
groups at the cost of a comparison for each member.  Lists whose members are then
still apart are compared as a whole, by one matrix product over their full sets,
so no link within a list is lost and no pair becomes a row.

A null or empty text has an empty set and is linked with nothing.  Rows that
share an id count as one document's versions and end in one group.  A row
without an id is linked with nothing: its component is null and it is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.components import connected_components
from saleslake.llm.words import split_words, window_hashes
from saleslake.session import write_shared

SKETCH_SIZE = 64
#: Members of a list that are compared in one task with as many others at most.
LIST_BLOCK = 1024
COLUMNS_AT_ONCE = 4096


def sure_run(percent: int, union: int) -> int:
    """Values in a row that two sets this similar share at least, of ``union`` values in either.

    At most ``wrong`` values are in one set only; they cut the others into at most ``wrong + 1`` runs.
    """
    wrong = union * (100 - percent) // 100
    return -(-(union - wrong) // (wrong + 1))


def run_lengths(percent: int) -> tuple[int, int, int]:
    """(short run, long run, size up to which sets need the short one)."""
    long = min(max(2, percent // (100 - percent)), 6) if percent < 100 else 6
    unions = [n for n in range(2, SKETCH_SIZE) if n * (100 - percent) >= 100]
    small = max((n for n in unions if sure_run(percent, n) < long), default=0)
    return min((sure_run(percent, n) for n in unions), default=long), long, small


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    for words in split_words(texts, lower=True):
        windows = window_hashes(words.hashes, size)
        bounds = words.first.tolist()
        for start, end in zip(bounds, bounds[1:]):
            if end - start >= size:
                yield np.unique(windows[start : end - size + 1])
            else:
                yield window_hashes(words.hashes[start:end], max(1, end - start))


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, others, kept = [], [], [], []
            for values in shingle_sets(batch.column(1), size):
                counts.append(len(values))
                prints.append(int(values.sum(dtype=np.uint64).view(np.int64)) if len(values) else 0)
                others.append(int(np.bitwise_xor.reduce(values * (values | np.uint64(1))).view(np.int64)) if len(values) else 0)
                kept.append(values[:SKETCH_SIZE].view(np.int64))
            ends = np.cumsum([0, *map(len, kept)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*kept, np.zeros(0, np.int64)]).astype(np.int64)))
            arrays = [batch.column(0), pa.array(counts, pa.int64()), pa.array(prints, pa.int64()), pa.array(others, pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_shingles", "print", "other_print", "sketch"])

    schema = "doc_id long, n_shingles long, print long, other_print long, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, held = [], [], 0
            for doc_id, values in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), size)):
                ids.append(doc_id)
                sets.append(values.view(np.int64))
                held += len(values)
                if held > 500_000:
                    yield _rows(ids, sets)
                    ids, sets, held = [], [], 0
            yield _rows(ids, sets)

    def _rows(ids: list, sets: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["rep", "shingles"])

    return docs.mapInArrow(full, "rep long, shingles array<long>")


def _runs(length: int) -> Column:
    """A hash of every ``length`` consecutive values of the sketch."""
    starts = F.slice("sketch", F.lit(1), F.greatest(F.size("sketch") - (length - 1), F.lit(0)))
    return F.transform(starts, lambda value, i: F.xxhash64(value, *(F.get("sketch", i + k) for k in range(1, length))))


def _texts_of(docs: DataFrame, reps: DataFrame) -> DataFrame:
    wanted = reps.select(F.col("rep").alias("doc_id")).distinct()
    return docs.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id", "left_semi")


def _similar_sizes(a: Column | str, b: Column | str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _estimate(a: str, b: str) -> Column:
    """Similarity by the smallest values of the two sketches' union."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_SIZE)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    slack = 5 * (percent * (100 - percent) / SKETCH_SIZE) ** 0.5 / 100
    sketches = classes.select("rep", "sketch")
    likely = (
        pairs.join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .where(_estimate("sketch_a", "sketch_b") >= percent / 100 - slack)
        .select("a", "b")
    )
    likely = write_shared(likely, "likely-pairs")
    texts = _texts_of(docs, likely.select(F.col("a").alias("rep")).union(likely.select("b")))
    sets = write_shared(_full_sets(texts, size), "shingle-sets")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        likely.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both))
        .select("a", "b")
    )


def _links_across(entries: DataFrame, groups: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between classes that share a list but are still in different groups.

    A list's full sets meet in one task, which returns a link for each member at
    most.  Lists with the same members count once; long ones are cut into blocks.
    """
    apart = entries.join(groups.select(F.col("node").alias("rep"), "component"), "rep", "left")
    apart = apart.select("run", "rep", F.coalesce("component", "rep").alias("component"))
    lists = apart.groupBy("run").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.count(F.lit(1)).alias("members"),
        F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("print"),
    )
    lists = lists.where("low < high").groupBy("members", "print").agg(F.min("run").alias("run"))
    members = write_shared(apart.join(write_shared(lists.select("run", "members"), "open-lists"), "run"), "open-entries")
    sets = write_shared(_full_sets(_texts_of(docs, members.select("rep")), size), "shingle-sets")

    blocks = F.ceil(F.col("members") / LIST_BLOCK)
    own = F.pmod(F.xxhash64("rep"), blocks)
    placed = members.select("run", "rep", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    placed = placed.select("run", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "rep")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, reps, held = None, [], []
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            ends, values = batch.column(4).offsets.to_numpy(), batch.column(4).values.to_numpy()
            found = []
            for row, (own_key, rep) in enumerate(zip(keys, batch.column(3).to_pylist())):
                if own_key != key:
                    found += linked(reps, held, percent)
                    key, reps, held = own_key, [], []
                reps.append(rep)
                held.append(values[ends[row] : ends[row + 1]].copy())
            yield _pairs(found)
        yield _pairs(linked(reps, held, percent))

    keys = ["run", "i", "j"]
    meeting = placed.join(sets, "rep").select(*keys, "rep", "shingles")
    return meeting.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long").distinct()


def _pairs(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def linked(reps: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Each member with the smallest id that it reaches over similar sets, itself left out."""
    if len(reps) < 2:
        return []
    sizes = np.array([len(values) for values in sets])
    shingles, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    narrow = np.cumsum(counts > 1) - 1
    row, column = np.repeat(np.arange(len(reps)), sizes)[shared], narrow[column[shared]]
    common = np.zeros((len(reps), len(reps)), np.float32)
    for start in range(0, int((counts > 1).sum()), COLUMNS_AT_ONCE):
        here = (column >= start) & (column < start + COLUMNS_AT_ONCE)
        holds = np.zeros((len(reps), COLUMNS_AT_ONCE if len(reps) > 8 else int(column.max()) + 1 - start), np.float32)
        holds[row[here], column[here] - start] = 1
        common += holds @ holds.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(similar, True)
    if similar.sum() == len(reps):
        return []
    ids = np.array(reps)
    least, before = ids, None
    while before is None or (least != before).any():
        before, least = least, np.where(similar, least, np.iinfo(np.int64).max).min(axis=1)
    return [(a, b) for a, b in zip(ids.tolist(), least.tolist()) if a != b]


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text)."""
    rows = write_shared(_sketches(docs, shingle), "sketches")
    identity = ["print", "other_print", "n_shingles"]
    classes = (
        rows.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy(*identity)
        .agg(F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch"))
    )
    classes = write_shared(classes, "classes")

    short, long, small = run_lengths(percent)
    runs = F.concat(
        F.when(F.col("n_shingles") <= small, _runs(short)).otherwise(F.array().cast("array<bigint>")),
        F.when(100 * F.col("n_shingles") >= percent * small, _runs(long)).otherwise(F.array().cast("array<bigint>")),
    )
    entries = classes.select("rep", "n_shingles", F.explode(runs).alias("run"))
    shared = entries.groupBy("run").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    entries = write_shared(entries.join(write_shared(shared, "lists"), "run"), "entries")

    weight = entries.groupBy("rep").agg(F.sum("members").alias("weight"))
    ranked = entries.join(write_shared(weight, "weights"), "rep")
    hubs = ranked.groupBy("run").agg(F.max(F.struct("weight", (-F.col("rep")).alias("rep"), "n_shingles")).alias("hub"))
    hubs = write_shared(hubs.select("run", (-F.col("hub.rep")).alias("hub"), F.col("hub.n_shingles").alias("hub_shingles")), "hubs")
    stars = entries.join(hubs, "run").where(F.col("rep") != F.col("hub")).where(_similar_sizes("n_shingles", "hub_shingles", percent))
    pairs = stars.select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b")).distinct()
    links = write_shared(_verified(pairs, classes, docs, shingle, percent), "links")
    groups = connected_components(links)

    more = write_shared(_links_across(entries, groups, docs, shingle, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    labels = classes.select(*identity, "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    labels = write_shared(labels.select(*identity, F.coalesce("component", "rep").alias("component_id")), "labels")
    out = rows.drop("sketch").join(labels, identity, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def documents_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of 85 % or more."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), shingle=3, percent=85)
