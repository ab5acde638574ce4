"""Removes passages that an earlier document already holds, found with FM-indexes.

A passage is a run of at least ``window`` words that starts in a document with a
smaller id.  Comparing every document with every index would grow with the
square of the corpus, so texts are routed first: each window of words has an
anchor, the smallest hash among its short word runs, and equal windows have
equal anchors.  Stretches of text whose anchor occurs in several documents go to
the index shard of that anchor; nothing else can repeat.  A shard builds an
FM-index over its stretches and searches all their windows in it, which gives
the first document of each window.

Documents are grouped into shelves by a hash of their id.  A shelf sends each
anchor and each stretch once, however many of its documents hold it, so widely
shared passages do not pile up in one task.

A null text counts as empty.  Windows are judged on the input, not on what is
left.  Copies under the same id do not remove each other, and a row without an id
neither loses words nor makes others lose them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.fm_index import FmIndex
from saleslake.llm.words import Words, mix, split_words, window_hashes, window_rows

WINDOW = 13
#: Words in the short runs that anchors are chosen from.
ANCHOR_WORDS = 5
#: Windows in a stretch at most; longer stretches are sent in parts.
STRETCH_WINDOWS = 20
SEARCHED_AT_ONCE = 1 << 19


class Stretches(NamedTuple):
    """Stretches of windows with one anchor, in one chunk of a shelf."""

    words: Words
    doc: np.ndarray  # id of each stretch's document
    start: np.ndarray  # first word
    windows: np.ndarray  # number of windows
    anchor: np.ndarray
    print: np.ndarray  # a hash of the words


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= size:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[: len(values) - (size - reach)], values[size - reach :]) if size > reach else values


def stretches(ids: np.ndarray, texts: pa.Array, window: int) -> Iterator[Stretches]:
    """All stretches of the texts.  An anchor's stretch ends where the anchor changes."""
    for words in split_words(texts):
        runs = window_hashes(words.hashes, ANCHOR_WORDS)
        count = len(words.hashes) - window + 1
        empty = np.zeros(0, np.int64)
        if count < 1:
            yield Stretches(words, empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64))
            continue
        anchors = _sliding_minimum(runs, window - ANCHOR_WORDS + 1)
        rows = window_rows(words.first, window, count)
        new = np.ones(count, bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
        start = np.flatnonzero(new)
        length = np.diff(np.append(start, count))
        parts = -(-length // STRETCH_WINDOWS)
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(start, parts) + step * STRETCH_WINDOWS
        size = np.minimum(np.repeat(length, parts) - step * STRETCH_WINDOWS, STRETCH_WINDOWS)
        inside = rows[first] >= 0
        first, size = first[inside], size[inside]
        hashes = window_hashes(words.hashes, window)
        prints = mix(hashes[first] ^ mix(hashes[first + size - 1] + size.astype(np.uint64)) ^ mix(hashes[first + size // 2]))
        yield Stretches(words, ids[words.row + rows[first]], first, size, anchors[first], prints)


def _repeated_here(parts: list[Stretches]) -> np.ndarray:
    """Anchors that several documents of the shelf hold."""
    anchor = np.concatenate([p.anchor for p in parts])
    doc = np.concatenate([p.doc for p in parts])
    order = np.lexsort((doc, anchor))
    anchor, doc = anchor[order], doc[order]
    return np.unique(anchor[1:][(anchor[1:] == anchor[:-1]) & (doc[1:] != doc[:-1])])


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _split(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, rows) of the shards that have any."""
    shard = (keys % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1))
    for s in np.unique(shard).tolist():
        yield s, order[ends[s] : ends[s + 1]]


def _pack(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _unpack(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), kind) for value in column]


def _with_id(table: pa.Table) -> tuple[np.ndarray, pa.Array]:
    table = table.filter(table["doc_id"].is_valid())
    return table["doc_id"].to_numpy(), _whole(table["text"])


def _whole(texts: pa.ChunkedArray) -> pa.Array:
    """One array of all texts, which may be more than the 2 GB that a plain string array holds."""
    return texts.cast(pa.large_string()).combine_chunks()


def first_documents(segments: np.ndarray, sizes: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """The smallest of ``docs`` whose segment holds each window.

    ``segments`` are the words of all segments in a row; a segment has ``sizes`` windows.
    """
    lengths = sizes + window - 1
    starts = np.cumsum(lengths) - lengths
    symbols = np.unique(segments, return_inverse=True)[1] + 1
    # A 0 closes each segment.
    text = np.zeros(len(symbols) + len(sizes), np.int64)
    owner = np.repeat(np.arange(len(sizes)), lengths)
    text[np.arange(len(symbols)) + owner] = symbols
    index = FmIndex(text, window)
    ends_at = np.zeros(len(text), np.int64)
    ends_at[np.arange(len(symbols)) + owner] = docs[owner]
    ends_at[starts + lengths + np.arange(len(sizes))] = np.iinfo(np.int64).max
    by_suffix = ends_at[index.order]
    at = np.repeat(starts, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.empty(len(at), np.int64)
    for a in range(0, len(at), SEARCHED_AT_ONCE):
        low, high = index.find(symbols[at[a : a + SEARCHED_AT_ONCE, None] + np.arange(window)])
        # Ranges of patterns of one length are equal or apart.
        ranges, which = np.unique(low, return_inverse=True)
        top = np.empty_like(ranges)
        top[which] = high
        edges = np.stack([ranges, np.minimum(top, len(by_suffix) - 1)], axis=1).ravel()
        least = np.minimum.reduceat(by_suffix, edges)[::2]
        last = top == len(by_suffix)
        least[last] = [by_suffix[low_:].min() for low_ in ranges[last].tolist()]
        out[a : a + SEARCHED_AT_ONCE] = least[which]
    return out


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, joint: str | None = None) -> DataFrame:
    """``docs`` with n_words, n_removed, the repeated passages, and text without their words.

    ``repeated`` lists each run of repeated words: its first word, its length and the
    first document that holds the passage it starts with.
    The text keeps its layout: removed words go with the white space after them.
    With ``joint`` the remaining words are joined by it instead.  Other columns
    stay, but for ones named n_words, n_removed, repeated or _shelf, which are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "repeated", "_shelf")
    spark = docs.sparkSession
    # Shelves and shards exchange a row for each pair of them that has something in common.
    shelves = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows without an id may lie on any shelf.
    key = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))), F.lit(shelves))
    shelved = docs.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("_shelf", key)

    def anchors(table: pa.Table) -> pa.Table:
        ids, texts = _with_id(table)
        own = np.unique(np.concatenate([np.unique(p.anchor) for p in stretches(ids, texts, window)] or [np.zeros(0, np.uint64)]))
        parts = list(_split(own, shelves))
        shelf = table["_shelf"][0].as_py()
        return pa.table(
            {
                "shard": pa.array([s for s, _ in parts], pa.int64()),
                "shelf": pa.array([shelf] * len(parts), pa.int64()),
                "anchors": _pack([own[rows] for _, rows in parts]),
            }
        )

    def shared(table: pa.Table) -> pa.Table:
        """Anchors that several shelves hold, back to each of them."""
        lists = _unpack(table["anchors"], np.uint64)
        values = np.sort(np.concatenate(lists))
        common = np.unique(values[1:][values[1:] == values[:-1]])
        return pa.table({"shelf": table["shelf"], "anchors": _pack([own[np.isin(own, common)] for own in lists])})

    def send(docs_: pa.Table, common: pa.Table) -> pa.Table:
        """The shelf's stretches with a repeated anchor, each once with its smallest document."""
        ids, texts = _with_id(docs_)
        parts = list(stretches(ids, texts, window))
        found: list[tuple[np.ndarray, ...]] = []
        if parts:
            wanted = np.union1d(_repeated_here(parts), np.concatenate([*_unpack(common["anchors"], np.uint64), np.zeros(0, np.uint64)]))
            for p in parts:
                own = np.flatnonzero(_member(p.anchor, wanted))
                own = own[np.lexsort((p.doc[own], p.print[own]))]
                once = np.unique(p.print[own], return_index=True)[1]
                own = own[once]
                length = p.windows[own] + window - 1
                at = np.repeat(p.start[own] - (np.cumsum(length) - length), length) + np.arange(length.sum())
                found.append((p.anchor[own], p.print[own], p.windows[own], p.doc[own], np.split(p.words.hashes[at], np.cumsum(length)[:-1])))
        rows = []
        for anchor, prints, sizes, doc, pieces in found:
            for s, own in _split(anchor, shelves):
                words = np.concatenate([pieces[i] for i in own.tolist()])
                rows.append((s, prints[own], sizes[own].astype(np.int32), doc[own], words))
        shelf = docs_["_shelf"][0].as_py() if len(docs_) else 0
        columns = list(zip(*rows)) or [[]] * 5
        return pa.table(
            {
                "shard": pa.array(columns[0], pa.int64()), "shelf": pa.array([shelf] * len(rows), pa.int64()),
                **{name: _pack(c) for name, c in zip(("prints", "sizes", "docs", "words"), columns[1:])},
            }
        )

    def search(table: pa.Table) -> pa.Table:
        """The first document of every window, back to the shelves that sent it."""
        prints, sizes, docs_, words = (
            _unpack(table[name], kind) for name, kind in (("prints", np.uint64), ("sizes", np.int32), ("docs", np.int64), ("words", np.uint64))
        )
        all_prints, all_sizes, all_docs, all_words = map(np.concatenate, (prints, sizes, docs_, words))
        all_sizes = all_sizes.astype(np.int64)
        order = np.lexsort((all_docs, all_prints))
        kept = order[np.concatenate([[True], np.diff(all_prints[order]) != 0])]
        length = all_sizes + window - 1
        start = np.cumsum(length) - length
        own = length[kept]
        at = np.repeat(start[kept] - (np.cumsum(own) - own), own) + np.arange(own.sum())
        first = first_documents(all_words[at], all_sizes[kept], all_docs[kept], window)
        ends = np.concatenate([[0], np.cumsum(all_sizes[kept])])
        out = []
        for mine in prints:
            which = np.searchsorted(all_prints[kept], mine)
            n = all_sizes[kept][which]
            out.append(first[np.repeat(ends[which] - (np.cumsum(n) - n), n) + np.arange(n.sum())])
        return pa.table({"shelf": table["shelf"], "prints": table["prints"], "sizes": table["sizes"], "first": _pack(out)})

    names = docs.columns

    def cut(docs_: pa.Table, found: pa.Table) -> pa.Table:
        """Take the words of windows that a smaller document holds out of the shelf's texts."""
        prints = np.concatenate([*_unpack(found["prints"], np.uint64), np.zeros(0, np.uint64)])
        sizes = np.concatenate([*_unpack(found["sizes"], np.int32), np.zeros(0, np.int32)]).astype(np.int64)
        first = np.concatenate([*_unpack(found["first"], np.int64), np.zeros(0, np.int64)])
        offsets = np.cumsum(sizes) - sizes
        order = np.argsort(prints, kind="stable")
        prints, offsets = prints[order], offsets[order]
        ids, texts = docs_["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(), _whole(docs_["text"])
        counts, removed, passages, out = [], [], [], []
        for p in stretches(ids, texts, window):
            cover, source = np.zeros(len(p.words.hashes) + 1, np.int64), np.zeros(len(p.words.hashes), np.int64)
            if len(prints):
                spot = np.minimum(np.searchsorted(prints, p.print), len(prints) - 1)
                hit = np.flatnonzero(prints[spot] == p.print)
                n = p.windows[hit]
                inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                holder = first[np.repeat(offsets[spot[hit]], n) + inner]
                earlier = holder < np.repeat(p.doc[hit], n)
                start = (np.repeat(p.start[hit], n) + inner)[earlier]
                source[start] = holder[earlier]
                np.add.at(cover, start, 1)
                np.add.at(cover, start + window, -1)
            gone = np.cumsum(cover)[:-1] > 0
            before = np.concatenate([[0], np.cumsum(gone)])
            counts += np.diff(p.words.first).tolist()
            removed += np.diff(before[p.words.first]).tolist()
            passages.append(_intervals(p.words, gone, source))
            out += _remaining(p.words, gone, joint)
        nulls = docs_["text"].is_null().to_pylist()
        out = [None if null and joint is None else text for text, null in zip(out, nulls)]
        columns = {name: docs_[name] for name in names}
        columns["text"] = pa.array(out, pa.string())
        repeated = pa.chunked_array(passages, INTERVALS)
        return pa.table({**columns, "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "repeated": repeated})

    by_shelf = shelved.groupBy("_shelf")
    held = by_shelf.applyInArrow(anchors, "shard long, shelf long, anchors binary")
    common = held.groupBy("shard").applyInArrow(shared, "shelf long, anchors binary")
    sent = by_shelf.cogroup(common.groupBy("shelf")).applyInArrow(
        send, "shard long, shelf long, prints binary, sizes binary, docs binary, words binary"
    )
    found = sent.groupBy("shard").applyInArrow(search, "shelf long, prints binary, sizes binary, first binary")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in shelved.schema if f.name != "_shelf")
    return by_shelf.cogroup(found.groupBy("shelf")).applyInArrow(
        cut, f"{schema}, n_words long, n_removed long, repeated array<struct<start: long, words: long, first_doc: long>>"
    )


INTERVALS = pa.list_(pa.struct({"start": pa.int64(), "words": pa.int64(), "first_doc": pa.int64()}))


def _intervals(words: Words, gone: np.ndarray, source: np.ndarray) -> pa.Array:
    """Each text's runs of words that are ``gone``, with the first document that holds the window at their start."""
    opening = np.concatenate([[True], ~gone[:-1]]) if len(gone) else gone
    opening[words.first[:-1][words.first[:-1] < len(gone)]] = True
    begin = np.flatnonzero(gone & opening)
    length = np.bincount((np.cumsum(gone & opening) - 1)[gone], minlength=len(begin)) if len(begin) else begin
    bounds = np.searchsorted(begin, words.first)
    local = begin - np.repeat(words.first[:-1], np.diff(bounds))
    values = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in (local, length, source[begin])], names=["start", "words", "first_doc"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _member(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(wanted):
        return np.zeros(len(values), bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _remaining(words: Words, gone: np.ndarray, joint: str | None) -> list[str]:
    """Each text of a chunk without the words that are ``gone``."""
    data, out = words.data.tobytes(), []
    first = words.first.tolist()
    starts, ends = words.starts, words.ends
    lost = np.concatenate([[0], np.cumsum(gone)])
    offsets = words.offsets.tolist()
    for row, (a, b) in enumerate(zip(first, first[1:])):
        text = data[offsets[row] : offsets[row + 1]]
        if lost[b] > lost[a]:
            # Copy what lies between removed runs, up to the next word that stays.
            edge = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
            pieces, at = [], offsets[row]
            for start, end in edge.reshape(-1, 2).tolist():
                pieces.append(data[at : starts[a + start]])
                at = int(starts[a + end]) if a + end < b else int(ends[b - 1])
            text = b"".join([*pieces, data[at : offsets[row + 1]]])
        if joint is not None:
            text = joint.encode().join(text.split())
        out.append(text.decode())
    return out


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many of them a document with a smaller id already holds, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    out = remove_repeated_passages(docs, joint=" ")
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
