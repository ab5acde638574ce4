"""Identifies the language of texts with a bit-sliced Bloom filter of letter n-grams.

Every language's frequent n-grams go into a Bloom filter of its own.  The
filters are stored position by position: one entry holds a bit for each
language, so ANDing a few entries gives at once all languages that contain an
n-gram.  A text's hits are summed per language and corrected for the filter's
false positives; the language with most hits left is predicted, and the score
is the share of the text's n-grams that it explains.

A text that is null or has no letter is ``und`` with score 0; one whose words
are too short for an n-gram gets the most frequent language, also with score 0.
Without a labelled text nothing can be predicted and every row is ``und``.
Whole texts count, whatever their length; repeated rows and further columns
change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from saleslake.llm.words import mix

GRAM = 4
UNKNOWN = "und"
#: The model is fitted on so many labelled texts of a language at most, and keeps so many of its n-grams.
TEXTS_PER_LANGUAGE = 2_000
GRAMS_PER_LANGUAGE = 20_000
POSITIONS = 1 << 19
PROBES = (0, 20, 40)
CHUNK_CHARS = 1 << 20

#: 1 for letters, 0 for other characters, -1 for characters not looked up yet.
_letters = np.full(0x110000, -1, np.int8)


def _is_letter(points: np.ndarray) -> np.ndarray:
    known = _letters[points]
    if (known < 0).any():
        for point in np.unique(points[known < 0]).tolist():
            _letters[point] = 0xD800 > point and chr(point).isalpha() or point >= 0xE000 and chr(point).isalpha()
        known = _letters[points]
    return known.astype(bool)


def letter_grams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, n-gram hashes, rows with a letter) for parts of the texts.

    Letters are lower-cased and everything else is a gap; an n-gram may begin
    and end with a gap but has none within.  Each text ends with one.
    """
    parts, rows, held = [], [], 0
    for row, text in enumerate(texts):
        text = (text or "").lower()
        for start in range(0, max(len(text), 1), CHUNK_CHARS):
            # A part overlaps the next by the n-grams that start in it.
            part = text[start : start + CHUNK_CHARS + GRAM - 1]
            parts.append(f"{'' if start else ' '}{part}{'' if start + CHUNK_CHARS < len(text) else ' '}\0\0\0")
            rows.append(row)
            held += len(part)
            if held >= CHUNK_CHARS:
                yield _grams(parts, rows)
                parts, rows, held = [], [], 0
    if parts:
        yield _grams(parts, rows)


def _grams(parts: list[str], rows: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.array(rows), [len(part) for part in parts])
    letter = _is_letter(points)
    symbols = np.where(letter, points, 0).astype(np.uint64)
    n = len(points) - GRAM + 1
    inner = letter[1 : n + 1].copy()
    for k in range(2, GRAM - 1):
        inner &= letter[k : n + k]
    at = np.flatnonzero(inner)
    hashes = symbols[at]
    for k in range(1, GRAM):
        hashes = hashes * np.uint64(0x100000001B3) + symbols[at + k]
    return row[at], mix(hashes), np.unique(row[letter])


class LanguageFilters(NamedTuple):
    languages: list[str]  # most frequent first
    slices: np.ndarray  # (POSITIONS, bytes): bit l of an entry belongs to language l
    false_rate: np.ndarray  # share of foreign n-grams that each language's filter lets through

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        n, width = len(texts), self.slices.shape[1]
        hits, total, lettered = np.zeros((n, width * 8)), np.zeros(n), np.zeros(n, bool)
        for row, hashes, with_letter in letter_grams(texts):
            lettered[with_letter] = True
            total += np.bincount(row, minlength=n)
            found = self.slices[_positions(hashes, PROBES[0])]
            for shift in PROBES[1:]:
                found &= self.slices[_positions(hashes, shift)]
            low = int(row.min()) if len(row) else 0
            span = int(row.max()) - low + 1 if len(row) else 0
            for byte in range(width):
                masks = np.bincount((row - low) * 256 + found[:, byte], minlength=span * 256).reshape(span, 256)
                hits[low : low + span, byte * 8 : byte * 8 + 8] += masks @ BITS
        hits = hits[:, : len(self.languages)]
        true_hits = np.clip((hits - total[:, None] * self.false_rate) / (1 - self.false_rate), 0, None)
        if not self.languages:
            return [UNKNOWN] * n, np.zeros(n)
        best = true_hits.argmax(axis=1)
        score = np.where(lettered, true_hits[np.arange(n), best] / np.maximum(total, 1), 0.0)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered.tolist())], np.minimum(score, 1.0)


#: BITS[mask, l] is bit l of mask.
BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _positions(hashes: np.ndarray, shift: int) -> np.ndarray:
    return ((hashes >> np.uint64(shift)) & np.uint64(POSITIONS - 1)).astype(np.int64)


def build_filters(grams: dict[str, np.ndarray]) -> LanguageFilters:
    """Filters from each language's n-gram hashes."""
    slices = np.zeros((POSITIONS, max(1, -(-len(grams) // 8))), np.uint8)
    for i, hashes in enumerate(grams.values()):
        for shift in PROBES:
            slices[_positions(hashes, shift), i // 8] |= np.uint8(1 << i % 8)
    filled = np.array([((slices[:, i // 8] >> (i % 8)) & 1).mean() for i in range(len(grams))])
    return LanguageFilters(list(grams), slices, filled ** len(PROBES))


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Fit the filters on a bounded sample of rows (doc_id, text, lang) with a known language."""
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    sizes = known.groupBy("lang").count()
    # The first texts by a hash of their id; a bound on the hash leaves about twice as many as needed to sort.
    # One row for each language is broadcast.
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    few = known.join(F.broadcast(sizes), "lang").where(lot <= 2 * TEXTS_PER_LANGUAGE / F.col("count") * (1 << 40))
    order = Window.partitionBy("lang").orderBy(lot, "doc_id")
    chosen = few.select("doc_id", "lang", F.row_number().over(order).alias("place")).where(F.col("place") <= TEXTS_PER_LANGUAGE)
    # At most TEXTS_PER_LANGUAGE ids for each language.
    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen.drop("place").distinct()), ["doc_id", "lang"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in sorted(set(langs)):
                texts = [text for text, own in zip(batch.column(1).to_pylist(), langs) if own == lang]
                for rows, hashes, _ in letter_grams(texts):
                    once = np.unique(np.stack([rows.astype(np.uint64), hashes]), axis=1)[1] if len(rows) else hashes
                    values, counts = np.unique(once, return_counts=True)
                    columns = [pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "texts"])

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, texts long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
    frequent = Window.partitionBy("lang").orderBy(F.desc("texts"), "gram")
    kept = counts.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= GRAMS_PER_LANGUAGE)
    table = kept.select("lang", "gram").toArrow()
    sizes = {row["lang"]: row["count"] for row in sizes.collect()}
    langs, grams = np.array(table["lang"].to_pylist(), object), table["gram"].to_numpy().view(np.uint64)
    return build_filters({lang: grams[langs == lang] for lang in sorted(sizes, key=lambda name: (-sizes[name], name))})


def predict_languages(docs: DataFrame, filters: LanguageFilters, keep_text: bool = False) -> DataFrame:
    """``docs`` with lang_pred and score, which replace columns of these names.

    Only the text is looked at; it is dropped unless ``keep_text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    left_out = {"lang_pred", "score"} if keep_text else {"lang_pred", "score", "text"}
    kept = [field for field in docs.schema if field.name not in left_out]
    names = [field.name for field in kept]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = shared.value.predict(batch.column("text").to_pylist())
            columns = [*(batch.column(name) for name in names), pa.array(langs, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "lang_pred", "score"])

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return docs.mapInArrow(predict, f"{columns}, lang_pred string, score double")


def held_out() -> Column:
    """True for the fifth of the documents that the filters never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def usual_scores(docs: DataFrame) -> DataFrame:
    """(lang, usual): the median score of each language's texts, by filters that have not learned from them."""
    unseen = F.coalesce(held_out(), F.lit(True))
    filters = learn_languages(docs.where(~unseen))
    judged = predict_languages(docs.where(unseen & F.col("lang").isNotNull()).select("lang", "text"), filters)
    return judged.where("lang_pred = lang").groupBy("lang").agg(F.percentile_approx("score", 0.5).alias("usual"))


def documents_language(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the others' labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    filters = learn_languages(docs.where(~F.coalesce(held_out(), F.lit(True))))
    out = predict_languages(docs.select("doc_id", "text"), filters)
    return out.select("doc_id", F.coalesce(held_out(), F.lit(True)).alias("held_out"), "lang_pred", "score")
