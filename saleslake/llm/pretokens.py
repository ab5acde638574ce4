"""Byte-level pre-tokens, encoded once each and kept for the texts that follow."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

#: How a text is cut before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of these characters only (ASCII, Latin letters) are cut alike, and twice as fast, by the standard library.
LATIN_TEXT = re.compile(r"[\t\n\r -~À-ÖØ-öø-ɏ]*").fullmatch
LATIN_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[^\sA-Za-zÀ-ÖØ-öø-ɏ0-9]+|\s+(?!\S)|\s+"""
_split_latin, _split_any = re.compile(LATIN_PATTERN).findall, regex.compile(SPLIT_PATTERN).findall


def pretokens(text: str) -> list[str]:
    return _split_latin(text) if LATIN_TEXT(text) else _split_any(text)


class PretokenEncoder:
    """Texts to ids (little-endian uint32 bytes); merges never cross a pre-token.

    ``encode_many`` turns a list of pre-tokens into their lists of ids.  A text
    repeats most of its words, so only pre-tokens not met before reach it.  The
    table is emptied when it is full, which bounds memory and changes no result.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[list[int]]], kept: int = 400_000):
        self.encode_many, self.kept = encode_many, kept
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [pretokens(text) for text in texts]
        missing = set().union(*pieces).difference(self.ids)
        if len(self.ids) + len(missing) > self.kept:
            self.ids.clear()
            missing = set().union(*pieces)
        new = list(missing)
        encoded = self.encode_many(new) if new else []
        ends = (4 * np.cumsum([0, *map(len, encoded)])).tolist()
        data = np.fromiter(chain.from_iterable(encoded), "<u4").tobytes()
        self.ids.update((piece, data[a:b]) for piece, a, b in zip(new, ends, ends[1:]))
        return [b"".join(map(self.ids.__getitem__, words)) for words in pieces]


def small_parts(batch: pa.RecordBatch, text: int, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``max_bytes`` of text each (one longer text stands alone)."""
    sizes = np.cumsum([0, *(len(value.as_buffer()) if value.is_valid else 0 for value in batch.column(text))])
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
