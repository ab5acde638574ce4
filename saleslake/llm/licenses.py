"""Finds licence notices and identifier tags in texts and evaluates licence expressions.

One Aho-Corasick pass over a text's words finds every notice phrase and every
``SPDX-License-Identifier`` tag.  The expression after a tag is put in postfix
order with the shunting-yard algorithm (WITH binds before AND, AND before OR)
and evaluated: of alternatives the freest counts, of joint conditions the
strictest, and an exception frees a licence halfway.

``score`` says how free the text is by all that it declares, from 0 (nothing
declared, or nothing allowed) to 1 (permissive).  A null text counts as empty.
An expression ends where its grammar does, so prose, markup or the end of a
comment behind it adds no label, nor does a bare licence name in the rest of its
sentence; full notices count everywhere.  Words are runs of ASCII letters, digits
and non-ASCII characters, lower-cased in ASCII.
Whole texts are scanned; repeated rows and further columns change nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from saleslake.llm.pretokens import small_parts
from saleslake.llm.words import ALPHANUMERIC, LOWER

#: Phrases that are counted, with their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices that add a label.
NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "released into the public domain": "public-domain",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
#: Those that are bare licence names.
NAMES = {phrase for phrase, label in NOTICES.items() if label == phrase.replace(" ", "-")}
TAG = "spdx license identifier"

#: How free a licence is, by the start of its label; the longest start that fits counts.
FREEDOM = {
    "all-rights-reserved": 0.0, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "agpl": 0.4, "gpl": 0.5, "cc-by-sa": 0.5,
    "lgpl": 0.7, "mpl": 0.7, "epl": 0.7, "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "zlib": 1.0,
    "unlicense": 1.0, "public-domain": 1.0, "cc0": 1.0, "cc-by": 1.0, "bsl": 1.0, "postgresql": 1.0, "curl": 1.0,
    "ruby": 1.0, "vim": 1.0, "beerware": 1.0, "wtfpl": 1.0, "artistic": 0.7,
}
UNKNOWN_FREEDOM = 0.3
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_to_words = bytes(int(LOWER[b]) if ALPHANUMERIC[b] else 0x20 for b in range(256))
_tagged = re.compile(r"SPDX-License-Identifier[ \t]*:?[ \t]*([^\r\n]*)", re.IGNORECASE)
_symbol = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_identifier = re.compile(r".*[0-9-]|[A-Z]{2}")
_sentence_end = re.compile(r"[.;!?](?=\s|$)|[<>]|\*/|SPDX-License-Identifier", re.IGNORECASE)


def label_of(identifier: str) -> str:
    """Apache-2.0 -> apache-2, GPL-3.0-or-later -> gpl-3, CC-BY-NC-4.0 -> cc-by-nc, MIT -> mit."""
    label = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    label = re.sub(r"\.0$", "", label)
    return re.sub(r"-[0-9.]+$", "", label) if label.startswith("cc-") else label


def freedom(label: str) -> float:
    starts = [start for start in FREEDOM if label == start or label.startswith(f"{start}-")]
    return FREEDOM[max(starts, key=len)] if starts else UNKNOWN_FREEDOM


def is_known(symbol: str) -> bool:
    """Whether a symbol names a licence above, or an exception to one."""
    label = label_of(symbol)
    return "exception" in label or any(label == start or label.startswith(f"{start}-") for start in FREEDOM)


def read_expression(text: str) -> tuple[list[str], int]:
    """The symbols of the licence expression that ``text`` starts with, parentheses closed, and its end.

    An operand is a known licence or looks like an identifier (a digit, a hyphen or
    two capitals).  Lower-case operators are common words, so a known name must follow.
    """
    symbols: list[str] = []
    depth, at, whole, prose = 0, 0, ([], 0, 0), False
    operand_next = True
    while found := _symbol.match(text, at):
        symbol, at = found[1].rstrip("-.:"), found.end()
        operator = symbol.lower() in PRECEDENCE
        if operand_next:
            if symbol == "(" and not prose:
                depth += 1
            elif operator or symbol in "()" or not (is_known(symbol) or not prose and _identifier.match(symbol)):
                break
            else:
                operand_next = False
        elif symbol == ")" and depth:
            depth -= 1
        elif operator:
            operand_next, prose = True, not symbol.isupper()
        else:
            break
        symbols.append(symbol)
        if not operand_next:
            whole = symbols.copy(), depth, found.start(1) + len(symbol)
    return whole[0] + [")"] * whole[1], whole[2]


def postfix(symbols: list[str]) -> list[str]:
    """Shunting-yard: operands and operators of a whole expression in postfix order."""
    out: list[str] = []
    waiting: list[str] = []
    for symbol in symbols:
        word = symbol.lower()
        if word in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[word]:
                out.append(waiting.pop())
            waiting.append(word)
        elif symbol == "(":
            waiting.append(symbol)
        elif symbol == ")":
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        else:
            out.append(symbol)
    return out + waiting[::-1]


def evaluate(text: str) -> tuple[set[str], float]:
    """The labels of the licence expression that ``text`` starts with, and how free it is."""
    order = postfix(read_expression(text)[0])
    if not order:
        return set(), 0.0
    labels: set[str] = set()
    values: list[tuple[float, str]] = []
    for symbol in order:
        if symbol not in PRECEDENCE:
            values.append((freedom(label_of(symbol)), label_of(symbol)))
            continue
        (right, name), (left, other) = values.pop(), values.pop()
        if symbol == "with":  # what follows is an exception, not a licence
            values.append(((1 + left) / 2, other))
            continue
        labels |= {name, other} - {""}
        values.append((max(left, right) if symbol == "or" else min(left, right), ""))
    value, name = values[0]
    return labels | {name} - {""}, value


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *NOTICES, TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def spaced_words(text: str) -> tuple[int, str]:
    """The number of words and the words with a space around each."""
    words = text.encode("utf-8", "surrogatepass").translate(_to_words).split()
    # One character for each byte, so that places in the string are places in the bytes.
    return len(words), (b" " + b" ".join(words) + b" ").decode("latin-1")


def names_behind(text: str) -> Counter[str]:
    """Bare licence names between the expression that ``text`` starts with and the end of its sentence."""
    rest = _sentence_end.split(text[read_expression(text)[1] :], maxsplit=1)[0]
    return Counter(phrase for _, phrase in _automaton().iter(spaced_words(rest)[1]) if phrase in NAMES)


def scan(text: str) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of a text."""
    n_words, line = spaced_words(text)
    base, notices, declared, places, scores, tagged = set(), Counter(), set(), [], [], False
    at = word = 0
    for end, phrase in _automaton().iter(line):
        if phrase in BASE_PHRASES:
            start = end - len(phrase) - 1
            word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            places.append(word)
            base.add(BASE_PHRASES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            notices[phrase] += 1
    for expression in _tagged.findall(text) if tagged else ():
        labels, value = evaluate(expression)
        if labels:
            declared |= labels
            scores.append(value)
            notices -= names_behind(expression)
    noticed = base | {NOTICES[phrase] for phrase in notices}
    scores += map(freedom, noticed)
    first, last = (min(places), max(places)) if places else (None, None)
    return n_words, len(places), first, last, ",".join(sorted(base)), ",".join(sorted(noticed | declared)), min(scores, default=0.0)


COLUMNS = {
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
}


def scan_licenses(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The licence notices of every row's text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, text=1):
                found = zip(*(scan(text or "") for text in part.column(1).to_pylist()))
                columns = [pa.array(values, kind) for values, kind in zip(found, COLUMNS.values())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=[key, *COLUMNS])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(
        find,
        f"`{key}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def documents_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices, labels and freedom of every document."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
