"""Token ids of a byte-level vocabulary of the tokenizers library, the same that the library gives whole texts.

Merges never cross a pre-token, and a text repeats most of its words, so the
library merges each pre-token once and later ones are looked up.  That takes
less than half the time of handing over whole texts.  Strings of special tokens
in a text become their ids, as the library does by default; no token is added
around a text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

from saleslake.llm.pretokens import pretokens

VOCABULARY_FILE = "byte_bpe_50k.json"
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}

#: Byte-level vocabularies write a byte as the Latin-1 character of that number if it is visible, else as the next one from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
CHAR_OF_BYTE = {byte: chr(0x100 + k) for k, byte in enumerate(sorted(set(range(256)) - _VISIBLE))}


class MergedPretokens(dict):
    """Ids (little-endian uint32 bytes) of each pre-token, merged when first asked for.

    It is emptied when full, which bounds memory and changes no result.
    """

    def __init__(self, merge, kept: int = 400_000):
        super().__init__()
        self.merge, self.kept = merge, kept

    def __missing__(self, pretoken: str) -> bytes:
        if len(self) >= self.kept:
            self.clear()
        tokens = self.merge(pretoken.encode().decode("latin-1").translate(CHAR_OF_BYTE))
        self[pretoken] = ids = array("I", [token.id for token in tokens]).tobytes()
        return ids


class Vocabulary:
    """Encodes texts to little-endian uint32 ids."""

    def __init__(self, description: str):
        from tokenizers import Tokenizer

        settings = json.loads(description)
        if settings["normalizer"] or settings["pre_tokenizer"] != BYTE_LEVEL:
            raise ValueError("not a plain byte-level vocabulary")
        self.tokenizer = Tokenizer.from_str(description)
        self.ids = MergedPretokens(self.tokenizer.model.tokenize)
        self.special = {token["content"]: array("I", [token["id"]]).tobytes() for token in settings["added_tokens"]}
        self.split = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")

    def encode(self, text: str) -> bytes:
        if not any(token in text for token in self.special):
            return self._encode(text)
        # A special token ends the text before it, so the parts between are encoded on their own.
        parts, between = self.split.split(text), self.split.findall(text)
        return b"".join(self._encode(part) + self.special.get(token, b"") for part, token in zip(parts, [*between, ""]))

    def _encode(self, text: str) -> bytes:
        return b"".join(map(self.ids.__getitem__, pretokens(text)))


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def vocabulary(description: str) -> Vocabulary:
    """A worker builds the encoder once and keeps what it has looked up."""
    return Vocabulary(description)


def default_vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
