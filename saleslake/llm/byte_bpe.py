"""Byte-level BPE encoding and decoding with a sentencepiece model built from rank files.

A rank file lists byte strings by merge order.  Each byte becomes one printable
character, so the ranked strings are ordinary sentencepiece pieces, scored by
their negated rank: the best merge is always the one of lowest rank.  With
identity normalisation, sentencepiece then merges a pre-token exactly as the
byte-level tokenizer would.  Decoding maps ids back through the same table.

A null text counts as empty and gives no ids.  Rows are encoded independently,
so repeated rows, null ids and further columns change nothing.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from saleslake.llm.pretokens import PretokenEncoder, small_parts

RANK_FILE = "byte_bpe_50k.tiktoken"
#: One printable character for every byte, none of which sentencepiece treats specially.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]
CHAR_OF_BYTE = dict(enumerate(BYTE_CHARS))
MODEL_BPE, PIECE_NORMAL, PIECE_UNKNOWN = 2, 1, 2


def read_ranks(lines: bytes) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank per line), by rank."""
    pairs = [line.split() for line in lines.splitlines() if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def to_chars(data: bytes) -> str:
    """One character per byte."""
    return data.decode("latin-1").translate(CHAR_OF_BYTE)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model in which piece i is token i."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=to_chars(token), score=-float(rank), type=PIECE_NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=PIECE_UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type, trainer.vocab_size = MODEL_BPE, len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(tokens), -1, -1, -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to little-endian uint32 ids and back."""

    def __init__(self, tokens: list[bytes]):
        import sentencepiece

        self.tokens = tokens
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.whole = {token: rank for rank, token in enumerate(tokens)}
        self.encode = PretokenEncoder(self.merge).encode

    def merge(self, pretokens: list[str]) -> list[list[int]]:
        """Ids of each pre-token: itself if it is ranked, else what the merges leave."""
        found = [self.whole.get(pretoken.encode()) for pretoken in pretokens]
        rest = [to_chars(pretoken.encode()) for pretoken, rank in zip(pretokens, found) if rank is None]
        merged = iter(self.processor.encode(rest, num_threads=1) if rest else [])
        return [next(merged) if rank is None else [rank] for rank in found]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _bpe(rank_lines: bytes) -> ByteBpe:
    return ByteBpe(read_ranks(rank_lines))


def encode_texts(df: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, ids (binary, little-endian uint32) and decoded (the bytes that the ids stand for)."""
    shared = df.sparkSession.sparkContext.broadcast(_read(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for batch in batches:
            for part in small_parts(batch, text=1):
                ids = bpe.encode([value or "" for value in part.column(1).to_pylist()])
                columns = [part.column(0), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "ids", "decoded"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(encode, f"`{key}` {kind}, ids binary, decoded binary")


def token_digests(df: DataFrame, rank_file: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every row's text."""
    return encode_texts(df, rank_file).selectExpr(
        "doc_id", "octet_length(ids) div 4 AS n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )


def documents_byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary in TOKENIZER_DIR and decode it again."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), rank_file)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
