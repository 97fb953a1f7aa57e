"""Byte-level BPE through a SentencePiece model made from a rank file.

A rank file lists byte strings with their merge rank. SentencePiece merges, at every step, the pair
with the highest score, so a BPE model whose pieces are the byte strings (each byte written as one
printable character) scored by the negative rank merges in the same order. Texts are first split
into pieces by the vocabulary's pattern; a line feed, which no byte maps to, keeps them apart.
"""

from __future__ import annotations

import base64
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from ploidy.llm.batches import map_rows, with_columns
from ploidy.llm.units import UnitEncoder, byte_characters

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file, by rank; ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _number(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _message(field: int, body: bytes) -> bytes:
    return _number(field << 3 | 2) + _number(len(body)) + body


def _switch(field: int, value: int) -> bytes:
    return _number(field << 3) + _number(value)


def model_bytes(tokens: list[bytes]) -> bytes:
    """The serialised SentencePiece model: a piece's id is its rank, the unknown piece comes last."""
    characters = byte_characters()
    normal, unknown, bpe = 1, 2, 2
    pieces = [(t.decode("latin-1").translate(characters), -rank, normal) for rank, t in enumerate(tokens)]
    body = b"".join(
        _message(1, _message(1, piece.encode()) + b"\x15" + struct.pack("<f", score) + _switch(3, kind))
        for piece, score, kind in [*pieces, ("<unk>", 0, unknown)]
    )
    training = _message(2, _switch(3, bpe) + _switch(4, len(tokens) + 1) + _switch(40, len(tokens)))
    keep_text = b"".join(_switch(field, 0) for field in (3, 4, 5))  # no dummy prefix, no space folding, no space escape
    return body + training + _message(3, _message(1, b"identity") + keep_text)


class PieceCodec:
    """Encodes texts with the model and decodes ids by the inverse byte mapping."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.unknown = self.processor.unk_id()
        characters = byte_characters()
        self.characters = characters[:255] + "\n"  # byte 255, which UTF-8 never uses, marks the cuts
        back = {ord(c): b for b, c in enumerate(characters)}
        pieces = (self.processor.id_to_piece(i) for i in range(self.unknown))
        self.tokens = [piece.translate(back).encode("latin-1") for piece in pieces]
        # A piece that merging doesn't arrive at, though it is in the vocabulary, is taken whole.
        ways = self.processor.encode([t.decode("latin-1").translate(characters) for t in self.tokens], num_threads=1)
        self.whole = {self.tokens[i]: i for i, way in enumerate(ways) if way != [i]}
        self.split = regex.compile(PATTERN).findall
        self.units = UnitEncoder(self.encode_whole)

    def encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        parts = [[p.encode() for p in self.split(t)] for t in texts]
        joined = [b"\xff".join(p).decode("latin-1").translate(self.characters) for p in parts]
        found = [np.array(ids, "<u4") for ids in self.processor.encode(joined, num_threads=1)]
        if not self.whole:
            return [ids[ids != self.unknown] for ids in found]
        out = []
        for part, ids in zip(parts, found):
            each = np.split(ids, np.flatnonzero(ids == self.unknown))
            each = [e[e != self.unknown] if (i := self.whole.get(p)) is None else np.array([i], "<u4") for p, e in zip(part, each)]
            out.append(np.concatenate([*each, np.array([], "<u4")]))
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column ``text`` by ``ids``: its token ids as little-endian unsigned 32-bit integers.

    The rank file is read where the job starts and sent to the workers as a model of about 1 MB.
    Null and empty texts give no ids; other columns pass through, except one already called ``ids``.
    """
    model = df.sparkSession.sparkContext.broadcast(model_bytes(read_ranks(ranks_path)))
    df = df if text == ids else df.drop(ids)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(text).to_pylist()]
        return with_columns(batch, (text,), **{ids: pa.array(_codec(model.value).units.encode(texts), pa.binary())})

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != text]
    return map_rows(df, encode, ", ".join([*kept, f"`{ids}` binary"]), sized=text)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded``: the bytes that the token ids in ``ids`` stand for (null: none)."""
    model = df.sparkSession.sparkContext.broadcast(model_bytes(read_ranks(ranks_path)))
    df = df.drop(decoded)

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [_codec(model.value).decode(x or b"") for x in batch.column(ids).to_pylist()]
        return with_columns(batch, **{decoded: pa.array(found, pa.binary())})

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
    return map_rows(df, decode, ", ".join([*kept, f"`{decoded}` binary"]))
