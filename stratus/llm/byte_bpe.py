"""Byte-level BPE through sentencepiece: ranks in, token ids out, and back to bytes.

A rank file lists byte strings with their merge ranks.  :func:`model_from_ranks`
turns it into a sentencepiece BPE model without training: every byte becomes one
printable character, a piece's score is its negative rank (so the lowest rank merges
first), its id is its rank, and the normaliser changes nothing.  A text is split by
the vocabulary's pattern, each match is encoded on its own, and decoding maps the
pieces' characters back to bytes.

Defined results: a null text has no ids and decodes to no bytes, as does an empty one;
a null id list decodes to no bytes; an existing column of the output's name is replaced.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as spm

#: The split pattern that belongs to the published rank files.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: The same for texts of Latin-1 characters, which the standard library splits much faster.
LETTERS, DIGITS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
LATIN_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+"
    rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
#: Pre-tokens a worker remembers; the memory of a long run of new words stays bounded.
REMEMBERED = 150_000


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where it prints, else one above 255."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The byte strings of a rank file in rank order (a vocabulary, so bounded in size)."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in pairs)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [piece for _, piece in ranked]


def model_from_ranks(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece model that merges as the ranks say."""
    characters = byte_characters()
    model = spm.ModelProto()
    for rank, piece in enumerate(pieces):
        text = "".join(characters[b] for b in piece)
        model.pieces.add(piece=text, score=-float(rank), type=spm.ModelProto.SentencePiece.NORMAL)
    # The format requires an unknown piece; no text reaches it, as every byte has its own.
    model.pieces.add(piece="<unk>", score=0.0, type=spm.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = spm.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class PreTokenIds(dict):
    """The ids of each pre-token as bytes, encoded when first asked for."""

    def __init__(self, model: bytes):
        super().__init__()
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self._characters = dict(enumerate(byte_characters()))

    def __missing__(self, token: str) -> bytes:
        characters = token.encode().decode("latin-1").translate(self._characters)
        ids = np.array(self._encode(characters), np.int32).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = ids
        return ids


def splitter() -> Callable[[str], list[str]]:
    """Splits a text into pre-tokens."""
    latin, every = re.compile(LATIN_PATTERN).findall, regex.compile(PATTERN).findall

    def split(text: str) -> list[str]:
        return latin(text) if text.isascii() or max(text) <= "\xff" else every(text)

    return split


def piece_bytes(model: bytes) -> list[bytes]:
    """The bytes of each id: the inverse of the pieces' characters."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    return [bytes(map(byte_of.__getitem__, p.piece)) for p in spm.ModelProto.FromString(model).pieces[:-1]]


def decoded(ids: Column, model: bytes) -> Column:
    """The bytes that ``ids`` stand for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = piece_bytes(model)
        for batch in batches:
            yield pa.array([b"".join(map(known.__getitem__, row.as_py() or ())) for row in batch], pa.binary())

    return decode(ids)


def coded(text: Column, model: bytes) -> Column:
    """A struct of the token ``ids`` of ``text`` and the bytes ``decoded`` from them."""

    @F.arrow_udf("ids array<int>, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, known, pieces = splitter(), PreTokenIds(model), piece_bytes(model)
        for batch in batches:
            rows = [b"".join(map(known.__getitem__, split(t.as_py() or ""))) for t in batch]
            back = [b"".join(map(pieces.__getitem__, np.frombuffer(row, np.int32).tolist())) for row in rows]
            ends = np.cumsum([0, *map(len, rows)]) // 4
            ids = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(rows), np.int32))
            yield pa.StructArray.from_arrays([ids, pa.array(back, pa.binary())], ["ids", "decoded"])

    return encode(text)


def encode_documents(docs: DataFrame, pieces: list[bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (array of integers) and ``decoded`` (the bytes they stand for)."""
    both = docs.withColumn("_coded", coded(F.col(text), model_from_ranks(pieces)))
    return both.withColumns({"ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")
