"""Token counts from a compiled finite-state transducer.

A BPE vocabulary becomes a deterministic transducer whose transitions carry the change in
the number of tokens.  After each character the machine knows, for every place where a
longer piece may still begin, which token ends there and how many tokens lie before it; a
new token fits if the tokenizer leaves the pair of it and its forerunner apart.  Both facts
come from a bounded stretch of text, so the states are finite; they are built when first
reached.

No piece runs across the start of a word, so there the machine is back in its first state
whatever came before.  The state map of such a chunk is therefore a constant exit and a
count, maps compose by adding counts, and one prefix sum over all chunks of a batch gives
the totals of all its documents.

Defined results: a null or empty text has no tokens; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as spm

MARK = "▁"  # stands for a space, and opens a word
CHUNK = re.compile(f"{MARK}+[^{MARK}]*")
#: States and chunks a worker remembers, and the longest chunk worth remembering.
MOST_STATES, REMEMBERED, LONGEST = 200_000, 400_000, 48


class Transducer:
    """Counts the tokens of a chunk, a character at a time."""

    def __init__(self, model: bytes):
        proto = spm.ModelProto.FromString(model)
        normalizer = proto.normalizer_spec
        if proto.trainer_spec.model_type != spm.TrainerSpec.BPE or normalizer.precompiled_charsmap:
            raise ValueError("only BPE models that leave characters as they are can be compiled")
        if normalizer.remove_extra_whitespaces or not normalizer.add_dummy_prefix:
            raise ValueError("only models that keep all spaces and open with one can be compiled")
        pieces = [p.piece for p in proto.pieces if p.type == spm.ModelProto.SentencePiece.NORMAL]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("a piece runs across the start of a word")
        normalizer.add_dummy_prefix = False
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()).encode
        self._pieces = {p for p in pieces if len(p) > 1}
        self._openings = {p[:n] for p in pieces for n in range(1, len(p))}
        self._ids: dict[str, list[int]] = {}
        self._apart: dict[tuple[str, str], bool] = {}
        self._states: dict[tuple, State] = {}
        self.first = self.state((("", "", 0),))

    def ids(self, token: str) -> list[int]:
        if token not in self._ids:
            self._ids[token] = self._encode(token)
        return self._ids[token]

    def fits(self, before: str, token: str) -> bool:
        """Whether ``token`` stands after ``before`` unmerged; an empty ``before`` is the start."""
        if len(token) > 1 and (token not in self._pieces or len(self.ids(token)) > 1):
            return False
        if not before:
            return True
        pair = before, token
        if pair not in self._apart:
            self._apart[pair] = self._encode(before + token) == self.ids(before) + self.ids(token)
        return self._apart[pair]

    def state(self, open_places: tuple) -> State:
        if open_places not in self._states:
            self._states[open_places] = State(self, open_places)
        return self._states[open_places]

    def step(self, open_places: tuple, character: str) -> tuple[State, int]:
        """The next state, and by how much the number of tokens changes."""
        for text, before, tokens in open_places:
            if self.fits(before, token := text + character):
                change = tokens + len(self.ids(token))
                still = tuple((t + character, b, n - change) for t, b, n in open_places if t + character in self._openings)
                return self.state((*still, ("", token, 0))), change
        raise ValueError(f"no token ends with {character!r}")

    def count(self, chunk: str) -> int:
        state, total = self.first, 0
        for character in chunk:
            state, change = state[character]
            total += change
        if len(self._states) > MOST_STATES:
            self._states.clear()
            self._apart.clear()
            self.first = self.state((("", "", 0),))
        return total


class State(dict):
    """Transitions by character.

    ``open_places`` has, for each place where a piece may still begin, the text since then,
    the token that ends there and the number of tokens up to there less that up to here.
    """

    def __init__(self, machine: Transducer, open_places: tuple):
        super().__init__()
        self._machine, self._open_places = machine, open_places

    def __missing__(self, character: str) -> tuple[State, int]:
        self[character] = found = self._machine.step(self._open_places, character)
        return found


class ChunkCounts(dict):
    """The state maps of chunks: all lead to the first state, so a count says it all."""

    def __init__(self, model: bytes):
        super().__init__()
        self._machine = Transducer(model)

    def __missing__(self, chunk: str) -> int:
        count = self._machine.count(chunk)
        if len(chunk) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = count
        return count


@lru_cache(maxsize=1)
def chunk_counts(model: bytes) -> ChunkCounts:
    """Shared by the tasks that a worker runs one after the other."""
    return ChunkCounts(model)


def token_count(text: Column, model: bytes) -> Column:
    """The number of tokens that the serialised sentencepiece ``model`` finds in ``text``."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = chunk_counts(model)
        for batch in batches:
            counts, ends = [np.zeros(1, np.int64)], [0]
            for value in batch:
                text = value.as_py()
                chunks = CHUNK.findall(MARK + text.replace(" ", MARK)) if text else []
                counts.append(np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks)))
                ends.append(ends[-1] + len(chunks))
            yield pa.array(np.diff(np.cumsum(np.concatenate(counts))[ends]))

    return count(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens."""
    counted = docs.select(
        F.col(key).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text), model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
