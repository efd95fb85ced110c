"""Token ids on disk as compressed byte planes.

Documents are put in key order, tokenized, and their ids cut into blocks of fixed size.
A block's ids are transposed: plane k holds byte k of every id, so that the nearly constant
high bytes lie together, and each plane is compressed with zstandard on its own.

Layout under the output folder, all written by Spark so that a lost task leaves no trace:

- ``blocks``: one row a block with its shard, place, planes, and the documents it holds
  parts of.  Its other columns are the chunk index: they can be read without the planes.
- ``shards``: one row a shard with the position of its first id among all ids.

Defined results: a null text counts as empty, and an empty one still has its end id; null
keys come first; rows with equal keys stay rows of their own; extra columns are ignored.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm.byte_bpe import byte_characters

BLOCK_IDS = 1 << 16
BLOCK_SCHEMA = (
    "shard int, block int, first long, n_ids int, planes array<binary>,"
    " parts array<struct<row:long,doc_id:long,first:long,part:int,whole:boolean,n_ids:int>>"
)
#: Words a worker remembers, so that its memory stays bounded.
REMEMBERED = 500_000
#: Text between white space, less a full stop or comma after a plain word.  The tokenizer
#: never joins across these places, so each piece can be encoded on its own.
PIECES = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^ \t\n\r.,])|[^ \t\n\r]+")


class WordIds(dict):
    """The ids of each word as bytes, encoded when first asked for.

    The tokenizer's normaliser only lower-cases Latin letters, and a word of them is one
    pre-token, so its bytes can go straight to the BPE model.
    """

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._merge = self._tokenizer.model.tokenize
        self._characters = dict(enumerate(byte_characters()))

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and (word.isascii() or max(word) <= "\xff"):
            lower = word.lower()
            if not lower.isascii():
                lower = lower.encode().decode("latin-1").translate(self._characters)
            ids = [token.id for token in self._merge(lower)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """Shared by the tasks that a worker runs one after the other."""
    return WordIds(definition)


def to_planes(ids: np.ndarray) -> list[bytes]:
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    restore = zstandard.ZstdDecompressor().decompress
    columns = [np.frombuffer(restore(plane), np.uint8) for plane in planes]
    return np.ascontiguousarray(np.stack(columns, axis=1)).view("<u4").ravel()


def _packer(definition: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()),
        ("planes", pa.list_(pa.binary())),
        ("parts", pa.list_(pa.struct([
            ("row", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64()), ("part", pa.int32()),
            ("whole", pa.bool_()), ("n_ids", pa.int32()),
        ]))),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = word_ids(definition), np.array([end_id], "<u4").tobytes()
        waiting: list[np.ndarray] = []
        parts: list[dict] = []
        shard = block = row = written = held = 0

        def full() -> pa.RecordBatch:
            nonlocal block, written, held, waiting, parts
            out = {"shard": shard, "block": block, "first": written, "n_ids": held,
                   "planes": to_planes(np.concatenate(waiting)), "parts": parts}
            block, written, held, waiting, parts = block + 1, written + held, 0, [], []
            return pa.RecordBatch.from_pylist([out], schema)

        for batch in batches:
            for doc_id, text, shard in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = PIECES.findall(text.as_py() or "")
                ids = np.frombuffer(b"".join(map(known.__getitem__, words)) + end, "<u4")
                first, taken, part = written + held, 0, 0
                while taken < len(ids):
                    piece = ids[taken : taken + BLOCK_IDS - held]
                    parts.append({"row": row, "doc_id": doc_id, "first": first, "part": part,
                                  "whole": len(piece) == len(ids), "n_ids": len(piece)})
                    waiting.append(piece)
                    held, taken, part = held + len(piece), taken + len(piece), part + 1
                    if held == BLOCK_IDS:
                        yield full()
                row += 1
        if held:
            yield full()

    return pack


def write_ids(
    docs: DataFrame, path: str, definition: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Tokenize ``docs`` in key order into a new folder ``path``.

    ``definition`` is the tokenizer's JSON; ``end_id`` closes every document.
    """
    spark = docs.sparkSession
    ordered = (
        docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("shard", F.spark_partition_id())
    )
    ordered.mapInArrow(_packer(definition, end_id), BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    sizes.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{path}/shards")


def _unpacker(whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                sizes = [p["n_ids"] for p in block["parts"]]
                if not any(p["whole"] == whole for p in block["parts"]):
                    continue
                ids = np.split(from_planes(block["planes"]), np.cumsum(sizes)[:-1])
                found = [(p, i.tobytes()) for p, i in zip(block["parts"], ids) if p["whole"] == whole]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["shard"]] * len(found), pa.int32())]
                    + [pa.array([p[c] for p, _ in found], t) for c, t in
                       (("row", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64()), ("part", pa.int32()))]
                    + [pa.array([i for _, i in found], pa.binary())],
                    ["shard", "row", "doc_id", "first", "part", "ids"],
                )

    return unpack


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all before it), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Only documents that a block's end
    cuts are shuffled to put their parts together.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").select("shard", "planes", "parts")
    schema = "shard int, row long, doc_id long, first long, part int, ids binary"
    cut = (
        blocks.mapInArrow(_unpacker(False), schema)
        .groupBy("shard", "row", "doc_id", "first")
        .agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
        .withColumn("ids", F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "")))
    )
    columns = ["shard", "doc_id", "first", "ids"]
    rows = blocks.mapInArrow(_unpacker(True), schema).select(*columns).union(cut.select(*columns))
    starts = spark.read.parquet(f"{path}/shards").select("shard", "start")
    return rows.join(F.broadcast(starts), "shard").select(
        "doc_id",
        (F.col("start") + F.col("first")).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
    )
