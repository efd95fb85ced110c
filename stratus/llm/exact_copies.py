"""Exact copies through an extendible-hash index on shared files.

1. Each task writes its distinct texts with the ids of the rows that hold them.  A text's
   key is the start of its SHA-256.
2. A directory over the leading bits of the keys starts with one bucket.  While a bucket
   holds too many bytes it is split at its next bit; if it has none left in the directory,
   the directory doubles first.
3. Each bucket, a range of keys, has one owner task.  It reads its texts in key order,
   chains those that share a key and compares their bytes.

Texts are equal when they are identical after lower-casing A to Z; a null text is empty.
Rows without an id are grouped like others and count as the smallest id.  Repeated rows all
count, and one row of each group stays, even if its id is repeated.  An empty table gives
an empty one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import Scratch

#: Bytes of distinct texts that a task holds at a time to find copies before any shuffle.
WINDOW_BYTES = 16 << 20
#: Bytes of text from which on a bucket is split.
BUCKET_BYTES = 16 << 20
#: The directory has at most 2 ** MOST_BITS slots, so its size is bounded; beyond it buckets grow.
MOST_BITS = 16
KEY_BITS = 63

_ENTRIES = pa.schema([
    ("entry", pa.int64()), ("key", pa.int64()), ("sha256", pa.string()), ("ids", pa.list_(pa.int64())),
    ("newest", pa.int64()), ("at", pa.int32()), ("size", pa.int64()), ("body", pa.binary()),
])
_ENTRIES_DDL = "entry long, key long, sha256 string, ids array<long>, newest long, at int, size long, body binary"
_OWNED_DDL = "entry long, keep_id long, group_size long, keeper boolean"
_OWNED = pa.schema([("entry", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("keeper", pa.bool_())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _collect(key_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        window: dict[bytes, list[int | None]] = {}
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal number, held
            rows = []
            for body, ids in window.items():
                digest = hashlib.sha256(body).digest()
                newest = max((i for i in ids if i is not None), default=None)
                rows.append((
                    number, int.from_bytes(digest[:key_bytes].ljust(8, b"\0"), "big") >> 1, digest.hex(),
                    ids, newest, ids.index(newest), len(body), body,
                ))
                number += 1
            window.clear()
            held = 0
            return _batch(rows, _ENTRIES)

        for batch in batches:
            bodies = pc.ascii_lower(pc.fill_null(batch.column(1), "")).cast(pa.binary())
            for doc_id, body in zip(batch.column(0).to_pylist(), bodies.to_pylist()):
                ids = window.get(body)
                if ids is None:
                    window[body] = [doc_id]
                    held += len(body)
                else:
                    ids.append(doc_id)
                if held > WINDOW_BYTES:
                    yield flush()
        if window:
            yield flush()

    return entries


def grow_directory(sizes: list[int], capacity: int) -> list[int]:
    """The bucket of each directory slot, for the bytes under each of 2 ** n key prefixes.

    Each bucket ends with at most ``capacity`` bytes, or holds a single prefix.
    """
    finest = len(sizes).bit_length() - 1
    before = list(accumulate(sizes, initial=0))
    directory, depth, buckets = [0], 0, 1
    unchecked = [(0, 0)]  # a bucket's prefix and its number of bits
    while unchecked:
        prefix, bits = unchecked.pop()
        held = before[(prefix + 1) << (finest - bits)] - before[prefix << (finest - bits)]
        if held <= capacity or bits == finest:
            continue
        if bits == depth:
            directory, depth = [bucket for bucket in directory for _ in range(2)], depth + 1
        upper, slots = 2 * prefix + 1, 1 << (depth - bits - 1)
        directory[upper * slots : (upper + 1) * slots] = [buckets] * slots
        buckets += 1
        unchecked += [(upper - 1, bits + 1), (upper, bits + 1)]
    return directory


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The group of each entry; rows come in key order."""
    key, chain = None, []  # of each text under the key: its bytes and its entries
    done: list[tuple] = []

    def groups() -> None:
        for _, entries in chain:
            keep = max((newest for _, newest, _ in entries if newest is not None), default=None)
            size = sum(copies for _, _, copies in entries)
            keeper = min(entry for entry, newest, _ in entries if newest == keep)
            for entry, _, _ in entries:
                done.append((entry, keep, size, entry == keeper))

    for batch in batches:
        for entry, k, newest, copies, body in zip(*(c.to_pylist() for c in batch.columns)):
            if k != key:
                groups()
                key, chain = k, []
            for known, entries in chain:
                if known == body:
                    entries.append((entry, newest, copies))
                    break
            else:
                chain.append((body, [(entry, newest, copies)]))
        if done:
            yield _batch(done, _OWNED)
            done.clear()
    groups()
    if done:
        yield _batch(done, _OWNED)


def exact_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = BUCKET_BYTES, key_bytes: int = 8
) -> DataFrame:
    """The group of equal texts that each row belongs to.

    Columns: doc_id, keep_id (largest id of the group), group_size, kept (true for one row
    of each group, that with ``keep_id``), text_sha256 (of the lower-cased text).
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "exact-copies")
    rows = docs.select(F.col(key).cast("long"), F.col(text))
    entries = scratch.table(rows.mapInArrow(_collect(key_bytes), _ENTRIES_DDL), "entries")

    total = entries.agg(F.sum("size")).first()[0] or 0
    bits = min(MOST_BITS, math.ceil(math.log2(max(1, total / capacity))) + 2)
    sizes = [0] * (1 << bits)
    prefix = F.shiftright("key", KEY_BITS - bits)
    for slot, size in entries.groupBy(prefix).agg(F.sum("size")).collect():
        sizes[slot] = size
    directory = grow_directory(sizes, capacity)
    depth = len(directory).bit_length() - 1
    slots = spark.createDataFrame(list(enumerate(directory)), "slot long, bucket int")

    owned = (
        entries.withColumn("slot", F.shiftright("key", KEY_BITS - depth))
        .join(F.broadcast(slots), "slot")
        .repartitionById(max(directory) + 1, F.col("bucket"))
        .sortWithinPartitions("key")
        .select("entry", "key", "newest", F.size("ids").cast("long").alias("copies"), "body")
        .mapInArrow(_own, _OWNED_DDL)
    )
    return (
        entries.select("entry", "sha256", "at", "ids").join(owned, "entry")
        .select("*", F.posexplode("ids").alias("position", "doc_id"))
        .select(
            "doc_id", "keep_id", "group_size",
            (F.col("keeper") & (F.col("position") == F.col("at"))).alias("kept"),
            F.col("sha256").alias("text_sha256"),
        )
    )
