from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from stratus.llm.exact_copies import exact_copies, grow_directory

from .helpers import ODD_TEXTS


def lowered(text):
    return (text or "").encode().lower()


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        kept = [False] * len(ids)
        kept[ids.index(keep)] = True
        found += [(i, keep, len(ids), k, hashlib.sha256(text).hexdigest()) for i, k in zip(ids, kept)]
    return sorted(found, key=repr)


def run(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, entry int, key int")
    return sorted((tuple(r) for r in exact_copies(docs.repartition(5), **options).collect()), key=repr)


# Keys of one byte make many different texts share a key.
@pytest.mark.parametrize("key_bytes", [8, 1])
def test_equals_brute_force(spark, key_bytes):
    texts = [*ODD_TEXTS, *ODD_TEXTS, *(f"text {i % 400}" for i in range(900)), *["Same"] * 500, "SAME", "ÄB", "äb", "äB"]
    rows = [*enumerate(texts), (3, texts[3]), (7, "another text of id 7"), (None, "Same"), (None, "x y"), (None, "x Y")]
    assert run(spark, rows, key_bytes=key_bytes, capacity=2000) == brute_force(rows)


def test_empty_table(spark):
    assert run(spark, []) == []


def test_directory_doubles_until_buckets_fit():
    sizes = [50, 0, 1, 1, 1, 1, 9, 9]
    directory = grow_directory(sizes, 10)
    assert len(directory) == 8
    held = defaultdict(int)
    for bucket, size in zip(directory, sizes):
        held[bucket] += size
    assert sorted(held.values()) == [0, 2, 2, 9, 9, 50]
    assert grow_directory(sizes, 100) == [0]
    assert grow_directory([8, 8, 8, 8], 16) == [0, 1]
