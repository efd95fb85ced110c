"""Removing passages that an earlier document already holds.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts in a document
with a smaller key.  Strings are judged on the input, overlaps count, and no string crosses
documents.

Every suffix is known by its first ``LENGTH`` bytes.  Neighbouring suffixes that contain the
same leading token (the byte gram with the lowest hash among them) travel together as one
run of bytes.  Splitters sampled from the tokens divide the runs into ranges; equal strings
have equal tokens, so they always meet in one range and no comparison has to cross a
boundary.  Each range sorts its suffixes by multikey quicksort, eight bytes at a time, and
those equal to one of an earlier document are marked.  Within a task, a run that several
documents share is sent only once, for the earliest of them, so a passage found everywhere
does not pile up in its range.

Defined results: a null text counts as empty; documents below ``LENGTH`` bytes stay whole; a
row repeated with the same key is no earlier document; rows without a key are left out; an
empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 10
#: Bytes of text handled at once by a task, and bytes of runs meant for one range.
PIECE, RANGE = 1 << 21, 12 << 20
#: Bytes of runs compared at once within a range, more only where one token has more.
COMPARED = 1 << 20
SLICE = 1 << 16
#: Bytes of runs made from one byte of text, about.
SPREAD = 3.5
SAMPLE_TEXTS = 2000
#: Pieces of sampled texts, and bytes of each, that the compression of runs starts from.
DICTIONARY = 220, 500

BASE = 0x9E3779B97F4A7C15


def sliced(work: Callable[[np.ndarray], np.ndarray], data: np.ndarray, reach: int) -> np.ndarray:
    """``work`` for every stretch of ``reach`` bytes, done in slices that fit a CPU's cache."""
    count = len(data) - reach + 1
    parts = [work(data[start : min(start + SLICE, count) + reach - 1]) for start in range(0, count, SLICE)]
    return np.concatenate([*parts, np.empty(0, np.uint64)])


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A scattered hash of every gram of ``size`` bytes, put together from powers of two."""

    def hashes(data: np.ndarray) -> np.ndarray:
        count, total, at = len(data) - size + 1, np.uint64(0), 0
        whole, part = data.astype(np.uint64) + np.uint64(1), 1
        while True:
            if size & part:
                total = total * np.uint64(pow(BASE, part, 2**64)) + whole[at : at + count]
                at += part
            if at == size:
                break
            whole = whole[:-part] * np.uint64(pow(BASE, part, 2**64)) + whole[part:]
            part *= 2
        total ^= total >> np.uint64(31)
        total *= np.uint64(0xBF58476D1CE4E5B9)
        total ^= total >> np.uint64(29)
        return total

    return sliced(hashes, data, size)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each stretch of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def pieces(texts: pa.Array, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The bytes of some texts, with each part's end, key, and way from here to its own text.

    Texts longer than a piece are cut so that each string lies whole in one part.
    """
    parts: list[tuple[bytes, int, int]] = []
    held = 0
    for value, key in zip(texts, keys.tolist()):
        data = value.as_buffer()
        for start in range(0, max(len(data) - LENGTH + 1, 0), PIECE):
            part = memoryview(data)[start : start + PIECE + LENGTH - 1]
            if held + len(part) > PIECE + LENGTH and parts:
                yield joined(parts)
                parts, held = [], 0
            parts.append((part, key, start))
            held += len(part)
    if parts:
        yield joined(parts)


def joined(parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(p for p, _, _ in parts), np.uint8)
    sizes = np.array([len(p) for p, _, _ in parts])
    ends = np.cumsum(sizes)
    return data, ends, np.array([k for _, k, _ in parts]), np.array([o for _, _, o in parts]) - (ends - sizes)


def runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of suffixes, and token of each run of suffixes with one token."""
    token = sliced(lambda part: lowest(gram_hashes(part, GRAM), LENGTH - GRAM + 1), data, LENGTH)
    inside = np.ones(len(token) + 1, bool)
    cut = (ends[:-1, None] - np.arange(1, LENGTH)).ravel()  # strings from here would cross into the next text
    inside[cut] = False
    inside[-1] = False
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2] | (token[1:] != token[:-1])
    stops = inside[:-1] & ~(inside[1:] & ~np.append(begins[1:], False))
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(stops) - start + 1, token[start]


def spans(keys: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The given spans in order, with those that touch within a document made one."""
    order = np.lexsort((begins, keys))
    keys, begins, ends = keys[order], begins[order], ends[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (begins[1:] > ends[:-1])
    first = np.flatnonzero(fresh)
    return keys[first], begins[first], (np.maximum.reduceat(ends, first) if len(first) else ends)


def gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``data`` one after the other."""
    shift = starts - np.concatenate([[0], np.cumsum(sizes)[:-1]])
    return data[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def same_bytes(data: np.ndarray, one: np.ndarray, other: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the stretches from ``one`` and from ``other`` are equal."""
    if not len(sizes):
        return np.zeros(0, bool)
    return np.logical_and.reduceat(gathered(data, one, sizes) == gathered(data, other, sizes), np.cumsum(sizes) - sizes)


def packed(numbers: np.ndarray) -> bytes:
    """Differences of neighbouring numbers in byte planes, which compress well."""
    planes = np.diff(numbers, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i8").ravel())


def dictionary(sample: bytes) -> zstandard.ZstdCompressionDict:
    """Text to refer back to, so that few runs compress as well as many."""
    return zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


#: One row for each piece of text and range; ``bytes`` is null where the spans are decided.
RUNS = "range int, keys binary, starts binary, sizes binary, bytes binary"


def _send(splitters: np.ndarray, sample: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [c.split()[0] for c in RUNS.split(", ")]
    types = [pa.int32()] + [pa.binary()] * 4

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=6, dict_data=dictionary(sample)).compress
        for batch in batches:
            for data, ends, keys, offsets in pieces(batch.column(1), batch.column(0).to_numpy()):
                start, count, token = runs(data, ends)
                text = np.searchsorted(ends, start, "right")
                key, at = keys[text], start + offsets[text]
                # Equal runs within this piece: only the earliest document's is sent.
                strings = gram_hashes(data, LENGTH)
                sums = np.concatenate([[0], np.cumsum(strings * (strings >> np.uint64(7)), dtype=np.uint64)]).astype(np.uint64)
                same = (sums[start + count] - sums[start]) * np.uint64(BASE) + strings[start] + count.astype(np.uint64)
                order = np.lexsort((key, same))
                group = np.cumsum(np.append(True, same[order][1:] != same[order][:-1])) - 1
                earliest = np.empty(len(key), np.int64)
                earliest[order] = order[np.flatnonzero(np.append(True, np.diff(group)))][group]
                late = (key > key[earliest]) & (count == count[earliest])
                late[late] = same_bytes(data, start[late], start[earliest[late]], count[late] + LENGTH - 1)
                found = spans(key[late], at[late], (at + count + LENGTH - 1)[late])
                kept = np.flatnonzero(~late)
                place = np.searchsorted(splitters, token[kept], "right")
                kept, place = kept[np.argsort(place, kind="stable")], np.sort(place)
                cuts = np.flatnonzero(np.diff(place)) + 1
                rows = [
                    [int(places[0]), packed(key[own]), packed(at[own]), packed(count[own] + LENGTH - 1),
                     pack(gathered(data, start[own], count[own] + LENGTH - 1).tobytes())]
                    for own, places in zip(np.split(kept, cuts), np.split(place, cuts)) if len(own)
                ]
                # What is already decided travels along with no bytes, spread over the ranges.
                if len(found[0]):
                    rows.append([int(found[0][0] % (len(splitters) + 1)), *map(packed, found), None])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return send


def leading_tokens(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The token of each run; every suffix of a run has it, so the first one tells it."""
    found = [np.empty(0, np.uint64)]
    for start in range(0, len(begin), 1 << 13):
        some = begin[start : start + (1 << 13)]
        grams = gram_hashes(gathered(data, some, np.full(len(some), LENGTH)), GRAM)
        found.append(grams[LENGTH * np.arange(len(some))[:, None] + np.arange(LENGTH - GRAM + 1)].min(axis=1))
    return np.concatenate(found)


def repeated_strings(data: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the suffixes that share their first ``LENGTH`` bytes with others, and their groups.

    Multikey quicksort over arrays: suffixes are sorted by eight bytes, and only those still
    tied by the next eight.
    """
    word = data.astype(np.uint64)
    for width in (1, 2, 4):
        word = word[:-width] << np.uint64(8 * width) | word[width:]
    tied, group = np.arange(len(suffix)), np.zeros(len(suffix), np.int64)
    for depth in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        key = word[suffix[tied] + depth]
        order = np.lexsort((key, group)) if depth else np.argsort(key)
        tied, group, key = tied[order], group[order], key[order]
        fresh = np.ones(len(tied) + 1, bool)
        fresh[1:-1] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        several = ~(fresh[:-1] & fresh[1:])
        tied, group = tied[several], np.cumsum(fresh[:-1])[several]
    return tied, group


def late_spans(data: np.ndarray, begin: np.ndarray, size: np.ndarray, key: np.ndarray, at: np.ndarray) -> tuple:
    """The spans of some runs whose strings an earlier document among them holds."""
    data, begin, count = gathered(data, begin, size), np.cumsum(size) - size, size - LENGTH + 1
    run = np.repeat(np.arange(len(size)), count)
    way = np.arange(len(run)) - (np.cumsum(count) - count)[run]
    tied, group = repeated_strings(data, begin[run] + way)
    if not len(tied):
        return key[:0], at[:0], at[:0]
    fresh = np.append(True, group[1:] != group[:-1])
    keys = key[run[tied]]
    late = tied[keys > np.minimum.reduceat(keys, np.flatnonzero(fresh))[np.cumsum(fresh) - 1]]
    place = at[run[late]] + way[late]
    return spans(key[run[late]], place, place + LENGTH)


def repeats(table: pa.Table, sample: bytes) -> pa.Table:
    """The spans of one range whose strings an earlier document holds."""
    open_ = table.filter(table["bytes"].is_valid())
    decided = table.filter(table["bytes"].is_null())

    def column(rows: pa.Table, name: str) -> np.ndarray:
        return np.concatenate([unpacked(v) for v in rows[name].to_pylist()] + [np.empty(0, np.int64)])

    found = [tuple(column(decided, c) for c in ("keys", "starts", "sizes"))]
    if len(open_):
        key, at, size = (column(open_, c) for c in ("keys", "starts", "sizes"))
        unpack = zstandard.ZstdDecompressor(dict_data=dictionary(sample)).decompress
        data = np.frombuffer(b"".join(unpack(v.as_buffer()) for v in open_["bytes"]), np.uint8)
        begin = np.cumsum(size) - size
        token = leading_tokens(data, begin)
        order = np.lexsort((key, token))
        first = np.flatnonzero(np.append(True, np.diff(token[order]) != 0))
        runs_of = np.diff(np.append(first, len(order)))
        # Tokens that only one document holds need no comparing; the others are compared a few at a time.
        several = key[order][first] != key[order][first + runs_of - 1]
        own, runs_of = order[np.repeat(several, runs_of)], runs_of[several]
        first, before = np.cumsum(runs_of) - runs_of, np.cumsum(size[own]) - size[own]
        cuts = first[1:][np.diff(before[first] // COMPARED) > 0]
        found += [late_spans(data, begin[some], size[some], key[some], at[some]) for some in np.split(own, cuts) if len(some)]
    keys, begins, ends = spans(*(np.concatenate(columns) for columns in zip(*found)))
    return pa.table({"key": keys, "begin": begins, "end": ends})


def sampled(texts: DataFrame, ranges: int) -> tuple[np.ndarray, bytes]:
    """Tokens that divide all runs into ``ranges`` of about equal size, and typical text."""
    share = min(1.0, SAMPLE_TEXTS / max(texts.count(), 1))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, ends, _, _ in pieces(batch.column(1), batch.column(0).to_numpy()):
                start, _, token = runs(data, ends)
                yield pa.record_batch({"token": token[:: max(1, len(token) // 20_000)].view(np.int64)})

    some = texts.sample(share, seed=5)
    opening = some.select(F.substring("data", 1, DICTIONARY[1]).alias("data")).limit(DICTIONARY[0]).collect()
    sample = b"".join(row.data for row in opening).ljust(64)
    few = some.mapInArrow(tokens, "token long").toPandas()["token"].to_numpy(np.int64).view(np.uint64)
    splitters = np.unique(np.quantile(few, np.arange(1, ranges) / ranges, method="nearest")) if len(few) else few
    return splitters, sample


def remaining(text: Column, found: Column, shortest: int = 0) -> Column:
    """What is left of ``text`` without the spans ``found``, and their length and number.

    Spans that touch count as one; those below ``shortest`` bytes stay in the text.
    """

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            rows = []
            for value, listed in zip(texts, lists):
                data, left, at, whole = value.as_py(), [], 0, []
                for begin, end in sorted((s["begin"], s["end"]) for s in listed.as_py() or ()):
                    if whole and begin <= whole[-1][1]:
                        whole[-1][1] = max(whole[-1][1], end)
                    else:
                        whole.append([begin, end])
                whole = [(begin, end) for begin, end in whole if end - begin >= shortest]
                for begin, end in whole:
                    left.append(data[at:begin])
                    at = end
                rows.append((b"".join(left) + data[at:], sum(end - begin for begin, end in whole), len(whole)))
            yield pa.StructArray.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.int64(), pa.int64()))],
                ["kept", "n_removed", "n_spans"],
            )

    return remove(text, found)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """The repeated spans of each document, as ``key`` and a list of ``begin`` and ``end``.

    ``texts`` has a key and a binary text.
    """
    total = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    splitters, sample = sampled(texts, max(1, round(total * SPREAD / RANGE)))
    sent = texts.mapInArrow(_send(splitters, sample), RUNS)
    found = sent.groupBy("range").applyInArrow(lambda runs: repeats(runs, sample), "key long, begin long, end long")
    return found.groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("found"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its bytes, the bytes and spans removed, and ``kept``: the remaining bytes."""
    texts = docs.select(
        F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data")
    ).where("key is not null")
    cleaned = texts.join(repeated_spans(texts), "key", "left").withColumn("r", remaining(F.col("data"), F.col("found")))
    return cleaned.select(
        F.col("key").alias("doc_id"), F.octet_length("data").cast("long").alias("n_bytes"), "r.n_removed", "r.n_spans", "r.kept"
    )
