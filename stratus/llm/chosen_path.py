"""Near-duplicate groups by a chosen-path set similarity join.

A document is the set of its word shingles, summarised by minwise tokens.  In each of
several independent trees it descends by its own tokens: the path so far chooses which
token comes next, and that token's value chooses the child.  Similar documents tend to
share all their steps, others part early.  A node's documents are compared:

1. with two pivots, the node's smallest document and, in a large node, one drawn for the
   tree.  Over all trees this makes most of a group one component, however large it is, and
   documents of one component need no comparing among themselves;
2. in a small node, every document outside the largest component with all of others;
3. documents of larger nodes only where they share one of their rarest shingles, which any two
   that are similar enough do.  This loses no link, however many documents a node has.

Pairs whose summaries agree enough are confirmed on the full sets.  Documents with equal
sets are joined beforehand and take part once.  The number of trees follows from the recall
wanted for a pair just at the threshold.

Defined results: a null text and one without words have an empty set, are linked with
nothing and always kept; a text with fewer words than a shingle is one shingle; rows without
a key are left out; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import components
from stratus.session import Scratch

TOKENS = 160
DEPTH = 4
#: Documents in a node from which on it has a second pivot.
LARGE_NODE = 8
#: Comparisons within a node beyond which its documents are compared by their rarest shingles.
NODE_WORK = 1000
#: Counters that tell rare shingles from frequent ones; their number does not grow with the table.
COUNTERS = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_set(text: Column, size: int) -> Column:
    """The distinct hashes of ``size`` neighbouring words of ``text``."""
    words = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1))
    # The lambda binds the words once.
    return F.element_at(F.transform(F.array(F.coalesce(words, F.array().cast("array<string>"))), lambda w: (
        F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
        .when(F.size(w) < size, F.array(F.xxhash64(w)))
        .otherwise(F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1))),
            lambda i: F.xxhash64(*(F.get(w, i + k - 1) for k in range(size))),
        )))
    )), 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def summary(shingles: Column) -> Column:
    """A digest of each set, and its minwise tokens."""

    @F.arrow_udf("key binary, tokens array<int>")
    def summarise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        factors = np.random.default_rng(11).integers(1, 2**63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            keys, tokens = [], np.zeros((len(batch), TOKENS), np.uint32)
            for row, value in enumerate(batch):
                values = np.sort(value.values.to_numpy())
                keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                values = mixed(values.view(np.uint64))
                for start in range(0, len(values), 4096):
                    part = (values[start : start + 4096] * factors[:, None]).min(axis=1) >> np.uint64(32)
                    tokens[row] = part if not start else np.minimum(tokens[row], part)
            rows = pa.ListArray.from_arrays(
                np.arange(0, tokens.size + 1, TOKENS, dtype=np.int32), tokens.view(np.int32).ravel()
            )
            yield pa.StructArray.from_arrays([pa.array(keys, pa.binary()), rows], ["key", "tokens"])

    return summarise(shingles)


def tree_count(depth: int, threshold: float, recall: float) -> int:
    """How many trees of this depth let a pair just at the threshold meet with chance ``recall``.

    The share of its tokens that agree varies around the threshold, which matters more the
    deeper the trees are.
    """
    chances = [math.comb(TOKENS, k) * threshold**k * (1 - threshold) ** (TOKENS - k) for k in range(TOKENS + 1)]
    trees = 1
    while sum(c * (1 - (k / TOKENS) ** depth) ** trees for k, c in enumerate(chances)) > 1 - recall:
        trees += 1 + trees // 32
    return trees


def nodes(tokens: Column, trees: range) -> Column:
    """The node that a document reaches in each tree."""

    @F.arrow_udf("array<bigint>")
    def descend(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            own = batch.flatten().to_numpy().reshape(-1, TOKENS).view(np.uint32)
            path = np.broadcast_to(mixed(np.array(trees, np.uint64) << np.uint64(40)), (len(own), len(trees)))
            for _ in range(DEPTH):
                chosen = np.take_along_axis(own, (path % np.uint64(TOKENS)).astype(np.int64), axis=1)
                path = mixed(path * np.uint64(0x9E3779B97F4A7C15) + mixed(chosen.astype(np.uint64) + np.uint64(1)))
            yield pa.ListArray.from_arrays(
                np.arange(0, path.size + 1, len(trees), dtype=np.int32), np.ascontiguousarray(path).view(np.int64).ravel()
            )

    return descend(tokens)


def agreement(one: str, other: str) -> Column:
    """The share of equal minwise tokens, an estimate of the similarity."""
    return F.size(F.filter(F.zip_with(one, other, lambda x, y: x == y), lambda same: same)) / F.lit(TOKENS)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that are similar enough on their full sets."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other"))
    shared = F.size(F.array_intersect("one", "other"))
    enough = 100 * shared >= percent * (F.size("one") + F.size("other") - shared)
    return pairs.join(other, "b").join(one, "a").where(enough).select("a", "b")


def with_components(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """Each document of each node with its ``component`` and the node's largest one, ``main``."""
    grouped = placed.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "doc_id"))
    largest = (
        grouped.groupBy("tree", "node", "component").agg(F.count("*").alias("members"))
        .groupBy("tree", "node").agg(F.max_by("component", F.struct("members", "component")).alias("main"), F.count("*").alias("n"))
    )
    return grouped.join(largest.where("n > 1").drop("n"), ["tree", "node"])


def counter(shingles: np.ndarray) -> np.ndarray:
    """The counter of each shingle."""
    return (mixed(shingles.view(np.uint64)) % np.uint64(COUNTERS)).astype(np.int64)


def frequencies(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall on each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            np.add.at(held, counter(batch.column(0).flatten().to_numpy()), 1)
        used = np.flatnonzero(held)
        yield pa.record_batch({"counter": used, "n": held[used]})

    counted = sets.select("shingles").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(COUNTERS, np.int64)
    held[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    return held


def rarest(shingles: Column, held: np.ndarray, threshold: float) -> Column:
    """The shingles of which two similar sets share at least one, rarest first."""

    @F.arrow_udf("array<bigint>")
    def choose(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chosen = []
            for value in batch:
                own = value.values.to_numpy()
                first = np.lexsort((own, held[counter(own)]))[: len(own) - math.ceil(len(own) * threshold - 1e-6) + 1]
                chosen.append(own[first])
            yield pa.array(chosen, pa.list_(pa.int64()))

    return choose(shingles)


def rare_shingles(sets: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """Nodes of documents that share one of their rarest shingles.

    Two sets that are similar enough share a shingle among the first ``1 - threshold`` of
    both, in any order that is the same for all sets, and the smaller set has it earlier still.
    With rare ones first, near copies that each have their own changes meet only where they can
    be similar enough.  Counters shared by several shingles blur the order, but lose no link.
    ``at`` is the shingle's place in the set, from 0.
    """
    chosen = sets.select("doc_id", F.size("shingles").alias("length"), F.posexplode(
        rarest(F.col("shingles"), frequencies(sets), threshold)).alias("at", "node"))
    chosen = scratch.table(chosen.select(F.lit(0).alias("tree"), "node", "doc_id", "length", "at"), "rarest")
    early = F.col("at") < F.col("length") - F.ceil(F.col("length") * (2 * threshold / (1 + threshold)) - 1e-6) + 1
    met = chosen.groupBy("node").agg(F.count("*").alias("n"), F.count_if(early).alias("early")).where("n > 1 and early > 0")
    return chosen.join(met.select("node"), "node", "left_semi")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, recall: float = 0.9999, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document its set's size, its component (its smallest document) and whether it is kept.

    Documents are linked if they share ``percent`` of the shingles of both.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    threshold = percent / 100
    # Four standard deviations of the estimate below the threshold.
    likely = threshold - 4 * math.sqrt(threshold * (1 - threshold) / TOKENS)

    own = texts.select("doc_id", shingle_set(F.col("text"), words).alias("shingles"))
    summarised = own.withColumn("s", summary(F.col("shingles")))
    known = scratch.table(summarised.select("doc_id", F.size("shingles").cast("long").alias("n_shingles"), "s.key", "s.tokens"), "summaries")
    equal = known.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first"))
    members = scratch.table(known.join(equal, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "members")
    single = known.join(members.where("first = doc_id and n_shingles > 0").select("doc_id"), "doc_id", "left_semi").select("doc_id", "tokens")
    single = scratch.table(single, "single")

    trees = range(1, 1 + tree_count(DEPTH, threshold, recall))
    reached = single.select("doc_id", F.explode(F.arrays_zip(
        F.sequence(F.lit(trees[0]), F.lit(trees[-1])).alias("tree"), nodes(F.col("tokens"), trees).alias("node"))).alias("n"))
    reached = reached.select("doc_id", "n.tree", "n.node")
    shared = reached.groupBy("tree", "node").agg(
        F.min("doc_id").alias("pivot"), F.min_by("doc_id", F.xxhash64("doc_id", "tree")).alias("drawn"), F.count("*").alias("size")
    ).where("size > 1")
    placed = scratch.table(reached.join(shared, ["tree", "node"]), "placed")
    sets = scratch.table(
        texts.join(placed.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        .select("doc_id", shingle_set(F.col("text"), words).alias("shingles")), "sets",
    )

    # 1. Every document with its node's pivots.
    pivots = placed.select("doc_id", F.explode(F.array(
        "pivot", F.when(F.col("size") >= LARGE_NODE, F.col("drawn")))).alias("pivot")).where("doc_id <> pivot")
    pairs = pivots.select(F.least("pivot", "doc_id").alias("a"), F.greatest("pivot", "doc_id").alias("b")).distinct()
    one, other = (single.select(F.col("doc_id").alias(c), F.col("tokens").alias(f"of_{c}")) for c in "ab")

    def likely_pairs(pairs: DataFrame) -> DataFrame:
        """Those of the pairs whose summaries agree enough."""
        return pairs.join(other, "b").join(one, "a").where(agreement("of_a", "of_b") >= likely).select("a", "b")

    links = scratch.table(confirmed(likely_pairs(pairs), sets, percent), "to-pivots")

    def compared(grouped: DataFrame, name: str) -> DataFrame:
        """Links between the documents outside a node's largest component and all apart from them."""
        sides = [
            grouped.select("tree", "node", F.col("doc_id").alias(c), *[F.col(n).alias(f"{n}_{c}") for n in ("component", "main", "length", "at")])
            for c in "ab"
        ]
        # What both have from their first common shingle on must be as much as similar sets share.
        needed = (F.col("length_a") + F.col("length_b")) * (threshold / (1 + threshold)) - 1e-6
        fit = F.least(F.col("length_a") - F.col("at_a"), F.col("length_b") - F.col("at_b")) >= needed
        met = sides[1].where("component_b <> main_b").join(sides[0], ["tree", "node"]).where(
            (F.col("component_a") != F.col("component_b")) & fit
        )
        met = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return scratch.table(confirmed(likely_pairs(met), sets, percent), name)

    # 2. In small nodes, those outside the largest component with all that are apart from them.
    even = placed.where("size > 2").select("tree", "node", "doc_id", F.lit(0).alias("length"), F.lit(0).alias("at"))
    grouped = scratch.table(with_components(even, components(links)), "grouped")
    crowded = grouped.groupBy("tree", "node").agg(
        F.count_if(F.col("component") != F.col("main")).alias("apart"), F.count("*").alias("size")
    ).where(F.col("apart") * F.col("size") > NODE_WORK).select("tree", "node")
    links = links.union(compared(grouped.join(crowded, ["tree", "node"], "left_anti"), "in-nodes"))

    # 3. Documents of the other nodes by their rarest shingles.
    held = scratch.table(grouped.join(crowded, ["tree", "node"], "left_semi").select("doc_id").distinct(), "crowded")
    if not held.isEmpty():
        tokens = rare_shingles(sets.join(held, "doc_id", "left_semi"), threshold, scratch)
        links = links.union(compared(scratch.table(with_components(tokens, components(links)), "by-shingle"), "by-shingles"))

    groups = components(links).withColumnRenamed("node", "first")
    scratch.keep_only("members")
    grouped = members.join(groups, "first", "left").withColumn("component_id", F.coalesce("component", "first"))
    return grouped.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
