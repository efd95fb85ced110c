"""Nearest neighbours by inner product through collision counting.

The vectors get one more component that gives them equal length, which turns the largest
inner product into the smallest distance.  Random projections then put each block of
vectors on many sorted lines, cut into narrow buckets.  A query uses the lines on which it
lies farthest out: few vectors are there, and those near the query are among them.  It opens
a window around its own bucket on each of these lines; a vector inside the window has
collided.  All windows widen together by merging neighbouring buckets (virtual rehashing)
until enough vectors have collided on at least ``threshold`` of the lines; all of those,
however many, are verified by their exact inner products.

Blocks of vectors and of queries have a bounded size, and each pair of blocks meets in one
group, whose lines are sorted once.  Each meeting keeps the ``k`` best for a query, and Spark
merges them by query.

Defined results: vectors that are null, all zero, or hold a null or non-finite component
take no part, nor does a row without an id; missing components at the end of a shorter
vector count as 0; rows with equal ids count as one vector's, so neither finds the other;
ties go to the smaller id; fewer than ``k`` candidates give fewer rows; extra columns are
ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines of a block, and how many of them a query uses.
LINES, USED = 512, 32
#: Buckets of a line, and how many of them are one standard deviation of the projections.
BUCKETS, FINENESS = 256, 16
#: Buckets on either side of the query's own in the first window, and how much wider the next ones are.
FIRST_REACH, WIDER = 18, 1.15
VECTORS_A_BLOCK, QUERIES_A_BLOCK = 16384, 16384


def bucket(places: np.ndarray) -> np.ndarray:
    return np.clip(places * FINENESS + BUCKETS // 2, 0, BUCKETS - 1).astype(np.uint8)


class SortedLines:
    """A block of vectors, projected and sorted by bucket on each line."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        missing = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0.0))
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, LINES))
        buckets = bucket(np.column_stack([vectors, missing]) @ self.directions / longest).T
        self.order = np.argsort(buckets, axis=1, kind="stable")
        held = np.bincount((buckets + np.arange(LINES)[:, None] * BUCKETS).ravel(), minlength=LINES * BUCKETS)
        #: Where each bucket begins in its line's order; the last one ends at the number of vectors.
        self.begins = np.column_stack([np.zeros(LINES, np.int64), held.reshape(LINES, BUCKETS).cumsum(axis=1)])

    def candidates(self, query: np.ndarray, enough: int, threshold: int) -> np.ndarray:
        """Positions that share ``threshold`` windows once ``enough`` of them do."""
        centre = query / np.linalg.norm(query) @ self.directions[:-1]
        lines = np.argpartition(-np.abs(centre), USED)[:USED]
        own = bucket(centre[lines]).astype(np.int64)
        collisions = np.zeros(len(self.ids), np.int64)
        begins = ends = self.begins[lines, own].tolist()
        reach = FIRST_REACH
        while True:
            lows = self.begins[lines, np.maximum(own - reach, 0)].tolist()
            highs = self.begins[lines, np.minimum(own + reach + 1, BUCKETS)].tolist()
            # Only what the windows gained on either side is new.
            gained = [
                self.order[line, start:stop]
                for line, low, begin, end, high in zip(lines, lows, begins, ends, highs)
                for start, stop in ((low, begin), (end, high)) if start < stop
            ]
            if gained:
                collisions += np.bincount(np.concatenate(gained), minlength=len(self.ids))
            found = np.flatnonzero(collisions >= threshold)
            if len(found) >= min(enough, len(self.ids)):
                return found
            begins, ends, reach = lows, highs, int(reach * WIDER) + 1

    def nearest(self, query_id: int, query: np.ndarray, k: int, enough: int, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        found = self.candidates(query, enough, threshold)
        found = found[self.ids[found] != query_id]
        # Unlike a matrix product, this gives equal vectors equal scores wherever they stand.
        scores = np.einsum("ij,j->i", self.vectors[found], query)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks().flatten().to_numpy()
    return rows["id"].to_numpy(), vectors.reshape(len(rows), -1)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 20, least: int = 300, share: float = 0.03, threshold: int = 12,
    key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors of the largest inner product for each row where ``queries`` holds.

    Of each block, ``least`` vectors and a further ``share`` are verified at least; more give a
    higher recall.
    """
    usable_rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull())
    picked = F.coalesce(queries, F.lit(False)).alias("picked")
    rows = usable_rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), picked)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))
    longest, width, count, asked = rows.agg(
        F.max(length), F.max(F.size("vector")), F.count("*"), F.count_if("picked")
    ).first()
    padding = F.array_repeat(F.lit(0.0), F.lit(width or 0) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", padding))

    def search(data: pa.Table, asking: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(data) and len(asking):
            lines = SortedLines(*matrix(data), longest)
            for query_id, query in zip(*matrix(asking)):
                ids, scores = lines.nearest(query_id, query, k, k + least + int(share * len(data)), threshold)
                found.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    blocks, query_blocks = max(1, -(-count // VECTORS_A_BLOCK)), max(1, -(-asked // QUERIES_A_BLOCK))
    each = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    dealt = lambda number: F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")
    data = rows.select("id", "vector", dealt(blocks).alias("block"), each(query_blocks).alias("query_block"))
    wanted = rows.where("picked").select("id", "vector", dealt(query_blocks).alias("query_block"), each(blocks).alias("block"))
    found = data.groupBy("block", "query_block").cogroup(wanted.groupBy("block", "query_block")).applyInArrow(
        search, "query_id long, vec_id long, score double"
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
