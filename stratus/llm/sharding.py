"""Sharding by a weighted hash tree of regions, racks and shards.

A row descends the tree: at each level every child draws an exponential variate from
the hash of the key and the child's name, divided by the child's weight, and the
smallest draw wins.  A child is chosen in proportion to its weight, and a changed weight
moves rows only into or out of that child's subtree.

New shards join as a region of their own (:func:`grow`), so no existing subtree changes
weight and a larger layout takes rows only into the new shard.

Defined results: rows with equal keys share a shard, null keys too; an empty table gives
an empty result; extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; only shards carry a number and a weight of their own."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def region(name: str, shards: list[int], per_rack: int) -> Node:
    racks = [shards[i : i + per_rack] for i in range(0, len(shards), per_rack)]
    return Node(name, tuple(
        Node(f"{name}/rack{k}", tuple(Node(f"shard{s}", shard=s) for s in rack))
        for k, rack in enumerate(racks)
    ))


def layout(shards: int, regions: int = 4, per_rack: int = 5) -> Node:
    """Equal shards 0 to ``shards - 1`` spread over regions and racks."""
    size = -(-shards // regions)
    return Node("root", tuple(
        region(f"region{k}", list(range(start, min(start + size, shards))), per_rack)
        for k, start in enumerate(range(0, shards, size))
    ))


def grow(root: Node, more: int = 1) -> Node:
    """The layout with ``more`` further shards, each in a region of its own."""
    first = len(shards_of(root))
    added = tuple(region(f"added{s}", [s], 1) for s in range(first, first + more))
    return Node(root.name, root.children + added)


def shards_of(node: Node) -> list[int]:
    return [s for c in node.children for s in shards_of(c)] if node.children else [node.shard]


def _draw(key: Column, node: Node) -> Column:
    # 52 bits of the hash as a number inside (0, 1), then an exponential variate.
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 12)
    return -F.log((bits + F.lit(0.5)) / F.lit(2.0**52)) / F.lit(node.weight)


def shard_of(key: Column, node: Node) -> Column:
    """The shard that ``key`` reaches from ``node``, an expression inside the JVM."""
    if not node.children:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return shard_of(key, node.children[0])
    draws = F.array_min(F.array(*(
        F.struct(_draw(key, c).alias("draw"), F.lit(i).alias("child"))
        for i, c in enumerate(node.children)
    )))
    # The lambda binds the winning draw once; each branch holds one subtree.
    return F.element_at(F.transform(F.array(draws["child"]), lambda child: _branch(key, node, child)), 1)


def _branch(key: Column, node: Node, child: Column) -> Column:
    chosen = F.when(child == 0, shard_of(key, node.children[0]))
    for i, c in enumerate(node.children[1:], 1):
        chosen = chosen.when(child == i, shard_of(key, c))
    return chosen


def numbered(rows: DataFrame, group: str, order: list[str], pieces: int) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2 ... within each ``group``.

    Each group is numbered in ``pieces`` parts side by side; only the parts' sizes meet
    (one row a part), so a shard that outgrows a task's memory is no obstacle.
    """
    rows = rows.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(pieces)))
    sizes = rows.groupBy(group, "_piece").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_piece", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(*order))
    return (
        rows.withColumn("_own", own)
        .join(starts, [group, "_piece"])
        .withColumn("slot", F.col("_start") + F.col("_own") - 1)
        .drop("_piece", "_own", "_start")
    )


def shard_documents(docs: DataFrame, root: Node, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's size, text checksum, shard, slot within it, and shard after growth.

    ``size`` is the text's UTF-8 length plus 16 bytes of framing; a null text counts as
    empty.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col(key), root).alias("shard"),
        shard_of(F.col(key), grow(root)).alias("grown_shard"),
    )
    pieces = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return numbered(placed, "shard", ["doc_id", "text_crc32", "size"], pieces)
