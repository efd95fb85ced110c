"""A Merkle manifest of a dataset: one digest for all rows, and a witness for each.

Rows are leaves.  Each tree (a group of rows) takes its leaves in order; every ``FAN``
consecutive nodes become one, until one remains.  The trees' roots, in the trees' order,
form one more tree in the same way.

Leaves are appended in blocks that are aligned to whole subtrees, each by one task:

1. A node that completes joins its open run of siblings.  It takes those before it as its
   partial witness, and extends theirs by itself.  A full run becomes a node one level up.
2. The blocks' roots are appended in the same way, in blocks of their own, until each tree
   has one root; then the trees' roots are.
3. Back from the top, each block is appended once more.  Its leaves' witnesses now continue
   with the witness of the block's root.

A witness is a list of levels, each with the joined digests of the siblings before and after.
Rows may repeat and ids may be null (they come first); an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import Scratch

FAN = 8
#: A block has FAN ** LEVELS leaves.
LEVELS = 5
WITNESS = "array<struct<before string, after string>>"
_ABOVE = f"struct<steps {WITNESS}, subroot string, root string>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
ROWS_OUT = 1000


def field(value: Column) -> Column:
    """A value as it enters a leaf: its length in bytes, a colon and its text; a null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """The SHA-256 of a row's values, as hexadecimal text."""
    return F.sha2(F.concat(*map(field, values)), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with a witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness, joined level by level from left to right."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")


class _Node:
    __slots__ = ("digest", "first", "last", "before", "after")

    def __init__(self, digest: str, first: int, last: int):
        self.digest, self.first, self.last = digest, first, last
        self.before: list[str] = []
        self.after: list[str] = []


class Subtree:
    """Leaves ``first`` to ``last`` of a block, appended one by one."""

    def __init__(self, fan: int):
        self._fan = fan
        self._open: list[list[_Node]] = [[]]
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._complete(0, _Node(digest, len(self.witnesses) - 1, len(self.witnesses)))

    def _complete(self, level: int, node: _Node) -> None:
        if level == len(self._open):
            self._open.append([])
        run = self._open[level]
        node.before = [sibling.digest for sibling in run]
        for sibling in run:
            sibling.after.append(node.digest)
        run.append(node)
        if len(run) == self._fan:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        for node in run:
            step = ("".join(node.before), "".join(node.after))
            for witness in self.witnesses[node.first : node.last]:
                witness.append(step)
        digest = hashlib.sha256("".join(node.digest for node in run).encode()).hexdigest()
        self._complete(level + 1, _Node(digest, run[0].first, run[-1].last))

    def root(self, levels: int | None) -> str:
        """Close what is open, up to ``levels``, or until one node remains."""
        level = 0
        while level < levels if levels is not None else sum(map(len, self._open)) > 1:
            if self._open[level]:
                self._close(level)
            level += 1
        return next(run[0].digest for run in reversed(self._open) if run)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block; they come in order."""
    held: list[pa.RecordBatch] = []
    block = None
    for batch in batches:
        first = 0
        for i, found in enumerate(zip(batch.column("tree").to_pylist(), batch.column("block").to_pylist())):
            if found != block:
                held.append(batch.slice(first, i - first))
                if block is not None:
                    yield pa.Table.from_batches(held)
                held, block, first = [], found, i
        held.append(batch.slice(first))
    if block is not None:
        yield pa.Table.from_batches(held)


def _subtree(digests: list[str], total: int, fan: int, levels: int) -> tuple[Subtree, str]:
    tree = Subtree(fan)
    for digest in digests:
        tree.append(digest)
    return tree, tree.root(levels if total > fan**levels else None)


def _roots(fan: int, levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            total = rows.column("total")[0].as_py()
            _, digest = _subtree(rows.column("digest").to_pylist(), total, fan, levels)
            yield pa.RecordBatch.from_arrays(
                [rows.column("tree").slice(0, 1).combine_chunks(), rows.column("block").slice(0, 1).combine_chunks(),
                 pa.array([-(-total // fan**levels)], pa.int64()), pa.array([digest])],
                ["tree", "position", "total", "digest"],
            )

    return roots


def _proofs(fan: int, levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            above, rows = rows.column("above")[0].as_py(), rows.slice(1)
            rest = [(step["before"], step["after"]) for step in above["steps"]]
            tree, _ = _subtree(rows.column("digest").to_pylist(), rows.column("total")[0].as_py(), fan, levels)
            for first in range(0, rows.num_rows, ROWS_OUT):
                steps = [w + rest for w in tree.witnesses[first : first + ROWS_OUT]]
                lengths = pa.array([0, *map(len, steps)], pa.int32())
                flat = [step for witness in steps for step in witness]
                pairs = pa.StructArray.from_arrays(
                    [pa.array([s[0] for s in flat], pa.string()), pa.array([s[1] for s in flat], pa.string())], ["before", "after"]
                )
                out = rows.slice(first, ROWS_OUT).drop_columns(["above", "block"]).combine_chunks()
                out = out.append_column("witness", pa.ListArray.from_arrays(pa.compute.cumulative_sum(lengths), pairs))
                for name in ("subroot", "root"):
                    out = out.append_column(name, pa.array([above[name]] * len(steps), pa.string()))
                yield from out.to_batches()

    return proofs


class Manifest:
    """Appends trees of leaves and hands out witnesses.  ``levels`` sets the size of a block."""

    def __init__(self, scratch: Scratch, fan: int = FAN, levels: int = LEVELS):
        self._scratch, self._fan, self._levels = scratch, fan, levels
        self._tables = 0

    def _kept(self, rows: DataFrame) -> DataFrame:
        self._tables += 1
        return self._scratch.table(rows, f"nodes-{self._tables}")

    def placed(self, rows: DataFrame, *order: str) -> DataFrame:
        """``rows`` with each one's ``position`` in its ``tree`` and the tree's ``total``.

        Ranges of rows are numbered on their own, however many a tree has.
        """
        ranged = self._kept(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()))
        before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        starts = ranged.groupBy("tree", "range").agg(F.count("*").alias("rows")).select(
            "tree", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
            F.sum("rows").over(Window.partitionBy("tree")).alias("total"),
        )
        within = Window.partitionBy("tree", "range").orderBy(*order)
        return self._kept(
            ranged.join(starts, ["tree", "range"])
            .withColumn("position", F.col("start") + F.row_number().over(within) - 1).drop("range", "start")
        )

    def _by_block(self, rows: DataFrame) -> DataFrame:
        return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")

    def grown(self, nodes: DataFrame) -> list[DataFrame]:
        """``nodes``, the roots of their blocks, the roots of those, up to one root for each tree."""
        floors = [nodes.withColumn("block", F.floor(F.col("position") / self._fan**self._levels))]
        while (floors[-1].agg(F.max("total")).first()[0] or 0) > 1:
            below = self._by_block(floors[-1].select("tree", "block", "position", "total", "digest"))
            roots = self._kept(below.mapInArrow(_roots(self._fan, self._levels), "tree string, position long, total long, digest string"))
            floors.append(roots.withColumn("block", F.floor(F.col("position") / self._fan**self._levels)))
        return floors

    def proven(self, floors: list[DataFrame], above: DataFrame) -> DataFrame:
        """The lowest floor with ``witness``, ``subroot`` and ``root``.

        ``above`` has each tree's ``steps``, ``subroot`` and ``root`` as a struct of that name.
        """
        above = above.withColumn("block", F.lit(0).cast("long"))
        for floor in reversed(floors[:-1] or floors):
            heads = above.select("tree", "block", F.lit(-1).cast("long").alias("position"), "above")
            rows = self._by_block(floor.unionByName(heads, allowMissingColumns=True))
            kept = [f for f in rows.schema if f.name not in ("above", "block")]
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
            proofs = rows.mapInArrow(_proofs(self._fan, self._levels), f"{ddl}, witness {WITNESS}, subroot string, root string")
            above = proofs.select(
                "tree", F.col("position").alias("block"), F.struct(F.col("witness").alias("steps"), "subroot", "root").alias("above")
            )
        return proofs


def witnesses(rows: DataFrame, tree: str, order: str, leaf: str, fan: int = FAN, levels: int = LEVELS) -> DataFrame:
    """``rows`` with ``subroot`` (of the row's tree), ``root`` (of all) and ``witness``.

    ``tree`` names the column that groups the rows, ``order`` the one that orders them within
    a tree (ties by leaf), ``leaf`` the one with their digests.  Trees are ordered by the
    bytes of their names, null first.  Other columns pass through.
    """
    names = {name: f"_{i}" for i, name in enumerate(rows.columns)}
    group = F.col(names[tree]).cast("string")
    named = rows.toDF(*names.values()).withColumns({
        "tree": F.coalesce(F.concat(F.lit("="), group), F.lit("")), "digest": F.col(names[leaf]),
    })
    manifest = Manifest(Scratch(rows.sparkSession, "manifest"), fan, levels)
    floors = manifest.grown(manifest.placed(named, names[order], "digest"))

    tops = floors[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    trees = manifest.grown(manifest.placed(tops, "name"))
    root = trees[-1].select("tree", F.struct(
        F.array().cast(WITNESS).alias("steps"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")
    ).alias("above"))
    above = manifest._kept(manifest.proven(trees, root).select(
        F.col("name").alias("tree"),
        F.struct(F.col("witness").alias("steps"), F.col("digest").alias("subroot"), "root").alias("above"),
    ))
    return manifest.proven(floors, above).select(
        *(F.col(held).alias(name) for name, held in names.items()), "witness", "subroot", "root"
    )
