"""The trie of conversations that start alike.

A node is a distinct sequence of first turns; the root has none.  Conversations are grouped
by blocks of ``BLOCK`` turns first.  Where all conversations of a block's parent go on with
the same block, its turns are nodes as they stand.  Only where siblings diverge are the
blocks taken apart, and grouped turn by turn.

A node is named by a digest that chains those of its turns.  Its subtree is summed without
walking the trie: each conversation is the smallest member of an unbroken run of nodes, down
to its last turn, and hands the sum over that run to the nodes above it.

Turns are ordered by ``turn``, null first, and by their digests where it repeats; a null
role or text is empty, and repeated turns all count.  Turns without a conversation are left out.  Without
conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import Scratch

#: Turns in a block.
BLOCK = 4
#: Ids of conversations that are joined to one piece of text at a time.
IDS_TOGETHER = 1 << 16
ROOT = ""
WORD = "[^ \\t-\\r]+"

_BLOCKS_DDL = "conv_id long, start long, above string, last boolean, steps array<struct<node string, words long>>"
_BLOCKS = pa.schema([
    ("conv_id", pa.int64()), ("start", pa.int64()), ("above", pa.string()), ("last", pa.bool_()),
    ("steps", pa.list_(pa.struct([("node", pa.string()), ("words", pa.int64())]))),
])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each conversation; its turns come in order."""
    conv, start, above, node, steps = None, 0, ROOT, ROOT, []
    rows: list[tuple] = []
    for batch in batches:
        for found, digest, words in zip(*(c.to_pylist() for c in batch.columns)):
            if steps and (found != conv or len(steps) == BLOCK):
                rows.append((conv, start, above, found != conv, steps))
                start, above, steps = start + len(steps), node, []
            if found != conv:
                conv, start, above, node = found, 0, ROOT, ROOT
            node = hashlib.sha256(f"{node}{digest}".encode()).hexdigest()[:32]
            steps.append({"node": node, "words": words})
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _BLOCKS)], schema=_BLOCKS)
            rows.clear()
    if steps:
        rows.append((conv, start, above, True, steps))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _BLOCKS)], schema=_BLOCKS)


def _turns(blocks: DataFrame) -> DataFrame:
    """A row for each turn of ``blocks``: ``node``, its ``parent``, ``depth`` and ``words``."""
    return blocks.select("*", F.posexplode("steps").alias("at", "step")).select(
        *[c for c in blocks.columns if c not in ("start", "above", "steps", "last")],
        F.col("step.node").alias("node"),
        F.when(F.col("at") == 0, F.col("above")).otherwise(F.get("steps", F.col("at") - 1)["node"]).alias("parent"),
        (F.col("start") + F.col("at") + 1).alias("depth"),
        F.col("step.words").alias("words"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` every
    ``conv_id``, also those without turns.

    Nodes: node, conv_id (smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes in the subtree), saved_tokens (words that are stored
    once instead of for each member, over the subtree).  Ends: conv_id, node.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"),
                F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
        .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    )
    blocks = scratch.table(digests.select("conv_id", "digest", "words").mapInArrow(_chain, _BLOCKS_DDL), "blocks")
    known = scratch.table(conversations.select("conv_id").where("conv_id is not null").distinct(), "conversations")
    first, total = known.agg(F.min("conv_id"), F.count("*")).first()

    # Blocks first; then turns, where a block is not the only one that continues its parent.
    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    grouped = scratch.table(blocks.groupBy("start", "above", "steps").agg(*members), "grouped")
    spark = turns.sparkSession
    whole = grouped.select(F.element_at("steps", -1)["node"].alias("above"), F.col("n_convs").alias("n_above"))
    whole = whole.groupBy("above").agg(F.sum("n_above").alias("n_above"))
    whole = whole.union(spark.createDataFrame([(ROOT, total)], whole.schema))
    grouped = grouped.join(whole, "above")
    alone = F.col("n_convs") == F.col("n_above")
    columns = ["node", "parent", "depth", "words", "conv_id", "n_convs"]
    diverging = _turns(grouped.where(~alone).drop("n_above")).groupBy("node", "parent", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )
    root = spark.createDataFrame(
        [(ROOT, None, 0, 0, first, total)] if total else [],
        "node string, parent string, depth long, words long, conv_id long, n_convs long",
    )
    nodes = scratch.table(
        _turns(grouped.where(alone).drop("n_above")).select(*columns).union(diverging.select(*columns)).union(root), "nodes"
    )

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.where("n_convs > 1").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved = (F.col("n_convs") - 1) * F.col("words")
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    nodes = scratch.table(
        nodes.join(children, "node", "left").join(parents, "parent", "left")
        .withColumns({
            # A parent with one member has that of its only child.
            "parent_conv_id": F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")),
            "n_children": F.coalesce("n_children", F.lit(0)),
        })
        .withColumns({
            "own_saved": F.sum(saved).over(deeper),
            "own_leaves": F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).over(deeper),
        }),
        "linked",
    )
    # What each conversation's own run of nodes adds to the nodes above it.
    runs = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max("own_saved").alias("saved"), F.max("own_leaves").alias("leaves")
    ).where("top > 0 and (saved > 0 or leaves > 0)")
    above = _turns(blocks.join(runs, "conv_id").where("start < top - 1")).where("depth < top").select("node", "saved", "leaves")
    added = above.union(runs.select(F.lit(ROOT), "saved", "leaves")).groupBy("node").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")
    )
    found = nodes.join(added, "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("own_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"),
    )
    ends = blocks.where("last").select("conv_id", F.element_at("steps", -1)["node"].alias("node"))
    turnless = known.join(ends, "conv_id", "left_anti").select("conv_id", F.lit(ROOT).alias("node"))
    return found, ends.union(turnless)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for found, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if found != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = found, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "sha256"])


def member_digests(ends: DataFrame) -> DataFrame:
    """For each ``node`` the SHA-256 of its conversations' ids, ascending and comma-joined.

    Ids are joined in ranges first, so that only finished pieces of text reach the task that
    digests a node, one after the other.
    """
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return ordered.mapInArrow(_digest_ids, "node string, sha256 string")
