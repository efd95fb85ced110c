"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import Scratch


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for each node of ``links``.

    ``links`` has the columns ``a`` and ``b``.  Every node first joins its smallest neighbour, which
    leaves few links of a dense group.  Over those, every node takes the smallest label among its
    neighbours, then its label's label, so that long chains shorten by half each time.
    Labels are written to the shared folder after every step; none reach the driver.
    """
    scratch = Scratch(links.sparkSession, "components")
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b")
    joined = scratch.table(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("nearest")), "joined"
    )
    one, other = (joined.select(F.col("node").alias(c), F.col("nearest").alias(f"of_{c}")) for c in "ab")
    left = links.select("a", "b").join(one, "a").join(other, "b").where("of_a <> of_b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    edges = scratch.table(left.union(left.select("b", "a")).distinct(), "edges")
    labels = scratch.table(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        .select("node", F.least("node", "b").alias("component")), "labels-0",
    )
    step, changed = 0, True
    while changed:
        step += 1
        near = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moved = scratch.table(
            lower.join(jump, "label").select("node", "old", F.least("label", "next").alias("component")), f"labels-{step}"
        )
        changed = not moved.where("old <> component").isEmpty()
        labels = moved.select("node", "component")
    scratch.keep_only("joined", f"labels-{step}")
    return joined.join(labels.withColumnRenamed("node", "nearest"), "nearest", "left").select(
        "node", F.coalesce("component", "nearest").alias("component")
    )
