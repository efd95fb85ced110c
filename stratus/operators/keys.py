"""Dense, gap-free surrogate keys in arrival order, computed without a single-task sort.

Auto-increment keys depend on insertion order.  A DataFrame has no order, so the
caller names a unique ordering column (the request sequence).  A global
``row_number()`` would pull every row into one task, and
``monotonically_increasing_id`` depends on partitioning; instead rows are cut into
contiguous ranges of the ordering column, each range is numbered on its own, and
a running total over the per-range counts (one row per range, at most
``MAX_BUCKETS`` rows, so it is safe to broadcast) shifts each range into place.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 16


def max_key(df: DataFrame, column: str) -> int:
    """The largest value of an integer key column, 0 when the table is empty."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def _in_buckets(df: DataFrame, order_col: str, buckets: int) -> DataFrame:
    """``df`` with the ``_bucket`` of each row: contiguous ranges with about equally many rows.

    Borders are approximate quantiles, so a few outlying keys do not crowd the others into
    one range.  Any borders number correctly, since each bucket's offset is the count of the
    buckets before it; that keys become doubles here only rounds the borders.
    """
    if buckets == 1:
        return df.withColumn("_bucket", F.lit(0.0))
    key = df.select(F.col(order_col).cast("double").alias("_key"))
    borders = key.approxQuantile("_key", [i / buckets for i in range(1, buckets)], 1 / (4 * buckets))
    cut = Bucketizer(splits=[-math.inf, *sorted(set(borders)), math.inf], inputCol="_key", outputCol="_bucket")
    return cut.transform(df.withColumn("_key", F.col(order_col).cast("double"))).drop("_key")


def assign_dense_ids(
    df: DataFrame,
    order_col: str,
    id_col: str,
    start: int = 0,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + the 1-based rank of ``order_col``.

    ``order_col`` must be non-null and unique in ``df``.  The result does not depend
    on how ``df`` is partitioned.  ``df`` is read several times (count, borders, numbering), so
    pass a materialised frame when it is expensive to compute.
    """
    n = df.count()
    if not n:
        return df.withColumn(id_col, F.lit(None).cast("bigint"))
    keyed = _in_buckets(df, order_col, max(1, min(MAX_BUCKETS, math.ceil(n / ROWS_PER_BUCKET))))
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_bucket").orderBy(order_col)
    return (
        keyed.join(F.broadcast(offsets), "_bucket")
        .withColumn(
            id_col,
            (F.lit(start) + F.col("_offset") + F.row_number().over(within)).cast("bigint"),
        )
        .drop("_bucket", "_offset")
    )
