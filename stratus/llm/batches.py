"""How many rows Spark hands to Python at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
MOST = 1000


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to ``MOST`` rows, so that long texts fit in memory."""
    if not 0 < int(spark.conf.get(ROWS)) <= MOST:
        spark.conf.set(ROWS, MOST)
