"""Reading the stored and landed tables with their declared schemas.

A table lives at ``<folder>/<name>.parquet``, which may be one Parquet file or a
folder of them.  Reads always pass the declared schema, so a file written by
another tool cannot silently change a type, and Spark never has to infer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.schemas import ALL_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored or landed table, read with its declared schema."""
    return spark.read.schema(ALL_TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]
