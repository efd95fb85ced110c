"""Writing the four stored tables to a relational database over JDBC.

Tables are written parents before children (cities and conditions, then records,
then wind), so a database that enforces foreign keys accepts every batch.  Each
table is written by many tasks in parallel; ``num_partitions`` caps how many
connections the database sees at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratus.schemas import STORED_TABLES


def write_jdbc(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    mode: str = "append",
    num_partitions: int = 8,
    batch_size: int = 10000,
) -> list[str]:
    """Write each stored table in ``tables`` to the table of the same name; returns
    the names in the order written."""
    written = []
    for name, schema in STORED_TABLES.items():
        if name not in tables:
            continue
        df = tables[name].select(*[f.name for f in schema.fields])
        (
            df.coalesce(num_partitions)
            .write.option("batchsize", str(batch_size))
            .option("numPartitions", str(num_partitions))
            .jdbc(url, name, mode=mode, properties=properties)
        )
        written.append(name)
    return written
