"""Cities that have stopped reporting, kept current while polls land.

The stream keeps the first and last valid response of each city and day, and the last
response of any kind as its clock.  A silence shows as soon as the clock has moved on far
enough, and closes when the city returns; responses that land late correct it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.responses import INSERTED, classify
from stratus.streaming.monitors import StreamPaths, run_merging
from stratus.streaming.versioned import VersionedTable

#: Days without a valid response after which a city counts as silent.
SILENT_DAYS = 7

CITY_DAYS = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("first_at", T.TimestampNTZType()),
    T.StructField("last_at", T.TimestampNTZType()),
])


def city_days_table(spark: SparkSession, paths: StreamPaths) -> VersionedTable:
    """First and last valid response per city and landing day; without a city, of any response."""
    return VersionedTable(spark, paths.output, CITY_DAYS, ["city_id", "day"],
                          [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")], partition_by="day")


def silence_stream(spark: SparkSession, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table of :func:`silent_cities` current."""
    def days(responses: DataFrame) -> DataFrame:
        landed = classify(responses).select(
            F.explode(F.array(F.lit(None).cast("long"), F.when(F.col("outcome") == INSERTED, F.col("city_id")))).alias("city_id"),
            "fetched_at",
        )
        return landed.groupBy("city_id", F.to_date("fetched_at").alias("day")).agg(
            F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at")
        )

    return run_merging(spark, city_days_table(spark, paths), days, paths, trigger)


def silent_cities(table: VersionedTable, days: int = SILENT_DAYS) -> DataFrame:
    """Every stretch of more than ``days`` days without a valid response of a city.

    Columns: city_id, silent_since, resumed_at (NULL while the silence lasts).
    """
    seen = table.current()
    clock = seen.agg(F.max("last_at").alias("clock"))
    in_time = Window.partitionBy("city_id").orderBy("day")
    gaps = seen.where("city_id is not null").select(
        "city_id", F.col("last_at").alias("silent_since"), F.lead("first_at").over(in_time).alias("resumed_at")
    )
    until = F.coalesce("resumed_at", "clock")
    return gaps.join(F.broadcast(clock)).where(until > F.col("silent_since") + F.make_dt_interval(F.lit(days))).drop("clock")
