"""A stored table of each city's days, kept right while observations arrive, however late.

It holds counts, sums and extremes, which merge, so a late observation corrects its day
without reading that day's records again.  Only the days that gained observations are
written anew; they become visible together, and a response is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators.responses import INSERTED, classify
from stratus.streaming.versioned import VersionedTable

DAILY = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("observations", T.LongType()),
    T.StructField("min_temperature", T.DoubleType()),
    T.StructField("max_temperature", T.DoubleType()),
    T.StructField("temperature_sum", T.DoubleType()),
    T.StructField("temperatures", T.LongType()),
    T.StructField("humidity_sum", T.LongType()),
    T.StructField("humidities", T.LongType()),
])
_MERGED = {"min_temperature": F.min, "max_temperature": F.max}


def daily_summaries(observations: DataFrame) -> DataFrame:
    """One row of :data:`DAILY` per city and UTC day; rows without either are left out."""
    return observations.where("city_id is not null and recorded_at is not null").groupBy(
        "city_id", F.to_date("recorded_at").alias("day")
    ).agg(
        F.count("*").alias("observations"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        F.sum("temperature").alias("temperature_sum"), F.count("temperature").alias("temperatures"),
        F.sum("humidity").alias("humidity_sum"), F.count("humidity").alias("humidities"),
    )


class DailyRollups:
    """The stored daily table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        merged = [_MERGED.get(c, F.sum)(c).alias(c) for c in DAILY.names[2:]]
        self.table = VersionedTable(spark, root, DAILY, ["city_id", "day"], merged, partition_by="day")

    def load(self, records: DataFrame) -> None:
        """Summarise all stored records, once; loading again changes nothing."""
        self.table.add(daily_summaries(records), "stored-records")

    def refresh(self, responses: DataFrame, batch: str) -> DataFrame:
        """Apply the valid ones among landed responses, and return the city days they changed.

        A rerun under the same ``batch``, and responses that were applied before, change nothing.
        Columns: city_id, day, old_count, observation_count, min_temperature, max_temperature,
        avg_temperature, avg_humidity (over all observations of the day, old and new).
        """
        def gained(new: DataFrame) -> DataFrame:
            return daily_summaries(classify(new).where(F.col("outcome") == INSERTED))

        added = self.table.merge(responses, batch, gained)
        if added is None:
            added = self.table.current().limit(0)
        keys = added.select("city_id", "day", F.col("observations").alias("added"))
        return self.table.current().join(keys, ["city_id", "day"]).select(
            "city_id", "day",
            (F.col("observations") - F.col("added")).alias("old_count"),
            F.col("observations").alias("observation_count"),
            "min_temperature", "max_temperature",
            F.try_divide("temperature_sum", "temperatures").alias("avg_temperature"),
            F.try_divide("humidity_sum", "humidities").alias("avg_humidity"),
        )
