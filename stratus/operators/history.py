"""Records read with what was valid at their time, and one flat table of all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.timelines import RANGE, before, in_ranges


def city_versions(cities: DataFrame, observations: DataFrame, path: str) -> DataFrame:
    """Every name and country a city has had, with the time from and until which it was valid.

    The stored city comes first, then its observations in observation time; of equal times the
    last request counts.  ``path`` takes the observed names while the job runs.
    Columns: city_id, version, city_name, country, valid_from, valid_to (NULL: open).
    """
    ranged = in_ranges(observations.select("city_id", "recorded_at", "seq", "city_name", "country"), "recorded_at", path)
    within = Window.partitionBy(RANGE, "city_id").orderBy("recorded_at", "seq")
    same = lambda w: F.lag("city_name").over(w).eqNullSafe(F.col("city_name")) & F.lag("country").over(w).eqNullSafe(F.col("country"))
    # Only changes leave a range, with the first observation of each city in it.
    changes = (
        ranged.withColumn("_next", F.lead("recorded_at").over(within)).where("_next is null or _next > recorded_at")
        .withColumns({"_same": same(within), "_number": F.row_number().over(within)})
        .where("_number = 1 or not _same").select("city_id", "city_name", "country", F.col("recorded_at").alias("valid_from"))
    )
    stored = cities.select("city_id", "city_name", "country", F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    in_time = Window.partitionBy("city_id").orderBy(F.col("valid_from").asc_nulls_first())
    return (
        stored.union(changes).withColumns({"_same": same(in_time), "_number": F.row_number().over(in_time)})
        .where("_number = 1 or not _same").select(
            "city_id", F.row_number().over(in_time).cast("long").alias("version"), "city_name", "country",
            "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"),
        )
    )


def version_of_records(records: DataFrame, versions: DataFrame, path: str) -> DataFrame:
    """Each record's ``record_id``, ``city_id``, ``recorded_at`` and the ``version`` valid then.

    Versions and records are put in one order of time and cut into ranges, so a busy city is
    shared by many tasks.  A record without city or time has no version.
    """
    starts = versions.select(
        "city_id", F.struct(F.col("valid_from").alias("at"), F.lit(0).cast("long").alias("row")).alias("when"), "version",
    ).withColumns({"record_id": F.lit(None).cast("long"), "recorded_at": F.lit(None).cast("timestamp_ntz"), "is_record": F.lit(False)})
    timed = records.where("city_id is not null and recorded_at is not null")
    # Row numbers above those of versions put a record after the version that starts with it.
    events = starts.unionByName(timed.select(
        "city_id", F.struct(F.col("recorded_at").alias("at"), F.lit(1).cast("long").alias("row")).alias("when"),
        F.lit(None).cast("long").alias("version"), "record_id", "recorded_at", F.lit(True).alias("is_record"),
    ))
    known = before(in_ranges(events, "when", path), ["city_id"], "when", F.col("version"), "max", "valid")
    dated = known.where("is_record").select("record_id", "city_id", "recorded_at", F.col("valid").alias("version"))
    rest = records.where("city_id is null or recorded_at is null")
    return dated.union(rest.select("record_id", "city_id", "recorded_at", F.lit(None).cast("long")))


def flat_records(records: DataFrame, cities: DataFrame, conditions: DataFrame, wind: DataFrame) -> DataFrame:
    """All observations with their city, condition and wind; none is lost or repeated.

    Of several wind rows that with the highest ``wind_id`` counts.
    """
    gusts = wind.where("record_id is not null").groupBy("record_id").agg(
        F.max_by("wind_speed", "wind_id").alias("wind_speed"), F.max_by("wind_deg", "wind_id").alias("wind_deg")
    )
    joined = records.join(gusts, "record_id", "left").join(conditions, "condition_id", "left").join(cities, "city_id", "left")
    return joined.select(
        "record_id", "recorded_at", "city_id", "city_name", "country", "main", "description", "temperature", "feels_like",
        "temp_min", "temp_max", "pressure", "humidity", "visibility", "wind_speed", "wind_deg",
    )
