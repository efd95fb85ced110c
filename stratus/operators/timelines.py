"""Analyses that depend on the order of observations or polls.

An order over all rows, or over those of a busy city, would sort a large share of the data
in one task.  Rows are cut into ranges of about equal size instead (:func:`in_ranges`).  Each
range is worked on by itself, and what one range hands to the next is taken from a table
with one row per range and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.payload import seconds_between
from stratus.operators.responses import INSERTED
from stratus.session import materialize

RANGE = "_range"


def in_ranges(rows: DataFrame, order: str, path: str) -> DataFrame:
    """``rows``, written to ``path``, with the number of the range of ``order`` they lie in.

    Equal values share a range, and every value of a range lies below those of the next.
    """
    return materialize(rows.repartitionByRange(order).withColumn(RANGE, F.spark_partition_id()), path)


def before(ranged: DataFrame, keys: list[str], order: str, value: Column, combine: str, name: str) -> DataFrame:
    """``ranged`` with the ``max`` or ``sum`` of ``value`` over all earlier rows with equal keys.

    ``order`` is the unique column that :func:`in_ranges` used.  The result is NULL where no
    earlier row has a value.
    """
    aggregate = {"max": F.max, "sum": F.sum}[combine]
    earlier_ranges = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    handed = ranged.groupBy(RANGE, *keys).agg(aggregate(value).alias("_value")).select(
        F.col(RANGE).alias("_to"), *[F.col(k).alias(f"_{k}") for k in keys],
        aggregate("_value").over(earlier_ranges).alias("_handed"),
    )
    same = F.col(RANGE) == F.col("_to")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    earlier_rows = Window.partitionBy(RANGE, *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    both = F.array_compact(F.array("_own", "_handed"))
    total = F.array_max(both) if combine == "max" else F.when(
        F.size(both) > 0, F.coalesce("_own", F.lit(0)) + F.coalesce("_handed", F.lit(0))
    )
    return (
        ranged.withColumn("_own", aggregate(value).over(earlier_rows)).join(handed, same)
        .withColumn(name, total).drop("_own", "_handed", "_to", *[f"_{k}" for k in keys])
    )


def late_records(records: DataFrame, path: str) -> DataFrame:
    """Records that arrived after a record with a later observation time.

    They arrive in ``record_id`` order.  Records without a time are left out; repeated ones
    count like others.  ``path`` takes the ids and times while the job runs.
    Columns: record_id, city_id, recorded_at, latest_before, seconds_late, city_seconds_late
    (against the record's own city; NULL if it is not late there).
    """
    timed = records.select("record_id", "city_id", "recorded_at").where("recorded_at is not null")
    ranged = in_ranges(timed, "record_id", path)
    latest = before(ranged, [], "record_id", F.col("recorded_at"), "max", "latest_before")
    latest = before(latest, ["city_id"], "record_id", F.col("recorded_at"), "max", "_city_latest")
    late_in_city = F.col("city_id").isNotNull() & (F.col("_city_latest") > F.col("recorded_at"))
    return latest.where("latest_before > recorded_at").select(
        "record_id", "city_id", "recorded_at", "latest_before",
        seconds_between("recorded_at", "latest_before").alias("seconds_late"),
        F.when(late_in_city, seconds_between("recorded_at", "_city_latest")).alias("city_seconds_late"),
    )


def poll_outages(classified: DataFrame, path: str) -> DataFrame:
    """Unbroken runs of polls of one key that brought nothing storable.

    ``path`` takes the outcomes while the job runs.
    Columns: request_key, first_seq, last_seq, poll_count, started_at, recovered_at (landing
    time of the key's next valid response; NULL if there is none yet).
    """
    polls = classified.select("seq", "request_key", "fetched_at", (F.col("outcome") == INSERTED).alias("valid"))
    ranged = in_ranges(polls.dropDuplicates(["seq"]), "seq", path)
    # A run and the valid response that ends it have equally many valid ones before them.
    numbered = before(ranged, ["request_key"], "seq", F.col("valid").cast("int"), "sum", "run")
    failed = ~F.col("valid")
    return (
        numbered.groupBy("request_key", F.coalesce("run", F.lit(0)).alias("run"))
        .agg(
            F.min(F.when(failed, F.col("seq"))).alias("first_seq"),
            F.max(F.when(failed, F.col("seq"))).alias("last_seq"),
            F.count_if(failed).alias("poll_count"),
            F.min_by("fetched_at", F.when(failed, F.col("seq"))).alias("started_at"),
            F.max(F.when(F.col("valid"), F.col("fetched_at"))).alias("recovered_at"),
        )
        .where("poll_count > 0").drop("run")
    )


def condition_transitions(records: DataFrame, cities: DataFrame, conditions: DataFrame, path: str) -> DataFrame:
    """How often each city's main condition differs from that of the observation before.

    Observations are taken in observation time; of repeated ones the first stored counts.
    NULL is a condition of its own.  ``path`` takes the observations while the job runs.
    Columns: city_id, city_name, country, observation_count, transition_count,
    transition_percentage (of all steps; NULL for a single observation).
    """
    # One number for each main condition, so that facts carry numbers instead of text.
    numbers = conditions.select("condition_id", F.min("condition_id").over(Window.partitionBy("main")).alias("kind"))
    timed = records.select("record_id", "city_id", "condition_id", "recorded_at").where("recorded_at is not null and city_id is not null")
    ranged = in_ranges(timed.join(numbers, "condition_id").drop("condition_id"), "recorded_at", path)

    within = Window.partitionBy(RANGE, "city_id").orderBy("recorded_at", "record_id")
    once = ranged.withColumn("_earlier", F.lag("recorded_at").over(within)).where("_earlier is null or _earlier < recorded_at")
    steps = once.select(
        RANGE, "city_id", "kind", F.lag("kind").over(within).alias("_last"), F.lead("kind").over(within).alias("_next")
    )
    parts = steps.groupBy("city_id", RANGE).agg(
        F.count("*").alias("observations"),
        F.count_if(F.col("_last") != F.col("kind")).alias("changes"),
        F.max(F.when(F.col("_last").isNull(), F.col("kind"))).alias("first"),
        F.max(F.when(F.col("_next").isNull(), F.col("kind"))).alias("last"),
    )
    handed = F.lag("last").over(Window.partitionBy("city_id").orderBy(RANGE))
    totals = parts.withColumn("between", F.when(handed != F.col("first"), 1).otherwise(0)).groupBy("city_id").agg(
        F.sum("observations").alias("observation_count"), F.sum(F.col("changes") + F.col("between")).alias("transition_count")
    )
    return totals.join(cities, "city_id").select(
        "city_id", "city_name", "country", "observation_count", "transition_count",
        F.when(F.col("observation_count") > 1, 100.0 * F.col("transition_count") / (F.col("observation_count") - 1))
        .alias("transition_percentage"),
    )


def year_over_year(records: DataFrame) -> DataFrame:
    """Each city's monthly means beside those of the same month a year earlier.

    Columns: city_id, month, record_count, avg_temperature, avg_temperature_year_before,
    avg_humidity, avg_humidity_year_before.
    """
    months = (
        records.where("city_id is not null and recorded_at is not null")
        .groupBy("city_id", F.trunc(F.to_date("recorded_at"), "month").alias("month"))
        .agg(F.count("*").alias("record_count"), F.avg("temperature").alias("avg_temperature"), F.avg("humidity").alias("avg_humidity"))
    )
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("city_id").orderBy(number).rangeBetween(-12, -12)
    return months.select(
        "city_id", "month", "record_count",
        "avg_temperature", F.max("avg_temperature").over(year_before).alias("avg_temperature_year_before"),
        "avg_humidity", F.max("avg_humidity").over(year_before).alias("avg_humidity_year_before"),
    )
