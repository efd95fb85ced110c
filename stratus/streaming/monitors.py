"""Streams over landed responses: outcome report, running aggregates, incremental ingest.

Every stream reads the landing folder with :func:`landing_stream`, keeps its
progress in its own checkpoint folder, and writes to a sink that makes a restart
neither drop nor repeat a row:

* the report and the running aggregates are merged into a :class:`VersionedTable`, which
  also records the requests it has counted;
* the incremental ingest runs the batch ingest on every micro-batch, committed under the
  stream's and the micro-batch's ids, so a replayed micro-batch is skipped.

``trigger`` is a ``DataStreamWriter.trigger`` keyword: ``{"availableNow": True}``
(the default) processes what has landed and stops, as a scheduled run does;
``{"processingTime": "15 minutes"}`` keeps running.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.operators import responses as R
from stratus.plans.ingest import UPSERT, ingest_batch
from stratus.plans.store import WeatherStore
from stratus.streaming.landing import landing_stream
from stratus.streaming.versioned import VersionedTable

DEFAULT_TRIGGER = {"availableNow": True}

REPORT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("day", T.DateType()),
])

LATEST_WEATHER = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("main", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
])

COUNTRY_CONDITION_COUNTS = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("main", T.StringType()),
    T.StructField("observation_count", T.LongType()),
])

CITY_PEAK_WIND = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("max_wind_speed", T.DoubleType()),
    T.StructField("observation_count", T.LongType()),
])

FIRST_ARRIVALS = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("copies", T.LongType()),
    T.StructField("day", T.DateType()),
])


@dataclass
class StreamPaths:
    """Where one stream reads from and keeps its progress and output."""

    landing: str
    checkpoint: str
    output: str
    max_files_per_trigger: int | None = None


def _valid(responses: DataFrame) -> DataFrame:
    return R.classify(responses).where(F.col("outcome") == R.INSERTED)


def _batch_name(spark: SparkSession, batch_id: int) -> str:
    """A name no other stream gives: a replaced checkpoint starts a stream with a new id."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:012d}"


def _run(writer, paths: StreamPaths, trigger: dict | None) -> StreamingQuery:
    query = (
        writer.option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
    if (trigger or DEFAULT_TRIGGER).get("availableNow") or (trigger or {}).get("once"):
        query.awaitTermination()
    return query


def run_merging(spark: SparkSession, table: VersionedTable, result: Callable[[DataFrame], DataFrame],
                paths: StreamPaths, trigger: dict | None) -> StreamingQuery:
    """Merge ``result`` of every micro-batch of landed responses into ``table``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, _batch_name(spark, batch_id), result)

    stream = landing_stream(spark, paths.landing, paths.max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(merge), paths, trigger)


# --- outcome report ---------------------------------------------------------------------

def report_table(spark: SparkSession, paths: StreamPaths) -> VersionedTable:
    return VersionedTable(spark, paths.output, REPORT, ["day", "seq"],
                          [F.first(c).alias(c) for c in REPORT.names if c not in ("day", "seq")],
                          partition_by="day")


def ingest_report_stream(spark: SparkSession, paths: StreamPaths,
                         trigger: dict | None = None) -> StreamingQuery:
    """One outcome line per distinct request, kept by landing day."""
    def lines(responses: DataFrame) -> DataFrame:
        return R.ingest_report_columns(R.classify(responses), F.to_date("fetched_at").alias("day"))

    return run_merging(spark, report_table(spark, paths), lines, paths, trigger)


def read_report(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The committed report."""
    return report_table(spark, paths).current().drop("day")


# --- running aggregates ----------------------------------------------------------------

_NEWEST = ["recorded_at", "seq", "city_name", "wind_speed", "temperature", "humidity", "main"]


def latest_weather_table(spark: SparkSession, paths: StreamPaths) -> VersionedTable:
    order = F.struct("recorded_at", "seq")
    return VersionedTable(spark, paths.output, LATEST_WEATHER, ["city_id"],
                          [F.max_by(c, order).alias(c) for c in _NEWEST])


def latest_weather_stream(spark: SparkSession, paths: StreamPaths,
                          trigger: dict | None = None) -> StreamingQuery:
    """Newest observation per city: the greatest (observation time, seq) wins, so an
    older observation landing late never replaces a newer one."""
    table = latest_weather_table(spark, paths)
    return run_merging(spark, table, lambda r: _valid(r).groupBy("city_id").agg(*table.merged), paths, trigger)


def country_condition_table(spark: SparkSession, paths: StreamPaths) -> VersionedTable:
    return VersionedTable(spark, paths.output, COUNTRY_CONDITION_COUNTS, ["country", "main"],
                          [F.sum("observation_count").alias("observation_count")])


def country_condition_counts_stream(spark: SparkSession, paths: StreamPaths,
                                    trigger: dict | None = None) -> StreamingQuery:
    """Running count of valid requests per (country, main condition)."""
    def counts(responses: DataFrame) -> DataFrame:
        return _valid(responses).groupBy("country", "main").agg(F.count(F.lit(1)).alias("observation_count"))

    return run_merging(spark, country_condition_table(spark, paths), counts, paths, trigger)


def city_peak_wind_table(spark: SparkSession, paths: StreamPaths) -> VersionedTable:
    return VersionedTable(spark, paths.output, CITY_PEAK_WIND, ["city_id"], [
        F.max("max_wind_speed").alias("max_wind_speed"),
        F.sum("observation_count").alias("observation_count"),
    ])


def city_peak_wind_stream(spark: SparkSession, paths: StreamPaths,
                          trigger: dict | None = None) -> StreamingQuery:
    """Running peak wind speed and count of valid requests per city."""
    def peaks(responses: DataFrame) -> DataFrame:
        return _valid(responses).groupBy("city_id").agg(
            F.max("wind_speed").alias("max_wind_speed"),
            F.count(F.lit(1)).alias("observation_count"),
        )

    return run_merging(spark, city_peak_wind_table(spark, paths), peaks, paths, trigger)


def first_arrivals_table(spark: SparkSession, paths: StreamPaths) -> VersionedTable:
    return VersionedTable(spark, paths.output, FIRST_ARRIVALS, ["city_id", "recorded_at", "day"], [
        F.min("first_seq").alias("first_seq"), F.sum("copies").alias("copies"),
    ], partition_by="day")


def first_arrivals_stream(spark: SparkSession, paths: StreamPaths,
                          trigger: dict | None = None) -> StreamingQuery:
    """One row per (city, observation time): first request seq and number of copies.

    The result table is split by observation day, so a micro-batch rewrites only
    the days it touched (late observations touch a few older days).
    """
    def arrivals(responses: DataFrame) -> DataFrame:
        return _valid(responses).groupBy("city_id", "recorded_at").agg(
            F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"),
        ).withColumn("day", F.to_date("recorded_at"))

    return run_merging(spark, first_arrivals_table(spark, paths), arrivals, paths, trigger)


# --- incremental ingest -----------------------------------------------------------------

def incremental_ingest_stream(spark: SparkSession, store: WeatherStore, paths: StreamPaths,
                              trigger: dict | None = None,
                              city_policy: str = UPSERT) -> StreamingQuery:
    """Ingest every micro-batch of landed responses into ``store``.

    Each micro-batch is one committed batch named after stream and micro-batch; one
    replayed after a failure is already committed and skipped, and requests that
    an earlier micro-batch handled (repeated deliveries) are dropped by the ingest.
    """
    stream = landing_stream(spark, paths.landing, paths.max_files_per_trigger)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(store, batch, f"stream-{_batch_name(spark, batch_id)}", city_policy=city_policy)

    return _run(stream.writeStream.foreachBatch(ingest), paths, trigger)
