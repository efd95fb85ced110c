"""Ready-to-run jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler or notebook calls.  Each reads the tables
it needs from ``tables_dir`` (``<tables_dir>/<name>.parquet``, never modified),
runs one operator and returns a lazy DataFrame.  Jobs that write (quarantine,
new table versions, CSV exports) put their output in a fresh run folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import analytics as A
from stratus.operators import dimensions as D
from stratus.operators import history as H
from stratus.operators import lookups as L
from stratus.operators import places
from stratus.operators import quality as Q
from stratus.operators import responses as R
from stratus.operators import timelines as TL
from stratus.operators.keys import assign_dense_ids, max_key
from stratus.plans import forecast as FC
from stratus.plans import percentiles as P
from stratus.plans.ingest import IGNORE, UPSERT, backfill_by_day as _backfill, import_records, ingest_batch
from stratus.plans.rollups import DailyRollups
from stratus.plans.store import WeatherStore
from stratus.plans.views import files_as_relations, register_analysis_views as _register_views
from stratus.schemas import (
    CITY_COLUMNS,
    CONDITION_COLUMNS,
    INGESTED,
    INGESTED_COLUMNS,
    RECORD_COLUMNS,
    STORED_TABLES,
    WEATHER_RECORDS,
)
from stratus.session import materialize, new_run_dir
from stratus.sources.csv_io import (
    export_csv,
    import_csv,
    load_hosted_records_csv,
    transfer_tables,
)
from stratus.sources.tables import read_table, table_path
from stratus.streaming import monitors as S
from stratus.streaming import silences


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _stored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in STORED_TABLES}


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write a result table and return it read back."""
    return materialize(df, path)


# --- analyses --------------------------------------------------------------------

def monitored_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monitored_cities(*_t(spark, tables_dir, "weather_records", "cities"))


def approx_monitored_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_monitored_cities(*_t(spark, tables_dir, "weather_records", "cities"))


def temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.temperature_extremes(*_t(spark, tables_dir, "weather_records"))


def condition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.condition_summary(*_t(spark, tables_dir, "weather_records", "weather_conditions"))


def most_common_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.most_common_condition(
        *_t(spark, tables_dir, "weather_records", "cities", "weather_conditions")
    )


def temperature_humidity_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.temperature_humidity_correlation(*_t(spark, tables_dir, "weather_records"))


def temperature_humidity_correlation_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.temperature_humidity_correlation_reference(*_t(spark, tables_dir, "weather_records"))


def weather_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weather_stability(
        *_t(spark, tables_dir, "weather_records", "cities", "weather_conditions")
    )


def avg_wind_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.avg_wind_by_country(*_t(spark, tables_dir, "wind_data", "weather_records", "cities"))


def windiest_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.windiest_cities(*_t(spark, tables_dir, "wind_data", "weather_records", "cities"))


def latest_city_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.latest_city_weather(
        *_t(spark, tables_dir, "weather_records", "cities", "weather_conditions", "wind_data")
    )


def condition_frequency_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.frequency_share(read_table(spark, tables_dir, "weather_records"), "condition_id")


def country_frequency_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.frequency_share(read_table(spark, tables_dir, "cities"), "country")


def daily_city_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_city_weather(*_t(spark, tables_dir, "weather_records", "cities"))


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.temperature_anomalies(*_t(spark, tables_dir, "weather_records", "cities"))


def register_analysis_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _register_views(spark, files_as_relations(tables_dir))


# --- landed responses --------------------------------------------------------------

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def _valid_observations(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """Valid observations of the landed responses, written once and read back, for
    operators that read them more than once."""
    obs = R.parse_observations(_responses(spark, tables_dir))
    return materialize(obs, f"{new_run_dir(spark, label)}/observations.parquet")


def landed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.landed_responses(_responses(spark, tables_dir))


def failed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.failed_responses(_responses(spark, tables_dir))


def parse_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_observations(_responses(spark, tables_dir))


def rejected_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected bodies, written to a quarantine folder and read back."""
    rejected = R.rejected_payloads(_responses(spark, tables_dir))
    return _written(rejected, f"{new_run_dir(spark, 'quarantine')}/rejected_payloads.parquet")


def observation_time_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.observation_time_text(R.parse_observations(_responses(spark, tables_dir)))


def observation_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.observation_lag(R.classify(_responses(spark, tables_dir)))


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.ingest_report(R.classify(_responses(spark, tables_dir)))


def poll_target_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets = read_table(spark, tables_dir, "poll_targets")
    return R.poll_target_coverage(targets, R.classify(_responses(spark, tables_dir)))


# --- name lookups -------------------------------------------------------------------

def _lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lookup_responses")


def resolve_city_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.resolve_city_ids(_lookups(spark, tables_dir))


def unresolved_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.unresolved_city_names(_lookups(spark, tables_dir))


def city_id_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved id list; unresolved names and their answers go to a report folder."""
    lookups = _lookups(spark, tables_dir)
    run = new_run_dir(spark, "city-id-resolution")
    L.unresolved_city_names(lookups).write.parquet(f"{run}/unresolved.parquet")
    return L.city_id_list(L.resolve_city_ids(lookups))


def city_id_list_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.city_id_list_by_country(_lookups(spark, tables_dir))


# --- dimensions -----------------------------------------------------------------------

def upsert_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = R.parse_observations(_responses(spark, tables_dir))
    merged = D.upsert_cities(read_table(spark, tables_dir, "cities"), obs)
    return _written(merged.select(*CITY_COLUMNS), f"{new_run_dir(spark, 'cities')}/cities.parquet")


def insert_ignore_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = R.parse_observations(_responses(spark, tables_dir))
    merged = D.insert_ignore_cities(read_table(spark, tables_dir, "cities"), obs)
    return _written(merged.select(*CITY_COLUMNS), f"{new_run_dir(spark, 'cities')}/cities.parquet")


def city_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = R.parse_observations(_responses(spark, tables_dir))
    return D.city_attribute_changes(read_table(spark, tables_dir, "cities"), obs)


def get_or_create_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = _valid_observations(spark, tables_dir, "conditions")
    conditions = D.get_or_create_conditions(read_table(spark, tables_dir, "weather_conditions"), obs)
    return _written(
        conditions.select(*CONDITION_COLUMNS),
        f"{new_run_dir(spark, 'conditions')}/weather_conditions.parquet",
    )


def lookup_condition_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = R.parse_observations(_responses(spark, tables_dir))
    conditions = read_table(spark, tables_dir, "weather_conditions")
    return D.lookup_condition_ids(obs, conditions).select("seq", "condition_id")


def consolidate_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated condition table; records are repointed and both tables rewritten."""
    conditions, records = _t(spark, tables_dir, "weather_conditions", "weather_records")
    run = new_run_dir(spark, "consolidate-conditions")
    survivors = _written(D.consolidate_conditions(conditions), f"{run}/weather_conditions.parquet")
    D.repoint_condition_ids(records, conditions).select(*RECORD_COLUMNS).write.parquet(
        f"{run}/weather_records.parquet"
    )
    return survivors


# --- facts --------------------------------------------------------------------------

def assign_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = _valid_observations(spark, tables_dir, "record-ids")
    start = max_key(read_table(spark, tables_dir, "weather_records"), "record_id")
    return assign_dense_ids(obs.select("seq"), "seq", "record_id", start=start)


def _ingest(spark: SparkSession, tables_dir: str, label: str, **kw):
    store = WeatherStore(spark, new_run_dir(spark, label), base=tables_dir)
    result = ingest_batch(store, _responses(spark, tables_dir), "batch-1", **kw)
    return store, result


def append_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table after appending one record per valid response."""
    store, _ = _ingest(spark, tables_dir, "append-records")
    return store.table("weather_records")


def append_records_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records a deduplicating append adds (new rows only)."""
    _, result = _ingest(spark, tables_dir, "append-records-dedupe", dedupe=True)
    return result.output("weather_records")


def append_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wind rows an append adds, one per new record."""
    _, result = _ingest(spark, tables_dir, "append-wind")
    return result.output("wind_data")


def hosted_collector_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New records with their wind rows after a last-write-wins ingest."""
    _, result = _ingest(spark, tables_dir, "hosted-ingest", city_policy=UPSERT)
    return result.output("ingested").select(*INGESTED_COLUMNS)


def local_collector_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city table after a first-write-wins ingest."""
    store, _ = _ingest(spark, tables_dir, "local-ingest", city_policy=IGNORE)
    return store.table("cities")


def backfill_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New records with their wind rows after ingesting the backlog day by day."""
    store = WeatherStore(spark, new_run_dir(spark, "backfill"), base=tables_dir)
    results = _backfill(store, _responses(spark, tables_dir))
    ingested = store.outputs("ingested", [r.batch_id for r in results])
    if ingested is None:
        return spark.createDataFrame([], INGESTED)
    return ingested.select(*INGESTED_COLUMNS)


# --- quality --------------------------------------------------------------------------

def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_primary_keys(_stored(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_foreign_keys(_stored(spark, tables_dir))


def conform_cities_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.conform_schema(read_table(spark, tables_dir, "cities"), "cities", "city_id")


def conform_conditions_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.conform_schema(
        read_table(spark, tables_dir, "weather_conditions"), "weather_conditions", "condition_id"
    )


def table_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.table_quality_audit(_stored(spark, tables_dir))


def repeated_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_observations(read_table(spark, tables_dir, "weather_records"))


def dedupe_weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records; the observation and wind tables are rewritten without the copies."""
    records, wind = _t(spark, tables_dir, "weather_records", "wind_data")
    run = new_run_dir(spark, "dedupe-records")
    kept = _written(Q.dedupe_weather_records(records), f"{run}/weather_records.parquet")
    Q.wind_of_kept_records(wind, records, kept).write.parquet(f"{run}/wind_data.parquet")
    return kept


# --- exchange -------------------------------------------------------------------------

def export_weather_records_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table written as CSV, read back with its declared schema."""
    path = f"{new_run_dir(spark, 'export')}/weather_records"
    export_csv(read_table(spark, tables_dir, "weather_records"), path)
    return import_csv(spark, path, WEATHER_RECORDS)


def hosted_to_local_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "transfer")
    return transfer_tables(spark, _stored(spark, tables_dir), f"{run}/csv", f"{run}/local")


def import_records_csv_into(store: WeatherStore, csv_path: str) -> DataFrame:
    """Bulk-load a hosted-store CSV export of observations into the stored table, once.

    Returns the loaded rows; importing the same folder again adds nothing."""
    name = f"import-{sha256(csv_path.encode()).hexdigest()[:16]}"
    return import_records(store, load_hosted_records_csv(store.spark, csv_path), name).output("weather_records")


# --- rollups and timelines -----------------------------------------------------------------

def refresh_daily_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city days that the landed responses changed in the stored daily table."""
    rollups = DailyRollups(spark, f"{new_run_dir(spark, 'rollups')}/daily")
    rollups.load(read_table(spark, tables_dir, "weather_records"))
    return rollups.refresh(_responses(spark, tables_dir), "api_responses")


def late_record_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.late_records(read_table(spark, tables_dir, "weather_records"), new_run_dir(spark, "late-records"))


def poll_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.poll_outages(R.classify(_responses(spark, tables_dir)), new_run_dir(spark, "poll-outages"))


def condition_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _t(spark, tables_dir, "weather_records", "cities", "weather_conditions")
    return TL.condition_transitions(*tables, new_run_dir(spark, "transitions"))


def year_over_year_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.year_over_year(read_table(spark, tables_dir, "weather_records"))


def city_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each city with their records; each record is written with what was valid then."""
    cities, records = _t(spark, tables_dir, "cities", "weather_records")
    run = new_run_dir(spark, "city-history")
    obs = R.parse_observations(_responses(spark, tables_dir))
    versions = _written(H.city_versions(cities, obs, f"{run}/observed"), f"{run}/versions")
    dated = H.version_of_records(records, versions, f"{run}/events")
    dated = _written(
        dated.join(versions.select("city_id", "version", "city_name", "country"), ["city_id", "version"], "left"), f"{run}/records"
    )
    counts = dated.where("version is not null").groupBy("city_id", "version").agg(F.count("*").alias("record_count"))
    return versions.join(counts, ["city_id", "version"], "left").withColumn("record_count", F.coalesce("record_count", F.lit(0)))


def flat_weather_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _t(spark, tables_dir, "weather_records", "cities", "weather_conditions", "wind_data")
    return _written(H.flat_records(*tables), f"{new_run_dir(spark, 'flat-weather')}/flat_weather.parquet")


def temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly percentiles per country, from monthly summaries that are written first."""
    summaries = P.monthly_summaries(*_t(spark, tables_dir, "weather_records", "cities"))
    return P.yearly_percentiles(_written(summaries, f"{new_run_dir(spark, 'percentiles')}/monthly.parquet"))


def forecast_city_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts for the polls after all stored records, beside what was then measured.

    The model, the forecasts and their mean error beside a plain guess's (``errors``) are
    written to the run's folder."""
    records, cities, later = _t(spark, tables_dir, "weather_records", "cities", "later_responses")
    run = new_run_dir(spark, "forecast")
    FC.train(records, cities, f"{run}/trained")
    newest = records.agg(F.max("recorded_at").alias("newest"))
    polls = R.parse_observations(later).join(F.broadcast(newest), F.col("recorded_at") > F.col("newest")).select(
        "seq", "city_id", F.col("recorded_at").alias("observed_at"), "latitude", "longitude", F.col("temperature").alias("actual_temperature")
    )
    forecasts = _written(FC.forecast(polls, f"{run}/trained").select(
        "seq", "city_id", "observed_at", "forecast_temperature", "actual_temperature"
    ), f"{run}/forecasts")
    FC.errors(forecasts, records).write.parquet(f"{run}/errors")
    return forecasts


def nearby_city_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.nearby_city_check(*_t(spark, tables_dir, "weather_records", "cities"))


def suggest_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.suggest_city_names(*_t(spark, tables_dir, "typed_lookups", "cities"))


# --- streams over the landed responses -------------------------------------------------

def _stream_paths(spark: SparkSession, tables_dir: str, label: str) -> S.StreamPaths:
    run = new_run_dir(spark, label)
    return S.StreamPaths(
        landing=table_path(tables_dir, "api_responses"),
        checkpoint=f"{run}/checkpoint",
        output=f"{run}/output",
    )


def streaming_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome report a stream over the landed responses has written."""
    paths = _stream_paths(spark, tables_dir, "stream-report")
    S.ingest_report_stream(spark, paths)
    return S.read_report(spark, paths)


def streaming_latest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _stream_paths(spark, tables_dir, "stream-latest-weather")
    S.latest_weather_stream(spark, paths)
    return S.latest_weather_table(spark, paths).current().drop("seq")


def streaming_country_condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _stream_paths(spark, tables_dir, "stream-country-conditions")
    S.country_condition_counts_stream(spark, paths)
    return S.country_condition_table(spark, paths).current()


def streaming_city_peak_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _stream_paths(spark, tables_dir, "stream-peak-wind")
    S.city_peak_wind_stream(spark, paths)
    return S.city_peak_wind_table(spark, paths).current()


def streaming_dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _stream_paths(spark, tables_dir, "stream-first-arrivals")
    S.first_arrivals_stream(spark, paths)
    return S.first_arrivals_table(spark, paths).current().drop("day")


def silent_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences after both landings of responses, the second read by a stream of its own."""
    run = new_run_dir(spark, "silent-cities")
    for landing in ("api_responses", "later_responses"):
        paths = S.StreamPaths(table_path(tables_dir, landing), f"{run}/checkpoint-{landing}", f"{run}/output")
        silences.silence_stream(spark, paths)
    return silences.silent_cities(silences.city_days_table(spark, paths))


def scheduled_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New records with their wind rows after a stream has ingested every landed response."""
    paths = _stream_paths(spark, tables_dir, "stream-ingest")
    store = WeatherStore(spark, paths.output, base=tables_dir)
    S.incremental_ingest_stream(spark, store, paths)
    ingested = store.outputs("ingested")
    if ingested is None:
        return spark.createDataFrame([], INGESTED)
    return ingested.select(*INGESTED_COLUMNS)
