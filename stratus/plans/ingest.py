"""Batch ingest: landed responses to the four stored tables, report and quarantine.

One batch runs these stages over a single parse of the bodies:

1. classify every landed row (failed / rejected with a reason / inserted) and keep
   one row per ``seq``, dropping requests an earlier committed batch already
   handled (repeated deliveries);
2. write the per-request report and the quarantine of failed and rejected bodies;
3. merge cities (last write wins for the hosted collector, first write wins for
   the local one) and add unseen condition triples;
4. number the new records and wind rows after the stored maxima, in ``seq`` order;
5. write everything into the batch's attempt folder and commit it.

A batch that is already committed is not run again, so rerunning a finished day
or replaying a streaming micro-batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stratus.functions.payload import iso_text, plain_text
from stratus.operators import dimensions as D
from stratus.operators import facts as X
from stratus.operators import responses as R
from stratus.plans.store import DIMENSION_TABLES, WeatherStore
from stratus.plans.views import publish
from stratus.schemas import CITY_COLUMNS, CONDITION_COLUMNS, OBSERVATION_COLUMNS, RECORD_COLUMNS
from stratus.session import materialize
from stratus.sources.tables import table_path

UPSERT, IGNORE = "upsert", "ignore"


@dataclass
class BatchResult:
    batch_id: str
    reran: bool
    store: WeatherStore

    def output(self, name: str) -> DataFrame:
        return self.store.batch_output(self.batch_id, name)


def ingest_batch(
    store: WeatherStore,
    responses: DataFrame,
    batch_id: str,
    city_policy: str = UPSERT,
    dedupe: bool = False,
) -> BatchResult:
    """Ingest one batch of landed responses into ``store``, commit it and refresh the views.

    ``city_policy`` is ``'upsert'`` (latest response replaces every attribute) or
    ``'ignore'`` (a stored city never changes).  With ``dedupe`` an observation
    repeating a stored record or an earlier one of the batch (same city and time)
    is skipped instead of stored again; it still updates its city.
    """
    span = responses.agg(F.min("seq"), F.max("seq")).first()
    result = ingest_classified(store, R.classify(responses), batch_id, city_policy, dedupe, span)
    publish(store)
    return result


def ingest_classified(
    store: WeatherStore,
    classified: DataFrame,
    batch_id: str,
    city_policy: str = UPSERT,
    dedupe: bool = False,
    span: tuple | None = None,
) -> BatchResult:
    """:func:`ingest_batch` for responses that :func:`stratus.operators.responses.classify`
    has already parsed and classified.  ``span`` is their lowest and highest ``seq``; give it
    where finding it from ``classified`` would parse every body once more."""
    if city_policy not in (UPSERT, IGNORE):
        raise ValueError(f"unknown city policy {city_policy!r}")
    store.refresh()
    if store.committed(batch_id) is not None:
        return BatchResult(batch_id, True, store)
    attempt = store.new_attempt(batch_id)

    # 1. One row per seq, minus requests handled by earlier batches.
    span = span or classified.agg(F.min("seq"), F.max("seq")).first()
    classified = classified.dropDuplicates(["seq"])
    if span[0] is not None:
        seen = store.processed_seqs(span[0], span[1])
        if seen is not None:
            classified = classified.join(seen, "seq", "left_anti")
    staged = materialize(classified, f"{attempt}/_classified.parquet")

    # 2. Report and quarantine.
    R.ingest_report(staged).write.parquet(table_path(attempt, "report"))
    R.quarantine(staged).write.parquet(table_path(attempt, "quarantine"))

    # 3. Dimensions.
    obs = valid = staged.where(F.col("outcome") == R.INSERTED).select(*OBSERVATION_COLUMNS)
    if dedupe:
        obs = materialize(
            X.skip_repeated_observations(obs, store.table("weather_records")),
            f"{attempt}/_kept.parquet",
        )
    cities = store.table("cities")
    merged = D.upsert_cities(cities, valid) if city_policy == UPSERT else D.insert_ignore_cities(cities, valid)
    merged.select(*CITY_COLUMNS).write.parquet(table_path(attempt, "cities"))
    conditions = materialize(
        D.get_or_create_conditions(store.table("weather_conditions"), obs).select(*CONDITION_COLUMNS),
        table_path(attempt, "weather_conditions"),
    )

    # 4. Facts.
    keys = store.max_keys()
    numbered = X.number_observations(obs, keys["record_id"], keys["wind_id"])
    ingested = X.ingested_rows(numbered, conditions).withColumns({
        "recorded_at_iso": iso_text("recorded_at"),
        "recorded_at_text": plain_text("recorded_at"),
    })
    ingested = materialize(ingested, table_path(attempt, "ingested"))
    X.records_of(ingested).write.parquet(table_path(attempt, "weather_records"))
    X.wind_of(ingested).write.parquet(table_path(attempt, "wind_data"))

    # 5. Commit.
    new_records = ingested.count()
    max_condition = conditions.agg(F.max("condition_id")).first()[0]
    store.commit(
        batch_id,
        attempt,
        min_seq=span[0],
        max_seq=span[1],
        new_records=new_records,
        max_record_id=keys["record_id"] + new_records,
        max_wind_id=keys["wind_id"] + new_records,
        max_condition_id=max_condition or 0,
    )
    return BatchResult(batch_id, False, store)


def import_records(store: WeatherStore, records: DataFrame, batch_id: str) -> BatchResult:
    """Append finished observation records, ids included, as one committed batch.

    An import that is repeated under its ``batch_id`` adds nothing.
    """
    store.refresh()
    if store.committed(batch_id) is not None:
        return BatchResult(batch_id, True, store)
    attempt, keys = store.new_attempt(batch_id), store.max_keys()
    # Counted as they are written, so the new records are not read again for the commit.
    new = Observation()
    records = records.select(*RECORD_COLUMNS).observe(new, F.count("*").alias("count"), F.max("record_id").alias("last"))
    materialize(records, table_path(attempt, "weather_records"))
    store.table("wind_data").limit(0).write.parquet(table_path(attempt, "wind_data"))
    for name in DIMENSION_TABLES:
        store.table(name).write.parquet(table_path(attempt, name))
    store.commit(
        batch_id, attempt, new_records=new.get["count"], max_record_id=max(keys["record_id"], new.get["last"] or 0),
        max_wind_id=keys["wind_id"], max_condition_id=keys["condition_id"],
    )
    return BatchResult(batch_id, False, store)


LANDING_DAY = "landing_day"


def stage_by_landing_day(responses: DataFrame, path: str) -> DataFrame:
    """Classify a backlog once and write it partitioned by the UTC day of ``fetched_at``.

    Each day's batch then reads only its own partition, instead of every day
    scanning (and parsing) the whole backlog again.
    """
    classified = R.classify(responses).withColumn(LANDING_DAY, F.to_date("fetched_at"))
    classified.write.partitionBy(LANDING_DAY).parquet(path)
    return classified.sparkSession.read.parquet(path)


def landing_days(staged: DataFrame) -> list:
    """The landing days of a staged backlog, ascending."""
    rows = staged.select(LANDING_DAY).distinct().collect()
    return sorted(r[LANDING_DAY] for r in rows if r[LANDING_DAY] is not None)


def backfill_by_day(
    store: WeatherStore,
    responses: DataFrame,
    city_policy: str = UPSERT,
) -> list[BatchResult]:
    """Ingest a backlog one landing day at a time, oldest first.

    Day n reads only what days before it committed; each day is one committed
    batch named ``day=YYYY-MM-DD``.  Requests that a committed batch handled are left
    out, so a rerun changes nothing; what a later backlog adds to a finished day is one
    more batch of that day.  Responses without a landing time belong to no day and are
    not ingested.
    """
    staged = stage_by_landing_day(responses, store.new_attempt("_backlog"))
    store.refresh()
    span = staged.agg(F.min("seq"), F.max("seq")).first()
    seen = None if span[0] is None else store.processed_seqs(span[0], span[1])
    if seen is not None:
        staged = staged.join(seen, "seq", "left_anti")
    results = []
    for day in landing_days(staged):
        day_rows = staged.where(F.col(LANDING_DAY) == F.lit(day)).drop(LANDING_DAY)
        name = f"day={day.isoformat()}"
        earlier = sum(c.batch_id.split("+")[0] == name for c in store.commits())
        results.append(ingest_classified(store, day_rows, f"{name}+{earlier}" if earlier else name, city_policy))
    publish(store)
    return results
