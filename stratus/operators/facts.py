"""Building new observation records and wind rows from valid observations.

Record and wind ids continue the stored sequences in ``seq`` order without gaps;
both come from one ranking.  A record's condition id is the lowest stored id of an
equal triple, or the id the batch created for a new triple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.dimensions import lookup_condition_ids
from stratus.operators.keys import assign_dense_ids
from stratus.schemas import INGESTED_COLUMNS, RECORD_COLUMNS, WIND_COLUMNS


def number_observations(obs: DataFrame, record_start: int, wind_start: int) -> DataFrame:
    """``obs`` with ``record_id`` = record_start + rank by seq, ``wind_id`` likewise."""
    ranked = assign_dense_ids(obs, "seq", "_rank")
    return ranked.withColumns({
        "record_id": F.col("_rank") + F.lit(record_start),
        "wind_id": F.col("_rank") + F.lit(wind_start),
    }).drop("_rank")


def ingested_rows(numbered: DataFrame, conditions: DataFrame) -> DataFrame:
    """Numbered observations as new fact rows: records joined with their wind reading.

    ``conditions`` must already hold every triple of the batch.
    Columns: :data:`stratus.schemas.INGESTED_COLUMNS` plus seq.
    """
    return lookup_condition_ids(numbered, conditions).select("seq", *INGESTED_COLUMNS)


def records_of(ingested: DataFrame) -> DataFrame:
    return ingested.select(*RECORD_COLUMNS)


def wind_of(ingested: DataFrame) -> DataFrame:
    return ingested.select(*WIND_COLUMNS)


def skip_repeated_observations(obs: DataFrame, stored: DataFrame) -> DataFrame:
    """Observations that neither repeat a stored record nor a lower-seq observation
    of the same (city_id, recorded_at).

    Only stored records inside the batch's time span can collide, so the stored
    scan is bounded by the batch's earliest and latest times, which Parquet
    statistics use to skip row groups of older history.
    """
    span = obs.agg(F.min("recorded_at"), F.max("recorded_at")).first()
    first = (
        obs.groupBy("city_id", "recorded_at")
        .agg(F.min_by(F.struct(*obs.columns), F.col("seq")).alias("o"))
        .select("o.*")
    )
    if span[0] is None:
        return first
    lo, hi = (F.lit(v.isoformat(sep=" ")).cast("timestamp_ntz") for v in span)
    near = stored.where(
        F.col("recorded_at").between(lo, hi)
        & F.col("city_id").isNotNull()
    ).select("city_id", "recorded_at")
    return first.join(near, ["city_id", "recorded_at"], "left_anti")
