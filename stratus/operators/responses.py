"""From landed HTTP responses to outcomes and flat observations.

A landed row may be a repeated delivery of an earlier one (same ``seq``, identical
content), so every result keeps one row per ``seq``.  Bodies are parsed where they
lie, without a shuffle; deduplication runs afterwards on narrow projections, so
the raw body text (several kB with alerts) only crosses the network for the few
responses that are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.payload import (
    iso_text,
    is_ok_status,
    observation_columns,
    parse_body,
    plain_text,
    reject_reason,
    seconds_between,
)
from stratus.schemas import OBSERVATION_COLUMNS

INSERTED, FAILED, REJECTED = "inserted", "failed", "rejected"


def landed_responses(responses: DataFrame) -> DataFrame:
    """One row per ``seq``, every column unchanged.

    Columns: seq, request_key, status_code, body, fetched_at.
    """
    return responses.dropDuplicates(["seq"]).select(
        "seq", "request_key", "status_code", "body", "fetched_at"
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Responses whose status is not 200 (NULL included), one per ``seq``; bodies unparsed.

    Columns: seq, request_key, status_code, body.
    """
    return (
        responses.where(~is_ok_status("status_code"))
        .select("seq", "request_key", "status_code", "body")
        .dropDuplicates(["seq"])
    )


def classify(responses: DataFrame) -> DataFrame:
    """Every landed row with its outcome, reason and flat observation; no shuffle.

    ``outcome`` is 'failed' (status not 200), 'rejected' (200 with a body that
    cannot be stored; ``reason`` says why) or 'inserted'.  The observation columns
    are meaningful for inserted rows only.  ``body`` is kept for the other two, for
    quarantine, and is NULL on inserted rows.
    """
    # The parse sits in a one-element generator: the optimizer cannot push a filter
    # on its output below it, so however callers filter the result, each body is
    # parsed once (a filter pushed below a plain projection would repeat the parse
    # for every field the predicate reads).
    parsed = responses.select(
        "seq", "request_key", "status_code", "body", "fetched_at",
        F.explode(F.array(parse_body("body"))).alias("_p"),
    )
    ok = is_ok_status("status_code")
    checked = parsed.select(
        "*", F.when(ok, reject_reason("body", "_p")).alias("reason")
    )
    outcome = (
        F.when(~ok, F.lit(FAILED))
        .when(F.col("reason").isNotNull(), F.lit(REJECTED))
        .otherwise(F.lit(INSERTED))
    )
    return checked.select(
        "seq", "request_key", "status_code", "fetched_at",
        outcome.alias("outcome"),
        "reason",
        F.when(outcome != INSERTED, F.col("body")).alias("body"),
        *observation_columns("_p"),
    )


def observations(classified: DataFrame) -> DataFrame:
    """Flat observations of valid responses, one per ``seq``.

    Columns: :data:`stratus.schemas.OBSERVATION_COLUMNS`.
    """
    return (
        classified.where(F.col("outcome") == INSERTED)
        .select(*OBSERVATION_COLUMNS)
        .dropDuplicates(["seq"])
    )


def parse_observations(responses: DataFrame) -> DataFrame:
    """Decode valid bodies into one flat observation row each."""
    return observations(classify(responses))


def rejected_payloads(responses: DataFrame) -> DataFrame:
    """HTTP-successful responses whose body cannot be stored, with the reason.

    Columns: seq, request_key, body, reason.
    """
    return (
        classify(responses)
        .where(F.col("outcome") == REJECTED)
        .select("seq", "request_key", "body", "reason")
        .dropDuplicates(["seq"])
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Failed and rejected responses with their body, one per ``seq``.

    Columns: seq, request_key, status_code, outcome, reason, body, fetched_at.
    """
    return (
        classified.where(F.col("outcome") != INSERTED)
        .select("seq", "request_key", "status_code", "outcome", "reason", "body", "fetched_at")
        .dropDuplicates(["seq"])
    )


def ingest_report_columns(classified: DataFrame, *more: Column) -> DataFrame:
    """The outcome line of every classified row, without deduplication.

    Columns: seq, request_key, outcome, status_code, city_name, reason, then ``more``.
    """
    return classified.select(
        "seq", "request_key", "outcome", "status_code",
        F.when(F.col("outcome") == INSERTED, F.col("city_name")).alias("city_name"),
        "reason", *more,
    )


def ingest_report(classified: DataFrame) -> DataFrame:
    """One outcome line per request (per ``seq``)."""
    return ingest_report_columns(classified).dropDuplicates(["seq"])


def observation_time_text(observed: DataFrame) -> DataFrame:
    """Each observation's time as a UTC timestamp and in both stored text forms.

    Columns: seq, recorded_at, iso_text, plain_text.
    """
    return observed.select(
        "seq", "recorded_at",
        iso_text("recorded_at").alias("iso_text"),
        plain_text("recorded_at").alias("plain_text"),
    )


def poll_target_coverage(targets: DataFrame, classified: DataFrame) -> DataFrame:
    """Landed and valid response counts for every entry of the poll list.

    A response belongs to an entry when its request_key is the entry's city id
    written as decimal text.  Columns: position, city_id, responses, valid_responses.
    """
    per_key = (
        classified.select("seq", "request_key", "outcome")
        .dropDuplicates(["seq"])
        .groupBy("request_key")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count(F.when(F.col("outcome") == INSERTED, 1)).alias("valid_responses"),
        )
    )
    keyed = targets.select("position", "city_id", F.col("city_id").cast("string").alias("_key"))
    return keyed.join(per_key, keyed["_key"] == per_key["request_key"], "left").select(
        "position",
        "city_id",
        F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
        F.coalesce("valid_responses", F.lit(0)).cast("bigint").alias("valid_responses"),
    )


# An answer counts as late when it observed the weather over an hour before it landed.
LATE_AFTER_SECONDS = 3600


def observation_lag(classified: DataFrame) -> DataFrame:
    """How old each city's valid answers were when they landed: seconds from the
    observation time to the landing time, one answer per ``seq``.

    Columns: city_id, responses, avg_lag_seconds, max_lag_seconds, late_responses.
    """
    valid = (
        classified.where(F.col("outcome") == INSERTED)
        .select("seq", "city_id", "recorded_at", "fetched_at")
        .dropDuplicates(["seq"])
    )
    lag = seconds_between("recorded_at", "fetched_at")
    return valid.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg(lag).alias("avg_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
        F.count(F.when(lag > LATE_AFTER_SECONDS, F.lit(1))).alias("late_responses"),
    )
