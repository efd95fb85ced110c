"""Polling the weather service for every listed city, as a distributed fetch.

A polling round sends one request per entry of the poll list, in list order,
repeats included.  The requests are numbered (``seq``) round by round in list
order, spread over tasks, and answered by a *transport*; the result has the
landed-response schema, so it can be landed and ingested like any other batch.

:class:`HttpTransport` calls the service, one HTTP request per row inside
``mapInPandas``.  A failed transport (timeout, refused connection) gives a NULL
status and body, which the ingest reports as failed.
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.keys import assign_dense_ids
from stratus.schemas import API_RESPONSES

RESPONSE_COLUMNS = [f.name for f in API_RESPONSES.fields]


def poll_requests(targets: DataFrame, rounds: int = 1, first_seq: int = 1) -> DataFrame:
    """One request per (round, poll-list entry), numbered from ``first_seq`` in list
    order, round after round.  Columns: seq, round, position, city_id, request_key."""
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    ranked = assign_dense_ids(targets.select("position", "city_id"), "position", "_rank")
    n = targets.count()
    per_round = ranked.select(
        "position", "city_id", "_rank",
        F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"),
    )
    # Positions are ranked densely first, so the numbering cannot overflow however
    # sparse the positions are.
    seq = F.lit(first_seq - 1) + F.col("round").cast("bigint") * F.lit(n) + F.col("_rank")
    return per_round.select(
        seq.alias("seq"), "round", "position", "city_id",
        F.col("city_id").cast("string").alias("request_key"),
    )


class HttpTransport:
    """GET one city's current weather; picklable, so every task carries its own copy.

    ``url_template`` holds ``{city_id}`` and ``{api_key}`` placeholders.  The key is
    given by the caller and only ever appears inside the request URL, never in a
    column.
    """

    def __init__(self, url_template: str, api_key: str = "", timeout: float = 10.0):
        self.url_template = url_template
        self.api_key = api_key
        self.timeout = timeout

    def __call__(self, city_id: int) -> tuple[int | None, str | None]:
        url = self.url_template.format(city_id=int(city_id), api_key=self.api_key)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError, ValueError):
            return None, None


def fetch_observations(
    targets: DataFrame,
    transport,
    rounds: int = 1,
    first_seq: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Ask ``transport`` for every request of :func:`poll_requests`.

    ``partitions`` sets how many tasks send requests at once (by default the
    session's shuffle partitions).  Columns: the landed-response schema.
    """
    spark = targets.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    requests = poll_requests(targets, rounds, first_seq).select("seq", "request_key", "city_id")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = [transport(c) for c in batch["city_id"]]
            now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            yield pd.DataFrame({
                "seq": batch["seq"],
                "request_key": batch["request_key"],
                "status_code": pd.array([a[0] for a in answers], dtype="Int32"),
                "body": [a[1] for a in answers],
                "fetched_at": [now] * len(batch),
            })

    return requests.repartition(n, "seq").mapInPandas(send, API_RESPONSES)
