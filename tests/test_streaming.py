"""Streams stopped and restarted as responses keep landing give the same tables as
one batch over everything that landed."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stratus.plans.ingest import ingest_batch
from stratus.plans.store import WeatherStore
from stratus.schemas import API_RESPONSES, STORED_TABLES
from stratus.sources.tables import read_table
from stratus.streaming import monitors as S

from conftest import assert_same_rows, data_dir


def _land_in_two_parts(spark, folder):
    """A landing folder that receives the first half of the requests, and a function
    that lands the second half (with a repeated delivery of an early request)."""
    responses = read_table(spark, folder, "api_responses")
    mid = responses.agg(F.percentile_approx("seq", 0.5)).first()[0]
    landing = tempfile.mkdtemp(prefix="landing-")
    responses.where(F.col("seq") <= mid).coalesce(1).write.mode("append").parquet(landing)

    def land_rest():
        rest = responses.where(F.col("seq") > mid)
        repeat = responses.where(F.col("seq") == F.lit(mid))
        rest.unionByName(repeat).coalesce(1).write.mode("append").parquet(landing)

    return responses, landing, land_rest


def test_incremental_ingest_restart_equals_one_batch(spark):
    folder = data_dir("sf0.001")
    responses, landing, land_rest = _land_in_two_parts(spark, folder)
    run = tempfile.mkdtemp(prefix="stream-run-")
    paths = S.StreamPaths(landing=landing, checkpoint=f"{run}/checkpoint", output=f"{run}/out")
    store = WeatherStore(spark, paths.output, base=folder)
    S.incremental_ingest_stream(spark, store, paths)
    first_commits = len(store.commits())
    land_rest()
    # A new process would build a new store object over the same folders.
    restarted = WeatherStore(spark, paths.output, base=folder)
    S.incremental_ingest_stream(spark, restarted, paths)
    assert len(restarted.commits()) > first_commits

    whole = WeatherStore(spark, tempfile.mkdtemp(prefix="store-"), base=folder)
    ingest_batch(whole, responses, "all")
    for name in STORED_TABLES:
        assert_same_rows(restarted.table(name).collect(), whole.table(name).collect())


def test_latest_weather_stream_restart_equals_one_run(spark):
    folder = data_dir("sf0.001")
    _, landing, land_rest = _land_in_two_parts(spark, folder)
    run = tempfile.mkdtemp(prefix="stream-run-")
    paths = S.StreamPaths(landing=landing, checkpoint=f"{run}/checkpoint", output=f"{run}/out")
    S.latest_weather_stream(spark, paths)
    land_rest()
    S.latest_weather_stream(spark, paths)
    restarted = S.latest_weather_table(spark, paths).current()

    once_run = tempfile.mkdtemp(prefix="stream-run-")
    once = S.StreamPaths(landing=landing, checkpoint=f"{once_run}/checkpoint",
                         output=f"{once_run}/out")
    S.latest_weather_stream(spark, once)
    assert_same_rows(restarted.collect(), S.latest_weather_table(spark, once).current().collect())


def _answer(seq, day, city=1):
    """A made-up valid response, observed and landed on ``day`` of January 2025."""
    landed = datetime(2025, 1, 1) + timedelta(days=day, seconds=seq)
    body = {
        "id": city, "name": f"City {city}", "dt": 1735689600 + day * 86400 + seq, "sys": {"country": "AA"},
        "coord": {"lat": 1.0, "lon": 2.0}, "weather": [{"main": "Rain", "description": "rain", "icon": "10d"}],
        "main": dict.fromkeys(("temp", "feels_like", "temp_min", "temp_max"), 5.0) | {"pressure": 1000, "humidity": 50},
        "wind": {"speed": float(seq)},
    }
    return seq, str(city), 200, json.dumps(body), landed


def _content(spark, name, paths):
    if name == "ingest_report":
        return S.read_report(spark, paths)
    tables = {"latest_weather": S.latest_weather_table, "country_condition_counts": S.country_condition_table,
              "city_peak_wind": S.city_peak_wind_table, "first_arrivals": S.first_arrivals_table}
    return tables[name](spark, paths).current()


@pytest.mark.parametrize("name", ["ingest_report", "latest_weather", "country_condition_counts", "city_peak_wind", "first_arrivals"])
def test_late_files_replays_and_new_checkpoints_lose_and_repeat_nothing(spark, name):
    run = tempfile.mkdtemp(prefix="stream-run-")
    landing = f"{run}/landing"

    def land(rows):
        spark.createDataFrame(rows, API_RESPONSES).coalesce(1).write.mode("append").parquet(landing)

    start = getattr(S, f"{name}_stream")
    paths = S.StreamPaths(landing=landing, checkpoint=f"{run}/checkpoint", output=f"{run}/out")
    newer, older = [_answer(s, 20, s % 2) for s in (5, 6, 7)], [_answer(s, 10, s % 2) for s in (1, 2, 3, 4)]
    land(newer)
    start(spark, paths)
    land(older + newer[:1])  # ten days late, with a repeated delivery
    start(spark, paths)
    # The process died after the table's commit and before the checkpoint's.
    last = max(Path(paths.checkpoint, "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    Path(last.parent, f".{last.name}.crc").unlink(missing_ok=True)
    start(spark, paths)
    start(spark, S.StreamPaths(landing=landing, checkpoint=f"{run}/new-checkpoint", output=paths.output))

    once = S.StreamPaths(landing=landing, checkpoint=f"{run}/once", output=f"{run}/once-out")
    start(spark, once)
    got = _content(spark, name, paths).collect()
    assert_same_rows(got, _content(spark, name, once).collect())
    if name == "ingest_report":
        assert sorted(r.seq for r in got) == [1, 2, 3, 4, 5, 6, 7]
    if name == "city_peak_wind":
        assert sorted((r.city_id, r.max_wind_speed, r.observation_count) for r in got) == [(0, 6.0, 3), (1, 7.0, 4)]


def test_a_new_checkpoint_still_ingests_what_is_new(spark):
    run = tempfile.mkdtemp(prefix="stream-run-")
    for seq in (1, 2):
        spark.createDataFrame([_answer(seq, 1)], API_RESPONSES).write.mode("append").parquet(f"{run}/landing")
        paths = S.StreamPaths(landing=f"{run}/landing", checkpoint=f"{run}/checkpoint-{seq}", output=f"{run}/out")
        S.incremental_ingest_stream(spark, WeatherStore(spark, paths.output), paths)
    assert WeatherStore(spark, paths.output).table("weather_records").count() == 2
