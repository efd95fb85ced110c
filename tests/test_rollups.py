"""Hand-built cases for the daily rollup and the monthly anomaly flag."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stratus.operators import analytics as A
from stratus.schemas import CITIES, WEATHER_RECORDS


def _records(spark, rows):
    full = [(i + 1, c, 1, t, t, t, t, 1000, h, 100, ts) for i, (c, t, h, ts) in enumerate(rows)]
    return spark.createDataFrame(full, WEATHER_RECORDS)


def _cities(spark, rows):
    return spark.createDataFrame(rows, "city_id long, city_name string, country string").select(
        "city_id", "city_name", "country",
        F.lit(None).cast(CITIES["latitude"].dataType).alias("latitude"),
        F.lit(None).cast(CITIES["longitude"].dataType).alias("longitude"),
    )


def test_anomalies_need_spread_and_two_readings(spark):
    d = lambda day: datetime(2024, 1, day, 12, 0, 0)
    rows = [(1, 10.0, 50, d(i + 1)) for i in range(20)] + [(1, 40.0, 50, d(25))]
    rows += [(2, 5.0, 50, d(1)), (2, 5.0, 50, d(2))]       # no spread
    rows += [(3, 99.0, 50, d(1))]                           # one reading
    rows += [(None, 99.0, 50, d(1)), (1, None, 50, d(3))]   # no city, no temperature
    got = A.temperature_anomalies(
        _records(spark, rows), _cities(spark, [(1, "Alder", "AA"), (2, "Birch", "BB"), (3, "Cedar", "CC")])
    ).collect()
    assert [(r.city_id, r.temperature) for r in got] == [(1, 40.0)]
    temps = [10.0] * 20 + [40.0]
    mean = sum(temps) / len(temps)
    sd = (sum((t - mean) ** 2 for t in temps) / (len(temps) - 1)) ** 0.5
    assert got[0].z_score == pytest.approx((40.0 - mean) / sd)


def test_daily_rows_follow_a_join_of_every_record(spark):
    d = lambda day, hour: datetime(2024, 3, day, hour, 0, 0)
    rows = [(1, 1.0, 10, d(10, 1)), (1, 3.0, None, d(10, 23)), (1, 7.0, 30, d(11, 0)),
            (4, 2.0, 20, d(10, 5)), (None, 5.0, 5, d(10, 5)), (1, 9.0, 9, None)]
    # city 1 is stored twice under the same name, as a dirty dimension can be
    cities = _cities(spark, [(1, "Alder", "AA"), (1, "Alder", "AA")])
    got = {(r.city_id, str(r.day)): r for r in A.daily_city_weather(_records(spark, rows), cities).collect()}
    assert set(got) == {(1, "2024-03-10"), (1, "2024-03-11")}
    first = got[(1, "2024-03-10")]
    assert first.record_count == 4
    assert (first.min_temp, first.max_temp, first.avg_temperature, first.avg_humidity) == (1.0, 3.0, 2.0, 10.0)
