"""Analyses checked against their reference SQL on the sample tables, plus a
hand-worked fixture that pins ties, NULLs, shared names and sort order."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stratus.operators import analytics as A
from stratus.operators.reference import reference_sql
from stratus.plans import jobs
from stratus.schemas import CITIES, WEATHER_CONDITIONS, WEATHER_RECORDS, WIND_DATA

from conftest import assert_same_rows, duck

ORDERED = {"condition_summary", "most_common_condition"}
ANALYSES = [
    "monitored_cities", "temperature_extremes", "condition_summary", "most_common_condition",
    "temperature_humidity_correlation", "temperature_humidity_correlation_reference",
    "weather_stability", "latest_city_weather",
    "condition_frequency_share", "country_frequency_share",
]


@pytest.mark.parametrize("name", ANALYSES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    from conftest import data_dir

    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder)
    want = duck(folder).execute(reference_sql(name)).fetchall()
    rows = got.collect()
    if name == "weather_stability":
        # Only the sort key is fixed; ties may come in any order.
        values = [r[-1] for r in rows]
        assert values == sorted(values, key=lambda v: (v is None, -(v or 0)))
    assert_same_rows(rows, want, ordered=name in ORDERED)


# --- a small hand-worked fixture ---------------------------------------------------

def _fixture(spark):
    t = lambda s: datetime.fromisoformat(s)
    cities = spark.createDataFrame([
        (1, "Alder", "AA", 10.5, 20.25), (2, "Birch", "AA", 11.0, 21.0),
        (3, "Alder", "BB", -30.0, 150.0), (4, "Alder", "AA", 12.0, 22.0),
        (5, "Cedar", "CC", 50.0, -3.0),
    ], "city_id long, city_name string, country string, latitude double, longitude double")
    cities = cities.select(
        *[F.col(f.name).cast(f.dataType) for f in CITIES.fields]
    )
    conditions = spark.createDataFrame([
        (1, "Clear", "clear sky", "01d"), (2, "Rain", "light rain", "10d"),
        (3, "Rain", "light rain", "10n"), (4, "Snow", "light snow", "13d"),
    ], WEATHER_CONDITIONS)
    records = spark.createDataFrame([
        (1, 1, 1, 30.0, 32.0, 29.0, 31.0, 1000, 40, 10000, t("2024-01-01 00:00:00")),
        (2, 1, 2, 20.0, 21.0, 19.0, 21.0, 1010, 60, None, t("2024-01-01 00:15:00")),
        (3, 1, 3, 10.0, 9.0, 9.0, 11.0, 1020, 80, 4000, t("2024-01-01 00:30:00")),
        (4, 2, 1, 25.0, 26.0, 24.0, 26.0, 1004, 50, 8000, t("2024-01-01 00:00:00")),
        (5, 2, 2, 15.0, 14.0, 14.0, 16.0, 1016, 90, 2000, t("2024-01-01 00:00:00")),
        (6, 3, 2, 5.0, 3.0, -1.504, 6.0, 1024, 70, None, t("2024-01-01 00:00:00")),
        (7, 3, 2, 15.0, 13.0, 14.0, 16.0, 1020, 70, 6000, t("2024-01-01 00:15:00")),
        (8, 4, 1, 35.0, 38.0, 34.0, 36.256, 996, 30, 9000, t("2024-01-01 00:00:00")),
    ], WEATHER_RECORDS)
    wind = spark.createDataFrame([
        (1, 1, 2.0, 90), (2, 2, 4.0, 180), (3, 3, None, None), (4, 4, 6.0, 350),
        (5, 5, 1.0, 10), (6, 6, 7.5, 270), (7, 8, 7.5, 0),
    ], WIND_DATA)
    return records, cities, conditions, wind


def test_fixture_results(spark):
    records, cities, conditions, wind = _fixture(spark)
    assert sorted(A.monitored_cities(records, cities).collect()) == [("Alder", 3), ("Birch", 1)]
    assert A.temperature_extremes(records).collect() == [(36.26, -1.5)]
    assert A.condition_summary(records, conditions).collect() == [
        ("Clear", 3, 38, 30.0, 32.0, 1000.0, 40.0, 9000.0),
        ("Rain", 5, 63, 13.0, 12.0, 1018.0, 74.0, 4000.0),
    ]
    assert A.most_common_condition(records, cities, conditions).collect() == [
        ("AA", "Clear", 3), ("BB", "Rain", 2),
    ]
    r = A.temperature_humidity_correlation(records).first()[0]
    assert round(r, 6) == -0.861472
    stab = A.weather_stability(records, cities, conditions).collect()
    assert sorted(stab) == sorted([
        ("Alder", "AA", 100.0), ("Alder", "BB", 100.0), ("Alder", "AA", 66.67),
        ("Birch", "AA", 50.0),
    ])
    assert [x[2] for x in stab] == [100.0, 100.0, 66.67, 50.0]
    assert A.avg_wind_by_country(wind, records, cities).collect() == [("BB", 7.5), ("AA", 4.1)]
    assert A.windiest_cities(wind, records, cities).collect() == [
        ("Alder", "AA", 7.5), ("Alder", "BB", 7.5), ("Birch", "AA", 6.0),
    ]
    latest = sorted(A.latest_city_weather(records, cities, conditions, wind).collect())
    assert latest == [
        (1, "Alder", None, 10.0, 80, "Rain", datetime(2024, 1, 1, 0, 30)),
        (2, "Birch", 1.0, 15.0, 90, "Rain", datetime(2024, 1, 1, 0, 0)),
        (4, "Alder", 7.5, 35.0, 30, "Clear", datetime(2024, 1, 1, 0, 0)),
    ]
    share = sorted(A.frequency_share(records, "condition_id").collect())
    assert share == [(1, 3, 37.5), (2, 4, 50.0), (3, 1, 12.5)]


def test_empty_and_degenerate_inputs(spark):
    records, cities, conditions, wind = _fixture(spark)
    empty = records.limit(0)
    assert A.temperature_extremes(empty).collect() == [(None, None)]
    assert A.temperature_humidity_correlation(empty).collect() == [(None,)]
    assert A.temperature_humidity_correlation_reference(empty).collect() == [(None,)]
    assert A.condition_summary(empty, conditions).collect() == []
    constant = records.withColumn("humidity", F.lit(50))
    assert A.temperature_humidity_correlation(constant).collect() == [(None,)]
    assert A.temperature_humidity_correlation_reference(constant).collect() == [(None,)]
    # A NULL temperature: pairwise and raw-sum forms differ.
    holed = records.withColumn(
        "temperature", F.when(F.col("record_id") == 1, None).otherwise(F.col("temperature"))
    )
    a = A.temperature_humidity_correlation(holed).first()[0]
    b = A.temperature_humidity_correlation_reference(holed).first()[0]
    assert a is not None and b is not None and abs(a - b) > 1e-6


def test_latest_city_weather_repeats_city_with_two_wind_rows(spark):
    records, cities, conditions, wind = _fixture(spark)
    extra = spark.createDataFrame([(8, 8, 9.0, 5)], WIND_DATA)
    rows = A.latest_city_weather(records, cities, conditions, wind.unionByName(extra)).collect()
    assert sorted(r[2] for r in rows if r[0] == 4) == [7.5, 9.0]


def test_approx_monitored_cities_is_exact_for_small_counts(spark, sf001):
    exact = {r[0]: r[1] for r in jobs.monitored_cities(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_monitored_cities(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= int(0.05 * n)
