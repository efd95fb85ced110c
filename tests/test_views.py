"""Views follow the tables, and tables survive the way through CSV."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratus.plans.ingest import ingest_batch
from stratus.plans.store import WeatherStore
from stratus.plans.views import EXTREMES_VIEW, LATEST_VIEW, files_as_relations, register_analysis_views
from stratus.schemas import API_RESPONSES, STORED_TABLES
from stratus.session import new_run_dir
from stratus.sources.csv_io import differing_rows, transfer_tables
from stratus.sources.tables import table_path

NOON = datetime(2025, 12, 1, 12)


def response(seq, temperature, dt):
    """A response body made up for the test."""
    return (seq, "7", 200, json.dumps({
        "id": 7, "name": "Alder", "dt": dt, "sys": {"country": "AA"}, "coord": {"lat": 1.0, "lon": 2.0},
        "weather": [{"main": "Rain", "description": "light rain", "icon": "10d"}],
        "main": {"temp": temperature, "feels_like": 0.5, "temp_min": temperature, "temp_max": temperature,
                 "pressure": 1000, "humidity": 90},
        "wind": {"speed": 3.5, "deg": 200},
    }), NOON)


def test_an_ingest_changes_the_views(spark):
    store = WeatherStore(spark, new_run_dir(spark, "views"))
    for seq, temperature in ((1, 5.0), (2, 9.0)):
        ingest_batch(store, spark.createDataFrame([response(seq, temperature, 1735689600 + seq)], API_RESPONSES), f"batch-{seq}")
        assert spark.table(EXTREMES_VIEW).first().max_temp == temperature
        latest = spark.table(LATEST_VIEW).collect()
        assert [(r.city_name, r.temperature, r.main, r.wind_speed) for r in latest] == [("Alder", temperature, "Rain", 3.5)]


def test_views_read_files_added_later(spark):
    folder = new_run_dir(spark, "view-files")
    for name, schema in STORED_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(table_path(folder, name))

    def add(record_id, temperature):
        row = (record_id, 7, 1, temperature, 0.0, temperature, temperature, 1000, 50, 100, NOON)
        records = spark.createDataFrame([row], STORED_TABLES["weather_records"])
        records.write.mode("append").parquet(table_path(folder, "weather_records"))

    add(1, 1.0)
    register_analysis_views(spark, files_as_relations(folder))
    assert spark.table(EXTREMES_VIEW).first().max_temp == 1.0
    add(2, 99.0)
    assert spark.table(EXTREMES_VIEW).first().max_temp == 99.0


@pytest.mark.parametrize("name", ["two\nlines", "carriage\rreturn", "both\r\nof them", "\u0001", "", None, ' "quoted", '])
def test_transfer_keeps_text_exactly(spark, name):
    cities = spark.createDataFrame([(1, name, "AA", Decimal("1.5"), None), (2, "Alder", None, None, None)], STORED_TABLES["cities"])
    run = new_run_dir(spark, "transfer")
    report = transfer_tables(spark, {"cities": cities}, f"{run}/csv", f"{run}/local").first()
    assert (report.rows_exported, report.rows_imported) == (2, 2)


def test_transfer_counts_repeated_and_missing_rows(spark):
    cities = [(7, "Alder", "AA", Decimal("1.5"), None)] * 2 + [(None, None, None, None, None)]
    tables = {"cities": cities, "wind_data": [], "weather_records": [(1, 7, None, -0.0, float("nan"), 1e-300, None, 1, 2, 3, NOON)]}
    frames = {name: spark.createDataFrame(rows, STORED_TABLES[name]) for name, rows in tables.items()}
    for verify in (True, False):
        run = new_run_dir(spark, "transfer")
        report = transfer_tables(spark, frames, f"{run}/csv", f"{run}/local", verify).collect()
        assert [tuple(r) for r in report] == [(name, len(rows), len(rows)) for name, rows in tables.items()]


def test_transfer_refuses_what_the_files_cannot_hold(spark):
    # The files keep whole seconds.
    records = spark.createDataFrame([(1, 7, 1, *[0.5] * 4, 1, 2, 3, NOON.replace(microsecond=5))], STORED_TABLES["weather_records"])
    run = new_run_dir(spark, "transfer")
    with pytest.raises(ValueError, match="weather_records"):
        transfer_tables(spark, {"weather_records": records}, f"{run}/csv", f"{run}/local")


def test_rows_that_occur_more_often_on_one_side_differ(spark):
    rows = lambda *values: spark.createDataFrame([(v, None) for v in values], "a int, b int")
    assert differing_rows(rows(1, 1, None), rows(None, 1, 1)) == 0
    assert differing_rows(rows(1, 1, None), rows(1, None, None)) == 2
    assert differing_rows(rows(1), rows()) == differing_rows(rows(), rows(1)) == 1


def test_a_transfer_reads_its_source_to_write_it_and_to_compare_it(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(wind_id):
        read.add(1)
        return wind_id

    wind = spark.createDataFrame([(i, i, 0.5, 90) for i in range(20)], STORED_TABLES["wind_data"]).withColumn("wind_id", counted("wind_id"))
    run = new_run_dir(spark, "transfer")
    assert transfer_tables(spark, {"wind_data": wind}, f"{run}/csv", f"{run}/local").first().rows_imported == 20
    assert read.value == 2 * 20
