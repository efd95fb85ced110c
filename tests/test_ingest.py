"""Hand-built cases for payload checks, time handling, dense keys, batch commits
and the CSV exchange, each compared with a brute-force or exact expectation."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratus.functions.payload import iso_text, plain_text
from stratus.operators import keys as K
from stratus.operators import responses as R
from stratus.plans import ingest
from stratus.plans.ingest import backfill_by_day, import_records, ingest_batch
from stratus.plans.store import WeatherStore
from stratus.schemas import API_RESPONSES, RECORD_COLUMNS, STORED_TABLES
from stratus.sources.csv_io import export_csv, import_csv, iso_to_utc
from stratus.sources.tables import read_table

from conftest import assert_same_rows, data_dir


def _body(**over):
    """A well-formed response body; the values are made up for the test."""
    body = {
        "id": 7, "name": "Alder", "dt": 1735689600, "sys": {"country": "AA"},
        "coord": {"lat": 10.123456, "lon": -20.5},
        "weather": [{"main": "Rain", "description": "light rain", "icon": "10d"}],
        "main": {"temp": 1.5, "feels_like": 0.5, "temp_min": 1.0, "temp_max": 2.0,
                 "pressure": 1000, "humidity": 90},
        "visibility": 10000, "wind": {"speed": 3.5, "deg": 200},
    }
    for k, v in over.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


_DROP = object()


def _responses(spark, bodies):
    t = datetime(2025, 12, 1, 0, 0, 0)
    rows = [(i + 1, "7", status, body, t) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, API_RESPONSES)


def test_reject_reasons_name_the_first_problem(spark):
    cases = [
        (200, _body(), None),
        (200, _body(visibility=_DROP), None),
        (200, _body(wind=None), None),
        (200, _body(wind={}), None),
        (200, _body(id=None), "id is NULL"),
        (200, _body(dt=_DROP), "missing dt"),
        (200, _body(weather=[]), "weather is empty"),
        (200, _body(main={"temp": "NaN", "feels_like": 0.5, "temp_min": 1.0, "temp_max": 2.0,
                          "pressure": 1000, "humidity": 90}), "a used value has the wrong type"),
        (200, _body()[:40], "body is not a JSON object"),
        (200, None, "body is NULL"),
        (200, "[1, 2]", "body is not a JSON object"),
        (200, _body(sys={}), "missing sys.country"),
        (429, '{"cod": 429}', None),
        (None, None, None),
    ]
    got = R.classify(_responses(spark, [(s, b) for s, b, _ in cases])).orderBy("seq").collect()
    assert [r.reason for r in got] == [c[2] for c in cases]
    outcomes = [r.outcome for r in got]
    assert outcomes[:4] == [R.INSERTED] * 4
    assert outcomes[-2:] == [R.FAILED, R.FAILED]


def test_valid_body_flattens_with_rounded_coordinates(spark):
    obs = R.parse_observations(_responses(spark, [(200, _body())])).first()
    assert (obs.city_id, obs.city_name, obs.country) == (7, "Alder", "AA")
    assert float(obs.latitude) == 10.12346 and float(obs.longitude) == -20.5
    assert obs.recorded_at == datetime(2025, 1, 1, 0, 0, 0)
    assert (obs.wind_speed, obs.wind_deg, obs.visibility) == (3.5, 200, 10000)


def test_times_render_the_same_in_a_daylight_saving_gap(spark):
    # 02:33 on 2024-03-10 does not exist in the session zone (Los Angeles).
    df = spark.createDataFrame([(datetime(2024, 3, 10, 2, 33, 48),)], "t timestamp_ntz")
    row = df.select(plain_text("t").alias("p"), iso_text("t").alias("i")).first()
    assert row.p == "2024-03-10 02:33:48"
    assert row.i == "2024-03-10T02:33:48+00:00"


def test_iso_offsets_become_utc_wall_times(spark):
    df = spark.createDataFrame([
        ("2024-03-10T04:33:48+02:00",), ("2024-03-09T21:03:48-05:30",), ("2024-03-10T02:33:48Z",),
        ("2024-03-10 02:33:48",), ("not a time",), (None,),
    ], "s string")
    got = [r.u for r in df.select(iso_to_utc("s").alias("u")).collect()]
    gap = datetime(2024, 3, 10, 2, 33, 48)
    assert got == [gap, gap, gap, gap, None, None]


def test_odd_times_with_offsets(spark):
    half = datetime(2024, 3, 10, 2, 30)
    want = {
        "2024-03-10T02:00:00-00:30": half, "2024-03-10T03:00:00+0030": half, "2024-03-10T02:30:00.0Z\r": half,
        "2024-03-14T06:09:00+99:99": datetime(2024, 3, 10, 1, 30), "": None, "Z": None, "2024-03-10": None,
        "2024-03-10T02:30": None, " 2024-03-10T02:30:00Z": None, "2024-02-30T02:30:00Z": None, "2024-03-10T02:30:00+2:00": None,
    }
    df = spark.createDataFrame([(s,) for s in want], "s string")
    assert {r.s: r.u for r in df.select("s", iso_to_utc("s").alias("u")).collect()} == want


def test_a_time_is_matched_once_for_each_part(spark, capsys):
    spark.createDataFrame([("2024-03-10T04:33:48+02:00",)], "s string").write.parquet(path := tempfile.mkdtemp(prefix="times-") + "/t")
    spark.read.parquet(path).select(iso_to_utc("s")).explain("codegen")
    code = capsys.readouterr().out
    assert 0 < code.count(".find()") <= 2


def test_dense_ids_match_row_number_across_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(K, "ROWS_PER_BUCKET", 7)
    df = spark.range(0, 500).select((F.col("id") * 3 + (F.col("id") % 5)).alias("seq"))
    got = K.assign_dense_ids(df.repartition(5), "seq", "rid", start=100)
    brute = df.withColumn("rid", 100 + F.row_number().over(Window.orderBy("seq")))
    assert_same_rows(got.collect(), brute.collect())


def test_an_outlying_key_does_not_crowd_the_others_into_one_range(spark):
    df = spark.range(0, 999).union(spark.sql("select 1L << 60")).select(F.col("id").alias("seq"))
    sizes = [r["count"] for r in K._in_buckets(df, "seq", 10).groupBy("_bucket").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 200


def _store(spark, base):
    return WeatherStore(spark, tempfile.mkdtemp(prefix="store-"), base=base)


def test_rerunning_a_committed_batch_changes_nothing(spark):
    folder = data_dir("odd")
    store = _store(spark, folder)
    responses = read_table(spark, folder, "api_responses")
    first = ingest_batch(store, responses, "b1")
    again = ingest_batch(store, responses, "b1")
    assert not first.reran and again.reran
    assert len(store.commits()) == 1
    n = store.table("weather_records").count()
    assert n == read_table(spark, folder, "weather_records").count() + first.output("ingested").count()


def test_backfill_day_by_day_equals_one_batch(spark):
    folder = data_dir("sf0.001")
    responses = read_table(spark, folder, "api_responses")
    whole = _store(spark, folder)
    ingest_batch(whole, responses, "all")
    daily = _store(spark, folder)
    results = backfill_by_day(daily, responses)
    assert len(results) > 1
    for name in STORED_TABLES:
        assert_same_rows(daily.table(name).collect(), whole.table(name).collect())
    assert_same_rows(
        daily.outputs("report").collect(), whole.outputs("report").collect()
    )


def test_a_finished_day_takes_what_a_later_backlog_adds(spark):
    # Responses made up for the test, two of them for one day.
    bodies = [(200, _body()), (200, _body(dt=1735689700)), (200, "no object")]
    landed = _responses(spark, bodies)
    store = WeatherStore(spark, tempfile.mkdtemp(prefix="store-"))
    backfill_by_day(store, landed.where("seq = 1"))
    assert len(backfill_by_day(store, landed)) == 1
    assert sorted(r.record_id for r in store.table("weather_records").collect()) == [1, 2]
    assert store.outputs("report").count() == 3
    assert backfill_by_day(store, landed) == [] and len(store.commits()) == 2


def test_handled_requests_are_not_broadcast(spark, capsys):
    # A response made up for the test.
    landed = _responses(spark, [(200, _body())])
    store = WeatherStore(spark, tempfile.mkdtemp(prefix="store-"))
    ingest_batch(store, landed, "b1")
    landed.join(store.processed_seqs(1, 1), "seq", "left_anti").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_an_import_is_appended_once(spark):
    folder = data_dir("odd")
    store = _store(spark, folder)
    new = read_table(spark, folder, "weather_records").withColumn("record_id", F.col("record_id") + 10**6)
    first, again = import_records(store, new, "hosted"), import_records(store, new, "hosted")
    assert not first.reran and again.reran
    assert store.table("weather_records").count() == 2 * new.count()
    assert store.table("cities").count() == read_table(spark, folder, "cities").count()
    assert store.max_keys()["record_id"] == new.agg(F.max("record_id")).first()[0]


def test_an_import_commits_its_count_and_last_id(spark):
    records = spark.createDataFrame([(i, *[None] * 10) for i in (5, 9, 9, None)], STORED_TABLES["weather_records"])
    store = WeatherStore(spark, tempfile.mkdtemp(prefix="store-"))
    for batch, rows in (("some", records), ("none", records.limit(0))):
        import_records(store, rows, batch)
    assert [(c.new_records, c.max_record_id) for c in store.commits()] == [(4, 9), (0, 9)]
    assert store.table("weather_records").count() == 4


def test_an_import_does_not_read_what_it_wrote(spark, monkeypatch):
    records = spark.createDataFrame([(1, *[None] * 10)], STORED_TABLES["weather_records"])
    store = WeatherStore(spark, tempfile.mkdtemp(prefix="store-"))
    monkeypatch.setattr(ingest, "materialize", lambda rows, path: rows.write.parquet(path))
    assert import_records(store, records, "new").output("weather_records").count() == 1


def test_a_second_landing_of_the_same_requests_is_not_ingested_again(spark):
    folder = data_dir("odd")
    store = _store(spark, folder)
    responses = read_table(spark, folder, "api_responses")
    ingest_batch(store, responses, "b1")
    second = ingest_batch(store, responses, "b2")
    assert second.output("ingested").count() == 0
    assert second.output("report").count() == 0


def test_csv_round_trip_is_exact(spark):
    folder = data_dir("odd")
    records = read_table(spark, folder, "weather_records")
    path = tempfile.mkdtemp(prefix="csv-") + "/weather_records"
    export_csv(records, path)
    back = import_csv(spark, path, STORED_TABLES["weather_records"])
    assert_same_rows(back.select(*RECORD_COLUMNS).collect(), records.collect())
    cities = read_table(spark, folder, "cities")
    cpath = tempfile.mkdtemp(prefix="csv-") + "/cities"
    export_csv(cities, cpath)
    assert_same_rows(import_csv(spark, cpath, STORED_TABLES["cities"]).collect(), cities.collect())


def test_csv_keeps_wall_times_in_a_daylight_saving_gap(spark):
    # 02:33 on 2024-03-10 does not exist in the session zone (Los Angeles); 01:30 on
    # 2024-11-03 exists twice there.
    times = [datetime(2024, 3, 10, 2, 33, 48), datetime(2024, 11, 3, 1, 30, 0)]
    rows = [(i, 2, 3, 1.0, 1.0, 1.0, 1.0, 1000, 50, 100, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, STORED_TABLES["weather_records"])
    path = tempfile.mkdtemp(prefix="csv-") + "/weather_records"
    export_csv(df, path)
    back = import_csv(spark, path, STORED_TABLES["weather_records"])
    assert sorted(r.recorded_at for r in back.collect()) == times
