"""Bodies that are not exactly one well-typed JSON object are rejected."""

from __future__ import annotations

import json

import pytest

from stratus.operators import lookups, responses
from stratus.schemas import API_RESPONSES

# A made-up answer of the weather service.
GOOD = {
    "id": 1, "name": "Ash", "dt": 1735689600, "sys": {"country": "AA"}, "coord": {"lat": 1.5, "lon": 2.5},
    "weather": [{"main": "Rain", "description": "light rain", "icon": "10d"}],
    "main": {"temp": 1.0, "feels_like": 1.0, "temp_min": 1.0, "temp_max": 1.0, "pressure": 1, "humidity": 1},
}
TEXT = json.dumps(GOOD)
BAD = {
    "number as name": json.dumps(GOOD | {"name": 5}),
    "object as country": json.dumps(GOOD | {"sys": {"country": {"code": "AA"}}}),
    "text as first condition": json.dumps(GOOD | {"weather": ["cloudy"]}),
    "list as first condition": json.dumps(GOOD | {"weather": [["cloudy"]]}),
    "null as first condition": json.dumps(GOOD | {"weather": [None]}),
    "number as condition": json.dumps(GOOD | {"weather": [{"main": 7, "description": "d", "icon": "i"}]}),
    "single quotes": TEXT.replace('"', "'"),
    "text after the object": TEXT + " tail",
    "two objects": TEXT + TEXT,
    "two objects in a list's form": f"{TEXT},{TEXT}",
}


def outcome(spark, body):
    row = responses.classify(spark.createDataFrame([(1, "1", 200, body, None)], API_RESPONSES)).first()
    return row.outcome, row.city_name


def test_good_bodies_are_stored(spark):
    assert outcome(spark, TEXT) == ("inserted", "Ash")
    for later in ("cloudy", None, 5, ["x"], {"main": 7}):
        assert outcome(spark, json.dumps(GOOD | {"weather": [*GOOD["weather"], later]})) == ("inserted", "Ash")
    assert outcome(spark, json.dumps(GOOD | {"name": None})) == ("inserted", None)


@pytest.mark.parametrize("dt, text", [
    (253402300800, "+10000-01-01 00:00:00"), (-62135596801, "0000-12-31 23:59:59"), (0, "1970-01-01 00:00:00"),
])
def test_far_dates_are_stored(spark, dt, text):
    landed = spark.createDataFrame([(1, "1", 200, json.dumps(GOOD | {"dt": dt}), None)], API_RESPONSES)
    times = responses.observation_time_text(responses.parse_observations(landed)).select("plain_text", "iso_text")
    assert tuple(times.first()) == (text, text.replace(" ", "T") + "+00:00")


@pytest.mark.parametrize("case", BAD)
def test_malformed_bodies_are_rejected(spark, case):
    assert outcome(spark, BAD[case])[0] == "rejected"


@pytest.mark.parametrize("body", ["{'id': 5}", '{"id": 5} tail', '{"id": 5}{"id": 6}', '{"id": 5},{"id": 6}'])
def test_malformed_lookup_answers_do_not_resolve(spark, body):
    answers = spark.createDataFrame([(1, "x", 200, body)], "position long, query_name string, status_code int, body string")
    assert lookups.resolve_city_ids(answers).count() == 0


def test_city_ids_are_joined_by_ranges_of_positions(spark):
    resolved = spark.range(-20_000, 40_000).selectExpr("id AS position", "id * 7 AS city_id").repartition(5)
    listed = lookups.city_id_list(resolved)
    assert listed.first().city_ids == ",".join(str(i * 7) for i in range(-20_000, 40_000))
    plan = listed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2  # the ranges, then their strings
