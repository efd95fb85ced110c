"""Order-based analyses with one city holding a third of the rows, against brute force."""

from __future__ import annotations

import json
import random
import tempfile
from datetime import date, datetime, timedelta


from stratus.operators import timelines as TL
from stratus.plans.rollups import DailyRollups
from stratus.schemas import API_RESPONSES, WEATHER_RECORDS
from test_payload import GOOD

START = datetime(2025, 3, 8)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="timelines-") + "/ranged"


def records(spark, seed=1, n=900):
    """Made-up records: city 1 has a third of them; times repeat, run late or are missing."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        city = 1 if i % 3 == 0 else rng.choice([None, *range(2, 20)])
        time = None if rng.random() < 0.02 else START + timedelta(minutes=i - rng.choice([0, 0, 0, rng.randrange(500)]))
        rows.append((i * 2, city, rng.choice([None, 1, 2, 3, 4, 9]), rng.choice([None, 1.5, 20.0]), 1.0, 1.0, 1.0, 1, rng.choice([None, 40, 90]), 1, time))
    return rows, spark.createDataFrame(rows, WEATHER_RECORDS).repartition(5)


def test_late_records(spark):
    rows, table = records(spark)
    want, latest, by_city = [], None, {}
    for r in rows:
        number, city, time = r[0], r[1], r[10]
        if time is None:
            continue
        if latest and latest > time:
            in_city = by_city.get(city) if city is not None else None
            want.append((number, city, time, latest, int((latest - time).total_seconds()),
                         int((in_city - time).total_seconds()) if in_city and in_city > time else None))
        latest = max(latest or time, time)
        by_city[city] = max(by_city.get(city, time), time)
    assert sorted(tuple(r) for r in TL.late_records(table, scratch()).collect()) == want


def test_outages_are_joined_across_ranges(spark):
    rng = random.Random(2)
    polls, state = [], {}
    for seq in range(1200):
        key = "busy" if seq % 3 == 0 else rng.choice("abcdé")
        state[key] = rng.random() < 0.02 if state.get(key, True) else rng.random() < 0.6
        polls.append((seq * 5 - 700, key, "inserted" if state[key] else rng.choice(["failed", "rejected"]), START + timedelta(seconds=seq)))
    want, open_runs = [], {}
    for seq, key, outcome, time in polls:
        run = open_runs.get(key)
        if outcome != "inserted":
            run = run or [key, seq, seq, 0, time, None]
            open_runs[key] = [*run[:2], seq, run[3] + 1, *run[4:]]
        elif run:
            want.append((*open_runs.pop(key)[:5], time))
    want += map(tuple, open_runs.values())
    table = spark.createDataFrame(polls + polls[:50], "seq long, request_key string, outcome string, fetched_at timestamp_ntz")
    assert sorted(tuple(r) for r in TL.poll_outages(table.repartition(4), scratch()).collect()) == sorted(want)


def test_transitions_follow_observation_time(spark):
    rows, table = records(spark, seed=3)
    mains = {1: "Rain", 2: "Rain", 3: None, 4: "rain"}
    conditions = spark.createDataFrame([(k, v) for k, v in mains.items()], "condition_id long, main string")
    cities = spark.createDataFrame([(c, "Ash", None) for c in range(1, 15)], "city_id long, city_name string, country string")
    want = []
    for city in range(1, 15):
        seen = {}
        for r in rows:
            if r[1] == city and r[2] in mains and r[10] is not None:
                seen.setdefault(r[10], mains[r[2]])
        kinds = [seen[t] for t in sorted(seen)]
        changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
        if kinds:
            want.append((city, "Ash", None, len(kinds), changes, 100 * changes / (len(kinds) - 1) if len(kinds) > 1 else None))
    assert sorted(tuple(r) for r in TL.condition_transitions(table, cities, conditions, scratch()).collect()) == want


def test_year_before_needs_the_same_month(spark):
    at = lambda *day: datetime(*day)
    rows = [(1, at(2023, 12, 31), 4.0), (1, at(2024, 2, 29), 1.0), (1, at(2024, 2, 1), 2.0), (1, at(2025, 2, 3), None), (1, at(2026, 2, 1), 5.0)]
    full = [(i, c, 1, t, t, t, t, 1, 50, 1, d) for i, (c, d, t) in enumerate(rows)]
    got = TL.year_over_year(spark.createDataFrame(full, WEATHER_RECORDS)).orderBy("month").collect()
    assert [(r.month, r.record_count, r.avg_temperature, r.avg_temperature_year_before) for r in got] == [
        (date(2023, 12, 1), 1, 4.0, None), (date(2024, 2, 1), 2, 1.5, None), (date(2025, 2, 1), 1, None, 1.5), (date(2026, 2, 1), 1, 5.0, None),
    ]


def test_rollups_take_late_responses_once(spark):
    rows, table = records(spark, seed=4, n=60)
    landed = [(i, "1", 200, json.dumps(GOOD | {"dt": 1741392000 + 7200 * i}), START + timedelta(days=i // 8)) for i in range(20)]
    responses = spark.createDataFrame([*landed, landed[3]], API_RESPONSES)
    rollups = DailyRollups(spark, scratch())
    rollups.load(table)
    rollups.load(table)
    old = {(r.city_id, r.day): r for r in rollups.table.current().collect()}
    assert sum(r.observations for r in old.values()) == sum(r[1] is not None and r[10] is not None for r in rows)

    changed = rollups.refresh(responses.where("seq >= 5"), "first").collect() + rollups.refresh(responses, "second").collect()
    assert sum(r.observation_count - r.old_count for r in changed) == 20
    current = {(r.city_id, r.day): r for r in rollups.table.current().collect()}
    assert {k for k in current if current[k] != old.get(k)} == {(1, date(2025, 3, 8)), (1, date(2025, 3, 9))}
    assert sum(r.observations for r in current.values()) == sum(r.observations for r in old.values()) + 20
    for name in ("first", "third"):  # a rerun, and the same responses landed again
        assert rollups.refresh(responses, name).isEmpty()
    assert {(r.city_id, r.day): r for r in rollups.table.current().collect()} == current
