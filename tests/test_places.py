"""Neighbouring cities, typed names, percentiles and validity periods against brute force."""

from __future__ import annotations

import json
import math
import random
import tempfile
import time
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_dir
from stratus.operators import history, places
from stratus.plans import jobs
from stratus.plans.percentiles import SHARES, monthly_summaries
from stratus.schemas import API_RESPONSES, CITIES, LOOKUP_RESPONSES, WEATHER_RECORDS
from stratus.sources.tables import read_table
from stratus.streaming import silences
from stratus.streaming.monitors import StreamPaths
from test_payload import GOOD


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def expected_names(typed, stored):
    names = defaultdict(list)
    for city_id, name in stored:
        if name and name.strip(" "):
            names[name.strip(" ").lower()].append(city_id)
    found = []
    for position, query in typed:
        name = (query or "").strip(" ").lower()
        close = [(edits(name, n), n.encode()) for n in names if abs(len(n) - len(name)) <= 2] if name else []
        if close and min(close)[0] <= 2:
            count, best = min(close)
            ids = names[best.decode()]
            found.append((position, query, best.decode(), count, len(ids), min(ids)))
    return found


def test_typed_names_equal_comparing_all_pairs(spark):
    for scale in ("sf0.001", "odd"):
        typed, cities = (read_table(spark, data_dir(scale), t) for t in ("typed_lookups", "cities"))
        open_names = places.with_resolution(typed).where("city_id is null").select("position", "query_name")
        want = expected_names(map(tuple, open_names.collect()), [tuple(r) for r in cities.select("city_id", "city_name").collect()])
        assert sorted(tuple(r) for r in jobs.suggest_city_names(spark, data_dir(scale)).collect()) == sorted(want)


def test_short_and_edited_names(spark):
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abé ") for _ in range(n))
    stored = [(i, word(rng.randrange(9))) for i in range(150)] + [(900, None), (901, "  "), (902, "x" * 120)]
    typed = [(i, word(rng.randrange(9))) for i in range(150)] + [(900, ""), (901, "x" * 59 + "y" + "x" * 61)]
    lookups = spark.createDataFrame([(p, q, 404, None) for p, q in typed], LOOKUP_RESPONSES)
    cities = spark.createDataFrame([(i, n, None, None, None) for i, n in stored], CITIES)
    got = sorted(tuple(r) for r in places.suggest_city_names(lookups, cities).collect())
    assert got == sorted(expected_names(typed, stored))


def test_like_names_are_not_all_compared(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = spark.createDataFrame([(f"port{a}{b}",) for a in letters for b in letters], "typed string")
    # All 676 names are within two edits of each other: 456,976 pairs.
    found = places._closest_by_spelling(names, names.withColumnRenamed("typed", "stored"))
    assert found.count() < 100 * 676
    best = found.groupBy("typed").agg(F.min(F.struct("edits", "name")).alias("best"))
    assert best.where("best.edits = 0 and best.name = typed").count() == 676


def expected_neighbours(rows):
    want = set()
    for i, _, _, lat, lon in rows:
        near = []
        for j, _, _, lat2, lon2 in rows:
            if i == j or max(abs(lat), abs(lat2)) > 90:
                continue
            a, b, c = (math.radians(float(v)) for v in (lat, lat2, lon - lon2))
            h = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(c / 2) ** 2
            near.append((round(2 * 6371 * math.asin(math.sqrt(min(h, 1))), 6), j))
        want |= {(i, j) for d, j in sorted(near)[:5] if d <= 100}
    return want


def test_neighbours_across_poles_and_the_date_line(spark):
    rng = random.Random(4)
    spots = [(rng.uniform(-2, 2), rng.choice([179, -179]) + rng.uniform(-1, 1)) for _ in range(80)]
    spots += [(rng.choice([1, -1]) * rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(80)]
    spots += [(0.0, 180.0), (0.0, -180.0), (95.0, 0.0), (5.0, 5.0), (5.0, 5.0), (5.0, 5.0)]
    rows = [(i, "", "", Decimal(f"{a:.5f}"), Decimal(f"{(o + 180) % 360 - 180 if abs(o) > 180 else o:.5f}")) for i, (a, o) in enumerate(spots)]
    want = expected_neighbours(rows)
    assert {tuple(r) for r in places.nearest_cities(spark.createDataFrame(rows, CITIES)).collect()} == want


def test_neighbours_where_cities_lie_closer_and_closer(spark):
    rng = random.Random(5)
    spread = [4.0, 0.5, 0.05, 0.002]
    spots = [(50 + rng.gauss(0, d), 8 + rng.gauss(0, d)) for d in spread for _ in range(100)]
    rows = [(i, "", "", Decimal(f"{a:.5f}"), Decimal(f"{o:.5f}")) for i, (a, o) in enumerate(spots)]
    assert {tuple(r) for r in places.nearest_cities(spark.createDataFrame(rows, CITIES)).collect()} == expected_neighbours(rows)


def test_neighbours_of_repeated_and_incomplete_cities(spark):
    spots = [(1, "1", "2"), (1, "1", "2"), (2, "1.1", "2"), (3, None, "2"), (4, "1", None), (None, "1", "2"), (5, "1", "181"), (6, "-50", "2")]
    rows = [(i, "", "", lat and Decimal(lat), lon and Decimal(lon)) for i, lat, lon in spots]
    found = places.nearest_cities(spark.createDataFrame(rows, CITIES)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2), (1, 2), (2, 1), (2, 1)]
    assert places.nearest_cities(spark.createDataFrame([], CITIES)).count() == 0


def shuffled_rows(df):
    """Runs ``df``, planned without adaptive execution, and adds up the rows that its exchanges wrote."""
    def below(node):
        written, children = node.metrics().get("shuffleRecordsWritten"), node.children()
        return (written.get().value() if written.isDefined() else 0) + sum(below(children.apply(i)) for i in range(children.size()))

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return below(execution.executedPlan())


def test_lonely_cities_are_not_sought_in_cubes_that_can_hold_none(spark):
    # Each city has 27 cubes around it and lies in 13, one of each width.
    rng = random.Random(6)
    spots = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(400)]
    rows = [(i, "", "", Decimal(f"{a:.5f}"), Decimal(f"{o:.5f}")) for i, (a, o) in enumerate(spots)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert shuffled_rows(places.nearest_cities(spark.createDataFrame(rows, CITIES))) < 45 * len(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_neighbours_of_a_crowd_are_found_without_all_its_pairs(spark):
    # 40,000 cities at one spot make 1.6 billion pairs, which take minutes.
    crowd = spark.range(40_000).selectExpr(
        "id as city_id", "'' as city_name", "'' as country", "cast(1 as decimal(8,5)) as latitude", "cast(2 as decimal(8,5)) as longitude"
    )
    start = time.monotonic()
    found = places.nearest_cities(crowd).groupBy("city_id").agg(F.sort_array(F.collect_list("neighbour_id")).alias("near"))
    assert found.where("near <> filter(array(0, 1, 2, 3, 4, 5), (n, i) -> n <> city_id and (i < 5 or city_id < 5))").count() == 0
    assert found.count() == 40_000 and time.monotonic() - start < 60


def test_percentiles_are_close_and_summaries_small(spark):
    folder = data_dir("sf0.01")
    records, cities = (read_table(spark, folder, t) for t in ("weather_records", "cities"))
    groups = defaultdict(list)
    for country, year, t in records.join(cities, "city_id").where("temperature is not null and recorded_at is not null").select(
        "country", F.year("recorded_at"), "temperature"
    ).collect():
        groups[country, year].append(t)
    got = jobs.temperature_percentiles(spark, folder).collect()
    assert {(r.country, r.year): r.record_count for r in got} == {k: len(v) for k, v in groups.items()}
    for r in got:
        values = groups[r.country, r.year]
        assert r.p10 <= r.p50 <= r.p90
        for name, share in SHARES.items():
            assert sum(v < r[name] for v in values) <= (share + 0.02) * len(values)
            assert sum(v <= r[name] for v in values) >= (share - 0.02) * len(values)
    assert monthly_summaries(records, cities).agg(F.max(F.length("sketch"))).first()[0] < 20_000


def test_records_read_the_version_of_their_time(spark):
    start, scratch = datetime(2025, 1, 1), tempfile.mkdtemp(prefix="history-")
    names = ["Ash", "Ash", "Elm", "Elm", "Ash", None]
    seen = [(1, start + timedelta(days=i), i, n, "AA") for i, n in enumerate(names)] + [(2, start, 9, "Oak", "BB"), (1, start, -1, "Old", "AA")]
    observed = spark.createDataFrame(seen, "city_id long, recorded_at timestamp_ntz, seq long, city_name string, country string")
    cities = spark.createDataFrame([(1, "Ash", "AA", None, None), (3, "Fir", None, None, None)], CITIES)
    versions = history.city_versions(cities, observed.repartition(4), f"{scratch}/observed")
    got = {(r.city_id, r.version): (r.city_name, r.valid_from, r.valid_to) for r in versions.collect()}
    day = lambda i: start + timedelta(days=i)
    assert got == {
        (1, 1): ("Ash", None, day(2)), (1, 2): ("Elm", day(2), day(4)), (1, 3): ("Ash", day(4), day(5)), (1, 4): (None, day(5), None),
        (2, 1): ("Oak", start, None), (3, 1): ("Fir", None, None),
    }
    times = [(1, day(-5)), (1, day(2)), (1, day(3.9)), (1, day(4)), (1, day(50)), (2, day(-1)), (2, day(0)), (3, day(1)), (4, day(1)), (None, day(1)), (1, None)]
    records = spark.createDataFrame([(i, c, 1, *[1.0] * 4, 1, 1, 1, t) for i, (c, t) in enumerate(times)], WEATHER_RECORDS)
    dated = history.version_of_records(records, versions, f"{scratch}/events").orderBy("record_id").collect()
    assert [r.version for r in dated] == [1, 2, 2, 3, 4, None, 1, 1, None, None, None]


def test_an_alert_shows_while_the_silence_lasts(spark):
    start, root = datetime(2025, 1, 1), tempfile.mkdtemp(prefix="silences-")
    # Responses made up for the test: city 1 stops for nine days, city 2 goes on.
    landed = lambda seq, city, day, ok=True: (seq, str(city), 200 if ok else 500, json.dumps(GOOD | {"id": city}), start + timedelta(days=day))
    first = [landed(1, 1, 0), landed(2, 2, 0), landed(3, 2, 4), landed(4, 1, 6, ok=False), landed(5, 2, 7.5)]
    second = [landed(5, 2, 7.5), landed(6, 1, 9), landed(7, 2, 14)]
    found = []
    for rows in (first, second):
        spark.createDataFrame(rows, API_RESPONSES).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        paths = StreamPaths(f"{root}/landing", f"{root}/checkpoint", f"{root}/output")
        silences.silence_stream(spark, paths)
        found.append([tuple(r) for r in silences.silent_cities(silences.city_days_table(spark, paths)).collect()])
    assert found == [[(1, start, None)], [(1, start, start + timedelta(days=9))]]
