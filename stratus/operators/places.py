"""Cities near each other, on the globe or by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.lookups import with_resolution

EARTH_KM = 6371.0
METRE = 0.001
#: Cities further apart than this are no neighbours.
NEARBY_KM = 100.0
NEIGHBOURS = 5
#: Widths of the cubes that cities are sorted into, each half the one before; the last is about 25 m.
CUBE_LEVELS = 13
#: Edits that a typed name may be away from a stored one.
MOST_EDITS = 2
#: Names up to this length are found by their spellings, longer ones by their pieces.
SPELLED = 24
#: Stands for any letter; compared names are lower-cased, so none holds it.
BLANK = "X"
#: Names are few bytes and their spellings many, so names are dealt out to this many tasks first.
SPELLING_TASKS = 96


def _furthest(point: dict[str, Column], width: Column) -> Column:
    """The distance from a point to the furthest corner of the cube cx, cy, cz."""
    return F.sqrt(sum(
        F.pow(F.greatest(at - F.col(f"c{a}") * width, (F.col(f"c{a}") + 1) * width - at), F.lit(2)) for a, at in point.items()
    ))


def _closest(point: dict[str, Column], width: Column) -> Column:
    """The distance from a point to the cube cx, cy, cz, 0 inside it."""
    return F.sqrt(sum(
        F.pow(F.greatest(F.col(f"c{a}") * width - at, at - (F.col(f"c{a}") + 1) * width, F.lit(0.0)), F.lit(2)) for a, at in point.items()
    ))


def nearest_cities(cities: DataFrame, within_km: float = NEARBY_KM, most: int = NEIGHBOURS) -> DataFrame:
    """The nearest other cities of each city, those with the lower id first at equal distance.

    Cities are points in space, sorted into cubes, so neither the poles nor the 180th meridian
    are a border.  The cubes come in several widths: where cities lie close together, a smaller
    cube already holds enough of them, and none further away than its corners is looked at.  So
    the cities compared with one city stay few, however many lie within the distance.
    Cities without valid coordinates have no neighbours.  Columns: city_id, neighbour_id.
    """
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    spot, cube = ["latitude", "longitude"], ["level", "cx", "cy", "cz"]
    valid = cities.where(
        "city_id is not null and latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    ).select("city_id", *spot)
    # Of the cities at one spot, the first ones are the nearest for all that look there.
    at_spot = Window.partitionBy(*spot).orderBy("city_id")
    on_axes = {axis: EARTH_KM * value for axis, value in axes.items()}
    points = valid.withColumn("nth", F.row_number().over(at_spot)).where(F.col("nth") <= most + 1).withColumns(on_axes)
    width = F.lit(within_km) / F.pow(F.lit(2.0), F.col("level"))
    in_cube = {f"c{axis}": F.floor(F.col(axis) / width) for axis in axes}
    placed = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(CUBE_LEVELS - 1)))).withColumns(in_cube)
    # A cube with enough cities bounds the search by its furthest corner, and a little more as
    # the way over the ground is longer than the straight line.
    crowded = placed.groupBy(*cube).agg(F.count("*").alias("held")).where(F.col("held") > most)
    # Of the crowded cubes around a spot, which lie within each other, the smallest one counts.
    spots = placed.where("nth = 1").select(*spot, *cube).join(crowded, cube, "left").where("held is not null or level = 0")
    smallest = spots.groupBy(*spot).agg(F.max(F.when(F.col("held").isNotNull(), F.col("level"))).alias("level"))
    smallest = smallest.withColumns(on_axes).withColumns(in_cube)
    corner = _furthest({axis: F.col(axis) for axis in axes}, width)
    reach = (
        smallest.withColumn("reach", F.least(F.lit(within_km), corner * 1.0001))
        .withColumn("level", F.least(F.floor(F.log2(F.lit(within_km) / F.col("reach"))), F.lit(CUBE_LEVELS - 1)).cast("int"))
    )
    seekers = reach.select(F.struct(*spot, *axes, "reach").alias("spot"), "level")
    for axis in axes:
        first, last = (F.floor((F.col(f"spot.{axis}") + side * F.col("spot.reach")) / width) for side in (-1, 1))
        seekers = seekers.withColumn(f"c{axis}", F.explode(F.sequence(first, last)))
    # Most cubes around a spot are out of reach, or lie wholly above or below the ground.
    spot_at, centre = {axis: F.col(f"spot.{axis}") for axis in axes}, {axis: F.lit(0.0) for axis in axes}
    seekers = seekers.where(
        (_closest(spot_at, width) <= F.col("spot.reach"))
        & (_closest(centre, width) <= EARTH_KM + METRE) & (_furthest(centre, width) >= EARTH_KM - METRE)
    )
    # Cities are needed only in cubes of the widths that are searched, at most CUBE_LEVELS rows.
    placed = placed.join(F.broadcast(reach.select("level").distinct()), "level")
    straight = F.sqrt(sum(F.pow(F.col(axis) - F.col(f"spot.{axis}"), F.lit(2)) for axis in axes))
    # The way over the ground, from the straight line through it; rounded to a tenth of a
    # millimetre, so that equal distances are equal on both sides of the 180th meridian.
    ground = F.round(2 * EARTH_KM * F.asin(F.least(straight / (2 * EARTH_KM), F.lit(1.0))), 7)
    # Both sides hold many more rows than their files suggest: neither is to be broadcast.
    from_spot = Window.partitionBy(*spot).orderBy("distance", "neighbour_id")
    near = (
        seekers.join(placed.hint("merge"), cube).withColumn("distance", ground).where(F.col("distance") <= F.col("spot.reach"))
        .select(*[F.col(f"spot.{c}").alias(c) for c in spot], F.col("city_id").alias("neighbour_id"), "distance")
        .withColumn("rank", F.row_number().over(from_spot)).where(F.col("rank") <= most + 1).drop("rank")
    )
    nearest = Window.partitionBy("city_id").orderBy("distance", "neighbour_id")
    return (
        valid.join(near.hint("merge"), spot).where(F.col("city_id") != F.col("neighbour_id"))
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= most).select("city_id", "neighbour_id")
    )


def nearby_city_check(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Each city's mean temperature of a month beside that of its nearest neighbours.

    Columns: city_id, month, avg_temperature, neighbour_count, neighbour_temperature (each
    neighbour counts alike), difference.
    """
    months = (
        records.where("city_id is not null and temperature is not null and recorded_at is not null")
        .groupBy("city_id", F.trunc(F.to_date("recorded_at"), "month").alias("month"))
        .agg(F.avg("temperature").alias("avg_temperature"))
    )
    of_neighbours = months.withColumnsRenamed({"city_id": "neighbour_id", "avg_temperature": "near"})
    around = nearest_cities(cities).join(of_neighbours, "neighbour_id").groupBy("city_id", "month").agg(
        F.count("*").alias("neighbour_count"), F.avg("near").alias("neighbour_temperature")
    )
    return months.join(around, ["city_id", "month"]).select(
        "city_id", "month", "avg_temperature", "neighbour_count", "neighbour_temperature",
        (F.col("avg_temperature") - F.col("neighbour_temperature")).alias("difference"),
    )


def _piece(length: Column, number: int) -> tuple[Column, Column]:
    """Where a piece of a name of ``length`` starts, counted from 0, and how long it is."""
    start = F.floor(length * number / (MOST_EDITS + 1)).cast("int")
    return start, F.floor(length * (number + 1) / (MOST_EDITS + 1)).cast("int") - start


def _spellings(names: DataFrame, name: str) -> DataFrame:
    """Each name with up to ``MOST_EDITS`` letters left out or blanked, in every way.

    Columns: ``name``, text, dropped and blanked (how many letters).
    """
    rows = names.repartition(SPELLING_TASKS, name).select(name, F.struct(
        F.col(name).alias("text"), F.lit(0).alias("dropped"), F.lit(0).alias("blanked"), F.lit(1).alias("next")
    ).alias("s"))
    text, size = F.col("s.text"), F.char_length("s.text")

    def changed(put: str, dropped: int):
        return lambda i: F.struct(
            F.concat(F.substring(text, F.lit(1), i - 1), F.lit(put), F.substring(text, i + 1, size)).alias("text"),
            (F.col("s.dropped") + dropped).alias("dropped"), (F.col("s.blanked") + 1 - dropped).alias("blanked"),
            (i + 1 - dropped).alias("next"),
        )

    left = F.when(F.col("s.next") <= size, F.sequence(F.col("s.next"), size)).otherwise(F.array().cast("array<int>"))
    done = F.array(F.struct("s.text", "s.dropped", "s.blanked", (size + 1).alias("next")))
    for _ in range(MOST_EDITS):
        rows = rows.select(name, F.explode(F.concat(
            done, F.transform(left, changed("", 1)), F.transform(left, changed(BLANK, 0))
        )).alias("s"))
    return rows.select(name, "s.text", "s.dropped", "s.blanked")


def _closest_by_spelling(names: DataFrame, stored: DataFrame) -> DataFrame:
    """For each typed name, the fewest edits to a stored one and the first name that far away.

    An edit leaves a letter out of either name or blanks one in both, so names that many edits
    apart share a spelling.  Of the stored names with one spelling only the first can be the
    answer, so no typed name meets all names like it.  Columns: typed, edits, name.
    """
    first = _spellings(stored, "stored").groupBy("text", F.col("dropped").alias("missing")).agg(F.min("stored").alias("name"))
    edits = F.col("dropped") + F.col("missing") + F.col("blanked")
    # Spellings are many more than their names: neither side is to be broadcast.
    return _spellings(names, "typed").join(first.hint("merge"), "text").select("typed", edits.alias("edits"), "name").where(
        F.col("edits") <= MOST_EDITS
    )


def suggest_city_names(lookups: DataFrame, cities: DataFrame) -> DataFrame:
    """For each typed name that did not resolve, the stored name with the fewest edits.

    Names are found by their spellings with letters left out or blanked.  Those are too many
    for a long name: it is cut into one piece more than edits are allowed, so one piece of it
    stands unchanged in any name that is close enough, at most that many places off, and only
    names that share such a piece are compared.
    Columns: position, query_name, suggested_name, edits, city_count, city_id (the lowest).
    """
    compared = lambda name: F.lower(F.trim(name))
    typed = with_resolution(lookups).where("city_id is null").select("position", "query_name", compared("query_name").alias("typed"))
    stored = cities.select("city_id", compared("city_name").alias("stored")).where("stored <> ''").groupBy("stored").agg(
        F.count("*").alias("city_count"), F.min("city_id").alias("city_id")
    )
    numbers = range(MOST_EDITS + 1)
    own = F.char_length("stored")
    pieces = stored.where(own > SPELLED).select("stored", F.explode(F.array(*[
        F.struct(own.alias("length"), F.lit(i).alias("number"), F.substring(F.col("stored"), _piece(own, i)[0] + 1, _piece(own, i)[1]).alias("text"))
        for i in numbers
    ])).alias("piece"))
    names = typed.select("typed").where("typed <> ''").distinct()
    shifts = F.array(*[F.lit(s) for s in range(-MOST_EDITS, MOST_EDITS + 1)])
    size = F.char_length("typed")
    probes = (
        names.where(size > SPELLED - MOST_EDITS).select("typed", F.explode(shifts).alias("longer")).withColumn("length", F.char_length("typed") + F.col("longer"))
        .where("length > 0").select("typed", "length", F.explode(shifts).alias("shift"))
    )
    starts = [_piece(F.col("length"), i) for i in numbers]
    probes = probes.select("typed", F.explode(F.array(*[
        F.struct("length", F.lit(i).alias("number"), F.when(start + F.col("shift") >= 0, F.substring(F.col("typed"), start + F.col("shift") + 1, size)).alias("text"))
        for i, (start, size) in enumerate(starts)
    ])).alias("piece"))
    edits = F.levenshtein("typed", "stored", MOST_EDITS)
    long = probes.join(pieces, "piece").select("typed", "stored").distinct().select("typed", edits.alias("edits"), F.col("stored").alias("name"))
    short = _closest_by_spelling(names.where(size <= SPELLED + MOST_EDITS), stored.select("stored").where(own <= SPELLED))
    best = short.union(long.where("edits >= 0")).groupBy("typed").agg(F.min(F.struct("edits", "name")).alias("best"))
    return (
        typed.join(best, "typed").join(stored, F.col("best.name") == F.col("stored"))
        .select("position", "query_name", F.col("stored").alias("suggested_name"), "best.edits", "city_count", "city_id")
    )
