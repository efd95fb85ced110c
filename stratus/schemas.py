"""Declared schemas of the stored tables, the landed inputs and the API payload.

Every read in the library uses these; nothing is inferred.  Keys are 64-bit and
measurements are doubles so that 32-bit values written by other stores widen
without loss.  Times are UTC wall-clock values held as ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- stored tables -----------------------------------------------------------

CITIES = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DecimalType(8, 5)),
    T.StructField("longitude", T.DecimalType(8, 5)),
])

WEATHER_CONDITIONS = T.StructType([
    T.StructField("condition_id", T.LongType()),
    T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("icon", T.StringType()),
])

WEATHER_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("condition_id", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("feels_like", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("pressure", T.IntegerType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

WIND_DATA = T.StructType([
    T.StructField("wind_id", T.LongType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_deg", T.IntegerType()),
])

# The four stored tables, parents before children (the order writes must follow).
STORED_TABLES = {
    "cities": CITIES,
    "weather_conditions": WEATHER_CONDITIONS,
    "weather_records": WEATHER_RECORDS,
    "wind_data": WIND_DATA,
}

# Primary key of each stored table.
PRIMARY_KEYS = {
    "cities": "city_id",
    "weather_conditions": "condition_id",
    "weather_records": "record_id",
    "wind_data": "wind_id",
}

# Declared varchar limits of the stored tables, in characters.
VARCHAR_LIMITS = {
    "cities": {"city_name": 50, "country": 5},
    "weather_conditions": {"main": 50, "description": 100, "icon": 10},
}

# --- landed inputs -------------------------------------------------------------

POLL_TARGETS = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("city_id", T.LongType()),
])

API_RESPONSES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

LOOKUP_RESPONSES = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

INPUT_TABLES = {
    "poll_targets": POLL_TARGETS,
    "api_responses": API_RESPONSES,
    "lookup_responses": LOOKUP_RESPONSES,
    "later_responses": API_RESPONSES,
    "typed_lookups": LOOKUP_RESPONSES,
}

ALL_TABLES = {**STORED_TABLES, **INPUT_TABLES}

# --- API payload ---------------------------------------------------------------

# Only the keys the collectors use.  Anything else in a body is ignored.  A value
# of the wrong type for one of these fields makes the whole body invalid, which
# the parser reports through the corrupt-record column.
CORRUPT_COLUMN = "_corrupt_record"

# Text fields are read as variants, which keep the JSON type: a number there is an error.
# So are the elements of ``weather``, of which only the first is used and checked.
PAYLOAD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.VariantType()),
    T.StructField("dt", T.LongType()),
    T.StructField("sys", T.StructType([T.StructField("country", T.VariantType())])),
    T.StructField("coord", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])),
    T.StructField("weather", T.ArrayType(T.VariantType())),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
    ])),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("wind", T.StructType([
        T.StructField("speed", T.DoubleType()),
        T.StructField("deg", T.IntegerType()),
    ])),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

# Measurements under ``main`` that every stored observation must carry (NULL allowed).
MAIN_MEASUREMENTS = ("temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity")

# One flat observation per valid response: what the four stored tables are built from.
OBSERVATION = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DecimalType(8, 5)),
    T.StructField("longitude", T.DecimalType(8, 5)),
    T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("icon", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("feels_like", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("pressure", T.IntegerType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_deg", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

OBSERVATION_COLUMNS = [f.name for f in OBSERVATION.fields]
RECORD_COLUMNS = [f.name for f in WEATHER_RECORDS.fields]
WIND_COLUMNS = [f.name for f in WIND_DATA.fields]
CITY_COLUMNS = [f.name for f in CITIES.fields]
CONDITION_COLUMNS = [f.name for f in WEATHER_CONDITIONS.fields]

# New records joined with their wind rows: what one ingest adds to the fact tables.
INGESTED = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("wind_id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("condition_id", T.LongType()),
    *[f for f in WEATHER_RECORDS.fields[3:]],
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_deg", T.IntegerType()),
])
INGESTED_COLUMNS = [f.name for f in INGESTED.fields]


def ddl(schema: T.StructType) -> str:
    """Spark DDL text of a schema, for ``CREATE TABLE`` and CSV reads."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
