"""Column expressions that decode and check weather-API response bodies.

A body is parsed once, with the declared payload schema, into a struct column.
The checks then read that struct.  Only when a value comes back NULL do they look
at the raw text again, to tell a key that is present with a JSON null (allowed)
from a key that is absent (not allowed); those extra scans touch few rows.

A response is *valid* when its status is 200 and :func:`reject_reason` is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.schemas import CORRUPT_COLUMN, MAIN_MEASUREMENTS, PAYLOAD

# Options for the body parser: a value of the wrong type, or text such as "NaN"
# where a number belongs, marks the body corrupt instead of becoming NULL silently.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}

# Observation times that a TIMESTAMP can hold in 64 bits of microseconds, as epoch seconds.
MAX_EPOCH_SECONDS = (2**63 - 1) // 10**6
MIN_EPOCH_SECONDS = -MAX_EPOCH_SECONDS


def parse_body(body: Column | str) -> Column:
    """The body decoded with the payload schema; unknown fields are ignored."""
    return F.from_json(_col(body), PAYLOAD, PARSE_OPTIONS)


def is_one_value(body: Column | str) -> Column:
    """Whether the text holds one JSON value and nothing after it."""
    length = F.json_array_length(F.concat(F.lit("["), _col(body), F.lit("]")))
    return F.coalesce(length == 1, F.lit(False))


def _is_text(value: Column) -> Column:
    """Whether a variant is a JSON string or null; true for a missing one."""
    return F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))


def _text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def _first_weather(parsed: Column, key: str) -> Column:
    """A value of the first ``weather`` element, as a variant."""
    return F.try_variant_get(F.get(parsed["weather"], 0), f"$.{key}", "variant")


def epoch_to_utc(seconds: Column | str) -> Column:
    """Epoch seconds as a UTC wall-clock ``TIMESTAMP_NTZ``, whatever the session zone."""
    s = _col(seconds)
    in_range = s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    shifted = F.timestamp_add("SECOND", s, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(in_range, shifted)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from one wall-clock time to another, fractions dropped.

    ``timestamp_diff`` passes through the session time zone, whose daylight-saving gap
    would add an hour.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("bigint")


def plain_text(ts: Column | str) -> Column:
    """A UTC wall-clock time as ``YYYY-MM-DD HH:MM:SS`` (the local store's form).

    Rendered by casting, not ``date_format``: the formatter passes through the
    session time zone, which moves wall times that fall in its daylight-saving gap.
    """
    return F.substring_index(_col(ts).cast("timestamp_ntz").cast("string"), ".", 1)


def iso_text(ts: Column | str) -> Column:
    """A UTC wall-clock time as ``YYYY-MM-DDTHH:MM:SS+00:00`` (the hosted store's form)."""
    return F.concat(F.replace(plain_text(ts), F.lit(" "), F.lit("T")), F.lit("+00:00"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_key(obj_text: Column, key: str) -> Column:
    """True when the JSON object text has ``key`` at its top level, even with a null value."""
    return F.coalesce(F.array_contains(F.json_object_keys(obj_text), key), F.lit(False))


def reject_reason(body: Column | str, parsed: Column | str) -> Column:
    """Why a body cannot be stored, naming the first problem found; NULL when it can.

    ``parsed`` must be :func:`parse_body` of ``body``.  Present-but-null values are
    allowed, except for ``id`` and ``dt``.
    """
    b, p = _col(body), _col(parsed)
    corrupt = p[CORRUPT_COLUMN].isNotNull()

    def present(value: Column, obj_text: Column, key: str) -> Column:
        return value.isNotNull() | _has_key(obj_text, key)

    sys_text = F.get_json_object(b, "$.sys")
    coord_text = F.get_json_object(b, "$.coord")
    main_text = F.get_json_object(b, "$.main")
    first_text = F.get_json_object(b, "$.weather[0]")
    weather = p["weather"]
    first = {k: _first_weather(p, k) for k in ("main", "description", "icon")}
    first_type = F.schema_of_variant(F.get(weather, 0))

    checks: list[tuple[Column, str]] = [
        (b.isNull(), "body is NULL"),
        (p.isNull() | ~is_one_value(b) | (corrupt & F.json_object_keys(b).isNull()), "body is not a JSON object"),
        (~present(p["id"], b, "id"), "missing id"),
        (~present(p["dt"], b, "dt"), "missing dt"),
        (~present(p["name"], b, "name"), "missing name"),
        (~present(p["sys"]["country"], sys_text, "country"), "missing sys.country"),
        (~present(p["coord"]["lat"], coord_text, "lat"), "missing coord.lat"),
        (~present(p["coord"]["lon"], coord_text, "lon"), "missing coord.lon"),
        (~present(weather, b, "weather"), "missing weather"),
    ]
    checks += [
        (~present(p["main"][m], main_text, m), f"missing main.{m}") for m in MAIN_MEASUREMENTS
    ]
    checks += [
        (corrupt | ~(_is_text(p["name"]) & _is_text(p["sys"]["country"])), "a used value has the wrong type"),
        (~(_is_text(first["main"]) & _is_text(first["description"]) & _is_text(first["icon"])),
         "a used value has the wrong type"),
        (~(F.startswith(first_type, F.lit("OBJECT")) | (first_type == "VOID")), "a used value has the wrong type"),
        (p["id"].isNull(), "id is NULL"),
        (p["dt"].isNull(), "dt is NULL"),
        (~p["dt"].between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), "dt is out of range"),
        (weather.isNull(), "weather is NULL"),
        (F.size(weather) == 0, "weather is empty"),
    ]
    checks += [
        (~present(first[k], first_text, k), f"weather[0] lacks {k}")
        for k in ("main", "description", "icon")
    ]

    reason = None
    for cond, text in checks:
        reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    return reason


def is_ok_status(status: Column | str) -> Column:
    """HTTP 200; NULL (a failed transport) is not."""
    return _col(status).eqNullSafe(200)


def observation_columns(parsed: Column | str) -> list[Column]:
    """The flat observation of a valid body, in :data:`stratus.schemas.OBSERVATION` order
    (without ``seq``)."""
    p = _col(parsed)
    main = p["main"]
    return [
        p["id"].alias("city_id"),
        _text(p["name"]).alias("city_name"),
        _text(p["sys"]["country"]).alias("country"),
        coordinate(p["coord"]["lat"]).alias("latitude"),
        coordinate(p["coord"]["lon"]).alias("longitude"),
        *[_text(_first_weather(p, k)).alias(k) for k in ("main", "description", "icon")],
        main["temp"].alias("temperature"),
        main["feels_like"].alias("feels_like"),
        main["temp_min"].alias("temp_min"),
        main["temp_max"].alias("temp_max"),
        main["pressure"].alias("pressure"),
        main["humidity"].alias("humidity"),
        p["visibility"].alias("visibility"),
        p["wind"]["speed"].alias("wind_speed"),
        p["wind"]["deg"].alias("wind_deg"),
        epoch_to_utc(p["dt"]).alias("recorded_at"),
    ]


def coordinate(value: Column) -> Column:
    """A coordinate rounded half-up to five places as ``DECIMAL(8,5)``; NULL if it cannot fit."""
    return F.round(value, 5).try_cast("decimal(8,5)")
