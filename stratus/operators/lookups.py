"""Resolving city names to API city ids from landed lookup answers.

A name resolves when its answer body is a JSON object whose top-level ``id`` is a
non-null integer; the HTTP status plays no part (some errors still carry an id,
and some 200s carry none).  List order is the ``position`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.payload import is_one_value

#: Ids of 2 ** RANGE_BITS neighbouring positions are joined in one task.
RANGE_BITS = 14
_CORRUPT = "_corrupt_record"
_ID_ONLY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField(_CORRUPT, T.StringType()),
])
_COUNTRY_ONLY = T.StructType([
    T.StructField("sys", T.StructType([T.StructField("country", T.StringType())])),
])
_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false",
}


def _answer_id(body: Column) -> Column:
    """The body's top-level integer id; NULL when the body is not such an object."""
    p = F.from_json(body, _ID_ONLY, _OPTIONS)
    return F.when(p[_CORRUPT].isNull() & is_one_value(body), p["id"])


def with_resolution(lookups: DataFrame) -> DataFrame:
    """Lookup answers with ``city_id`` (NULL when unresolved)."""
    return lookups.withColumn("city_id", _answer_id(F.col("body")))


def resolve_city_ids(lookups: DataFrame) -> DataFrame:
    """Resolved positions.  Columns: position, query_name, city_id."""
    return (
        with_resolution(lookups)
        .where(F.col("city_id").isNotNull())
        .select("position", "query_name", "city_id")
    )


def unresolved_city_names(lookups: DataFrame) -> DataFrame:
    """Positions that did not resolve, with the answer received.

    Columns: position, query_name, status_code, body.
    """
    return (
        with_resolution(lookups)
        .where(F.col("city_id").isNull())
        .select("position", "query_name", "status_code", "body")
    )


def _ordered_id_list() -> Column:
    return F.expr("listagg(cast(city_id AS STRING), ',') WITHIN GROUP (ORDER BY position)")


def city_id_list(resolved: DataFrame) -> DataFrame:
    """All resolved ids as one comma-separated string in list order; '' when none.

    Ids are joined within ranges of positions first, so only one string per range meets in
    the last step.  The result is still a single value: long lists are better read as the
    rows of ``resolve_city_ids``.

    Column: city_ids.
    """
    parts = resolved.groupBy(F.shiftright("position", RANGE_BITS).alias("range")).agg(_ordered_id_list().alias("part"))
    whole = F.expr("listagg(part, ',') WITHIN GROUP (ORDER BY range)")
    return parts.agg(F.coalesce(whole, F.lit("")).alias("city_ids"))


def city_id_list_by_country(lookups: DataFrame) -> DataFrame:
    """One comma-separated id list per answer country, in list order.

    Columns: country, city_ids.
    """
    resolved = with_resolution(lookups).where(F.col("city_id").isNotNull())
    with_country = resolved.select(
        "position",
        "city_id",
        F.from_json("body", _COUNTRY_ONLY)["sys"]["country"].alias("country"),
    )
    return with_country.groupBy("country").agg(_ordered_id_list().alias("city_ids"))
