"""Checks the database constraints would have made: keys, references, lengths, repeats.

Plain Parquet enforces no primary key, foreign key or varchar limit, so these
find violations after the fact.  Each check is one aggregate or anti-join over
the narrow key columns only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.schemas import PRIMARY_KEYS, RECORD_COLUMNS, VARCHAR_LIMITS, WIND_COLUMNS

# (relation name, child table, child key, reference column, parent table, parent key)
FOREIGN_KEYS = [
    ("record_city", "weather_records", "record_id", "city_id", "cities", "city_id"),
    ("record_condition", "weather_records", "record_id", "condition_id", "weather_conditions",
     "condition_id"),
    ("wind_record", "wind_data", "wind_id", "record_id", "weather_records", "record_id"),
]

_MEASURES = [
    "condition_id", "temperature", "feels_like", "temp_min", "temp_max", "pressure",
    "humidity", "visibility",
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and repeated primary keys.

    Columns: table_name, key_value, problem ('null' or 'repeated'), row_count.
    """
    found = []
    for name, key in PRIMARY_KEYS.items():
        counts = tables[name].groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        found.append(
            counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
                F.lit(name).alias("table_name"),
                "key_value",
                F.when(F.col("key_value").isNull(), "null").otherwise("repeated").alias("problem"),
                "row_count",
            )
        )
    return _union(found)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference matches no parent row.

    Columns: relation, child_id, missing_key.
    """
    found = []
    for relation, child, child_key, ref, parent, parent_key in FOREIGN_KEYS:
        refs = tables[child].select(
            F.col(child_key).alias("child_id"), F.col(ref).alias("missing_key")
        ).where(F.col("missing_key").isNotNull())
        keys = tables[parent].select(F.col(parent_key).alias("missing_key"))
        found.append(
            refs.join(keys, "missing_key", "left_anti").select(
                F.lit(relation).alias("relation"), "child_id", "missing_key"
            )
        )
    return _union(found)


def conform_schema(df: DataFrame, table: str, key: str) -> DataFrame:
    """Values longer than the table's declared character limits.

    Length counts Unicode code points, spaces included; NULL never breaks a limit.
    Columns: ``key``, column_name, length.
    """
    found = []
    for column, limit in VARCHAR_LIMITS[table].items():
        found.append(
            df.select(key, F.lit(column).alias("column_name"),
                      F.length(column).cast("int").alias("length"))
            .where(F.col("length") > limit)
        )
    return _union(found)


def table_quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Sixteen violation counts, zeros included, for a data-quality dashboard.

    Columns: table_name, column_name, check_name, violations.
    """
    rows = []
    for name, key in PRIMARY_KEYS.items():
        df = tables[name]
        nulls = df.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("violations"))
        repeated = (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        )
        rows.append(_labelled(nulls, name, key, "null_key"))
        rows.append(_labelled(repeated, name, key, "repeated_key"))
    for _, child, _, ref, parent, parent_key in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(parent_key).alias(ref))
        orphans = (
            tables[child].select(ref).where(F.col(ref).isNotNull())
            .join(keys, ref, "left_anti")
            .agg(F.count(F.lit(1)).alias("violations"))
        )
        rows.append(_labelled(orphans, child, ref, "orphan"))
    for table, limits in VARCHAR_LIMITS.items():
        counts = tables[table].agg(
            *[F.count(F.when(F.length(c) > n, 1)).alias(c) for c, n in limits.items()]
        )
        for column in limits:
            rows.append(
                _labelled(counts.select(F.col(column).alias("violations")), table, column,
                          "too_long")
            )
    return _union(rows)


def _labelled(one_row: DataFrame, table: str, column: str, check: str) -> DataFrame:
    return one_row.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def repeated_observations(records: DataFrame) -> DataFrame:
    """(city_id, recorded_at) pairs held by two or more records, and whether the
    copies agree on every measurement (NULLs equal).

    Columns: city_id, recorded_at, record_count, first_record_id, identical.
    """
    values = F.struct(*_MEASURES)
    return (
        records.where(F.col("city_id").isNotNull() & F.col("recorded_at").isNotNull())
        .groupBy("city_id", "recorded_at")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min("record_id").alias("first_record_id"),
            F.min(values).alias("_lo"),
            F.max(values).alias("_hi"),
        )
        .where(F.col("record_count") > 1)
        .select(
            "city_id", "recorded_at", "record_count", "first_record_id",
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        )
    )


def dedupe_weather_records(records: DataFrame) -> DataFrame:
    """Records minus later copies of the same (city_id, recorded_at); the lowest
    record_id stays.  Rows with a NULL city_id or recorded_at all stay.

    The first copy is a ``min`` over a struct led by record_id, which combines
    map-side, so a heavily polled city does not land in one task.
    """
    keyed = records.where(F.col("city_id").isNotNull() & F.col("recorded_at").isNotNull())
    others = [c for c in RECORD_COLUMNS if c not in ("record_id", "city_id", "recorded_at")]
    first = (
        keyed.groupBy("city_id", "recorded_at")
        .agg(F.min(F.struct("record_id", *others)).alias("r"))
        .select("city_id", "recorded_at", "r.*")
        .select(*RECORD_COLUMNS)
    )
    loose = records.where(F.col("city_id").isNull() | F.col("recorded_at").isNull())
    return first.unionByName(loose.select(*RECORD_COLUMNS))


def wind_of_kept_records(wind: DataFrame, records: DataFrame, kept: DataFrame) -> DataFrame:
    """Wind rows minus those of records that deduplication removed."""
    removed = records.select("record_id").join(kept.select("record_id"), "record_id", "left_anti")
    return wind.join(removed, "record_id", "left_anti").select(*WIND_COLUMNS)
