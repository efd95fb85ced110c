"""CSV export and bulk load of the stored tables.

The format is what a database bulk loader reads: one header line, comma separator,
double-quote enclosure with doubled inner quotes, LF line ends.  NULL is an empty
unquoted field and an empty string is ``""``, so the two survive a round trip;
padding is never trimmed; doubles are written in their shortest exact form;
times as ``YYYY-MM-DD HH:MM:SS``.  Loads go by column position against a declared
schema and skip the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.schemas import STORED_TABLES, VARCHAR_LIMITS, WEATHER_RECORDS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# An unquoted empty field reads as this marker and so becomes NULL, while a quoted
# empty field stays an empty string.  The marker is longer than any stored text may be.
_NULL_MARKER = "\u0001" * (1 + max(n for limits in VARCHAR_LIMITS.values() for n in limits.values()))

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "lineSep": "\n",
}
WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""'}
READ_OPTIONS = {**_COMMON, "nullValue": _NULL_MARKER, "emptyValue": "", "mode": "FAILFAST"}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder that a database bulk loader accepts."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def has_text(schema: T.StructType) -> bool:
    """Whether a table's values can hold line breaks."""
    return any(isinstance(f.dataType, T.StringType) for f in schema.fields)


def import_csv(spark: SparkSession, path: str, schema: T.StructType,
               multiline: bool = False) -> DataFrame:
    """Load a CSV folder by column position into ``schema``, skipping each header.

    ``multiline`` allows line breaks inside quoted values, at the cost of reading
    each file in one task.
    """
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .option("multiLine", "true" if multiline else "false")
        .csv(path)
    )


def data_lines(rows: DataFrame, lines: Observation) -> DataFrame:
    """``rows`` as they are, counted on their way into or out of a CSV folder, one data line each.

    ``lines`` holds the count (``data_lines``) once they have been written, so nothing is
    read again for it.
    """
    return rows.observe(lines, F.count("*").alias("data_lines"))


# ISO-8601 date and time with an optional fraction, and an optional offset (Z or +hh:mm).
_ISO_WITH_OFFSET = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:?\d{2})?$"


def iso_to_utc(text: Column | str) -> Column:
    """ISO-8601 text with a UTC offset as the UTC wall time it denotes (``TIMESTAMP_NTZ``).

    The local part is read as a wall time and the offset subtracted, all in
    zone-free arithmetic, so neither the session time zone nor its daylight-saving
    gaps can shift a value.  No offset means UTC; text that is not ISO-8601 gives NULL.
    """
    # Both parts are empty where the text does not match.  They stand outside any condition,
    # so that Spark matches each once per row, however often it is used.
    local, offset = (F.regexp_extract(text, _ISO_WITH_OFFSET, i) for i in (1, 2))
    number = lambda digits: F.coalesce(digits.try_cast("int"), F.lit(0))
    minutes = number(F.substring(offset, 2, 2)) * 60 + number(F.substring(offset, -2, 2))
    back = F.when(F.startswith(offset, F.lit("-")), minutes).otherwise(-minutes)
    return F.timestamp_add("MINUTE", back, local.try_cast("timestamp_ntz"))


def load_hosted_records_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load observation records exported by the hosted store.

    Its ``recorded_at`` is ISO-8601 with a UTC offset (``2025-03-04T05:06:07+02:00``);
    the offset is applied, giving the UTC wall time whatever the session zone.
    """
    as_text = T.StructType([
        T.StructField(f.name, T.StringType() if f.name == "recorded_at" else f.dataType)
        for f in WEATHER_RECORDS.fields
    ])
    raw = import_csv(spark, path, as_text)
    return raw.withColumn("recorded_at", iso_to_utc("recorded_at"))


def differing_rows(source: DataFrame, imported: DataFrame) -> int:
    """How many different rows do not occur equally often on both sides, NULLs being equal.

    Each side is read and shuffled once.
    """
    sides = source.withColumn("_surplus", F.lit(1)).union(imported.withColumn("_surplus", F.lit(-1)))
    return sides.groupBy(*source.columns).agg(F.sum("_surplus").alias("_surplus")).where("_surplus <> 0").count()


def transfer_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    export_root: str,
    import_root: str,
    verify: bool = True,
) -> DataFrame:
    """Move tables through CSV: export each to ``export_root/<name>``, bulk-load it
    into ``import_root/<name>.parquet``, and report the counts.

    With ``verify`` each imported table is compared row for row with its source
    (as multisets) and a mismatch raises.
    Columns: table_name, rows_exported, rows_imported.
    """
    report = []
    for name, df in tables.items():
        schema = STORED_TABLES[name]
        source = df.select(*schema.names)
        csv_path, imported_path = f"{export_root}/{name}", f"{import_root}/{name}.parquet"
        exported, loaded = Observation(), Observation()
        export_csv(data_lines(source, exported), csv_path)
        lines = import_csv(spark, csv_path, schema, multiline=has_text(schema))
        data_lines(lines, loaded).write.parquet(imported_path)
        if verify and differing_rows(source, spark.read.schema(schema).parquet(imported_path)):
            raise ValueError(f"{name}: imported rows differ from the source")
        report.append((name, exported.get["data_lines"], loaded.get["data_lines"]))
    return spark.createDataFrame(
        report, "table_name string, rows_exported bigint, rows_imported bigint"
    )
