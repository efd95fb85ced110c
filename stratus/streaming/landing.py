"""Landed response files read as a stream.

The collector lands response files in a folder; a stream reads them in landing
(file modification) order, each micro-batch taking the files that arrived since
the last one.  The declared schema is always given, so nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.schemas import API_RESPONSES

_GLOB_CHARS = set("*?[]{}")


def exact_glob(path: str) -> str:
    """A glob pattern that matches exactly ``path``.

    A streaming file source reads a folder or a glob, not a single named file;
    bracketing the last character turns one landed file (or one folder) into a
    pattern that matches only itself.  Paths that already hold glob characters are
    returned unchanged.
    """
    if any(c in _GLOB_CHARS for c in path):
        return path
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"


def landing_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed responses under ``path`` (a folder, file or glob) as a stream."""
    reader = spark.readStream.schema(API_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path))
