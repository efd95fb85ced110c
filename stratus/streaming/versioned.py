"""A keyed result table that a stream keeps current, without stream state.

Each micro-batch drops the requests that an earlier one recorded, aggregates the rest, and
merges the result into the table.  The recorded requests are kept by landing day; a repeated
delivery carries the landing time of the first, so only the days in the batch are looked
at, and a request may land however late.

The new version of every touched partition, and the numbers of the batch's requests, are written into fresh
folders and become visible together when rows naming them are appended to the commit log.
A half-written version is never read, a replayed micro-batch changes nothing, and a new
checkpoint over an existing table adds only what is new.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.session import materialize

_COMMIT = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("path", T.StringType()),
])
_WHOLE = "__whole__"
_REQUESTS = "__requests__"


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


class VersionedTable:
    """Rows of ``schema`` keyed by ``keys`` (NULL a value), optionally split by
    the values of ``partition_by`` (one of the keys or decided by them).  ``merged`` says how
    the other columns of two rows with one key become one, as aggregates."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 keys: list[str], merged: list[F.Column], partition_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.merged = merged
        self.partition_by = partition_by

    @property
    def _log(self) -> str:
        return f"{self.root}/commits.parquet"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT).parquet(self._log)
        except AnalysisException as error:
            if not missing_path(error):
                raise
            return None

    def _latest(self) -> list:
        """(part, path) of the newest committed version of every partition."""
        log = self._commits()
        if log is None:
            return []
        parts = log.where(~F.startswith("part", F.lit(_REQUESTS)))
        newest = parts.groupBy("part").agg(F.max_by("path", "version").alias("path"))
        return [(r.part, r.path) for r in newest.collect()]

    def committed(self, batch: str) -> bool:
        log = self._commits()
        return log is not None and not log.where(F.col("batch") == batch).isEmpty()

    def _unrecorded(self, responses: DataFrame) -> tuple[DataFrame, list[str]]:
        """One row per request that no earlier micro-batch recorded, and the landing days."""
        days = [_REQUESTS + str(r[0]) for r in responses.select(F.to_date("fetched_at")).distinct().collect()]
        responses, log = responses.dropDuplicates(["seq"]), self._commits()
        paths = [] if log is None else [
            r.path for r in log.where(F.col("part").isin(days)).select("path").distinct().collect()]
        if paths:
            responses = responses.join(self.spark.read.schema("seq bigint").parquet(*paths), "seq", "left_anti")
        return responses, days

    def _part(self) -> F.Column:
        """The partition a row belongs to, as text."""
        if not self.partition_by:
            return F.lit(_WHOLE)
        return F.coalesce(F.col(self.partition_by).cast("string"), F.lit("__null__"))

    def current(self) -> DataFrame:
        """The table as of the last committed micro-batch."""
        latest = self._latest()
        if not latest:
            return self.spark.createDataFrame([], self.schema)
        by_path: dict[str, list] = {}
        for part, path in latest:
            by_path.setdefault(path, []).append(part)
        frames = []
        for path, parts in by_path.items():
            df = self.spark.read.schema(self.schema).parquet(path)
            if self.partition_by:
                df = df.where(self._part().isin(parts))
            frames.append(df)
        return reduce(DataFrame.unionByName, frames)

    def merge(self, responses: DataFrame, batch: str,
              result: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
        """Merge ``result`` of one micro-batch's new requests (the ``foreachBatch`` function).

        Returns what was merged, or None if the micro-batch changes nothing."""
        if self.committed(batch):
            return None
        new, days = self._unrecorded(responses)
        return self.add(result(new), batch, new.select("seq"), days) if days else None

    def add(self, rows: DataFrame, batch: str, requests: DataFrame | None = None,
            days: Iterable[str] = ()) -> DataFrame | None:
        """Merge finished rows, and record the ``requests`` (their ``seq``) that they come from."""
        if self.committed(batch):
            return None
        version = 1 + (self._highest() or 0)
        path = f"{self.root}/versions/{version:012d}-{uuid.uuid4().hex[:8]}"
        updates = materialize(rows.select(*self.schema.names), f"{path}/updates")
        if requests is not None:
            requests.write.parquet(f"{path}/requests")
        # Partition values a micro-batch touches: a handful of days, never rows.
        touched = [r[0] for r in updates.select(self._part()).distinct().collect()]
        if touched:
            previous = self.current()
            if self.partition_by:
                previous = previous.where(self._part().isin(touched))
            together = previous.unionByName(updates).groupBy(*self.keys).agg(*self.merged)
            together.select(*self.schema.names).write.parquet(f"{path}/rows")
        log = [(version, batch, part, f"{path}/rows") for part in touched]
        log += [(version, batch, day, f"{path}/requests") for day in days]
        if log:
            self.spark.createDataFrame(log, _COMMIT).coalesce(1).write.mode("append").parquet(self._log)
        return updates

    def _highest(self) -> int | None:
        log = self._commits()
        return None if log is None else log.agg(F.max("version")).first()[0]
