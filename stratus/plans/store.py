"""The four stored tables as plain Parquet folders with committed batches.

Plain Parquet has no transactions, so one ingest batch (four tables plus its
report and quarantine) is written into its own attempt folder and becomes visible
only when a row naming that folder is appended to the commit log.  Readers see
the base tables plus committed batches; a half-written attempt is never read, and
nothing is ever deleted or overwritten in place.

Layout under ``root``::

    commits.parquet/                      commit log, one row per batch
    batches/<batch_id>/<attempt>/
        weather_records.parquet/          new facts of the batch
        wind_data.parquet/
        cities.parquet/                   dimension snapshots after the batch
        weather_conditions.parquet/
        report.parquet/  quarantine.parquet/  ingested.parquet/

Fact tables grow by adding batch folders; the small dimension tables are
rewritten as a snapshot per batch.  The commit log also keeps each table's
largest key, so the next batch continues the id sequences without scanning the
fact tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.schemas import STORED_TABLES
from stratus.sources.tables import table_path

COMMIT = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("min_seq", T.LongType()),
    T.StructField("max_seq", T.LongType()),
    T.StructField("new_records", T.LongType()),
    T.StructField("max_record_id", T.LongType()),
    T.StructField("max_wind_id", T.LongType()),
    T.StructField("max_condition_id", T.LongType()),
])

FACT_TABLES = ("weather_records", "wind_data")
DIMENSION_TABLES = ("cities", "weather_conditions")
BATCH_OUTPUTS = ("report", "quarantine", "ingested")


class WeatherStore:
    """The stored tables under ``root``, on top of optional read-only ``base`` tables."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self._commits: list[Row] | None = None

    # --- commit log -------------------------------------------------------------

    @property
    def commit_log(self) -> str:
        return f"{self.root}/commits.parquet"

    def commits(self) -> list[Row]:
        """Committed batches in commit order (a small metadata table).

        Read once and kept until :meth:`refresh` or this store's next commit; a
        batch calls :meth:`refresh` first, so it sees commits of other writers.
        """
        if self._commits is None:
            try:
                rows = self.spark.read.schema(COMMIT).parquet(self.commit_log).collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._commits = sorted(rows, key=lambda r: r.version)
        return self._commits

    def refresh(self) -> None:
        """Forget the cached commit log; the next read sees every commit."""
        self._commits = None

    def committed(self, batch_id: str) -> Row | None:
        for row in self.commits():
            if row.batch_id == batch_id:
                return row
        return None

    def new_attempt(self, batch_id: str) -> str:
        return f"{self.root}/batches/{batch_id}/{uuid.uuid4().hex[:12]}"

    def commit(self, batch_id: str, attempt: str, **stats) -> Row:
        row = Row(
            batch_id=batch_id,
            attempt=attempt,
            version=max((c.version for c in self.commits()), default=0) + 1,
            committed_at=_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
            **{f.name: stats.get(f.name) for f in COMMIT.fields[4:]},
        )
        self.spark.createDataFrame([row], COMMIT).coalesce(1).write.mode("append").parquet(
            self.commit_log
        )
        self.refresh()
        return row

    # --- reading ------------------------------------------------------------------

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], STORED_TABLES[name])

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self._empty(name)
        return self.spark.read.schema(STORED_TABLES[name]).parquet(*paths)

    def table(self, name: str) -> DataFrame:
        """The current content of one stored table."""
        commits = self.commits()
        if name in FACT_TABLES:
            paths = [table_path(self.base, name)] if self.base else []
            paths += [table_path(c.attempt, name) for c in commits]
            return self._read(name, paths)
        if commits:
            return self._read(name, [table_path(commits[-1].attempt, name)])
        return self._read(name, [table_path(self.base, name)] if self.base else [])

    def batch_output(self, batch_id: str, name: str) -> DataFrame:
        """One output table (a stored table, report, quarantine, ingested) of a committed batch."""
        row = self.committed(batch_id)
        if row is None:
            raise KeyError(f"batch {batch_id!r} is not committed")
        return self.spark.read.parquet(table_path(row.attempt, name))

    def outputs(self, name: str, batch_ids: list[str] | None = None) -> DataFrame | None:
        """An output table over many committed batches (all by default)."""
        rows = self.commits()
        if batch_ids is not None:
            wanted = set(batch_ids)
            rows = [r for r in rows if r.batch_id in wanted]
        if not rows:
            return None
        return self.spark.read.parquet(*[table_path(r.attempt, name) for r in rows])

    def processed_seqs(self, lo: int, hi: int) -> DataFrame | None:
        """Request sequence numbers in [lo, hi] that committed batches already reported.

        They can be as many as all requests so far, so joins shuffle them, never broadcast them.
        """
        rows = [r for r in self.commits() if r.max_seq is not None and r.min_seq is not None
                and r.max_seq >= lo and r.min_seq <= hi]
        if not rows:
            return None
        reports = self.spark.read.parquet(*[table_path(r.attempt, "report") for r in rows])
        return reports.select("seq").where(F.col("seq").between(lo, hi)).hint("merge")

    def max_keys(self) -> dict[str, int]:
        """Largest stored record, wind and condition ids (0 for an empty table)."""
        commits = self.commits()
        if commits:
            last = commits[-1]
            return {
                "record_id": last.max_record_id or 0,
                "wind_id": last.max_wind_id or 0,
                "condition_id": last.max_condition_id or 0,
            }
        from stratus.operators.keys import max_key

        return {
            "record_id": max_key(self.table("weather_records"), "record_id"),
            "wind_id": max_key(self.table("wind_data"), "wind_id"),
            "condition_id": max_key(self.table("weather_conditions"), "condition_id"),
        }
