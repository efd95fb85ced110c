"""Where jobs keep the intermediate tables they write, and how they cut lineage.

A cluster names a shared, fault-tolerant folder in ``spark.checkpoint.dir``; jobs
write their run folders and materialised stages below it.  Only a local session
without that setting gets a private folder, so that tests and notebooks work out
of the box.  On a cluster without the setting the jobs refuse to guess.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and run folders of this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder; a cluster job cannot use a "
            "machine-local one"
        )
    root = tempfile.mkdtemp(prefix="stratus-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Used between stages that would otherwise recompute an expensive parse, and to
    cut lineage so that a lost executor costs one stage, not the whole job.  Reading
    the files back also gives later stages column pruning and pushed filters.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that one run of a job writes for itself in a fresh folder.

    What no later step reads can be removed, so that a long job does not fill the
    shared folder; only tables written through the same object ever are.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._path = new_run_dir(spark, label)
        self._written: set[str] = set()

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written under ``name`` and read back."""
        self._written.add(name)
        return materialize(df, f"{self._path}/{name}")

    def keep_only(self, *names: str) -> None:
        """Remove the other tables that this object has written."""
        for name in self._written.difference(names):
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._path}/{name}")
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._written.intersection_update(names)
