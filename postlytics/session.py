"""Where jobs keep what they write: a fresh folder under ``spark.checkpoint.dir``.

The cluster names a shared, durable folder in ``spark.checkpoint.dir``; every
stored table and stream checkpoint of this library goes below it,
in a folder of its own per run, so reruns and concurrent jobs never collide
and a lost executor never loses state that a later stage needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for stored "
            "results and checkpoints"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(storage_root(spark) + "/rdd")
    return f"{storage_root(spark)}/postlytics/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a scan of what was written.

    Later sinks and the caller then read the stored result instead of
    recomputing the whole plan once per consumer.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_database(spark: SparkSession, name: str) -> str:
    """A new catalog database whose tables live in a fresh run folder."""
    folder = run_folder(spark, name)
    db = f"{name}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{folder}'")
    return db


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class Rounds:
    """The state of an iteration: every round is stored, then the one before it removed.

    The plan stays one round deep, a lost executor costs no earlier round, and
    storage never holds more than two rounds.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = run_folder(spark, name)
        self._number = 0

    def keep(self, state: DataFrame) -> DataFrame:
        latest = stored(state, f"{self._folder}/{self._number}")
        if self._number > 0:
            remove_folder(self._spark, f"{self._folder}/{self._number - 1}")
        self._number += 1
        return latest
