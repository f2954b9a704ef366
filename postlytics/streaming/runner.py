"""Stream sources, sinks and the drain-to-completion runner.

Every stream here is an ordinary Structured Streaming query with a
checkpoint folder, so a stopped job resumes where it left off. Jobs that
need whole-batch logic (joins to static tables, per-batch aggregation, user
SQL) use ``foreachBatch`` and write each batch into its own ``batch_id``
folder, overwriting it on a retry: a replayed batch replaces its rows,
never duplicates them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stream of the table at ``path``: one file, or a folder with all files there now and later."""
    r = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # as a pattern, a path may name a file as well as a folder
    parent, _, name = path.rstrip("/").rpartition("/")
    return r.load(f"{parent}/{{{name}}}")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written to its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_to_files(df: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> None:
    """Append a stream to files exactly once, processing all available input."""
    w = df.writeStream.format(fmt).option("path", sink).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    drain(w.outputMode("append").trigger(availableNow=True).start())


def write_batch(df: DataFrame, sink: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``sink/batch_id=<id>``, replacing a previous attempt.

    Each batch owns its folder, so a replayed batch overwrites only what its
    first attempt wrote, with a plain static overwrite (no per-partition
    moves at commit). Readers see ``batch_id`` as a partition column.
    """
    w = df
    if partition_by:
        # Rows of one partition value go to few tasks (few files per folder);
        # adaptive execution splits a value too large for one task.
        w = df.hint("rebalance", *partition_by)
    writer = w.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{sink}/batch_id={batch_id}")


def run_batches(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Run ``fn(batch, batch_id)`` on every micro-batch of the available input."""
    q = (
        df.writeStream.foreachBatch(fn)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    drain(q)


def read_batches(spark: SparkSession, sink: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows written by ``write_batch``, without the ``batch_id`` column.

    An empty stream leaves no folder; that reads as no rows when ``schema``
    is given.
    """
    try:
        if schema is None:
            return spark.read.parquet(sink).drop("batch_id")
        return spark.read.schema(schema).parquet(sink).select(*schema.names)
    except AnalysisException as error:
        if schema is None or not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
