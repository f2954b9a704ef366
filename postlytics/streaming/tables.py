"""Stored tables that micro-batches update by key."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.session import remove_folder
from postlytics.streaming.runner import is_missing, write_batch


class KeyedTable:
    """One row per key, kept up to date by micro-batches.

    Rows lie in ``buckets`` by a hash of their key. A batch rewrites the buckets
    that its keys belong to, into a folder of its own, and reads all of them as
    earlier batches left them. So a batch that is run again after a failure
    gives the same table, and nothing that it has done counts twice. Older
    versions of a bucket go once the batch after them is complete, as far as
    this object has written them. ``buckets`` must not change over a table's life.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: str, buckets: int = 32):
        self._spark, self._folder, self._key, self._buckets = spark, folder, key, buckets
        self._schema = T._parse_datatype_string(schema)
        self._written: set[tuple[int, int]] = set()

    def _versions(self) -> list[tuple[int, int]]:
        """(batch, bucket) of every version stored."""
        try:
            files = self._spark.read.schema(self._schema).parquet(self._folder).inputFiles()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return []
        return sorted({tuple(map(int, re.search(r"/batch_id=(\d+)/bucket=(\d+)/", f).groups())) for f in files})

    def _path(self, batch: int, bucket: int) -> str:
        return f"{self._folder}/batch_id={batch}/bucket={bucket}"

    def _rows(self, newest: dict[int, int]) -> DataFrame:
        if not newest:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*[self._path(batch, bucket) for bucket, batch in newest.items()])

    def read(self) -> DataFrame:
        """The table as the last batch left it."""
        return self._rows({bucket: batch for batch, bucket in self._versions()})

    def update(self, changes: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Bring ``changes`` in: ``merge`` makes one row per key of the stored rows and the changes together."""
        bucket = F.pmod(F.xxhash64(self._key), F.lit(self._buckets)).cast("int")
        changes = changes.select(*self._schema.names).persist()
        touched = {r.bucket for r in changes.select(bucket.alias("bucket")).distinct().collect()}
        earlier = [(batch, b) for batch, b in self._versions() if batch < batch_id]
        newest = {b: batch for batch, b in earlier}
        stored_rows = self._rows({b: batch for b, batch in newest.items() if b in touched})
        merged = merge(stored_rows.unionByName(changes)).withColumn("bucket", bucket)
        write_batch(merged, self._folder, batch_id, ["bucket"])
        changes.unpersist()
        for batch, b in earlier:
            if newest[b] != batch and (batch, b) in self._written:
                remove_folder(self._spark, self._path(batch, b))
                self._written.remove((batch, b))
        self._written |= {(batch_id, b) for b in touched}
