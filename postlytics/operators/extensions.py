"""Hooks for a user's own code: scalar functions, flat maps and ordered group folds.

The built-in operators of this library never use these; they exist so that
a team can plug in logic Spark has no expression for. All three run user
code on Arrow batches (pandas), never row by row through the JVM boundary.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import Any

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

# Results of user code that are sent back to Spark at a time.
ROWS_TOGETHER = 10_000


def register_scalar(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: str):
    """Make a vectorised Python function callable by ``name`` in SQL and DataFrames.

    ``fn`` maps a pandas Series to a Series of the same length. Returns the
    UDF object; ``F.call_function(name, col)`` also reaches it.
    """
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register a SQL-bodied scalar function; it runs JVM-side like a built-in."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def call(name: str, *cols: Column | str) -> Column:
    """Call a registered function by name from the DataFrame API."""
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it returns zero or more rows per input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if out is not None and len(out):
                yield out

    return df.mapInPandas(run, schema)


def _run_starts(keys: pd.DataFrame) -> np.ndarray:
    """Row positions where the key tuple differs from the previous row's."""
    n = len(keys)
    if n == 0:
        return np.array([], dtype=int)
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for c in keys.columns:
        col = keys[c].astype(object)
        filled = col.where(col.notna(), "\x00null")
        vals = filled.to_numpy()
        change[1:] |= vals[1:] != vals[:-1]
    return np.flatnonzero(change)


def _states(
    batches: Iterator[pd.DataFrame], keys: list[str], init: Callable[[tuple], Any], step: Callable[[Any, pd.DataFrame], Any]
) -> Iterator[tuple[tuple, Any]]:
    """Each key with its folded state, from batches in which the rows of a key stand together."""
    current = state = None
    for pdf in batches:
        if pdf.empty:
            continue
        starts = [*_run_starts(pdf[keys]), len(pdf)]
        for a, b in zip(starts[:-1], starts[1:]):
            chunk = pdf.iloc[a:b]
            key = tuple(None if pd.isna(v) else v for v in chunk[keys].iloc[0].tolist())
            if key != current:
                if current is not None:
                    yield current, state
                current, state = key, init(key)
            state = step(state, chunk)
    if current is not None:
        yield current, state


def _together(items: Iterator[Any]) -> Iterator[list]:
    """``items`` in lists of up to ``ROWS_TOGETHER``, so that Arrow sends few and large batches."""
    while some := list(islice(items, ROWS_TOGETHER)):
        yield some


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    init: Callable[[tuple], Any],
    step: Callable[[Any, pd.DataFrame], Any],
    finish: Callable[[tuple, Any], pd.DataFrame],
    schema: str,
    merge: Callable[[Any, Any], Any] | None = None,
) -> DataFrame:
    """Fold each key's rows, in ``order``, through user code, one chunk at a time.

    For each group ``init(key)`` makes a state, ``step(state, chunk)`` folds
    each ordered pandas chunk into it, and ``finish(key, state)`` returns the
    group's output rows. Memory holds one chunk and one state, however large a
    group is.

    With ``merge(earlier, later)``, which joins the states of two successive
    runs of rows, a large group is cut by ``order`` into runs that many tasks
    fold at once; states must then be picklable. Without it, all rows of a key
    go through one task.

    pandas holds whole numbers beside nulls as floats, so nullable keys above
    2^53 should be passed as strings.
    """
    keys = list(keys)

    def finished(states: Iterator[tuple[tuple, Any]]) -> Iterator[pd.DataFrame]:
        for frames in _together(finish(key, state) for key, state in states):
            yield pd.concat(frames, ignore_index=True)

    if merge is None:
        whole = df.repartition(*keys).sortWithinPartitions(*keys, *order)
        return whole.mapInPandas(lambda batches: finished(_states(batches, keys, init, step)), schema)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Ranges are numbered in their order, and so are the tasks that read them.
        run = TaskContext.get().partitionId()
        for some in _together(_states(batches, keys, init, step)):
            rows = pd.DataFrame([key for key, _ in some], columns=keys, dtype=object)
            yield rows.assign(_run=run, _state=[pickle.dumps(state) for _, state in some])

    def join(state: Any, runs: pd.DataFrame) -> Any:
        found = [pickle.loads(s) for s in runs["_state"]]
        return reduce(merge, found if state is None else [state, *found])

    ranges = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    fields = [*df.select(*keys).schema, StructField("_run", IntegerType()), StructField("_state", BinaryType())]
    runs = ranges.mapInPandas(fold, StructType(fields)).repartition(*keys).sortWithinPartitions(*keys, "_run")
    return runs.mapInPandas(lambda batches: finished(_states(batches, keys, lambda key: None, join)), schema)
