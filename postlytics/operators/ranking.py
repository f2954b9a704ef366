"""Top-k reports: global and per group, with ties always broken by key.

A global top-k is ``orderBy(...).limit(n)``, which Spark plans as a
per-partition top-k followed by a final merge of at most ``n`` rows per
partition. A per-group top-k is ``row_number`` over the group, which Spark
limits inside each partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(count_col: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_counts(
    counts: DataFrame,
    key: str | Sequence[str],
    n: int = 10,
    count_col: str = "cnt",
    ties: str = "all",
) -> DataFrame:
    """The ``n`` rows with the highest count; ties by key ascending, nulls last.

    ``ties='collapse'`` keeps only the smallest key of each count first, so
    equal counts never take more than one place.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if ties == "collapse":
        w = Window.partitionBy(count_col).orderBy(*[F.col(k).asc_nulls_last() for k in keys])
        counts = counts.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    elif ties != "all":
        raise ValueError(f"unknown ties mode {ties!r}")
    return counts.orderBy(*_order(count_col, keys)).limit(n)


def top_n(df: DataFrame, column: str | Sequence[str], n: int = 10) -> DataFrame:
    """Most frequent values of ``column``: count each value, keep the top ``n``."""
    cols = [column] if isinstance(column, str) else list(column)
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("cnt"))
    return top_counts(counts, cols, n)


def top_per_group(
    counts: DataFrame,
    group: str | Sequence[str],
    key: str | Sequence[str],
    n: int = 10,
    score_col: str = "cnt",
    rank_col: str = "rank",
) -> DataFrame:
    """The ``n`` highest-scoring rows of each group, numbered 1..n."""
    groups = [group] if isinstance(group, str) else list(group)
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*groups).orderBy(*_order(score_col, keys))
    return counts.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
