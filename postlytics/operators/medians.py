"""Exact medians per group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_medians(rows: DataFrame, group: str, value: str, grain: int) -> DataFrame:
    """``(group, median)``: the exact median of a long column over each group's non-null values.

    An even number of values gives the mean of the middle two. Values are
    counted first, then cut into cells of ``grain`` consecutive numbers. A running sum over
    the cells of a group finds those that hold the middle, and only their
    values are put in order. So no task sees more than a group's cells or a
    cell's distinct values, however many rows a group has.
    """
    counts = (
        rows.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
        .groupBy(group, F.floor(F.col(value) / grain).alias("_cell"), F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    upto = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = counts.groupBy(group, "_cell").agg(F.sum("_n").alias("_in")).select(
        group, "_cell", "_in", F.sum("_in").over(upto).alias("_to"), F.sum("_in").over(Window.partitionBy(group)).alias("_all")
    )
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = cells.filter((F.col("_to") >= low) & (F.col("_to") - F.col("_in") < high)).select(
        group, "_cell", (F.col("_to") - F.col("_in")).alias("_before"), low.alias("_low"), high.alias("_high")
    )
    in_cell = Window.partitionBy(group, "_cell").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.join(middle, [group, "_cell"]).withColumn("_at", F.col("_before") + F.sum("_n").over(in_cell))
    return placed.groupBy(group).agg(
        (
            (F.min(F.when(F.col("_at") >= F.col("_low"), F.col("_v")))
             + F.min(F.when(F.col("_at") >= F.col("_high"), F.col("_v")))) / 2.0
        ).alias("median")
    )
