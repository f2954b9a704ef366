"""Embedding columns as matrices inside Arrow map tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is not null or empty and holds finite numbers only."""
    v = F.col(column)
    broken = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return rows.filter(v.isNotNull() & (F.size(v) > 0) & ~broken)


def vector_length(rows: DataFrame, column: str = "embedding") -> int:
    """The one length of all vectors, 0 without rows; fails when lengths differ."""
    least, most = rows.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if least != most:
        raise ValueError(f"vectors of {least} to {most} components can't be compared")
    return least or 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A list column without nulls as a matrix of doubles, one row per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
