"""Columns of number lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_numbers(column: str, scale: int) -> Column:
    """Each entry times ``scale``, rounded down; null where it isn't finite."""
    return F.transform(column, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)))


def usable(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite entries and the commonest length, on ties the larger one.

    Null and empty vectors go, and so do those with a null entry.
    """
    finite = F.forall(column, lambda x: F.abs(x) < float("inf"))
    rows = rows.where(F.coalesce(finite, F.lit(False)) & (F.size(column) > 0))
    width = rows.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size(column) == (width["width"] if width else 0))


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """One row for each vector; all have the same length and no nulls."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return entries.reshape(len(column), -1) if len(column) else np.zeros((0, 0), kind)
