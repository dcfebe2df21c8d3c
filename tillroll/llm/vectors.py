"""Embedding columns as filters and numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(column: str, below: float = float("inf")) -> Column:
    """True for a vector without null, NaN or components of magnitude ``below`` or more; else false."""
    return F.coalesce(F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < below), F.lit(False))), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """One row of doubles per vector; shorter vectors are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width or 0, size.max(initial=0))))
    out[np.arange(out.shape[1]) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
