"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(name: str) -> Column:
    """True where an array column holds at least one component and none that is null, NaN or infinite."""
    finite = F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(name) > 0) & finite, F.lit(False))


def finite_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of `width` finite components in an Arrow list column, as float64 rows, and the places they stand at."""
    if pa.types.is_fixed_size_list(column.type):
        column = column.cast(pa.list_(column.type.value_type))
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    at = np.flatnonzero(lengths == width)
    first = (np.cumsum(lengths) - lengths)[at]
    matrix = values[first[:, None] + np.arange(width)] if len(at) else np.zeros((0, width))
    finite = np.isfinite(matrix).all(axis=1)
    return matrix[finite], at[finite]
