"""Helpers for tables with `vec_id` and `embedding` columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite() -> Column:
    """Return whether `embedding` is non-null and contains only finite numbers."""
    return F.expr("forall(embedding, x -> abs(double(x)) < double('infinity')) is true")


def to_fixed_point(scale: int) -> Column:
    """Convert `embedding` to integer units of 1 / `scale`, rounding each element down."""
    return F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert `vectors` to a matrix with one row per vector, zero-padded to `dim` columns."""
    values = pc.list_flatten(vectors).to_numpy()
    if len(values) == len(vectors) * dim:
        return values.reshape(len(vectors), dim)
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
