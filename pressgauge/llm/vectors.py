"""Vectors as columns and as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether there is a vector and all its components are finite numbers."""
    return F.nvl(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """One or more vectors of equal length as the rows of a matrix."""
    components = pc.list_flatten(vectors).to_numpy().astype(dtype)
    return components.reshape(len(vectors), len(components) // len(vectors))


def squared_norms(rows: np.ndarray) -> np.ndarray:
    """The squared Euclidean length of each row."""
    return np.einsum("ij,ij->i", rows, rows)


def pairwise_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The Euclidean distance of each row from each of the others."""
    squared = squared_norms(rows)[:, None] + squared_norms(others) - 2 * rows @ others.T
    return np.sqrt(np.maximum(squared, 0))


def true_column_indices(mask: np.ndarray) -> pa.ListArray:
    """For each row of a boolean matrix, the list of the columns in which it is true."""
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))])
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.nonzero(mask)[1].astype(np.int32)
    )
