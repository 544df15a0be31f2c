"""Dense vector utilities: Arrow/NumPy conversion and aggregation across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Output schema of ``encode_partial_matrix``.
PARTIAL_MATRIX_SCHEMA = "row bigint, part array<double>"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def scatter_add_rows(totals: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add each ``rows[i]`` to ``totals[indices[i]]`` in place."""
    order = np.argsort(indices, kind="stable")
    unique_indices, starts = np.unique(indices[order], return_index=True)
    totals[unique_indices] += np.add.reduceat(rows[order], starts, dtype=totals.dtype)


def encode_partial_matrix(matrix: np.ndarray) -> pa.RecordBatch:
    """Encode the non-zero rows of a task's matrix as input for ``sum_partial_matrices``."""
    row_indices = np.flatnonzero(matrix.any(axis=1))
    return pa.record_batch(
        {"row": row_indices, "part": to_list_array(matrix[row_indices])}
    )


def sum_partial_matrices(partials: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum the per-task matrices in Spark, so the driver collects only one matrix of ``shape``."""
    sum_exprs = ", ".join(f"sum(part[{column}])" for column in range(shape[1]))
    summed = (
        partials.groupBy("row").agg(F.expr(f"array({sum_exprs}) AS total")).toArrow()
    )
    matrix = np.zeros(shape)
    if summed.num_rows:
        matrix[summed["row"].to_numpy()] = to_matrix(summed["total"])
    return matrix
