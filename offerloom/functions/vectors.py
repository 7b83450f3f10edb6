"""Vector utilities for Spark array columns and for NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector_col: str, dimensions: int) -> Column:
    """Check that an array has exactly ``dimensions`` values, all finite and not all zero."""
    # The NaN check returns null if an element is null, so those vectors fail validation too.
    return F.expr(
        f"""size({vector_col}) = {dimensions}
            and not array_contains({vector_col}, float('nan'))
            and greatest(array_max({vector_col}), -array_min({vector_col})) not in (0, float('inf'))"""
    )


def digest(vector_col: str) -> Column:
    """Hash a vector into a struct of two 64-bit hashes for use as a key."""
    return F.struct(
        F.xxhash64(vector_col).alias("high"),
        F.xxhash64(F.lit(1), vector_col).alias("low"),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    sq_distances = (-2 * left) @ right.T
    sq_distances += np.einsum("ij,ij->i", left, left)[:, None]
    sq_distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(sq_distances, 0, out=sq_distances)
