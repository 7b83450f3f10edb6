"""Synthetic vectors for nearest-neighbour search tests."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from offerloom.sources.inputs import create_local_frame


def clustered(count: int, seed: int, noise: float = 0.25) -> np.ndarray:
    """Generate vectors with Gaussian noise around twelve fixed centroids."""
    centroids = np.random.default_rng(0).normal(size=(12, 16))
    rng = np.random.default_rng(seed)
    return centroids[rng.integers(12, size=count)] + rng.normal(
        scale=noise, size=(count, 16)
    )


def make_vector_df(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert a matrix to a DataFrame of vectors, using the row index as ``id``."""
    return create_local_frame(
        spark, enumerate(matrix.tolist()), "id bigint, vector array<double>"
    )


def collect_neighbour_ids(neighbours_df: DataFrame, num_queries: int) -> np.ndarray:
    """Collect neighbour IDs into an array with one row per query and one column per rank."""
    rows = sorted(neighbours_df.select("query.id", "rank", "item.id").collect())
    return np.array([row[2] for row in rows]).reshape(num_queries, -1)
