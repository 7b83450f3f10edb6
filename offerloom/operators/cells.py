"""Similarity spaces and Voronoi partitioning, so that nearby vectors can be matched with an equi-join."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.vectors import (
    as_matrix,
    as_vectors,
    squared_distances,
    unit_rows,
)
from offerloom.operators.moments import summed_matrix
from offerloom.operators.tiles import steps

MAX_CELLS = 16_384
KMEANS_ITERATIONS = 2
FIXED_POINT_SCALE = 2.0**16


@dataclass(frozen=True)
class SimilaritySpace:
    """A vector similarity measure: ``embed`` maps vectors to points, and closer points score higher."""

    embed: Callable[[np.ndarray], np.ndarray]
    is_cosine: bool = False

    def scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the cosine similarity or negative Euclidean distance for all pairs of left and right points."""
        return (
            left @ right.T
            if self.is_cosine
            else -np.sqrt(squared_distances(left, right))
        )

    def paired_scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return row-wise scores, avoiding the precision loss of the matrix product."""
        return (
            np.einsum("ij,ij->i", left, right)
            if self.is_cosine
            else -np.linalg.norm(left - right, axis=1)
        )

    def distance_at(self, score: Column) -> Column:
        """Return the maximum distance between two points that score at least ``score``."""
        return (
            F.sqrt(F.greatest(2 - 2 * score, F.lit(0.0))) if self.is_cosine else -score
        )


COSINE = SimilaritySpace(unit_rows, is_cosine=True)


class VoronoiCells:
    """The Voronoi cells of at most ``MAX_CELLS`` centroids fitted to a set of vectors.

    Centroids are initialized from pseudo-randomly chosen vectors and refined with a few k-means
    iterations. Sums use fixed-point arithmetic, so they don't depend on how the input is partitioned.
    """

    def __init__(self, items: DataFrame, count: int, space: SimilaritySpace):
        self.space = space
        seeds = (
            items.orderBy(F.xxhash64("id"), "id")
            .limit(min(max(count, 1), MAX_CELLS))
            .select("vector")
        )
        self._place(items, space.embed(as_matrix(seeds.toArrow()["vector"])))
        for _ in range(KMEANS_ITERATIONS):
            means = self._means(items)
            self._place(items, unit_rows(means) if space.is_cosine else means)

    def _place(self, items: DataFrame, centroids: np.ndarray) -> None:
        self.centres = np.unique(centroids, axis=0)
        self._shared = items.sparkSession.sparkContext.broadcast(self.centres)

    def _means(self, items: DataFrame) -> np.ndarray:
        broadcast_centroids = self._shared
        embed = self.space.embed

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            centroids = broadcast_centroids.value
            sums = np.zeros((len(centroids), centroids.shape[1] + 1))
            for batch in batches:
                points = embed(as_matrix(batch["vector"]))
                increments = np.column_stack(
                    [np.rint(points * FIXED_POINT_SCALE), np.ones(len(points))]
                )
                for row_slice in steps(len(points), len(centroids)):
                    np.add.at(
                        sums,
                        squared_distances(points[row_slice], centroids).argmin(axis=1),
                        increments[row_slice],
                    )
            nonempty_cells = np.flatnonzero(sums[:, -1])
            yield pa.record_batch(
                {"row": nonempty_cells, "part": as_vectors(sums[nonempty_cells])}
            )

        sums = np.rint(summed_matrix(items, compute_partial_sums))
        return sums[:, :-1] / (FIXED_POINT_SCALE * sums[:, -1:])

    def _chosen(
        self,
        selector: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
        radius: Column,
    ) -> Column:
        """Return a struct of each ``vector``'s nearest cell (``home``) and the ``cells`` picked by ``selector``."""
        broadcast_centroids = self._shared
        embed = self.space.embed

        @F.arrow_udf("struct<home: int, cells: array<int>>")
        def assign_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            points = embed(as_matrix(vectors))
            max_distances = radii.to_numpy()
            results = []
            for row_slice in steps(len(points), len(broadcast_centroids.value)):
                sq_dists = squared_distances(
                    points[row_slice], broadcast_centroids.value
                )
                mask = selector(
                    sq_dists, broadcast_centroids.value, max_distances[row_slice]
                )
                offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(
                    np.int32
                )
                cells = pa.ListArray.from_arrays(
                    offsets, mask.nonzero()[1].astype(np.int32)
                )
                home_cells = pa.array(sq_dists.argmin(axis=1), pa.int32())
                results.append(
                    pa.StructArray.from_arrays([home_cells, cells], ["home", "cells"])
                )
            return pa.concat_arrays(results)

        return assign_cells("vector", radius)

    def closest(self, count: int) -> Column:
        """Assign each ``vector`` to the ``count`` cells with the nearest centroids."""

        def select_nearest(
            sq_dists: np.ndarray, centroids: np.ndarray, _: np.ndarray
        ) -> np.ndarray:
            kth = min(count, len(centroids)) - 1
            return sq_dists <= np.partition(sq_dists, kth, axis=1)[:, kth, None]

        return self._chosen(select_nearest, F.lit(0.0))

    def within(self, radius: Column) -> Column:
        """Assign each ``vector`` to every cell that may contain a point within ``radius``.

        Any other cell lies entirely beyond the hyperplane halfway between its centroid and the vector's
        nearest centroid, so it is pruned if that hyperplane is farther away than ``radius``.
        """

        def select_within_radius(
            sq_dists: np.ndarray, centroids: np.ndarray, radii: np.ndarray
        ) -> np.ndarray:
            centroid_dists = (
                np.sqrt(
                    squared_distances(centroids[sq_dists.argmin(axis=1)], centroids)
                )
                + 1e-6
            )
            return (
                sq_dists - sq_dists.min(axis=1, keepdims=True)
                <= 2 * centroid_dists * radii[:, None] + 1e-9
            )

        return self._chosen(select_within_radius, radius)

    def home(self) -> Column:
        """Return the cell that contains each ``vector``."""
        return self.closest(1)["home"]
