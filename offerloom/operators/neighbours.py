"""Nearest-neighbour search and similarity joins on DataFrames with ``id`` and ``vector`` columns.

Exact search broadcasts a small query set to the item partitions, and uses a grid of tasks for a large one.
Approximate search and the similarity join shuffle both sides by cell.
Each result row carries the remaining columns of its two input rows in the ``query`` and ``item`` structs.
Scores are compared to six decimal places, with ties broken by lowest id.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.vectors import as_matrix, squared_distances, unit_rows
from offerloom.operators.blocks import map_block_pairs, pack_rows
from offerloom.operators.cells import COSINE, VoronoiCells, SimilaritySpace
from offerloom.operators.ranking import top_per_key
from offerloom.operators.tiles import map_tiles, steps
from offerloom.session import checkpoint_frame

SCORE_STEP = 1e-6
CALIBRATION_QUERIES = 256


def _pair_schema(queries: DataFrame, items: DataFrame) -> str:
    query_type = queries.schema["query"].dataType
    item_type = items.schema["item"].dataType
    return f"query {query_type.simpleString()}, item {item_type.simpleString()}, score double"


def _route_to_cells(df: DataFrame, route: Column) -> DataFrame:
    """Replicate each row to every cell in its route, checkpointing first to avoid storing the replicas."""
    return checkpoint_frame(df.withColumn("cells", route["cells"])).selectExpr(
        *df.columns, "explode(cells) as cell"
    )


def _limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per distinct vector. Ties are broken by id, so the rest cannot reach the top ``k``."""
    hashed = items.withColumn("_hash", F.xxhash64("vector"))
    return top_per_key(hashed, ["_hash", "vector"], ["id"], k).select(*items.columns)


def find_top_k_indices(
    left: np.ndarray, right: np.ndarray, k: int, space: SimilaritySpace
) -> np.ndarray:
    """Return the indices in ``right`` of each left row's ``k`` nearest neighbours, one output row per rank.

    A single-precision matrix product first prunes rows that cannot reach the top ``k`` even allowing
    for rounding error. The rest are scored in double precision, with ties broken by lowest index.
    """
    top_indices = np.empty((min(k, len(right)), len(left)), np.int64)
    # Minimising the distance to y maximises dot(x, y) - |y|^2 / 2, which is a matrix product with one extra column.
    offsets = (
        np.zeros(len(right)) if space.is_cosine else np.square(right).sum(axis=1) / -2
    )
    left_f32 = np.column_stack([left, np.ones(len(left))]).astype(np.float32)
    right_f32 = np.column_stack([right, offsets]).astype(np.float32)
    error = (1 + np.square(left).sum(axis=1) - 2 * offsets.min()) * (
        left.shape[1] * 2.0**-22 + 4 * SCORE_STEP
    )
    band_starts = np.arange(0, len(right), max(len(right) // (8 * len(top_indices)), 1))
    for chunk in steps(len(left), len(right)):
        approx_scores = left_f32[chunk] @ right_f32.T
        # The k-th highest of the bands' maxima is a cheap lower bound on the k-th best score.
        kth_best = np.sort(np.maximum.reduceat(approx_scores, band_starts, axis=1))[
            :, -len(top_indices)
        ]
        candidates = np.flatnonzero(
            ~(
                approx_scores < (kth_best - error[chunk]).astype(np.float32)[:, None]
            ).all(axis=0)
        )
        rounded_scores = np.rint(
            space.scores(left[chunk], right[candidates]) / SCORE_STEP
        )
        for indices in top_indices:
            best = rounded_scores.argmax(axis=1)
            rounded_scores[np.arange(len(rounded_scores)), best] = -np.inf
            indices[chunk] = candidates[best]
    return top_indices


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates for each query, with their ``rank``."""
    return top_per_key(
        candidates,
        ["query.id"],
        [F.rint(F.col("score") / SCORE_STEP).desc(), "item.id"],
        k,
    )


def _top_k_in_cells(
    queries: DataFrame, items: DataFrame, k: int, space: SimilaritySpace
) -> DataFrame:
    """Return each query's top ``k`` items from the cells it was routed to."""

    def search_tile(query_block: pa.Table, item_block: pa.Table) -> Iterator[pa.Table]:
        item_block = item_block.sort_by("id")
        left = space.embed(as_matrix(query_block["vector"]))
        right = space.embed(as_matrix(item_block["vector"]))
        for indices in find_top_k_indices(left, right, k, space):
            scores = space.paired_scores(left, right[indices])
            yield pa.table(
                {
                    "query": query_block["query"],
                    "item": item_block["item"].take(indices),
                    "score": scores,
                }
            )

    return rank_top_k(
        map_tiles(queries, items, search_tile, _pair_schema(queries, items)), k
    )


def nearest(
    queries: DataFrame, items: DataFrame, k: int, space: SimilaritySpace = COSINE
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each query, with ``rank`` and ``score``.

    Each task keeps a local top ``k``, so only ``k`` rows per query and task are shuffled,
    regardless of the number of items. Queries with the same vector are scored once.
    """

    def search_partition(
        query_block: pa.Table, item_blocks: Iterator[pa.Table]
    ) -> Iterator[pa.Table]:
        left, inverse = np.unique(
            space.embed(as_matrix(query_block["vector"])), axis=0, return_inverse=True
        )
        scores, top_items = np.empty((0, len(left))), []
        for item_block in item_blocks:
            item_block = item_block.sort_by("id")
            right = space.embed(as_matrix(item_block["vector"]))
            top_indices = find_top_k_indices(left, right, k, space)
            scores = np.vstack(
                [
                    scores,
                    *(
                        space.paired_scores(left, right[indices])
                        for indices in top_indices
                    ),
                ]
            )
            candidates = pa.concat_arrays(
                [*top_items, *item_block["item"].take(top_indices.ravel()).chunks]
            )
            ids = candidates.field("id").to_numpy().reshape(scores.shape)
            best = np.lexsort([ids, -np.rint(scores / SCORE_STEP)], axis=0)[:k] * len(
                left
            ) + np.arange(len(left))
            scores = scores.take(best)
            top_items = [candidates.take(best.ravel())]
        for rank, rank_scores in enumerate(scores):
            neighbours = top_items[0].take(rank * len(left) + inverse)
            yield pa.table(
                {
                    "query": query_block["query"],
                    "item": neighbours,
                    "score": rank_scores[inverse],
                }
            )

    items = pack_rows(items, "item")
    schema = f"item {dict(items.dtypes)['item']}, score double"
    return map_block_pairs(
        queries, items, search_partition, schema, lambda df: rank_top_k(df, k)
    )


def _calibrate_probe_count(
    recall: float, queries: DataFrame, items: DataFrame, k: int, cells: VoronoiCells
) -> int:
    """Estimate how many cells to probe to reach ``recall``, using the exact neighbours of sampled queries."""
    sample = checkpoint_frame(
        queries.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES)
    )
    exact = nearest(
        sample.selectExpr("id", "vector", "vector as own"),
        items.select("id", "vector", "cell"),
        k,
    )
    neighbours = exact.selectExpr("query.own as vector", "item.cell").toArrow()
    if not neighbours.num_rows:
        return 1
    sq_dists = squared_distances(
        cells.space.embed(as_matrix(neighbours["vector"])), cells.centres
    )
    required_probes = (
        sq_dists
        <= sq_dists[np.arange(len(sq_dists)), neighbours["cell"].to_numpy(), None]
    ).sum(axis=1)
    return int(np.quantile(required_probes, recall, method="higher"))


def find_approximate_neighbours(
    queries: DataFrame, items: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Return each query's top ``k`` items by cosine similarity, probing the closest of sqrt(item count) cells.

    The probe count is calibrated on the data to reach approximately the target ``recall``,
    whether or not the vectors are clustered. It is always large enough that even the smallest
    cells together contain ``k`` items.
    """
    items = checkpoint_frame(_limit_duplicate_vectors(items, k))
    num_items = items.count()
    if not num_items:
        return nearest(queries, items, k)
    queries = pack_rows(queries, "query")
    items = pack_rows(items, "item")
    cells = VoronoiCells(items, math.isqrt(num_items), COSINE)
    indexed_items = checkpoint_frame(items.withColumn("cell", cells.home()))
    cell_sizes = dict(indexed_items.groupBy("cell").count().collect())
    sorted_sizes = np.sort(
        [cell_sizes.get(cell, 0) for cell in range(len(cells.centres))]
    )
    min_probes = int(np.searchsorted(sorted_sizes.cumsum(), k)) + 1
    num_probes = max(
        min_probes, _calibrate_probe_count(recall, queries, indexed_items, k, cells)
    )
    return _top_k_in_cells(
        _route_to_cells(queries, cells.closest(num_probes)), indexed_items, k, COSINE
    )


def find_similar_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Return the exact set of pairs with cosine similarity of at least ``threshold``, with the lower id as ``query``.

    For two points in different cells, their distances to the boundary sum to at most the distance between
    them, so one lies within half that distance of it. Only such points are replicated to other cells.
    """
    num_items = items.count()
    if num_items:
        radius = COSINE.distance_at(F.lit(threshold - SCORE_STEP)) / 2
        route = VoronoiCells(items, math.isqrt(num_items), COSINE).within(radius)
    else:
        route = F.expr("struct(0 as home, array(0) as cells)")
    routed = checkpoint_frame(items.withColumn("route", route))
    queries = pack_rows(routed, "query").selectExpr(
        "*", "explode(query.route.cells) as cell"
    )
    indexed_items = pack_rows(routed, "item").selectExpr("*", "item.route.home as cell")
    min_score = (math.ceil(round(threshold / SCORE_STEP, 3)) - 0.5) * SCORE_STEP

    def find_pairs_in_tile(
        query_block: pa.Table, item_block: pa.Table
    ) -> Iterator[pa.Table]:
        left = unit_rows(as_matrix(query_block["vector"]))
        right = unit_rows(as_matrix(item_block["vector"]))
        for chunk in steps(len(left), len(right)):
            scores = left[chunk] @ right.T
            rows, columns = np.nonzero(scores >= min_score)
            query = query_block["query"].take(rows + chunk.start)
            item = item_block["item"].take(columns)
            yield pa.table(
                {"query": query, "item": item, "score": scores[rows, columns]}
            )

    matches = map_tiles(
        queries, indexed_items, find_pairs_in_tile, _pair_schema(queries, indexed_items)
    )
    # Items routed to each other's cells match twice; deduplicate by keeping the match with the lower query id.
    pairs = matches.filter(
        "query.id < item.id or not array_contains(item.route.cells, query.route.home)"
    )
    return pairs.selectExpr(
        "if(query.id < item.id, query, item) as query",
        "if(query.id < item.id, item, query) as item",
        "score",
    )
