"""Multi-probe LSH: select the buckets most likely to contain a query's neighbours (Lv et al., 2007).

If a unit query has projection m on a Gaussian hyperplane, a neighbour at angle theta lies on the other side
with probability Phi(-|m| cot(theta)), independently for each hyperplane. Every bucket therefore has a known
probability of containing that neighbour, and the most likely are those across the query's closest hyperplanes.
"""

import math

import numpy as np
import pyarrow as pa

CROSSED_PLANES = 8
WHOLE_INDEX = -1
MIN_PROBABILITY = 1e-12
PROBE_PLAN_SCHEMA = "struct<buckets: array<bigint>, is_final: boolean>"

_Z_SCORES = np.linspace(-7, 7, 2801)
_TAIL_PROBABILITIES = np.array(
    [math.erfc(z_score / math.sqrt(2)) / 2 for z_score in _Z_SCORES]
)


def rank_probe_buckets(
    projections: np.ndarray, cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets in probe order per query and table, with their hit probabilities at the query's cosine.

    ``projections`` has shape (queries, tables, hash bits). Probing starts at the query's own bucket.
    """
    _, num_tables, num_bits = projections.shape
    max_flips = min(num_bits, CROSSED_PLANES)
    flip_masks = (
        np.arange(1 << max_flips) >> np.arange(max_flips)[:, None] & 1
    ).astype(np.float64)
    plane_order = np.argsort(np.abs(projections), axis=2, kind="stable")
    margins = np.take_along_axis(np.abs(projections), plane_order, 2)
    probe_order = np.argsort(
        margins[..., :max_flips] @ flip_masks, axis=2, kind="stable"
    )

    query_buckets = (np.arange(num_tables) << num_bits) + (projections > 0) @ (
        1 << np.arange(num_bits)
    )
    buckets = query_buckets[..., None] ^ (
        (1 << plane_order[..., :max_flips]) @ flip_masks
    ).astype(np.int64)
    cotangents = cosines / np.sqrt(np.maximum(1 - cosines**2, MIN_PROBABILITY))
    p_flip = np.interp(
        margins * cotangents[:, None, None], _Z_SCORES, _TAIL_PROBABILITIES
    )
    log_p_same = np.log1p(-p_flip)
    p_hit = np.exp(
        log_p_same.sum(axis=2, keepdims=True)
        + (np.log(p_flip) - log_p_same)[..., :max_flips] @ flip_masks
    )
    return np.take_along_axis(buckets, probe_order, 2), np.take_along_axis(
        p_hit, probe_order, 2
    )


def initial_probe_count(num_bits: int) -> int:
    """Return how many buckets to probe per table for an initial estimate of neighbour similarity."""
    return max(num_bits // 3, 1)


def plan_probes(
    projections: np.ndarray,
    cosines: np.ndarray,
    recall: float | None,
    num_probed: int = 0,
) -> pa.StructArray:
    """Return a ``PROBE_PLAN_SCHEMA`` struct per query: the ``buckets`` after the first ``num_probed`` of each table.

    ``is_final`` is set if any vector at the query's cosine or closer is found with probability ``recall``.
    If that takes at least as many buckets as a table has, the plan is a full scan (``WHOLE_INDEX``). If it
    takes buckets beyond those ranked, or no recall is given, only the initial probes are planned.
    """
    num_queries, num_tables, num_bits = projections.shape
    buckets, p_hit = rank_probe_buckets(projections, cosines)
    probe_counts = np.full(num_queries, initial_probe_count(num_bits))
    is_full_scan = meets_recall = np.zeros(num_queries, bool)
    if recall is not None:
        p_miss = np.maximum(1 - p_hit.cumsum(axis=2), 0).prod(axis=1) + MIN_PROBABILITY
        required_probes = 1 + (p_miss > 1 - recall).sum(axis=1)
        is_full_scan = num_tables * required_probes >= 1 << num_bits
        meets_recall = required_probes <= buckets.shape[2]
        probe_counts = np.select(
            [is_full_scan, meets_recall], [0, required_probes], probe_counts
        )

    probe_ranks = np.tile(np.arange(buckets.shape[2]), num_tables)
    is_selected = np.column_stack(
        [
            (probe_ranks >= num_probed) & (probe_ranks < probe_counts[:, None]),
            is_full_scan,
        ]
    )
    candidates = np.column_stack(
        [buckets.reshape(num_queries, -1), np.full(num_queries, WHOLE_INDEX)]
    )
    bucket_lists = pa.ListArray.from_arrays(
        np.append(0, is_selected.sum(axis=1).cumsum()), candidates[is_selected]
    )
    return pa.StructArray.from_arrays(
        [bucket_lists, pa.array(is_full_scan | meets_recall)], ["buckets", "is_final"]
    )
