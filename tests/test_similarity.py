"""Test nearest-neighbour search, projections and text matching against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerloom.definitions import load_definition
from offerloom.functions.vectors import unit_rows
from offerloom.operators import blocks, tiles
from offerloom.operators.cells import COSINE, SimilaritySpace
from offerloom.operators.neighbours import (
    find_approximate_neighbours,
    nearest,
    find_similar_pairs,
)
from offerloom.similarity import projection
from tests.support import records, run_sql
from tests.vectors import clustered, collect_neighbour_ids, make_vector_df


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    """Lower the minimum block size so that even a few hundred vectors span many tiles."""
    monkeypatch.setattr(tiles, "SMALLEST_BLOCK", 40)


@pytest.mark.parametrize(
    "block_values", [10_000, 1_000], ids=["one block", "three blocks"]
)
@pytest.mark.parametrize(
    "space", [COSINE, SimilaritySpace(np.asarray)], ids=["cosine", "euclidean"]
)
def test_exact_neighbours_match_brute_force(spark, monkeypatch, space, block_values):
    monkeypatch.setattr(blocks, "BLOCK_VALUES", block_values)
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "35")
    items = clustered(600, 1)
    queries = clustered(90, 2)
    items[::3], items[1], items[2] = items[0], 0, 1e4 * items[2]
    queries[0::9], queries[1], queries[2] = items[0], 0, -items[4]
    if space.is_cosine:
        scores = unit_rows(queries) @ unit_rows(items).T
    else:
        scores = -np.linalg.norm(queries[:, None] - items, axis=2)
    neighbours_df = nearest(
        make_vector_df(spark, queries),
        make_vector_df(spark, items).orderBy(F.xxhash64("id")),
        7,
        space,
    )
    np.testing.assert_array_equal(
        collect_neighbour_ids(neighbours_df, 90),
        np.argsort(-scores.round(6), axis=1, kind="stable")[:, :7],
    )


def test_similar_pairs_match_brute_force(spark):
    items = clustered(700, 3)
    items[::10] = items[0] * np.arange(1, 71)[:, None]
    expected = np.argwhere(
        np.triu((unit_rows(items) @ unit_rows(items).T).round(6) >= 0.95, 1)
    )
    pairs_df = find_similar_pairs(make_vector_df(spark, items), 0.95).select(
        "query.id", "item.id"
    )
    np.testing.assert_array_equal(sorted(pairs_df.collect()), expected)


@pytest.mark.parametrize("noise", [0.25, 100], ids=["clustered", "formless"])
def test_approximate_neighbours_meet_recall_target(spark, noise):
    items = clustered(2500, 4, noise)
    queries = clustered(600, 5, noise)
    scores = unit_rows(queries) @ unit_rows(items).T
    neighbour_ids = collect_neighbour_ids(
        find_approximate_neighbours(
            make_vector_df(spark, queries), make_vector_df(spark, items), 5
        ),
        600,
    )
    assert neighbour_ids.shape == (600, 5)
    assert (
        np.take_along_axis(scores, neighbour_ids, 1) >= np.sort(scores)[:, -5, None]
    ).mean() >= 0.9


def test_approximate_neighbours_break_ties_by_lowest_id(spark):
    items = clustered(900, 6)
    items[::3] = items[0]
    neighbours_df = find_approximate_neighbours(
        make_vector_df(spark, items[:1]), make_vector_df(spark, items), 4
    )
    assert collect_neighbour_ids(neighbours_df, 1).tolist() == [[0, 3, 6, 9]]


def test_approximate_neighbours_do_not_depend_on_partitioning(spark):
    items_df = make_vector_df(spark, clustered(900, 6, 1))
    queries_df = make_vector_df(spark, clustered(300, 7, 1))
    first, second = (
        collect_neighbour_ids(
            find_approximate_neighbours(
                queries_df, items_df.repartition(num_partitions), 5
            ),
            300,
        )
        for num_partitions in (1, 5)
    )
    np.testing.assert_array_equal(first, second)


def test_exact_search_shuffles_only_top_k_per_task(spark):
    neighbours_df = nearest(
        make_vector_df(spark, clustered(10, 2)),
        make_vector_df(spark, clustered(1000, 1)),
        3,
    )
    plan = neighbours_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "MapInArrow"
    )


def usable(input_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    columns = run_sql(
        f"{load_definition('usable_vectors')} order by vector_id", input_dir
    ).to_pydict()
    return (
        np.array(columns["vector_id"]),
        np.array(columns["kind"]),
        np.array(columns["vector"]),
    )


def test_2d_projection_matches_first_two_principal_components(spark, odd_folder):
    _, kinds, vectors = usable(odd_folder)
    centred = vectors[kinds == "offer"] - vectors[kinds == "offer"].mean(axis=0)
    _, singular_values, components = np.linalg.svd(centred)
    rows = records(projection.project_offers_2d(spark, odd_folder), "vector_id")
    for i, component in enumerate(components[:2], 1):
        assert [row[f"pc{i}"] for row in rows] == pytest.approx(
            centred @ component * np.sign(max(component, key=abs))
        )
        assert rows[0][f"explained_{i}"] == pytest.approx(
            singular_values[i - 1] ** 2 / (singular_values**2).sum()
        )


def test_dimensionality_reduction_keeps_highest_variance_components(spark, odd_folder):
    ids, kinds, vectors = usable(odd_folder)
    offers = vectors[kinds == "offer"]
    standardized = (vectors - offers.mean(axis=0)) / np.where(
        offers.std(axis=0) > 0, offers.std(axis=0), 1
    )
    _, singular_values, components = np.linalg.svd(standardized[kinds == "offer"])
    expected = standardized @ components[:6].T

    rows = records(projection.reduce_dimensions(spark, odd_folder, 6), "vector_id")
    np.testing.assert_allclose(
        np.abs([row["reduced"] for row in rows]), np.abs(expected), atol=1e-8
    )
    assert rows[0]["explained_variance"] == pytest.approx(
        (singular_values[:6] ** 2).sum() / (singular_values**2).sum()
    )
    default_row = projection.reduce_dimensions(spark, odd_folder).first()
    assert (
        default_row.components,
        len(default_row.reduced),
        default_row.explained_variance,
    ) == (len(offers), len(offers), pytest.approx(1))

    scores = (
        unit_rows(expected[kinds == "candidate"])
        @ unit_rows(expected[kinds == "offer"]).T
    )
    top_matches = records(
        projection.reduced_top_offers(spark, odd_folder, 6, k=1), "candidate_vector"
    )
    assert [row["offer_vector"] for row in top_matches] == ids[kinds == "offer"][
        scores.round(6).argmax(axis=1)
    ].tolist()
