"""Tests for the persisted nearest-neighbour index, using NumPy brute-force search as the reference."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from offerloom.functions.vectors import unit_rows
from offerloom.operators import hash_index
from offerloom.operators.hash_index import HashIndex
from offerloom.operators.probes import rank_probe_buckets
from offerloom.similarity.offer_index import live_top_offers, offer_index_recall
from tests.support import (
    assert_same_rows,
    get_sample_dir,
    get_parquet_mtimes,
    traffic,
    write_tables,
)
from tests.vectors import clustered, collect_neighbour_ids, make_vector_df


def build_index(spark, index_dir: Path, items: np.ndarray) -> HashIndex:
    HashIndex(spark, str(index_dir)).create(16).add(make_vector_df(spark, items))
    return HashIndex(spark, str(index_dir))


@pytest.mark.parametrize("noise", [0.5, 100], ids=["clustered", "formless"])
def test_search_meets_target_recall_without_comparing_all_pairs(spark, tmp_path, noise):
    items = clustered(6000, 4, noise)
    queries = clustered(300, 5, noise)
    scores = unit_rows(queries) @ unit_rows(items).T
    search = build_index(spark, tmp_path, items).search(
        make_vector_df(spark, queries), 5, recall=0.9
    )
    rows = np.array(
        sorted(search.matches.select("query.id", "rank", "item.id", "score").collect())
    ).reshape(300, 5, 4)
    match_scores = np.take_along_axis(scores, rows[:, :, 2].astype(int), 1)
    np.testing.assert_allclose(rows[:, :, 3], match_scores, atol=1e-12)
    assert (np.diff(match_scores) < 0).all()
    assert (match_scores >= np.sort(scores)[:, -5, None]).mean() >= 0.9
    assert (
        sum(search_round.comparisons for search_round in search.rounds)
        < scores.size * 0.8
    )


def test_full_recall_is_exact_with_duplicate_vectors(shuffling, tmp_path, monkeypatch):
    monkeypatch.setattr(hash_index, "TILE_ROWS", 25)
    monkeypatch.setattr(hash_index, "NUMBERED_COPIES", 8)
    items = clustered(120, 1)
    queries = clustered(60, 2)
    items[::3], items[1::6] = items[0], items[0] + clustered(20, 3) / 100
    queries[::3], queries[1] = items[0], -items[0]
    index = HashIndex(shuffling, str(tmp_path)).create(16, tables=3)
    index.add(make_vector_df(shuffling, items))
    search = index.search(make_vector_df(shuffling, queries), 7, recall=1)
    scores = (unit_rows(queries) @ unit_rows(items).T).round(6)
    np.testing.assert_array_equal(
        collect_neighbour_ids(search.matches, 60),
        np.argsort(-scores, axis=1, kind="stable")[:, :7],
    )
    assert [search_round.bits for search_round in search.rounds] == [6, 6]
    assert search.rounds[0].queries == 41
    assert search.rounds[-1].comparisons == search.rounds[-1].queries * (80 + 7)


def test_query_is_shuffled_once_for_adjacent_buckets(shuffling):
    items, queries = np.random.default_rng(1).normal(size=(2, 256, 256))
    signatures_expr = f"array(int(id) << {hash_index.SIGNATURE_BITS - 8}) as signatures"
    entries_df = make_vector_df(shuffling, items).selectExpr("*", signatures_expr)
    queries_df = make_vector_df(shuffling, queries).selectExpr(
        "*", "-1D as bar", "struct(sequence(0L, 255L) buckets) plan"
    )
    with traffic(shuffling) as metrics:
        matches_df, comparisons = hash_index._top_k_in_buckets(
            queries_df, entries_df, 8, 1
        )
        pairs = set(matches_df.select("query.id", "item.id").collect())
    nearest_ids = (unit_rows(queries) @ unit_rows(items).T).argmax(axis=1)
    assert comparisons == 256 * 256 and set(enumerate(nearest_ids)) <= pairs
    parallelism = shuffling.sparkContext.defaultParallelism
    assert (
        len(pairs) <= 256 * parallelism
        and metrics["shuffled"] < (2 * parallelism + 6) * queries.nbytes
    )


def test_add_is_append_only_and_idempotent(spark, tmp_path):
    items = clustered(400, 6)
    queries_df = make_vector_df(spark, clustered(50, 7))
    index = build_index(spark, tmp_path / "grown", items[:300])
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert (
        index.add(make_vector_df(spark, items).filter("id >= 250").repartition(3))
        == 100
    )
    mtimes_after = get_parquet_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    assert (
        index.add(make_vector_df(spark, items)),
        index.size(),
        get_parquet_mtimes(tmp_path),
    ) == (0, 400, mtimes_after)
    assert_same_rows(
        *(
            idx.search(queries_df, 5).matches
            for idx in (index, build_index(spark, tmp_path / "whole", items))
        )
    )


def test_bucket_probabilities_match_observed_hit_rates():
    projections, noise = np.random.default_rng(3).normal(size=(2, 20_000, 1, 5))
    buckets, probabilities = rank_probe_buckets(
        projections, np.full(len(projections), 0.8)
    )
    neighbour_buckets = (0.8 * projections + 0.6 * noise > 0) @ (1 << np.arange(5))
    np.testing.assert_allclose(probabilities.sum(axis=2), 1)
    np.testing.assert_allclose(
        (buckets == neighbour_buckets[..., None]).mean(axis=0),
        probabilities.mean(axis=0),
        atol=0.01,
    )


def test_queries_with_distant_neighbours_fall_back_to_wider_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hash_index, "_first_bits", lambda size: 16)
    items = clustered(1500, 4, 0.4)
    queries = np.vstack([clustered(50, 5, 0.4), clustered(50, 6, 100)])
    search = build_index(spark, tmp_path, items).search(
        make_vector_df(spark, queries), 5
    )
    scores = unit_rows(queries) @ unit_rows(items).T
    match_scores = np.take_along_axis(
        scores, collect_neighbour_ids(search.matches, 100), 1
    )
    assert (match_scores >= np.sort(scores)[:, -5, None]).mean() >= 0.95
    assert [search_round.bits for search_round in search.rounds[:3]] == [16, 16, 13]
    assert 0 < search.rounds[2].queries < 100


def test_search_returns_remaining_duplicates_before_and_after_compaction(
    spark, tmp_path
):
    items = clustered(90, 1)
    items[::3] = items[0]
    index = build_index(spark, tmp_path, items)
    query_df = make_vector_df(spark, items[:1])
    mtimes_before = get_parquet_mtimes(tmp_path)
    deletes_df = spark.createDataFrame(
        [(0,), (3,), (3,), (9,), (None,), (500,)], "id bigint"
    )
    assert (index.remove(deletes_df), index.remove(deletes_df), index.size()) == (
        3,
        0,
        87,
    )
    assert (
        mtimes_before.items() < get_parquet_mtimes(tmp_path).items()
        and not index.needs_compaction()
    )
    assert collect_neighbour_ids(index.search(query_df, 3).matches, 1).tolist() == [
        [6, 12, 15]
    ]
    assert index.remove(spark.range(60, 90)) == 30 and index.needs_compaction()
    index.compact()
    assert (
        index.add(make_vector_df(spark, items)),
        index.size(),
        index.entries().count(),
    ) == (0, 57, 57)
    assert not index.needs_compaction()
    assert collect_neighbour_ids(index.search(query_df, 3).matches, 1).tolist() == [
        [6, 12, 15]
    ]


def test_deleted_offer_is_replaced_by_next_best_match(spark, tmp_path):
    def make_vector_row(vector_id: int, kind: str) -> dict:
        return {
            "vector_id": vector_id,
            "kind": kind,
            "offer_id": vector_id // 2,
            "embedding": [9, vector_id] + [0] * 126,
        }

    vectors = [
        make_vector_row(0, "candidate"),
        *(make_vector_row(vector_id, "offer") for vector_id in range(2, 9)),
    ]
    requests = [
        {"verb": verb, "offer_id": offer_id}
        for verb, offer_id in [("DELETE", 1), ("DELETE", None), ("GET", 2)]
    ]
    data_dir = write_tables(
        tmp_path / "data", text_vectors=vectors, api_requests=requests * 2
    )
    matches_df = live_top_offers(spark, data_dir, str(tmp_path / "lake"), k=3, recall=1)
    assert sorted(matches_df.select("rank", "offer_vector", "offer_id").collect()) == [
        (1, 4, 2),
        (2, 5, 2),
        (3, 6, 3),
    ]
    mtimes_before = get_parquet_mtimes(tmp_path / "lake")
    assert_same_rows(
        live_top_offers(spark, data_dir, str(tmp_path / "lake"), k=3, recall=1),
        matches_df,
    )
    assert get_parquet_mtimes(tmp_path / "lake") == mtimes_before


def test_index_rejects_dimension_mismatch_and_repeated_create(spark, tmp_path):
    index = build_index(spark, tmp_path, clustered(3, 1))
    with pytest.raises(PythonException, match="vectors of 16 values"):
        index.add(make_vector_df(spark, np.ones((9, 8))))
    with pytest.raises(FileExistsError):
        index.create(16, seed=1)
    matches_df = index.search(make_vector_df(spark, clustered(2, 2)), 5).matches
    assert np.sort(collect_neighbour_ids(matches_df, 2)).tolist() == [[0, 1, 2]] * 2


def test_empty_index_or_queries_return_no_matches(spark, tmp_path):
    vectors_df = make_vector_df(spark, clustered(4, 1))
    index = build_index(spark, tmp_path, clustered(0, 1))
    assert index.search(vectors_df, 5).matches.isEmpty()
    assert index.add(vectors_df) == 4
    assert index.search(vectors_df.limit(0), 5).matches.isEmpty()


def test_offer_index_meets_target_recall_on_sample_data(spark):
    (row,) = offer_index_recall(
        spark, get_sample_dir("sf0.1"), recalls=[0.95]
    ).collect()
    assert row.found_share >= 0.95 and row.compared_share < 1
