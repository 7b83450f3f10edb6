"""Tests that hash index shuffle volume is bounded and that search results do not depend on batch sizes."""

import numpy as np

from offerloom.operators import hash_index
from offerloom.operators.hash_index import HashIndex
from offerloom.session import measured
from tests.support import assert_same_rows, traffic
from tests.vectors import clustered, make_vector_df


def test_entries_are_shuffled_once_per_round_across_hash_tables(shuffling, tmp_path):
    queries, items = np.split(np.random.default_rng(1).normal(size=(2040, 256)), [40])
    index = HashIndex(shuffling, str(tmp_path)).create(256)
    index.add(make_vector_df(shuffling, items))
    with traffic(shuffling) as metrics:
        search = index.search(make_vector_df(shuffling, queries), 5, recall=0.5)
        assert search.matches.count() == 5 * len(queries)
    parallelism = shuffling.sparkContext.defaultParallelism
    assert metrics["shuffled"] < 1.4 * len(search.rounds) * (
        items.nbytes + parallelism * queries.nbytes
    )


def test_matches_are_independent_of_block_and_chunk_size(spark, tmp_path, monkeypatch):
    items = clustered(900, 1)
    queries = clustered(120, 2)
    items[::9] = items[0] * np.arange(1, 101)[:, None]
    spark = spark.newSession()
    index = HashIndex(spark, str(tmp_path)).create(16)
    index.add(make_vector_df(spark, items))
    expected = index.search(make_vector_df(spark, queries), 5).matches.toArrow()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr(hash_index, "QUERY_BLOCK_BYTES", 1)
    monkeypatch.setattr(hash_index, "ENTRY_CHUNK_BYTES", 1)
    assert_same_rows(index.search(make_vector_df(spark, queries), 5).matches, expected)


def test_remaining_entries_are_shuffled_once_per_round_after_removal(spark, tmp_path):
    queries, items = np.split(np.random.default_rng(2).normal(size=(2040, 256)), [40])
    index = HashIndex(spark, str(tmp_path)).create(256)
    index.add(make_vector_df(spark, items))
    index.remove(spark.range(200))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with traffic(session) as metrics:
        search = HashIndex(session, str(tmp_path)).search(
            make_vector_df(session, queries), 5, recall=0.5
        )
        assert search.matches.filter("item.id >= 200").count() == 5 * len(queries)
    bytes_per_round = (
        items.nbytes + session.sparkContext.defaultParallelism * queries.nbytes
    )
    assert metrics["shuffled"] < 1.2 * (
        items.nbytes + len(search.rounds) * bytes_per_round
    )


def test_duplicates_are_ranked_without_shuffling_vectors(spark, tmp_path):
    items = np.random.default_rng(3).normal(size=(4000, 128))
    items[:120] = items[0]
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12k")
    index = HashIndex(spark, str(tmp_path)).create(128)
    batch_df = measured(make_vector_df(spark, items))
    with traffic(spark) as metrics:
        index.add(batch_df)
    duplicate_ranks = (
        index.entries().select("id", "copy").toArrow().sort_by("id")["copy"].to_pylist()
    )
    assert duplicate_ranks == [*range(1, 101), *[101] * 20, *[1] * 3880]
    assert metrics["shuffled"] < items.nbytes / 4
