"""Persistent approximate nearest neighbour index of offers: updates, recommendations and recall evaluation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.hash_index import HashIndex
from offerloom.operators.joins import salted_join
from offerloom.operators.neighbours import SCORE_STEP, nearest
from offerloom.registry import job
from offerloom.session import run_concurrently, measured, resolve_output_folder
from offerloom.similarity.delivered import (
    PAIR_COLUMNS,
    candidate_vectors,
    get_embedding_dimensions,
    offer_vectors,
)
from offerloom.sources.inputs import load, create_local_frame


def get_offer_index(spark: SparkSession, base_dir: str) -> HashIndex:
    """Return a handle to the offer index under ``base_dir``."""
    return HashIndex(spark, f"{base_dir}/indexes/offers")


def index_offers(vectors: DataFrame, base_dir: str) -> int:
    """Add new valid offer vectors to the index, creating it if needed, and return the number added."""
    index = get_offer_index(vectors.sparkSession, base_dir)
    if not index.exists():
        index.create(get_embedding_dimensions(vectors))
    return index.add(offer_vectors(vectors))


def search_offer_index(
    vectors: DataFrame, base_dir: str, k: int = 5, recall: float = 0.95
) -> DataFrame:
    """Return the approximate top ``k`` offers per valid candidate vector, with the index size as ``indexed``."""
    index = get_offer_index(vectors.sparkSession, base_dir)
    matches = index.search(candidate_vectors(vectors), k, recall).matches
    return matches.selectExpr(
        *PAIR_COLUMNS, "score as similarity", f"{index.size()}L as indexed"
    )


@job
def indexed_top_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 5,
    recall: float = 0.95,
) -> DataFrame:
    """Add new offers to the index in ``out_dir``, then recommend offers to each candidate from the full index.

    ``data_dir`` only needs to contain the offer and candidate vectors that have arrived since the last run.
    """
    vectors = load(spark, data_dir, "text_vectors")
    base_dir = resolve_output_folder(spark, "index", out_dir)
    index_offers(vectors, base_dir)
    return search_offer_index(vectors, base_dir, k, recall)


def remove_offers_from_index(offers: DataFrame, base_dir: str) -> int:
    """Remove vectors from the index by ``offer_id``, compact it if needed, and return the number removed."""
    index = get_offer_index(offers.sparkSession, base_dir)
    ids_to_remove = measured(offers.select("offer_id").distinct())
    indexed_ids = index.entries().select("id", "offer_id")
    removed_count = index.remove(
        salted_join(indexed_ids, ids_to_remove, ["offer_id"], "inner", "id")
    )
    if index.needs_compaction():
        index.compact()
    return removed_count


@job
def live_top_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 5,
    recall: float = 0.95,
) -> DataFrame:
    """Recommend offers from the stored index, excluding those targeted by a DELETE request.

    New vectors are added to the index in ``out_dir`` and deleted offers are removed before the search, so
    every candidate still gets ``k`` offers. Rerunning on the same input leaves the index unchanged.
    """
    vectors = load(spark, data_dir, "text_vectors")
    base_dir = resolve_output_folder(spark, "index", out_dir)
    index_offers(vectors, base_dir)
    remove_offers_from_index(
        load(spark, data_dir, "api_requests").filter("verb = 'DELETE'"), base_dir
    )
    matches = (
        get_offer_index(spark, base_dir)
        .search(candidate_vectors(vectors), k, recall)
        .matches
    )
    return matches.selectExpr(
        *PAIR_COLUMNS, "query.id_candidat", "item.offer_id", "score as similarity"
    )


@job
def offer_index_recall(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 5,
    recalls: Sequence[float] = (0.5, 0.95),
) -> DataFrame:
    """Evaluate the offer index against exact search to help choose a target recall.

    For each target in ``recalls``, ``found_share`` is the fraction of results at least as similar as the exact
    ``k``-th neighbour, and ``compared_share`` is the number of scores computed per candidate-offer pair.
    """
    vectors = load(spark, data_dir, "text_vectors")
    base_dir = resolve_output_folder(spark, "index", out_dir)
    index_offers(vectors, base_dir)
    index = get_offer_index(spark, base_dir)
    candidates = candidate_vectors(vectors)
    quantised_score = F.rint(F.col("score") / SCORE_STEP)
    exact_matches = nearest(candidates, index.entries().select("id", "vector"), k)
    cutoffs = measured(
        exact_matches.groupBy("query").agg(F.min(quantised_score).alias("bar"))
    )
    num_pairs = cutoffs.count() * index.size()

    def evaluate_recall(recall: float) -> tuple:
        search = index.search(candidates, k, recall)
        (hit_rate,) = (
            search.matches.join(cutoffs, "query")
            .agg(F.avg((quantised_score >= F.col("bar")).cast("int")))
            .first()
        )
        comparisons = sum(search_round.comparisons for search_round in search.rounds)
        return (
            float(recall),
            hit_rate,
            len(search.rounds),
            comparisons,
            comparisons / num_pairs if num_pairs else None,
        )

    return create_local_frame(
        spark,
        run_concurrently(
            spark, [partial(evaluate_recall, recall) for recall in recalls]
        ),
        "recall double, found_share double, rounds int, comparisons bigint, compared_share double",
    )
