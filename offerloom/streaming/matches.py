"""Match a stream of candidate vectors against static offer vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from offerloom.operators.neighbours import nearest
from offerloom.session import measured
from offerloom.similarity.delivered import (
    candidate_vectors,
    get_embedding_dimensions,
    offer_vectors,
    with_dimensions,
)
from offerloom.similarity.recommend import MATCH_THRESHOLD
from offerloom.sources.tables import Table
from offerloom.streaming.batches import build_idempotent_writer


def answer_candidates(
    arriving: DataFrame,
    matches: Table,
    checkpoint: str,
    vectors: DataFrame,
    threshold: float = MATCH_THRESHOLD,
) -> DataStreamWriter:
    """Find each incoming candidate's most similar offer in ``vectors`` and append it to ``matches`` exactly once.

    Each micro-batch is broadcast to avoid shuffling the offers.
    """
    offers_df = offer_vectors(vectors)

    def process_batch(batch_df: DataFrame, progress: dict) -> None:
        best_matches_df = nearest(
            measured(batch_df, matches.spark), offers_df, 1
        ).selectExpr(
            "query.id as candidate_vector",
            "query.id_candidat",
            "item.id as offer_vector",
            "item.offer_id",
            "score as similarity",
            f"score >= {threshold}D as is_match",
        )
        matches.append(best_matches_df, progress)

    candidates_df = candidate_vectors(
        with_dimensions(arriving, get_embedding_dimensions(vectors))
    )
    return build_idempotent_writer(candidates_df, matches, checkpoint, process_batch)
