"""Offer and candidate embeddings, supplied by an external encoder or written by ``embed_texts``."""

from pyspark.sql import DataFrame

from offerloom.functions.vectors import is_valid_vector
from offerloom.operators.joins import salted_join

DELIVERED_DIMENSIONS = 128
PAIR_COLUMNS = ["query.id candidate_vector", "rank", "item.id offer_vector"]


def with_dimensions(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Record the vector dimensionality in the ``embedding`` column metadata, which is preserved on write."""
    return vectors.withMetadata("embedding", {"dimensions": dimensions})


def get_embedding_dimensions(vectors: DataFrame) -> int:
    """Return the expected dimensionality of the ``embedding`` column."""
    return vectors.schema["embedding"].metadata.get("dimensions", DELIVERED_DIMENSIONS)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Return rows with a complete, finite, non-zero embedding, renaming the columns to ``id`` and ``vector``."""
    valid_vectors = vectors.filter(
        is_valid_vector("embedding", get_embedding_dimensions(vectors))
    )
    return valid_vectors.withColumnsRenamed({"vector_id": "id", "embedding": "vector"})


def offer_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid offer vectors with their ``offer_id``."""
    return (
        usable_vectors(vectors)
        .filter("kind = 'offer'")
        .select("id", "offer_id", "vector")
    )


def candidate_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid candidate vectors with their ``id_candidat``."""
    return (
        usable_vectors(vectors)
        .filter("kind = 'candidate'")
        .select("id", "id_candidat", "vector")
    )


def labelled_offer_vectors(vectors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the valid vectors of published offers that have a job code, labelled with that ``code_rome``."""
    job_codes = catalog.selectExpr("id as offer_id", "code_rome").dropna()
    return salted_join(
        offer_vectors(vectors), job_codes, ["offer_id"], "inner", "id"
    ).drop("offer_id")
