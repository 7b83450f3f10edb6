"""PCA of the offer vectors, for visualisation and cheaper nearest neighbour search."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.moments import Moments, principal_axes, projected
from offerloom.operators.neighbours import nearest
from offerloom.registry import job
from offerloom.session import checkpoint_frame
from offerloom.similarity.delivered import (
    PAIR_COLUMNS,
    get_embedding_dimensions,
    offer_vectors,
    usable_vectors,
)
from offerloom.sources.inputs import load


def reduced_vectors(vectors: DataFrame, components: int) -> DataFrame:
    """Fit standardisation and PCA on the offers, then project all valid vectors onto the leading components."""
    moments = Moments.of(offer_vectors(vectors), get_embedding_dimensions(vectors))
    components = min(components, moments.count, get_embedding_dimensions(vectors))
    axes, variance_ratios = principal_axes(
        moments.covariance / np.outer(moments.scale, moments.scale), components
    )
    return usable_vectors(vectors).select(
        F.expr("id as vector_id"),
        "kind",
        F.lit(components).alias("components"),
        projected(moments.mean, axes / moments.scale[:, None]).alias("reduced"),
        F.lit(
            None if variance_ratios is None else min(float(variance_ratios.sum()), 1.0)
        )
        .cast("double")
        .alias("explained_variance"),
    )


@job
def project_offers_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every offer onto the first two principal components for plotting."""
    vectors = load(spark, data_dir, "text_vectors")
    offers = offer_vectors(vectors)
    moments = Moments.of(offers, get_embedding_dimensions(vectors))
    axes, variance_ratios = principal_axes(moments.covariance, 2)
    pc1_ratio, pc2_ratio = (
        (0.0, 0.0) if variance_ratios is None else variance_ratios.tolist()
    )
    return offers.withColumn("position", projected(moments.mean, axes)).selectExpr(
        "id as vector_id",
        "offer_id",
        "position[0] as pc1",
        "position[1] as pc2",
        f"{pc1_ratio}D as explained_1",
        f"{pc2_ratio}D as explained_2",
    )


@job
def reduce_dimensions(
    spark: SparkSession, data_dir: str, components: int = 100
) -> DataFrame:
    """Standardise all vectors and reduce their dimensionality with PCA fitted on the offers."""
    return reduced_vectors(load(spark, data_dir, "text_vectors"), components)


@job
def reduced_top_offers(
    spark: SparkSession, data_dir: str, components: int = 100, k: int = 5
) -> DataFrame:
    """Find each candidate's top ``k`` offers by cosine similarity after standardisation and PCA."""
    reduced = reduced_vectors(load(spark, data_dir, "text_vectors"), components)
    reduced = checkpoint_frame(
        reduced.selectExpr("vector_id as id", "kind", "reduced as vector")
    )
    candidates, offers = (
        reduced.filter(F.col("kind") == kind).drop("kind")
        for kind in ("candidate", "offer")
    )
    return nearest(candidates, offers, k).selectExpr(
        *PAIR_COLUMNS, "score as similarity"
    )
