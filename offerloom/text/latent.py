"""Latent semantic analysis (LSA): dimensionality reduction of the descriptions' TF-IDF vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.models.tracking import last_model_path, record_run
from offerloom.operators.moments import Moments
from offerloom.operators.ranking import top_per_key
from offerloom.operators.svd import SparseMatrix, truncated_svd
from offerloom.operators.words import word_counts
from offerloom.registry import job
from offerloom.session import measured, resolve_output_folder
from offerloom.sources.folders import Folder
from offerloom.sources.inputs import load
from offerloom.text.lexicon import build_stop_word_lexicon
from offerloom.text.terms import (
    tokenize_descriptions,
    compute_term_statistics,
    add_normalized_tfidf,
)

# Floating-point error can give identical descriptions slightly different weights, leaving a variance of about 1e-32.
VARIANCE_EPSILON = 1e-24
RARE_TERM_OFFERS = 256


def _build_weight_matrix(term_counts: DataFrame, vocabulary: DataFrame) -> SparseMatrix:
    """Build the offer-term TF-IDF matrix. If ``df`` is available, co-locate offers by their rarest shared term."""
    columns = ["id as row", "term as column", "weight as value"]
    if "df" in vocabulary.columns:
        rare_term_key = (
            f"if(df between 2 and {RARE_TERM_OFFERS}, (df << 32) + hash(term), null)"
        )
        columns.append(
            f"coalesce(min({rare_term_key}) over (partition by id), xxhash64(id)) as home"
        )
    return SparseMatrix(
        add_normalized_tfidf(term_counts, vocabulary).selectExpr(*columns)
    )


def _compute_total_variance(matrix: SparseMatrix, num_rows: int) -> float:
    """Sum the column variances of a sparse matrix, accounting for its implicit zeros."""
    density = f"count(*) / {num_rows}"
    variance = F.expr(
        f"{density} * (var_pop(value) + (1 - {density}) * pow(avg(value), 2)) as variance"
    )
    return (
        matrix.entries.groupBy("column").agg(variance).agg(F.sum("variance")).first()[0]
        or 0.0
    )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: the stop words, and each ``term`` with its ``idf`` and ``vector`` of component loadings."""

    lexicon: DataFrame
    terms: DataFrame
    singular_values: Sequence[float]

    def _placed(self, ids: DataFrame, matrix: SparseMatrix) -> DataFrame:
        projections = matrix.times(
            self.terms.selectExpr("term as column", "vector")
        ).withColumnRenamed("row", "id")
        zero_vector = F.array_repeat(F.lit(0.0), len(self.singular_values))
        return ids.join(projections, "id", "left").withColumn(
            "vector", F.coalesce("vector", zero_vector)
        )

    def coordinates(self, offers: DataFrame) -> DataFrame:
        """Project each ``id``'s ``description`` to a ``vector``, ignoring unknown terms (all zeros if none is known)."""
        term_counts = word_counts(
            tokenize_descriptions(offers, "id", self.lexicon), "id"
        ).toDF("id", "term", "tf")
        return self._placed(
            offers.select("id"),
            _build_weight_matrix(
                measured(term_counts), self.terms.select("term", "idf")
            ),
        )

    @classmethod
    def fit(
        cls, catalog: DataFrame, ref_lists: DataFrame, components: int
    ) -> tuple["LatentSpace", DataFrame, dict]:
        """Fit on a catalog's descriptions and return the model, their ``coordinates`` and the fit metrics.

        ``components`` is capped at the number of offers and at the number of terms.
        """
        term_counts, vocabulary = compute_term_statistics(catalog, ref_lists)
        matrix = _build_weight_matrix(term_counts, vocabulary)
        num_offers = catalog.count()
        num_terms = vocabulary.count()
        components = min(components, num_offers, num_terms)
        svd = truncated_svd(matrix, components)
        term_vectors = vocabulary.join(
            svd.directions.withColumnRenamed("column", "term"), "term"
        )
        model = cls(
            build_stop_word_lexicon(ref_lists),
            measured(term_vectors),
            svd.singular_values,
        )
        projections = measured(model._placed(catalog.select("id"), matrix))

        explained_ratio = None
        total_variance = _compute_total_variance(matrix, num_offers)
        if total_variance > VARIANCE_EPSILON:
            explained_ratio = min(
                float(np.trace(Moments.of(projections, components).covariance))
                / total_variance,
                1.0,
            )
        return (
            model,
            projections,
            {
                "offers": num_offers,
                "terms": num_terms,
                "passes": svd.passes,
                "explained_variance": explained_ratio,
            },
        )

    def save(self, folder: str) -> None:
        """Save the model to a new folder."""
        self.lexicon.write.parquet(f"{folder}/lexicon")
        self.terms.write.parquet(f"{folder}/terms")
        Folder(self.terms.sparkSession, folder).write_note(
            "singular_values.json", list(self.singular_values)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LatentSpace":
        """Load a model written by ``save``."""
        lexicon, terms = (
            spark.read.parquet(f"{folder}/{name}") for name in ("lexicon", "terms")
        )
        return cls(
            lexicon, terms, Folder(spark, folder).read_note("singular_values.json")
        )


def load_latent_space(spark: SparkSession, out_dir: str) -> LatentSpace:
    """Load the latest model that ``reduce_term_weights`` saved under ``out_dir``."""
    return LatentSpace.load(spark, last_model_path(spark, f"{out_dir}/latent_space"))


@job
def reduce_term_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    components: int = 100,
) -> DataFrame:
    """Reduce each description's full-vocabulary TF-IDF vector with a truncated SVD, and save the model.

    ``explained_variance`` is the fraction of the variance retained; it is null if all offers have the same weights.
    """
    if components < 1:
        raise ValueError("there must be a component to keep")
    catalog = load(spark, data_dir, "offer_catalog", spread=True)
    model, projections, metrics = LatentSpace.fit(
        catalog, load(spark, data_dir, "ref_lists"), components
    )
    record_run(
        spark,
        f"{resolve_output_folder(spark, 'models', out_dir)}/latent_space",
        model,
        **metrics,
    )
    return projections.select(
        "id",
        F.lit(len(model.singular_values)).alias("components"),
        F.col("vector").alias("reduced"),
        F.lit(model.singular_values).cast("array<double>").alias("singular_values"),
        F.lit(metrics["explained_variance"]).cast("double").alias("explained_variance"),
    )


@job
def latent_dimension_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refit: bool = True,
    top: int = 5,
) -> DataFrame:
    """Return the ``top`` terms by absolute loading for each dimension of the saved LSA model.

    With ``refit``, ``reduce_term_weights`` first fits the model and saves it under ``out_dir``. Signs are
    normalized so that each dimension's top term has a positive ``loading``; negative loadings oppose that term.
    """
    model_dir = resolve_output_folder(spark, "models", out_dir)
    if refit:
        reduce_term_weights(spark, data_dir, model_dir)
    model = load_latent_space(spark, model_dir)
    loadings = model.terms.select(
        "term", F.posexplode("vector").alias("place", "loading")
    ).filter("loading != 0")
    top_terms = top_per_key(
        loadings, ["place"], [F.round(F.abs("loading"), 9).desc(), "term"], top
    )
    return top_terms.select(
        F.expr("place + 1 as dimension"),
        F.lit(model.singular_values)
        .cast("array<double>")[F.col("place")]
        .alias("singular_value"),
        "rank",
        "term",
        F.expr(
            "loading * sign(first(loading) over (partition by place order by rank)) as loading"
        ),
    )
