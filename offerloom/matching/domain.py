"""Match offers to activity domains by token overlap with the domain name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.text import tokenize_for_warehouse
from offerloom.operators.joins import salted_join
from offerloom.operators.ranking import first_per_key
from offerloom.operators.words import rewrite_words
from offerloom.registry import job
from offerloom.sources.inputs import entries, load
from offerloom.text.lexicon import build_stop_word_lexicon

# Weight of each text column in the domain score.
WEIGHTS = {"sector": 0.6, "description": 0.4}


def score_domains(offers: DataFrame, ref_lists: DataFrame) -> DataFrame:
    """Return the top-scoring domain and its score for each offer that shares a token with any domain.

    Each text column contributes the weighted percentage of its distinct tokens found in the domain name.
    Only tokens that occur in a domain name are shuffled.
    """
    domain_tokens = entries(ref_lists, "domaine").select(
        F.col("entry_id").alias("id_domaine"),
        F.explode(F.array_distinct(tokenize_for_warehouse("label"))).alias("token"),
    )
    texts = offers.select(
        "id_offre",
        *(
            F.array_distinct(tokenize_for_warehouse(name)).alias(name)
            for name in WEIGHTS
        ),
    )
    texts = rewrite_words(
        texts, "id_offre", list(WEIGHTS), build_stop_word_lexicon(ref_lists)
    )
    structs_sql = ", ".join(
        f"struct({weight}D as weight, {name} as tokens)"
        for name, weight in WEIGHTS.items()
    )
    offer_tokens = (
        texts.selectExpr("id_offre", f"inline(array({structs_sql}))")
        .selectExpr(
            "id_offre", "tokens", "try_divide(100 * weight, size(tokens)) as points"
        )
        .selectExpr("id_offre", "points", "explode(tokens) as token")
    )
    matched_tokens = salted_join(
        offer_tokens, domain_tokens, ["token"], "inner", "id_offre"
    ).repartition("id_offre")
    scores = matched_tokens.groupBy("id_offre", "id_domaine").agg(
        F.expr("sum(points) as score")
    )
    return first_per_key(
        scores, ["id_offre"], [F.expr("rint(score * 1e9)").desc(), "id_domaine"]
    )


def best_domains(offers: DataFrame, ref_lists: DataFrame) -> DataFrame:
    """Return each offer's top-scoring domain and its score, or nulls if no domain shares a token with it."""
    return offers.select("id_offre", "id_local").join(
        score_domains(offers, ref_lists), "id_offre", "left"
    )


@job
def match_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each offer the activity domain whose name best matches its sector and description by token overlap."""
    return best_domains(
        load(spark, data_dir, "raw_offre", spread=True),
        load(spark, data_dir, "ref_lists"),
    )
