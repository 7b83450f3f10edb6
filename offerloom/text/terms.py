"""Word counts, TF-IDF weights and free-text search over descriptions."""

import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.columns import explode_once
from offerloom.functions.text import tokenize_words, tokenize_for_warehouse
from offerloom.operators.joins import salted_join
from offerloom.operators.ranking import top_rows, with_new_ids
from offerloom.operators.statistics import row_count
from offerloom.operators.words import rewrite_words, word_counts
from offerloom.registry import job
from offerloom.session import measured
from offerloom.sources.inputs import load, create_local_frame
from offerloom.text.lexicon import build_stop_word_lexicon, build_lemma_lexicon

# A frequent-items sketch that tracks 12,000 words has an error of at most 0.022% of all occurrences.
MAX_TRACKED_WORDS = 12_000
SKETCH_MERGE_PARTITIONS = 64


def tokenize_descriptions(offers: DataFrame, key: str, lexicon: DataFrame) -> DataFrame:
    """Tokenize each offer's description and apply ``lexicon``, returning the ``key`` and ``words`` columns."""
    return rewrite_words(
        offers.select(key, tokenize_words("description").alias("words")),
        key,
        ["words"],
        lexicon,
    )


def compute_term_statistics(
    catalog: DataFrame, ref_lists: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``tf`` per offer ``id`` and ``term``, and the ``df`` and smoothed ``idf`` per term."""
    term_counts = word_counts(
        tokenize_descriptions(catalog, "id", build_stop_word_lexicon(ref_lists)), "id"
    )
    term_counts = measured(term_counts.toDF("id", "term", "tf"))
    vocabulary = term_counts.groupBy("term").agg(F.expr("count(*) as df"))
    num_documents = row_count(catalog)
    return term_counts, measured(
        vocabulary.withColumn("idf", F.log((1 + num_documents) / (1 + F.col("df"))) + 1)
    )


def add_normalized_tfidf(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a TF-IDF ``weight``, L2-normalized per offer, and drop out-of-vocabulary terms."""
    weight = F.expr("tf * idf / sqrt(sum(pow(tf * idf, 2)) over (partition by id))")
    return salted_join(term_counts, vocabulary, ["term"], "inner", "id").withColumn(
        "weight", weight
    )


def find_similar_descriptions(
    catalog: DataFrame, ref_lists: DataFrame, query: str, top: int
) -> DataFrame:
    """Return the ``top`` offers by TF-IDF cosine similarity between their description and ``query``.

    Only offers that share a term with the query are scored.
    """
    term_counts, vocabulary = compute_term_statistics(catalog, ref_lists)
    query_df = create_local_frame(catalog.sparkSession, [(query,)], "query string")
    query_counts = Counter(query_df.select(tokenize_words("query")).first()[0])
    matched_terms = vocabulary.filter(F.col("term").isin(list(query_counts))).collect()
    query_weights = {
        row.term: query_counts[row.term] * row.idf for row in matched_terms
    }
    query_norm = math.hypot(*query_weights.values())
    weight_exprs = (
        F.when(F.col("term") == term, weight / query_norm)
        for term, weight in query_weights.items()
    )
    query_weight_col = F.coalesce(*weight_exprs, F.lit(0.0))

    candidates = term_counts.join(
        term_counts.filter(F.col("term").isin(list(query_weights))).select("id"),
        "id",
        "left_semi",
    )
    weighted = salted_join(candidates, vocabulary, ["term"], "inner", "id").withColumn(
        "wanted", query_weight_col
    )
    scored = weighted.groupBy("id").agg(
        F.expr("sum(tf * idf * wanted) / sqrt(sum(pow(tf * idf, 2))) as similarity")
    )
    return top_rows(scored, [F.round("similarity", 6).desc(), "id"], top)


@job
def offer_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each bronze description using the domain-matching tokenizer, excluding stop words."""
    tokens = load(spark, data_dir, "raw_offre", spread=True).select(
        "id_offre", tokenize_for_warehouse("description").alias("words")
    )
    filtered_tokens = rewrite_words(
        tokens,
        "id_offre",
        ["words"],
        build_stop_word_lexicon(load(spark, data_dir, "ref_lists")),
    )
    return word_counts(filtered_tokens, "id_offre").withColumnRenamed("word", "token")


@job
def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the lemmas of all published descriptions, for word clouds."""
    lexicon = build_lemma_lexicon(load(spark, data_dir, "ref_lists"))
    lemma_counts = word_counts(
        tokenize_descriptions(
            load(spark, data_dir, "offer_catalog", spread=True), "id", lexicon
        ),
        "id",
    )
    totals = lemma_counts.groupBy(F.col("word").alias("token")).agg(
        F.expr("sum(occurrences) as occurrences"), F.expr("count(*) as offers")
    )
    return with_new_ids(totals, "rank", order=[F.desc("occurrences"), "token"])[0]


@job
def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each published description, L2-normalized per offer."""
    term_counts, vocabulary = compute_term_statistics(
        load(spark, data_dir, "offer_catalog", spread=True),
        load(spark, data_dir, "ref_lists"),
    )
    return add_normalized_tfidf(term_counts, vocabulary).select(
        "id", "term", "tf", "df", "weight"
    )


@job
def nearest_to_query(
    spark: SparkSession,
    data_dir: str,
    query: str = "développeur Python backend",
    top: int = 5,
) -> DataFrame:
    """Find the published offers whose descriptions are most similar to a free-text query."""
    ref_lists = load(spark, data_dir, "ref_lists")
    top_matches = find_similar_descriptions(
        load(spark, data_dir, "offer_catalog", spread=True), ref_lists, query, top
    )
    return top_matches.join(load(spark, data_dir, "offer_catalog"), "id").select(
        "rank", "id", "title", "nom_entreprise", "similarity"
    )


@job
def approx_top_tokens(
    spark: SparkSession, data_dir: str, share: float = 0.0015
) -> DataFrame:
    """Estimate which tokens make up at least ``share`` of all description tokens, without exact counts.

    Each task keeps a fixed-size sketch, and only the sketches are shuffled and merged, in two stages.
    """
    lexicon = build_stop_word_lexicon(load(spark, data_dir, "ref_lists"))
    tokenized = tokenize_descriptions(
        load(spark, data_dir, "raw_offre", spread=True), "id_offre", lexicon
    )
    tokens = tokenized.select(explode_once("words").alias("token"))
    sketches = (
        tokens.withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(token, {MAX_TRACKED_WORDS}) as sketch"),
            F.expr("count(*) as total"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_WORDS}) as sketch"),
        F.expr("sum(total) as total"),
    )
    top_k = min(math.ceil(2 / share), MAX_TRACKED_WORDS)
    top_tokens = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) as (token, occurrences)",
        "total",
    )
    return top_tokens.filter(F.col("occurrences") >= share * F.col("total"))
