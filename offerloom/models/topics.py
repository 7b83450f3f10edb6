"""Topic extraction for offer descriptions: cluster their vectors and label each cluster with distinctive words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.text import tokenize_words
from offerloom.models.clusters import with_cluster
from offerloom.operators.joins import salted_join
from offerloom.operators.ranking import first_per_key, top_per_key, top_rows
from offerloom.operators.statistics import row_count
from offerloom.registry import job
from offerloom.session import run_concurrently, measured
from offerloom.similarity.delivered import offer_vectors
from offerloom.sources.inputs import load

NO_TOPIC = -1


def _cluster_offers(catalog: DataFrame, vectors: DataFrame, topics: int) -> DataFrame:
    """Assign a ``cluster`` to each published offer that has a vector, using its latest vector."""
    latest_vectors = first_per_key(offer_vectors(vectors), ["offer_id"], [F.desc("id")])
    published = latest_vectors.selectExpr("offer_id as id", "vector").join(
        catalog.select("id"), "id", "left_semi"
    )
    return with_cluster(published.sortWithinPartitions("id"), topics, "cosine").select(
        "id", "cluster"
    )


def _find_distinctive_words(words: DataFrame, members: DataFrame) -> DataFrame:
    """Find the words overrepresented in each cluster, weighted by in-cluster share times log lift.

    Words that appear in every offer get zero weight, so no stop word list is needed.
    """
    cluster_sizes = members.groupBy("cluster").agg(F.expr("count(*) as size"))
    word_counts = words.join(members, "id").groupBy("cluster", "word").count()
    share = F.expr("count / size")
    overall_share = F.expr("sum(count) over (partition by word)") / row_count(members)
    weighted = salted_join(
        word_counts, cluster_sizes, ["cluster"], "inner", "word"
    ).select("cluster", "word", (share * F.log(share / overall_share)).alias("weight"))
    return weighted.filter("weight > 0")


def _assign_clusters_by_words(words: DataFrame, word_weights: DataFrame) -> DataFrame:
    """Assign each offer to the ``cluster`` in which its words have the highest total weight."""
    weighted_words = salted_join(words, word_weights, ["word"], "inner", "id")
    totals = weighted_words.groupBy("id", "cluster").agg(
        F.expr("round(sum(weight), 9) as weight")
    )
    return first_per_key(totals, ["id"], [F.desc("weight"), "cluster"]).drop("weight")


def extract_topics(
    catalog: DataFrame, vectors: DataFrame, topics: int, keywords: int
) -> DataFrame:
    """Return one row per topic with its offer counts and keywords, numbered from 0 by descending size.

    Offers with a vector are clustered by cosine similarity. The rest are assigned to the topic in which
    their words have the highest total weight, or to topic -1 if they have no distinctive words.
    """
    offer_words = catalog.select(
        "id", F.explode(F.array_distinct(tokenize_words("description"))).alias("word")
    )
    members, words = run_concurrently(
        catalog.sparkSession,
        [
            lambda: measured(_cluster_offers(catalog, vectors, topics)),
            lambda: measured(offer_words),
        ],
    )
    word_weights = measured(_find_distinctive_words(words, members))
    assigned_by_words = _assign_clusters_by_words(
        words.join(members, "id", "left_anti"), word_weights
    )

    assigned = members.withColumn("has_vector", F.lit(True)).unionByName(
        assigned_by_words, allowMissingColumns=True
    )
    cluster_sizes = (
        catalog.select("id")
        .join(assigned, "id", "left")
        .groupBy("cluster")
        .agg(
            F.expr("count(*) as offers"),
            F.expr("count(has_vector) as offers_with_vector"),
        )
    )
    top_words = top_per_key(
        word_weights, ["cluster"], [F.desc("weight"), "word"], keywords
    )
    labels = top_words.groupBy("cluster").agg(
        F.expr("sort_array(collect_list(struct(rank, word))).word as keywords")
    )
    size_order = [F.isnull("cluster"), F.desc("offers"), "cluster"]
    return top_rows(
        cluster_sizes.join(labels, "cluster", "left"), size_order, topics + 1
    ).select(
        F.expr(f"if(cluster is null, {NO_TOPIC}, rank - 1) as topic"),
        "offers",
        "offers_with_vector",
        (100 * F.col("offers") / row_count(catalog)).alias("percent"),
        F.expr("coalesce(keywords, array()) as keywords"),
    )


@job
def discover_topics(
    spark: SparkSession, data_dir: str, topics: int = 20, keywords: int = 10
) -> DataFrame:
    """Discover the topics of the published descriptions, with each topic's size and keywords."""
    catalog = load(spark, data_dir, "offer_catalog", spread=True)
    return extract_topics(
        catalog, load(spark, data_dir, "text_vectors"), topics, keywords
    )
