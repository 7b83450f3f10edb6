"""Offer clustering: k-means clusters, cluster themes and silhouette scores."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.vectors import as_matrix, as_vectors, squared_distances
from offerloom.models.split import SEED
from offerloom.models.tracking import record_run
from offerloom.operators.joins import salted_join
from offerloom.operators.ranking import numbered, top_per_key
from offerloom.operators.tiles import map_tiles, steps
from offerloom.registry import job
from offerloom.session import checkpoint_frame, measured, resolve_output_folder
from offerloom.similarity.delivered import labelled_offer_vectors, offer_vectors
from offerloom.sources.inputs import load, create_local_frame
from offerloom.warehouse.nomenclature import extract_domain_code

TOLERANCE = 0.02
REPLICATES = 8
STANDARD_ERRORS = 4
SQUARED_LENGTH = (
    "aggregate(vector, 0D, (total, value) -> total + double(value) * value)"
)


def with_cluster(
    df: DataFrame, k: int, distance_measure: str = "euclidean"
) -> DataFrame:
    """Add the k-means ``cluster`` of each ``vector``.

    Training converges when no centroid moves by more than a thousandth of the typical vector norm.
    """
    examples = checkpoint_frame(df.withColumn("features", array_to_vector("vector")))
    count, mean_squared_norm = examples.selectExpr(
        "count(*)", f"avg({SQUARED_LENGTH})"
    ).first()
    if not count:
        return df.withColumn("cluster", F.lit(0))
    tolerance = (
        1e-3 * math.sqrt(mean_squared_norm) if distance_measure == "euclidean" else 1e-4
    )
    kmeans = KMeans(
        k=k,
        seed=SEED,
        maxIter=300,
        tol=tolerance,
        distanceMeasure=distance_measure,
        predictionCol="cluster",
    )
    model = kmeans.fit(examples)
    if not all(model.summary.clusterSizes):
        # With many duplicates, the default two initialisation steps can miss rare vectors. Using k steps avoids this.
        model = kmeans.setInitSteps(k).fit(examples)
    return checkpoint_frame(model.transform(examples).drop("features"))


def _stratify_items(items: DataFrame) -> DataFrame:
    """Add a random ``rank`` within each stratum (``band``), the stratum's ``count`` and the group's ``size``.

    Each group is stratified by vector norm, which has the largest effect on distances.
    """
    stratified = items.selectExpr(
        "*", f"floor(8 * log2({SQUARED_LENGTH})) as band", "xxhash64(id) as draw"
    )
    ranked = numbered(
        stratified, ["draw", "id"], ["label", "band"], totals={"count": F.lit(1)}
    )
    group_sizes = measured(items.groupBy("label").agg(F.expr("count(*) as size")))
    return salted_join(ranked, group_sizes, ["label"], "inner", "id")


def _sample_landmarks(stratified: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` landmarks per group, with ``weights`` that sum to the group's size.

    Every stratum is sampled proportionally, so outliers are always represented and small groups are kept in full.
    The first weight uses all landmarks. The rest are jackknife replicates, each omitting a different subsample.
    """
    quota_sql = (
        f"least(count, greatest(ceil({sample_size} * count / size), 2)) as quota"
    )
    sampled = stratified.selectExpr(
        "*", quota_sql, f"pmod(xxhash64(band), {REPLICATES}) as turn"
    ).filter("rank <= quota")
    omitted_offset_sql = f"pmod(part - turn, {REPLICATES})"
    omitted_count_sql = (
        f"(quota - {omitted_offset_sql} + {REPLICATES - 1}) div {REPLICATES}"
    )
    replicate_weight_sql = f"""case when quota = count then 1 when (rank - 1) % {REPLICATES} = {omitted_offset_sql} then 0
                       else count / (quota - {omitted_count_sql}) end"""
    weights_sql = f"array(count / quota) || transform(sequence(1, {REPLICATES}), part -> {replicate_weight_sql}) as weights"
    # Landmarks in a group share one id so that the group is never split across tiles.
    return checkpoint_frame(
        sampled.selectExpr(
            "0 as cell", "xxhash64(label) as id", "label", "vector", "size", weights_sql
        )
    )


def _compute_mean_distances(scored: pa.Table, marks: pa.Table) -> Iterator[pa.Table]:
    """Yield the mean intra-group distance ``a`` and mean nearest-group distance ``b`` per item and set of weights."""
    marks = marks.sort_by("label")
    landmark_labels = marks["label"].to_numpy()
    item_labels = scored["label"].to_numpy()
    group_starts = np.flatnonzero(
        np.concatenate([[True], landmark_labels[1:] != landmark_labels[:-1]])
    )
    group_slices = [
        slice(start, end)
        for start, end in pairwise([*group_starts, len(landmark_labels)])
    ]
    sizes = marks["size"].to_numpy()[group_starts, None, None]
    weights = as_matrix(marks["weights"])
    item_vectors = as_matrix(scored["vector"])
    landmark_vectors = as_matrix(marks["vector"])
    for batch in steps(len(item_vectors), len(landmark_vectors)):
        sq_distances = squared_distances(item_vectors[batch], landmark_vectors)
        sq_distances[
            sq_distances
            < 1e-12 * np.square(item_vectors[batch]).sum(axis=1, keepdims=True)
        ] = 0
        distances = np.sqrt(sq_distances, out=sq_distances)
        weighted_sums = np.stack(
            [distances[:, group] @ weights[group] for group in group_slices]
        )
        is_same_group = (landmark_labels[group_starts, None] == item_labels[batch])[
            :, :, None
        ]
        intra_group = np.where(
            is_same_group & (sizes > 1),
            weighted_sums / np.maximum(sizes - 1, 1),
            np.inf,
        ).min(axis=0)
        inter_group = np.where(is_same_group, np.inf, weighted_sums / sizes).min(axis=0)
        mean_distances = {"a": as_vectors(intra_group), "b": as_vectors(inter_group)}
        yield pa.table(
            {
                "id": scored["id"][batch],
                "label": scored["label"][batch],
                **mean_distances,
            }
        )


def _estimate_silhouettes(items: DataFrame, marks: DataFrame) -> DataFrame:
    """Estimate each group's silhouette score from the given landmarks, with a jackknife error bound."""
    schema = f"id bigint, label {dict(items.dtypes)['label']}, a array<double>, b array<double>"
    # The ratio is NaN for a singleton group or when there is no other group, and null if both distances are 0.
    silhouette_template = "coalesce(nanvl(try_divide(min(b[{0}]) - min(a[{0}]), greatest(min(a[{0}]), min(b[{0}]))), 0), 0) as s{0}"
    distances_by_item = map_tiles(
        items, marks, _compute_mean_distances, schema
    ).groupBy("id", "label")
    item_scores = distances_by_item.agg(
        *(
            F.expr(silhouette_template.format(replicate))
            for replicate in range(REPLICATES + 1)
        )
    )
    deltas = [f"avg(s{replicate} - s0)" for replicate in range(1, REPLICATES + 1)]
    jackknife_factor = (REPLICATES - 1) / REPLICATES
    bias, variance = (
        f"{jackknife_factor}D * ({' + '.join(f'pow({delta}, {power})' for delta in deltas)})"
        for power in (1, 2)
    )
    return item_scores.groupBy("label").agg(
        F.expr("count(*) as items"),
        F.expr("avg(s0) as silhouette"),
        F.expr(f"abs({bias}) + {STANDARD_ERRORS} * sqrt({variance}) as error"),
    )


def compute_silhouettes(
    df: DataFrame, group_column: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each group's ``items`` count and mean Euclidean ``silhouette``, with an ``error`` within ``tolerance``.

    Every item is scored, but its mean distance to a group is estimated from that group's landmarks,
    so the cost is linear rather than quadratic in the number of items. The error is the estimated
    bias plus four standard errors. The sample grows until the error is within tolerance. In the worst
    case every item is a landmark and the error is 0. Set ``tolerance`` to 0 to force this exact result.
    """
    items = df.selectExpr("0 as cell", "id", "vector", f"{group_column} as label")
    stratified = _stratify_items(items)
    sample_size = math.ceil(10 / tolerance) if tolerance else items.count()
    while True:
        estimates = checkpoint_frame(
            _estimate_silhouettes(items, _sample_landmarks(stratified, sample_size))
        )
        max_error = estimates.agg(F.max("error")).first()[0] or 0
        if not tolerance or max_error <= tolerance:
            return estimates.withColumnRenamed("label", group_column)
        sample_size = math.ceil(sample_size * max((max_error / tolerance) ** 2, 2))


@job
def cluster_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    examples: int = 3,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Group offer vectors into ``k`` clusters, flag sample offers in each, and record the silhouette score."""
    offers = with_cluster(offer_vectors(load(spark, data_dir, "text_vectors")), k)
    weighted_means = (
        f"sum(items * {name}) / sum(items) as {name}"
        for name in ("silhouette", "error")
    )
    score, error = (
        compute_silhouettes(offers, "cluster", tolerance)
        .selectExpr(*weighted_means)
        .first()
    )
    path = f"{resolve_output_folder(spark, 'experiments', out_dir)}/offer_clusters"
    record_run(
        spark, path, k=k, seed=SEED, silhouette=score, silhouette_error_bound=error
    )

    centroids = offers.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("mean")
    )
    sampled = top_per_key(
        offers.select("cluster", "id"),
        ["cluster"],
        [F.xxhash64("id", F.lit(SEED)), "id"],
        examples,
    )
    summaries = centroids.join(
        sampled.groupBy("cluster").agg(F.expr("collect_list(id) as examples")),
        "cluster",
    )
    clusters = create_local_frame(
        spark,
        summaries.collect(),
        "cluster int, mean array<double>, examples array<bigint>",
    )
    return offers.join(clusters, "cluster").selectExpr(
        "id as vector_id",
        "offer_id",
        "cluster",
        "sqrt(aggregate(zip_with(vector, mean, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap)) as distance",
        "array_contains(examples, id) as is_example",
    )


@job
def silhouette_by_domain(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the silhouette score of each activity domain's offer vectors, to within ``tolerance``."""
    items = labelled_offer_vectors(
        load(spark, data_dir, "text_vectors"), load(spark, data_dir, "offer_catalog")
    )
    items = checkpoint_frame(items.withColumn("code_domaine", extract_domain_code()))
    return compute_silhouettes(items, "code_domaine", tolerance).drop("error")
