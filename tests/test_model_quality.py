"""Tests that the models meet minimum quality thresholds on the largest sample dataset."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from offerloom.functions.vectors import as_matrix
from offerloom.models import clusters, demand
from tests.support import run_sql, get_sample_dir


@pytest.fixture(scope="module")
def sample() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="module")
def codes(sample) -> dict[int, str | None]:
    return dict(
        zip(
            *run_sql("select id, code_rome from offer_catalog", sample)
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def models(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module", autouse=True)
def forests(spark, sample, models) -> Iterator[dict[str, Future]]:
    """Start the random forest jobs in background threads and yield their futures.

    Each job has only a few tasks on the sample data, so they run concurrently with the other tests.
    """
    with ThreadPoolExecutor(3) as pool:
        yield {
            "forecast": pool.submit(demand.demand_forecast, spark, sample, models),
            "search": pool.submit(demand.demand_random_search, spark, sample),
            "importance": pool.submit(demand.demand_feature_importance, spark, sample),
        }


def test_cluster_inertia_is_below_total_sum_of_squares(spark, sample):
    assignments = clusters.cluster_offers(spark, sample).toArrow()
    clustered_filter = ("vector_id", "in", assignments["vector_id"].to_pylist())
    vector_table = pq.read_table(
        f"{sample}/text_vectors.parquet", filters=[clustered_filter]
    )
    vectors = as_matrix(vector_table["embedding"])
    assert (
        np.square(assignments["distance"]).sum()
        <= 0.92 * np.square(vectors - vectors.mean(axis=0)).sum()
    )


def test_best_random_forest_meets_holdout_r2_threshold(forests):
    assert forests["search"].result().filter("is_best").first().mean_r2 >= 0.3


def test_rolling_means_have_higher_importance_than_date_features(forests):
    importances = dict(forests["importance"].result().drop("rank").collect())
    assert (
        importances["mean_7"] + importances["mean_14"] + importances["mean_30"]
        > importances["day_of_month"] + importances["month"]
    )
