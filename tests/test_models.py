"""Tests for the ML models, using holdout accuracy and NumPy reference implementations."""

import numpy as np
import pytest

from offerloom.models import clusters, demand, salary
from offerloom.models.topics import discover_topics
from offerloom.sources.inputs import load, create_local_frame
from tests.support import assert_same_rows, records
from tests.trade_rows import OCCUPATION_KEYWORDS, make_occupation_tables


@pytest.mark.parametrize("normal_equations_up_to", [4096, 0])
def test_elastic_net_matches_coordinate_descent(
    spark, trades_folder, monkeypatch, normal_equations_up_to
):
    monkeypatch.setattr(salary, "NORMAL_EQUATIONS_UP_TO", normal_equations_up_to)
    offers = make_occupation_tables()["raw_offre"]
    n_train = -(-3 * len(offers) // 4)
    features = {
        (name, offer[name])
        for offer in offers[:n_train]
        for name in salary.CATEGORIES
        if offer.get(name)
    }
    x = np.array(
        [[offer[name] == value for name, value in features] for offer in offers], float
    )
    y = np.array([offer["salary_min"] + 500 for offer in offers[:n_train]], float)
    x -= x[:n_train].mean(axis=0)
    gram = x[:n_train].T @ x[:n_train] / n_train
    xty = x[:n_train].T @ y / n_train
    weights = np.zeros(len(features))
    for j in list(range(len(features))) * 200:
        rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
        weights[j] = np.sign(rho) * max(abs(rho) - 0.49, 0) / (gram[j, j] + 0.21)

    rows = records(salary.salary_elastic_net(spark, trades_folder), "id_offre")
    assert [row["split"] for row in rows] == ["train"] * n_train + ["test"] * (
        len(offers) - n_train
    )
    np.testing.assert_allclose(
        [row["predicted"] for row in rows], y.mean() + x @ weights, rtol=1e-7
    )


def test_features_do_not_leak_same_day_demand(spark):
    def build_features_through_day_40(surge_demand: int):
        series_df = spark.range(60).selectExpr(
            "'A' as code_rome",
            "date'2025-01-01' + int(id) as day",
            f"if(id >= 40, {surge_demand}, id + 1) as demand",
        )
        return (
            demand.with_features(series_df)
            .filter("day <= date'2025-01-01' + 40")
            .drop("demand", "label")
        )

    assert_same_rows(
        build_features_through_day_40(1), build_features_through_day_40(1000)
    )


def test_rolling_means_have_higher_importance_than_date_features(spark, trades_folder):
    importances = {
        row.feature: row.importance
        for row in demand.demand_feature_importance(
            spark, trades_folder, trees=40
        ).collect()
    }
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        importances["mean_7"] + importances["mean_14"] + importances["mean_30"]
        > importances["weekday"]
        > importances["day_of_month"] + importances["month"]
    )


def exact_silhouettes(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(vectors))
    for index, label in enumerate(labels):
        distances = np.linalg.norm(vectors - vectors[index], axis=1)
        if 1 < (labels == label).sum() < len(labels):
            a = distances[labels == label].sum() / ((labels == label).sum() - 1)
            b = min(
                distances[labels == other_label].mean()
                for other_label in set(labels) - {label}
            )
            scores[index] = (b - a) / max(a, b) if a or b else 0
    return scores


@pytest.mark.parametrize("tolerance", [0, 0.02])
def test_silhouette_scores_match_exact_values_within_tolerance(spark, tolerance):
    rng = np.random.default_rng(8)
    labels = np.array([0] * 900 + [1] * 600 + [2] * 30 + [3] + [4] * 2 + [5] * 2)
    vectors = (
        rng.normal(size=(len(labels), 32)) + 4 * np.eye(32)[labels]
    ) * rng.uniform(1, 3, size=(len(labels), 1))
    vectors[0] *= 500
    vectors[-4:] = vectors[-1]
    rows = zip(range(len(labels)), labels.tolist(), vectors.tolist(), strict=True)
    silhouettes_df = clusters.compute_silhouettes(
        create_local_frame(spark, rows, "id bigint, kind int, vector array<double>"),
        "kind",
        tolerance,
    )
    expected = exact_silhouettes(vectors, labels)
    assert sorted(silhouettes_df.drop("error").collect()) == [
        (
            label,
            (labels == label).sum(),
            pytest.approx(expected[labels == label].mean(), abs=tolerance or 1e-6),
        )
        for label in range(6)
    ]


def test_no_empty_clusters_with_many_duplicate_vectors(spark):
    vectors_df = spark.range(2000).selectExpr(
        "id", "array(if(id < 9, pow(10, id), 0), 1D) as vector"
    )
    assert (
        clusters.with_cluster(vectors_df, 10).select("cluster").distinct().count() == 10
    )


def test_topics_match_occupations_and_include_offers_without_vectors(
    spark, trades_folder
):
    topics = discover_topics(spark, trades_folder, topics=4, keywords=4).collect()
    assert sorted(sorted(topic.keywords) for topic in topics) == sorted(
        map(sorted, OCCUPATION_KEYWORDS.values())
    )
    assert {
        (topic.offers, topic.offers_with_vector, topic.percent) for topic in topics
    } == {(40, 30, 25)}
