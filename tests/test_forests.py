"""Tests for random forest training across all partitions, and for cross-validation against a reference loop."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerloom.operators.forests import (
    ForestParams,
    grown,
    repartition_examples,
    tune_forests,
    with_predictions,
)
from offerloom.sources.inputs import create_local_frame
from tests.support import assert_same_rows

SCHEMA = "id bigint, fold int, vector array<double>, label double"


@pytest.fixture(scope="module")
def examples(spark):
    """Generate data with a step, a linear and an irrelevant feature, plus unit-variance noise. Fold 1 is empty."""
    rng = np.random.default_rng(1)
    x = rng.uniform(size=(900, 3)).round(1)
    y = 10 * (x[:, 0] > 0.5) + 5 * x[:, 1] + rng.normal(size=900)
    return create_local_frame(
        spark,
        zip(range(900), [0, 2, 3] * 300, x.tolist(), y.tolist(), strict=True),
        SCHEMA,
    )


def test_multi_partition_forest_mse_is_near_noise_variance(examples):
    train_df = repartition_examples(examples.filter("fold > 0"), per_task=100)
    partition_sizes = [
        size for _, size in train_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 6
        and max(partition_sizes) < 150
        and sum(partition_sizes) == 600
    )
    holdout_df = with_predictions(
        examples.filter("fold = 0"), grown(train_df, ForestParams(30, 9, 2), 1)
    )
    assert 1 < holdout_df.selectExpr("avg(pow(label - predicted, 2))").first()[0] < 2.5


def test_bootstrap_sample_size_matches_total_row_count(spark, tmp_path):
    df = spark.range(300_000).selectExpr(
        "id", "array(double(id % 2)) as vector", "double(id % 2) as label"
    )
    grown(repartition_examples(df), ForestParams(1, 1), 1).save(f"{tmp_path}/model")
    nodes_df = spark.read.parquet(f"{tmp_path}/model/data").select(
        "nodeData.rawCount", "nodeData.prediction"
    )
    expected = [(150_000, 0), (300_000, 0.5), (150_000, 1)]
    np.testing.assert_allclose(
        nodes_df.orderBy("prediction").collect(), expected, rtol=0.01
    )


def test_forest_is_independent_of_input_partitioning_and_order(examples):
    input_dfs = examples, examples.repartition(7).sortWithinPartitions("label")
    models = (
        grown(repartition_examples(df, per_task=300), ForestParams(5, 4), 1)
        for df in input_dfs
    )
    assert_same_rows(*(with_predictions(examples, model) for model in models))


def test_cross_validation_matches_manual_fold_loop(examples):
    train_df = repartition_examples(examples, per_task=500)
    param_grid = [ForestParams(5, 1), ForestParams(5, 6), ForestParams(5, 6)]
    scores = []
    for fold in (0, 2, 3):
        model = grown(train_df.filter(F.col("fold") != fold), param_grid[1], 1)
        holdout_df = with_predictions(examples.filter(F.col("fold") == fold), model)
        actual, predicted = np.array(
            holdout_df.select("label", "predicted").collect()
        ).T
        scores.append(1 - np.mean((actual - predicted) ** 2) / actual.var())
    cv_result = tune_forests(train_df, param_grid, "r2", 1)
    assert (cv_result.means[1], cv_result.deviations[1]) == pytest.approx(
        (np.mean(scores), np.std(scores))
    )
    assert cv_result.best == 1
    assert_same_rows(
        *(
            with_predictions(examples, model)
            for model in (cv_result.model, grown(train_df, param_grid[1], 1))
        )
    )


def test_handles_constant_labels_single_fold_and_empty_input(spark):
    constant_df = repartition_examples(
        create_local_frame(spark, [(i, i % 2, [i], 3.0) for i in range(40)], SCHEMA)
    )
    assert tune_forests(constant_df, [ForestParams(3, 2)], "r2", 1).means == [1]
    single_fold_result = tune_forests(
        constant_df.filter("fold = 0"),
        [ForestParams(3, 2), ForestParams(4, 2)],
        "mse",
        1,
    )
    assert (
        single_fold_result.means,
        single_fold_result.best,
        single_fold_result.model.getNumTrees,
    ) == ([None, None], 0, 3)
    with pytest.raises(ValueError, match="no examples"):
        repartition_examples(create_local_frame(spark, [], SCHEMA))
