"""Test the high-dimensional softmax regression against Spark ML's LogisticRegression."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import Vectors

from offerloom.operators import softmax
from offerloom.session import checkpoint_frame


def make_examples_df(spark, features: np.ndarray, labels: np.ndarray):
    """Build a training DataFrame where every tenth feature vector is dense and the rest are sparse."""
    vectors = (
        (
            Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0])
            if index % 10
            else Vectors.dense(row)
        )
        for index, row in enumerate(features)
    )
    rows = list(zip(map(float, labels), vectors, strict=True))
    return checkpoint_frame(
        spark.sparkContext.parallelize(rows, 2).toDF(["label", "features"])
    )


def test_saved_model_weights_match_spark_ml(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(softmax, "SCORES_PER_BLOCK", 256)
    rng = np.random.default_rng(1)
    features = rng.random((300, 12)) * (rng.random((300, 12)) < 0.2) * np.arange(12)
    labels = (
        features @ rng.normal(size=(12, 4)) + rng.gumbel(scale=4, size=(300, 4))
    ).argmax(axis=1)
    assert not features.any(axis=1).all() and not features[:, 0].any()
    train_df = make_examples_df(spark, features, labels)
    model, iterations = softmax.fit_softmax(train_df, 0.02, 100, 1e-6)
    model.save(f"{tmp_path}/model")
    actual = LogisticRegressionModel.load(f"{tmp_path}/model")
    expected = LogisticRegression(family="multinomial", regParam=0.02, tol=1e-8).fit(
        train_df
    )
    assert iterations < 100
    np.testing.assert_allclose(
        actual.coefficientMatrix.toArray(),
        expected.coefficientMatrix.toArray(),
        atol=1e-4,
    )
    np.testing.assert_allclose(
        actual.interceptVector, expected.interceptVector, atol=1e-4
    )


def test_predicts_class_priors_when_features_are_constant(spark):
    train_df = make_examples_df(
        spark, np.ones((8, 2)), np.array([0, 0, 1, 1, 1, 1, 1, 1])
    )
    model, _ = softmax.fit_softmax(train_df, 0.02, 100, 1e-5)
    assert not model.coefficientMatrix.toArray().any()
    assert list(model.transform(train_df).first().probability) == pytest.approx(
        [0.25, 0.75], abs=1e-4
    )
