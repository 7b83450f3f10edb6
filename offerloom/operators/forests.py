"""Spark ML random forest regression, tuned by cross-validation.

Every level of every tree is trained on the full dataset: each task aggregates the labels in its partition
per node, feature and bin, and only those aggregates are shuffled. No task holds more than its own partition.

Examples have a unique ``id``, a feature ``vector``, a ``label`` and, for cross-validation, a ``fold``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.operators.statistics import compute_regression_metrics
from offerloom.session import MAX_CONCURRENT_ACTIONS, checkpoint_frame

EXAMPLES_PER_TASK = 25_000
# Trees are held in driver memory during training, at about 500 bytes per node.
MAX_CONCURRENT_NODES = 4_000_000
SCORE_DECIMALS = 9

# R^2 is undefined on a fold with constant labels. Use 1 if the predictions match them and 0 otherwise.
METRICS = {"mse": "rmse * rmse", "r2": "coalesce(r2, double(rmse < 1e-6))"}


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters."""

    trees: int
    max_depth: int
    min_leaf: int = 1

    def most_nodes(self, num_examples: int) -> int:
        """Return an upper bound on the total number of nodes across all trees."""
        return (
            self.trees
            * 2
            * min(2**self.max_depth, math.ceil(num_examples / self.min_leaf))
        )

    def parameters(self, regressor: RandomForestRegressor) -> dict[Param, int]:
        """Return the hyperparameters as a Spark ML param map."""
        return {
            regressor.numTrees: self.trees,
            regressor.maxDepth: self.max_depth,
            regressor.minInstancesPerNode: self.min_leaf,
        }


@dataclass(frozen=True)
class TuningResult:
    """Each candidate's validation score mean and standard deviation, and the ``best`` one refitted on all folds."""

    means: Sequence[float | None]
    deviations: Sequence[float | None]
    best: int
    model: RandomForestRegressionModel


class _FoldEvaluator(Evaluator):
    """Evaluator for one of the ``METRICS``, rounded so that summation order can't break ties between models."""

    def __init__(self, score: str):
        super().__init__()
        self._score = score

    def _evaluate(self, dataset: DataFrame) -> float:
        metrics = compute_regression_metrics(dataset, "label", "predicted", [])
        return round(
            metrics.selectExpr(METRICS[self._score]).first()[0], SCORE_DECIMALS
        )

    def isLargerBetter(self) -> bool:
        return self._score == "r2"


def _build_regressor(seed: int) -> RandomForestRegressor:
    # Cache each row's node id to avoid resending all trees to every task at every level.
    return RandomForestRegressor(
        predictionCol="predicted", cacheNodeIds=True, seed=seed
    )


def repartition_examples(
    examples: DataFrame, per_task: int = EXAMPLES_PER_TASK
) -> DataFrame:
    """Repartition examples to about ``per_task`` rows per partition, in an order that depends only on their ids.

    Bootstrap weights are drawn by row position, so a deterministic order gives the same forest regardless
    of input partitioning or executor loss. Each task emits aggregates for every node however few rows
    it has, so smaller partitions would only increase the shuffle size.
    """
    num_examples = examples.count()
    if not num_examples:
        raise ValueError("there are no examples to learn from")
    partitioned = examples.repartition(
        math.ceil(num_examples / per_task), "id"
    ).sortWithinPartitions("id")
    return checkpoint_frame(
        partitioned.withColumn("features", array_to_vector("vector")).drop("vector")
    )


def grown(
    examples: DataFrame, params: ForestParams, seed: int
) -> RandomForestRegressionModel:
    """Fit a single random forest on the output of ``repartition_examples``."""
    regressor = _build_regressor(seed)
    return regressor.fit(examples, params.parameters(regressor))


def tune_forests(
    examples: DataFrame, param_grid: Sequence[ForestParams], score: str, seed: int
) -> TuningResult:
    """Cross-validate each candidate in ``param_grid`` on the same folds, scoring by ``mse`` or ``r2``.

    Expects the output of ``repartition_examples``. Ties go to the first candidate, and empty folds are skipped.
    With only one fold nothing can be held out, so the scores are ``None`` and the first candidate is used.
    """
    fold_sizes = dict(examples.groupBy("fold").count().collect())
    if len(fold_sizes) == 1:
        missing_scores = [None] * len(param_grid)
        return TuningResult(
            missing_scores, missing_scores, 0, grown(examples, param_grid[0], seed)
        )
    regressor = _build_regressor(seed)
    parallelism = MAX_CONCURRENT_NODES // max(
        params.most_nodes(sum(fold_sizes.values())) for params in param_grid
    )
    validator = CrossValidator(
        estimator=regressor,
        estimatorParamMaps=[params.parameters(regressor) for params in param_grid],
        evaluator=_FoldEvaluator(score),
        numFolds=len(fold_sizes),
        foldCol="fold",
        parallelism=min(max(parallelism, 1), MAX_CONCURRENT_ACTIONS),
    )
    fold_index = (F.array_position(F.lit(sorted(fold_sizes)), F.col("fold")) - 1).cast(
        "int"
    )
    result = validator.fit(examples.withColumn("fold", fold_index))
    best = result.avgMetrics.index((max if score == "r2" else min)(result.avgMetrics))
    return TuningResult(
        list(map(float, result.avgMetrics)),
        list(map(float, result.stdMetrics)),
        best,
        result.bestModel,
    )


def with_predictions(df: DataFrame, model: RandomForestRegressionModel) -> DataFrame:
    """Add a ``predicted`` column with the model's prediction for each ``vector``, without a shuffle."""
    return model.transform(df.withColumn("features", array_to_vector("vector"))).drop(
        "features"
    )
