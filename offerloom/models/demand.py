"""Random forests that forecast daily offer counts per job code."""

import math
import random
from collections.abc import Sequence
from dataclasses import asdict
from itertools import product

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.analytics.demand import (
    LAGS,
    SERIES_WINDOW_SPEC,
    ROLLING_WINDOW_SIZES,
    compute_daily_demand,
    trailing_mean_sql,
)
from offerloom.models.split import SEED, fold_of
from offerloom.models.tracking import last_model_path, record_run
from offerloom.operators.forests import (
    ForestParams,
    grown,
    repartition_examples,
    tune_forests,
    with_predictions,
)
from offerloom.operators.statistics import compute_regression_metrics
from offerloom.registry import job
from offerloom.session import checkpoint_frame, resolve_output_folder
from offerloom.sources.inputs import load, create_local_frame

POINT_KEY = ["code_rome", "day"]
MIN_LEAF_FRACTION = 0.002

FEATURES = {
    **{
        f"lag_{lag}": f"coalesce(lag(demand, {lag}) over ({SERIES_WINDOW_SPEC}), 0)"
        for lag in LAGS
    },
    **{
        f"mean_{window_size}": f"coalesce({trailing_mean_sql(window_size)}, 0)"
        for window_size in ROLLING_WINDOW_SIZES
    },
    "weekday": "weekday(day)",
    "day_of_month": "dayofmonth(day)",
    "month": "month(day)",
    "day_of_year": "dayofyear(day)",
}


def with_features(demand: DataFrame) -> DataFrame:
    """Add an id, feature vector and label. ``FEATURES`` use only the calendar and past demand to avoid target leakage."""
    features_sql = ", ".join(f"double({sql})" for sql in FEATURES.values())
    return demand.selectExpr(
        "*",
        "day || code_rome as id",
        f"array({features_sql}) as vector",
        "demand as label",
    )


def build_forecast_dataset(offers: DataFrame, folds: int = 1) -> DataFrame:
    """Build the daily demand dataset with features, a cross-validation ``fold`` and an 80/20 train/test ``split``."""
    split = F.when(fold_of(POINT_KEY, 5, "split") == 0, "test").otherwise("train")
    dataset = with_features(compute_daily_demand(offers))
    return checkpoint_frame(
        dataset.withColumns({"split": split, "fold": fold_of(POINT_KEY, folds)})
    )


def _min_leaf_size(dataset: DataFrame, leaf_share: float) -> int:
    return max(math.ceil(leaf_share * dataset.count()), 1)


@job
def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: Sequence[int] = (100, 200),
    depths: Sequence[int] = (10, 15, 20),
    folds: int = 3,
    leaf_share: float = MIN_LEAF_FRACTION,
) -> DataFrame:
    """Predict daily offer counts per job code with a random forest tuned by cross-validation, and save the model.

    There is one row per job code and day. A grid search over ``trees`` and ``depths`` selects the parameters
    with the lowest mean squared error, and the model is refit on the full training set. Each leaf holds at
    least a ``leaf_share`` fraction of the training rows, which keeps model size independent of data volume.
    """
    dataset = build_forecast_dataset(load(spark, data_dir, "raw_offre"), folds)
    train = repartition_examples(dataset.filter("split = 'train'"))
    param_grid = [
        ForestParams(*values)
        for values in product(trees, depths, [_min_leaf_size(train, leaf_share)])
    ]
    tuning = tune_forests(train, param_grid, "mse", SEED)
    cv_results = [
        asdict(params) | {"mse": mse}
        for params, mse in zip(param_grid, tuning.means, strict=True)
    ]

    # Clip predictions, since rounding errors can push the mean of the leaves outside the label range.
    min_demand, max_demand = train.selectExpr("min(demand)", "max(demand)").first()
    clipped_sql = f"least(greatest(predicted, {min_demand}), {max_demand}) predicted"
    forecast = checkpoint_frame(
        with_predictions(dataset, tuning.model).selectExpr(
            *POINT_KEY, "demand", "split", clipped_sql
        )
    )
    metrics = [
        row.asDict()
        for row in compute_regression_metrics(
            forecast, "demand", "predicted", ["split"]
        ).collect()
    ]
    run_metadata = {
        "chosen": cv_results[tuning.best],
        "tried": cv_results,
        "metrics": metrics,
        "features": list(FEATURES),
    }
    record_run(
        spark,
        f"{resolve_output_folder(spark, 'models', out_dir)}/demand_forecast",
        tuning.model,
        **run_metadata,
    )
    return forecast


@job
def next_day_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, retrain: bool = True
) -> DataFrame:
    """Predict each job code's offer count for the day after the last extraction, using the saved model.

    If ``retrain`` is set, ``demand_forecast`` first trains the model and saves it under ``out_dir``.
    """
    model_dir = resolve_output_folder(spark, "models", out_dir)
    if retrain:
        demand_forecast(spark, data_dir, model_dir)
    model = RandomForestRegressionModel.load(
        last_model_path(spark, f"{model_dir}/demand_forecast")
    )
    history = checkpoint_frame(compute_daily_demand(load(spark, data_dir, "raw_offre")))
    next_day = history.agg(F.date_add(F.max("day"), 1)).scalar()
    future = history.select("code_rome").distinct().withColumn("day", next_day)
    dataset = with_features(history.unionByName(future, allowMissingColumns=True))
    return with_predictions(dataset.filter("demand is null"), model).select(
        *POINT_KEY, "predicted"
    )


@job
def demand_random_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trials: int = 5,
    folds: int = 5,
) -> DataFrame:
    """Tune the demand model by cross-validated random search, then refit it on the full training set and save it."""
    train = repartition_examples(
        build_forecast_dataset(load(spark, data_dir, "raw_offre"), folds).filter(
            "split = 'train'"
        )
    )
    rng = random.Random(SEED)
    sampled_params = [
        ForestParams(rng.randint(50, 199), rng.randint(5, 19), rng.randint(1, 3))
        for _ in range(trials)
    ]
    tuning = tune_forests(train, sampled_params, "r2", SEED)
    cv_results = [
        asdict(params) | {"mean_r2": mean, "std_r2": stddev}
        for params, mean, stddev in zip(
            sampled_params, tuning.means, tuning.deviations, strict=True
        )
    ]
    path = f"{resolve_output_folder(spark, 'models', out_dir)}/demand_random_search"
    record_run(
        spark, path, tuning.model, chosen=cv_results[tuning.best], tried=cv_results
    )
    rows = [
        (index + 1, *trial.values(), index == tuning.best)
        for index, trial in enumerate(cv_results)
    ]
    return create_local_frame(
        spark,
        rows,
        "trial int, trees int, max_depth int, min_leaf int, mean_r2 double, std_r2 double, is_best boolean",
    )


@job
def demand_feature_importance(
    spark: SparkSession,
    data_dir: str,
    trees: int = 200,
    max_depth: int = 15,
    leaf_share: float = MIN_LEAF_FRACTION,
) -> DataFrame:
    """Rank the lag, rolling mean and calendar features by impurity-based random forest importance.

    See ``demand_forecast`` for ``leaf_share``.
    """
    dataset = repartition_examples(
        build_forecast_dataset(load(spark, data_dir, "raw_offre"))
    )
    model = grown(
        dataset,
        ForestParams(trees, max_depth, _min_leaf_size(dataset, leaf_share)),
        SEED,
    )
    importances = model.featureImportances.toArray().tolist()
    ranked = sorted(
        zip(FEATURES, importances, strict=True), key=lambda pair: (-pair[1], pair[0])
    )
    return create_local_frame(
        spark,
        [(*pair, rank) for rank, pair in enumerate(ranked, 1)],
        "feature string, importance double, rank int",
    )
