"""Multi-day demand forecasts with prediction intervals, from a random forest evaluated on time-based splits.

Each data point has a job code, a forecast ``origin`` up to which demand is observed, and a target ``day``
``horizon`` days later. One model predicts all horizons directly, so forecasts are never fed back as inputs.
"""

import math
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.analytics.demand import compute_daily_demand
from offerloom.models.demand import MIN_LEAF_FRACTION
from offerloom.models.split import SEED
from offerloom.models.tracking import record_run
from offerloom.operators.forests import (
    ForestParams,
    grown,
    repartition_examples,
    with_predictions,
)
from offerloom.operators.statistics import compute_regression_metrics, summarize
from offerloom.registry import job
from offerloom.session import run_concurrently, measured, resolve_output_folder
from offerloom.sources.inputs import load

LOOKBACK_DAYS = 28
BASELINES = ("latest", "mean_7", "same_weekday")
# A count's standard deviation grows with the square root of its mean, so scaled residuals can be pooled across job codes.
ERROR_SCALE = "sqrt(predicted + 1)"


def _recent_mean(condition: str) -> str:
    filtered_sql = f"filter(recent, it -> {condition})"
    return f"try_divide(aggregate({filtered_sql}, 0D, (total, it) -> total + it.demand), size({filtered_sql}))"


FEATURES = {
    "latest": _recent_mean("it.day = origin"),
    "mean_7": _recent_mean("datediff(origin, it.day) < 7"),
    "level": _recent_mean("true"),
    "same_weekday": f"coalesce({_recent_mean('weekday(it.day) = weekday(day)')}, {_recent_mean('true')})",
    "days_ahead": "double(horizon)",
    "weekday": "double(weekday(day))",
}


@dataclass(frozen=True)
class History:
    """Demand history: sorted ``run_days`` and materialised ``points``, with a null ``label`` on days without a run."""

    run_days: list[date]
    points: DataFrame

    @classmethod
    def of(cls, offers: DataFrame, horizon: int) -> "History":
        """Build data points up to ``horizon`` days after each extraction run that has an offer with a job code.

        After a code first appears, its demand is zero-filled for runs with no offers. Days without a run stay null.
        """
        demand = measured(compute_daily_demand(offers).filter("day is not null"))
        run_days = sorted(day for (day,) in demand.select("day").distinct().collect())
        if horizon < 1 or len(run_days) < 2:
            raise ValueError(
                "a forecast needs a day to look ahead to, and two runs to learn from"
            )
        codes = demand.groupBy("code_rome").agg(F.min("day").alias("first_day"))
        date_spine = codes.withColumn("day", F.explode(F.lit(run_days))).filter(
            "day >= first_day"
        )
        series = date_spine.join(demand, ["code_rome", "day"], "left").fillna(
            {"demand": 0}
        )
        lookback_window = f"partition by code_rome order by unix_date(day) range {LOOKBACK_DAYS - 1} preceding"
        origins = series.selectExpr(
            "code_rome",
            "day as origin",
            f"collect_list(struct(day, demand)) over ({lookback_window}) as recent",
        )
        origin_horizons = origins.selectExpr(
            "*", f"explode(sequence(1, {horizon:d})) as horizon"
        )
        features = origin_horizons.withColumn(
            "day", F.date_add("origin", "horizon")
        ).selectExpr(
            "code_rome",
            "origin",
            "horizon",
            "day",
            *(f"{sql} as {name}" for name, sql in FEATURES.items()),
        )
        points = features.join(
            series.selectExpr("code_rome", "day", "demand as label"),
            ["code_rome", "day"],
            "left",
        )
        examples = points.selectExpr(
            "*",
            "origin || day || code_rome as id",
            f"array({', '.join(FEATURES)}) as vector",
        )
        return cls(run_days, measured(examples))

    def cutoffs(self, held_out: float, windows: int) -> list[date]:
        """Return the dates that split the last ``held_out`` fraction of runs into even windows, plus the last run day.

        The first two runs are never held out, so a short history has fewer windows.
        """
        last_index = len(self.run_days) - 1
        if not 0 < held_out < 1 or windows < 1:
            raise ValueError(
                "a share between 0 and 1 must be held out, in at least one window"
            )
        first_index = max(math.floor(last_index * (1 - held_out)), 1)
        return sorted(
            {
                self.run_days[first_index + (last_index - first_index) * i // windows]
                for i in range(windows + 1)
            }
        )

    def learned(
        self, cutoff: date, trees: int, max_depth: int
    ) -> tuple[RandomForestRegressionModel, ForestParams]:
        """Train a random forest on all labels observed by ``cutoff``, and return the model and its parameters."""
        train = self.points.filter(F.col("day") <= cutoff).filter("label is not null")
        examples = repartition_examples(train.select("id", "vector", "label"))
        params = ForestParams(
            trees, max_depth, math.ceil(MIN_LEAF_FRACTION * examples.count())
        )
        return grown(examples, params, SEED), params

    def between(self, cutoff: date, end: date) -> DataFrame:
        """Return labelled points with an origin on or after ``cutoff`` and a target day on or before ``end``."""
        return self.points.filter(
            (F.col("origin") >= cutoff) & (F.col("day") <= end)
        ).filter("label is not null")


@job
def demand_backtest(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 7,
    windows: int = 3,
    held_out: float = 0.3,
    trees: int = 50,
    max_depth: int = 8,
) -> DataFrame:
    """Run a walk-forward backtest comparing the random forest with three naive baselines.

    The last ``held_out`` fraction of runs is split into ``windows``. Each is forecast by a model trained only on
    data up to its ``cutoff``, whereas a random split would leak future data. The result has one row per cutoff,
    ``horizon`` and ``model`` (random forest, latest demand, 7-day mean or same-weekday mean).
    """
    history = History.of(load(spark, data_dir, "raw_offre"), horizon)
    cutoffs = history.cutoffs(held_out, windows)

    def backtest_window(cutoff: date, end: date) -> DataFrame:
        model, _ = history.learned(cutoff, trees, max_depth)
        forecast = with_predictions(
            history.between(cutoff, end), model
        ).withColumnRenamed("predicted", "forest")
        by_model = forecast.unpivot(
            ["horizon", "label"], ["forest", *BASELINES], "model", "predicted"
        )
        return by_model.withColumn("cutoff", F.lit(cutoff))

    window_bounds = list(pairwise(cutoffs)) or [cutoffs * 2]
    forecasts = reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(backtest_window, *bounds) for bounds in window_bounds]
        ),
    )
    return compute_regression_metrics(
        forecasts, "label", "predicted", ["cutoff", "horizon", "model"]
    ).drop("mape")


@job
def demand_outlook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = 7,
    coverage: float = 0.8,
    held_out: float = 0.2,
    trees: int = 50,
    max_depth: int = 8,
) -> DataFrame:
    """Forecast offer counts per job code for the days after the last run, with prediction intervals, and save the model.

    The final model is trained on all labelled points. The interval from ``low`` to ``high`` is calibrated with a
    second model trained without the last ``held_out`` fraction of runs: for each horizon, it spans the central
    ``coverage`` fraction of that model's holdout residuals. Coverage therefore holds across all job codes, not
    per code. The interval is null for horizons that the holdout period is too short to evaluate.
    """
    if not 0 < coverage < 1:
        raise ValueError("the coverage is a share between 0 and 1")
    history = History.of(load(spark, data_dir, "raw_offre"), horizon)
    cutoff = history.cutoffs(held_out, 1)[0]
    last_day = history.run_days[-1]

    def compute_residual_quantiles() -> DataFrame:
        holdout_predictions = with_predictions(
            history.between(cutoff, last_day),
            history.learned(cutoff, trees, max_depth)[0],
        )
        quantile_levels = {"below": (1 - coverage) / 2, "above": (1 + coverage) / 2}
        residual_stats = summarize(
            holdout_predictions,
            ["horizon"],
            F.expr(f"(label - predicted) / {ERROR_SCALE}"),
            quantile_levels,
        )
        return measured(residual_stats.select("horizon", "n", *quantile_levels))

    (model, params), residual_quantiles = run_concurrently(
        spark,
        [
            partial(history.learned, last_day, trees, max_depth),
            compute_residual_quantiles,
        ],
    )
    run_metadata = {
        "chosen": asdict(params),
        "features": list(FEATURES),
        "ranges": residual_quantiles.toArrow().to_pylist(),
    }
    record_run(
        spark,
        f"{resolve_output_folder(spark, 'models', out_dir)}/demand_outlook",
        model,
        **run_metadata,
    )
    forecast = with_predictions(
        history.points.filter(F.col("origin") == last_day), model
    )
    bounds = {
        "low": f"predicted + below * {ERROR_SCALE}",
        "high": f"predicted + above * {ERROR_SCALE}",
    }
    return forecast.join(residual_quantiles, "horizon", "left").selectExpr(
        "code_rome",
        "day",
        "horizon",
        "predicted",
        *(f"if({sql} < 0, 0, {sql}) {name}" for name, sql in bounds.items()),
    )
