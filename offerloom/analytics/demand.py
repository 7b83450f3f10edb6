"""Daily demand time series per job code.

Each series has one row per day, so window partitions stay small regardless of offer volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.dates import to_utc_date
from offerloom.operators.statistics import compute_regression_metrics
from offerloom.registry import job
from offerloom.sources.inputs import load

LAGS = (1, 7, 30)
ROLLING_WINDOW_SIZES = (7, 14, 30)
SERIES_WINDOW_SPEC = "partition by code_rome order by day"


def compute_daily_demand(offers: DataFrame) -> DataFrame:
    """Count distinct offers per uppercased job code and extraction date. Days with no offers are omitted."""
    offers_with_code = offers.filter("code_rome is not null")
    by_code_and_day = offers_with_code.groupBy(
        F.upper("code_rome").alias("code_rome"),
        to_utc_date("date_extraction").alias("day"),
    )
    return by_code_and_day.agg(F.expr("count(distinct id_local) as demand"))


def trailing_mean_sql(window_size: int) -> str:
    """Return SQL for the mean demand over up to ``window_size`` preceding rows, excluding the current row."""
    return f"avg(demand) over ({SERIES_WINDOW_SPEC} rows between {window_size} preceding and 1 preceding)"


@job
def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag, moving average, volatility and seasonality features from each job code's daily demand.

    Nulls at the start of a series are backfilled with the feature's first non-null value.
    """
    series_length_sql = f"count(*) over ({SERIES_WINDOW_SPEC} rows between unbounded preceding and unbounded following)"
    first_demand_sql = f"first(demand) over ({SERIES_WINDOW_SPEC})"
    lags = {
        f"lag_{lag}": f"coalesce(lag(demand, {lag}) over ({SERIES_WINDOW_SPEC}), if({series_length_sql} > {lag}, {first_demand_sql}, null))"
        for lag in LAGS
    }
    moving_averages = {
        f"ma_{size}": f"avg(demand) over ({SERIES_WINDOW_SPEC} rows {size - 1} preceding)"
        for size in ROLLING_WINDOW_SIZES
    }
    window_features = compute_daily_demand(
        load(spark, data_dir, "raw_offre")
    ).selectExpr(
        "*",
        *(
            f"{feature_sql} as {name}"
            for name, feature_sql in (lags | moving_averages).items()
        ),
        f"stddev_samp(demand) over ({SERIES_WINDOW_SPEC} rows {max(ROLLING_WINDOW_SIZES) - 1} preceding) as spread",
    )
    angles = {
        "month": "2 * pi() * month(day) / 12",
        "year": "2 * pi() * dayofyear(day) / 365.25D",
    }
    return window_features.selectExpr(
        *window_features.columns[:-1],
        f"round(coalesce(spread, lead(spread) over ({SERIES_WINDOW_SPEC})), 6) as volatility",
        *(
            f"round({trig_func}({angle}), 6) as {name}_{trig_func}"
            for name, angle in angles.items()
            for trig_func in ("sin", "cos")
        ),
        "if(weekday(day) >= 5, ma_7, 0) as weekend_trend",
    )


@job
def forecast_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two naive demand forecasts per job code as baselines for trained models."""
    forecasts = compute_daily_demand(load(spark, data_dir, "raw_offre")).selectExpr(
        "*",
        f"double(lag(demand) over ({SERIES_WINDOW_SPEC})) as previous",
        f"{trailing_mean_sql(7)} as mean_7",
    )
    predictions = forecasts.unpivot(
        ["code_rome", "demand"], ["previous", "mean_7"], "model", "predicted"
    ).dropna()
    return compute_regression_metrics(
        predictions, "demand", "predicted", ["code_rome", "model"]
    ).withColumn("r2", F.round("r2", 8))
