"""Salary distributions and comparisons for bronze offers. Outliers are never filtered out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.analytics.catalog import UNLABELLED
from offerloom.functions import salary
from offerloom.functions.columns import try_parse_number
from offerloom.matching.place import best_places
from offerloom.matching.rules import SENIORITY, with_best_entry
from offerloom.operators.joins import salted_join, with_lookups
from offerloom.operators.statistics import QUARTILES, stack_columns, summarize
from offerloom.registry import job
from offerloom.session import checkpoint_frame, measured
from offerloom.sources.inputs import entries, load
from offerloom.warehouse.versions import last_created, get_latest_loaded_versions

QUANTILE_ACCURACY = 1_000


def build_midpoint_histogram(offers: DataFrame, group_col: str, bins: int) -> DataFrame:
    """Build an equal-width histogram of salary midpoints per ``group_col`` value, including empty bins.

    Bins are assigned using integer arithmetic on twice the midpoint, so a value on an edge always
    falls into the upper bin. The maximum falls into the last bin.
    """
    doubled_midpoints = offers.selectExpr(
        group_col, "cast(salary_min as decimal(20)) + salary_max as doubled"
    ).dropna()
    ranges = checkpoint_frame(
        doubled_midpoints.groupBy(group_col).agg(
            F.expr("min(doubled) as low"), F.expr("max(doubled) as high")
        )
    )
    bin_index = F.expr(
        f"int(if(doubled = high, {bins - 1}, {bins} * (doubled - low) div (high - low)))"
    )
    value_counts = salted_join(
        doubled_midpoints.groupBy(group_col, "doubled").count(),
        ranges,
        [group_col],
        "inner",
        "doubled",
    )
    bin_counts = value_counts.groupBy(group_col, bin_index.alias("bin")).agg(
        F.expr("sum(count) as offers")
    )

    def compute_bin_edge(index_sql: str) -> Column:
        return F.expr(
            f"(double(low) + double(high - low) * ({index_sql}) / {bins}) / 2"
        )

    all_bins = ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) as bin")
    return all_bins.join(bin_counts, [group_col, "bin"], "left").select(
        group_col,
        "bin",
        compute_bin_edge("bin").alias("lower_edge"),
        compute_bin_edge("bin + 1").alias("upper_edge"),
        F.expr("coalesce(offers, 0) as offers"),
    )


@job
def salary_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Count the salary midpoints of each pay period in equal-width bins."""
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    return build_midpoint_histogram(
        load(spark, data_dir, "raw_offre"), "salary_period", bins
    )


@job
def compare_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare location labels by offer count and stated annual salary."""
    offers = get_latest_loaded_versions(load(spark, data_dir, "raw_offre")).filter(
        "location_name is not null"
    )
    annual_salary = salary.stated_annual_midpoint()
    min_max_aggs = {
        "min_salary": (F.min, F.when(annual_salary.isNotNull(), F.col("salary_min"))),
        "max_salary": (F.max, F.when(annual_salary.isNotNull(), F.col("salary_max"))),
    }
    return summarize(
        offers, ["location_name"], annual_salary, extras=min_max_aggs
    ).selectExpr(
        "location_name",
        "rows as job_count",
        "n as salary_count",
        "mean as avg_salary",
        "median as median_salary",
        *min_max_aggs,
    )


@job
def describe_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and quartiles of salaries and coordinates per source."""
    numeric_cols = {
        name: F.col(name).cast("double") for name in ("salary_min", "salary_max")
    }
    numeric_cols |= {name: try_parse_number(name) for name in ("latitude", "longitude")}
    unpivoted = load(spark, data_dir, "raw_offre").select(
        "source", stack_columns(numeric_cols, "column_name", "value")
    )
    return summarize(
        unpivoted, ["source", "column_name"], F.col("value"), QUARTILES
    ).select(
        "source",
        "column_name",
        "n",
        "distinct_values",
        "mean",
        "std",
        "minimum",
        *QUARTILES,
        "maximum",
    )


@job
def salary_by_region_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize annual salaries by matched region and seniority, using the latest version of each offer."""
    places = load(spark, data_dir, "dim_lieu")
    ref_lists = load(spark, data_dir, "ref_lists")
    # Match seniority first so that descriptions are pruned before any shuffle.
    offers_with_seniority = with_best_entry(
        load(spark, data_dir, "raw_offre", spread=True), ref_lists, SENIORITY
    )
    offers = last_created(offers_with_seniority).withColumn(
        "pay", salary.annualized_midpoint()
    )
    seniority_lookup = entries(ref_lists, "seniorite").selectExpr(
        "entry_id as id_seniorite", "label as type_seniorite"
    )
    offers = measured(
        offers.select(
            "id_offre", "location_name", "latitude", "longitude", "id_seniorite", "pay"
        )
    )
    offers_with_place = best_places(offers, places, keep=["id_seniorite", "pay"])
    offers_with_place = with_lookups(
        offers_with_place,
        [places.select("id_lieu", "region"), seniority_lookup],
        "id_offre",
    )
    group_cols = ["region", "type_seniorite"]
    return summarize(
        offers_with_place.fillna(UNLABELLED, group_cols), group_cols, F.col("pay")
    ).selectExpr(
        *group_cols,
        "rows as offers",
        "n as salaried",
        "mean as mean_salary",
        "median as median_salary",
    )


@job
def approx_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary midpoint quartiles per job code and pay period using a bounded-size sketch.

    Each quartile is an actual value from the group, with a relative rank error of at most 0.1%.
    """
    midpoints = load(spark, data_dir, "raw_offre").select(
        F.upper("code_rome").alias("code_rome"),
        "salary_period",
        salary.salary_midpoint().alias("value"),
    )
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        midpoints.dropna()
        .groupBy("code_rome", "salary_period")
        .agg(
            F.expr("count(*) as n"),
            F.expr("min(value) as minimum"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.expr("max(value) as maximum"),
        )
    )
