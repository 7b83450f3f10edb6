"""Statistics and data quality checks for the daily ingestion runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.dates import to_utc_date
from offerloom.operators.statistics import (
    count_and_rank_labels,
    stack_columns,
    summarize,
    is_within_rank_limit,
)
from offerloom.registry import job
from offerloom.session import checkpoint_frame, run_concurrently, resolve_output_folder
from offerloom.sources.files import export_json
from offerloom.sources.inputs import load

# Maps each counted column to the number of most frequent values to report (None reports all).
VALUE_COUNT_TOP_N = {
    "source": None,
    "experience_required": None,
    "contract_type": 5,
    "category": 10,
    "code_rome": 10,
}
SALARY_COLUMNS = ("salary_min", "salary_max")

# Maximum character lengths that SQL consumers of the bronze table allow in its narrower string columns.
LENGTH_LIMITS = {
    "id_local": 14,
    "title": 1000,
    "latitude": 200,
    "longitude": 200,
    "contract_type": 20,
    "contract_duration": 50,
    "working_hours": 14,
    "salary_currency": 10,
    "salary_period": 8,
    "experience_required": 30,
    "category": 100,
    "sector": 150,
    "remote_work": 10,
    "code_rome": 5,
    "langues": 100,
}


def _count_top_values(offers: DataFrame) -> DataFrame:
    labels = {
        "total": F.lit("offers"),
        **{name: F.col(name) for name in VALUE_COUNT_TOP_N},
    }
    counts = count_and_rank_labels(
        offers.select("run_date", stack_columns(labels, "section", "label")),
        ["run_date"],
    )
    return counts.filter(is_within_rank_limit(VALUE_COUNT_TOP_N)).selectExpr(
        "run_date", "section", "label as item", "double(n) as value"
    )


def _compute_salary_stats(offers: DataFrame) -> DataFrame:
    salaries = offers.select(
        "run_date",
        stack_columns(
            {name: F.col(name) for name in SALARY_COLUMNS}, "section", "amount"
        ),
    )
    return (
        summarize(salaries, ["run_date", "section"], F.col("amount"))
        .filter("n > 0")
        .selectExpr(
            "run_date",
            "section",
            """explode(map('count', double(n), 'mean', mean, 'median', median, 'min', minimum, 'max', maximum,
                       'percent_filled', 100 * n / rows)) as (item, value)""",
        )
    )


def compute_run_statistics(offers: DataFrame) -> DataFrame:
    """Compute totals, top values and salary statistics as one ``value`` per ``run_date``, ``section`` and ``item``."""
    counts, salary_stats = run_concurrently(
        offers.sparkSession,
        [lambda: _count_top_values(offers), lambda: _compute_salary_stats(offers)],
    )
    return counts.union(salary_stats)


def nest_run_statistics(run_stats: DataFrame) -> DataFrame:
    """Aggregate the statistics into one nested record per run."""
    sections = run_stats.groupBy("run_date", "section").agg(
        F.expr(
            "map_from_entries(sort_array(collect_list(struct(item, value)))) as items"
        )
    )
    section_exprs = (
        F.expr(f"first(items) filter (where section = '{name}') as {name}")
        for name in ("total", *VALUE_COUNT_TOP_N, *SALARY_COLUMNS)
    )
    return sections.groupBy("run_date").agg(*section_exprs)


@job
def ingest_run_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each run's totals, most frequent values and salary statistics, and export one JSON document per run."""
    offers = load(spark, data_dir, "raw_offre").withColumn(
        "run_date", to_utc_date("date_extraction")
    )
    run_stats = checkpoint_frame(compute_run_statistics(offers))
    export_json(
        nest_run_statistics(run_stats),
        f"{resolve_output_folder(spark, 'reports', out_dir)}/runs",
    )
    return run_stats


@job
def bronze_length_report(
    spark: SparkSession, data_dir: str, limits: Mapping[str, int] = LENGTH_LIMITS
) -> DataFrame:
    """Count the bronze values that exceed their column's length limit, per source."""
    agg_exprs = {
        name: F.struct(
            F.lit(limit).alias("allowed"),
            F.max(F.length(name)).alias("longest"),
            F.count_if(F.length(name) > limit).alias("too_long"),
        )
        for name, limit in limits.items()
    }
    by_source = load(spark, data_dir, "raw_offre").groupBy("source")
    length_stats = by_source.agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    unpivoted = length_stats.select(
        "source",
        stack_columns({name: F.col(name) for name in limits}, "column_name", "found"),
    )
    return unpivoted.select("source", "column_name", "found.*")
