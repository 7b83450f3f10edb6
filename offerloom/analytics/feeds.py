"""Market reports built directly from each feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions import salary
from offerloom.ingest import feed_a
from offerloom.ingest.normalize import get_valid_records
from offerloom.operators.joins import salted_join
from offerloom.operators.ranking import first_per_key
from offerloom.operators.statistics import (
    QUARTILES,
    count_and_rank_labels,
    stack_columns,
    summarize,
    is_within_rank_limit,
)
from offerloom.registry import job
from offerloom.session import (
    checkpoint_frame,
    run_concurrently,
    measured,
    resolve_output_folder,
)
from offerloom.sources.files import export_csv, export_json
from offerloom.sources.inputs import load, create_local_frame
from offerloom.sources.tables import Table

TOP_N_COMPANIES = 10
REPORT_SECTIONS = {"contract": 8, "experience": None, "department": 10, "region": 15}
OTHER_CONTRACTS = "Autres"


def get_latest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the latest arrival for each non-null offer id."""
    return first_per_key(
        arrivals.filter("id is not null"), ["id"], [F.desc("arrival_id")]
    )


def _compute_market_counts(offers: DataFrame) -> DataFrame:
    labels = {
        "total": F.lit("offers"),
        "contract_type": F.col("contract_type"),
        "contract_time": F.col("contract_time"),
        "company": F.col("company_display_name"),
    }
    unpivoted = offers.select(
        stack_columns(labels, "section", "item"), salary.salary_midpoint().alias("pay")
    ).filter("item is not null")
    agg_exprs = [F.expr("double(count(*)) as value"), F.expr("avg(pay) as pay")]
    counts = checkpoint_frame(unpivoted.groupBy("section", "item").agg(*agg_exprs))

    contract_counts = counts.filter("section in ('contract_type', 'contract_time')")
    top_companies = (
        counts.filter("section = 'company'")
        .orderBy(F.desc("value"), "item")
        .limit(TOP_N_COMPANIES)
    )
    total = counts.filter("section = 'total'").selectExpr(
        "'total'", "'offers'", "coalesce(sum(value), 0)"
    )
    contract_salaries = counts.filter(
        "section = 'contract_type' and pay is not null"
    ).selectExpr("'contract_pay'", "item", "pay")
    return (
        contract_counts.union(top_companies)
        .drop("pay")
        .union(total)
        .union(contract_salaries)
    )


def _compute_market_salary_stats(offers: DataFrame) -> DataFrame:
    salary_cols = {
        "min": F.col("salary_min"),
        "max": F.col("salary_max"),
        "avg": salary.salary_midpoint(),
    }
    salaries = offers.dropna(subset=["salary_min", "salary_max"]).select(
        stack_columns(salary_cols, "of", "amount")
    )
    collected_stats = {
        row.of: row.asDict()
        for row in summarize(salaries, ["of"], F.col("amount")).collect()
    }
    summary = {name: collected_stats.get(name, {}) for name in salary_cols}
    metrics = {
        "count": float(summary["avg"].get("n", 0)),
        **{
            f"{stat}_{name}": summary[name].get(stat)
            for stat in ("mean", "median")
            for name in salary_cols
        },
        "min": summary["min"].get("minimum"),
        "max": summary["max"].get("maximum"),
    }
    rows = [("salary", metric, value) for metric, value in metrics.items()]
    return create_local_frame(
        offers.sparkSession, rows, "section string, item string, value double"
    )


def summarize_market(offers: DataFrame) -> DataFrame:
    """Summarize the aggregator's flattened offers as one ``value`` per ``section`` and ``item``."""
    counts, salary_stats = run_concurrently(
        offers.sparkSession,
        [
            partial(_compute_market_counts, offers),
            partial(_compute_market_salary_stats, offers),
        ],
    )
    return counts.union(salary_stats)


def get_annual_salaries_by_contract(offers: DataFrame) -> DataFrame:
    """Return ``type_contrat`` and annual ``pay`` for the employment service's offers where both are non-null."""
    annual_salary = salary.parse_annual_salary(F.col("salaire.libelle"))
    return offers.select(
        F.expr("type_contrat_libelle as type_contrat"), annual_salary.alias("pay")
    ).dropna()


def compute_salary_statistics(offers: DataFrame) -> DataFrame:
    """Compute annual salary statistics per contract label for the employment service's offers."""
    return summarize(
        get_annual_salaries_by_contract(offers), ["type_contrat"], F.col("pay")
    ).selectExpr(
        "type_contrat",
        "n as offers",
        "mean",
        "median",
        "minimum",
        "maximum",
        "round(std, 4) as std",
    )


def build_report_tables(offers: DataFrame, places: DataFrame) -> DataFrame:
    """Build the ranked contract, experience, department and region tables for the employment service's offers."""
    place_regions = places.selectExpr(
        "id_lieu",
        "left(code_postal, 2) as department",
        "departement || ' (' || region || ')' as region",
    )
    region_lookup = first_per_key(place_regions.dropna(), ["department"], ["id_lieu"])
    offer_labels = offers.selectExpr(
        "arrival_id",
        "type_contrat_libelle as contract",
        "experience_libelle as experience",
        r"if(lieu_travail.code_postal rlike r'^[0-9]+\z', left(lieu_travail.code_postal, 2), null) as department",
    )
    offer_labels = salted_join(
        offer_labels, region_lookup, ["department"], "left", "arrival_id"
    )
    labels = {name: F.col(name) for name in REPORT_SECTIONS}
    counts = count_and_rank_labels(
        offer_labels.select(stack_columns(labels, "section", "label"))
    )
    report_counts = counts.withColumn(
        "is_shown", is_within_rank_limit(REPORT_SECTIONS)
    ).filter("is_shown or section = 'contract'")
    return report_counts.groupBy(
        "section",
        F.expr(f"int(if(is_shown, rank, {REPORT_SECTIONS['contract'] + 1}))").alias(
            "rank"
        ),
        F.expr(f"if(is_shown, label, '{OTHER_CONTRACTS}')").alias("label"),
    ).agg(F.expr("sum(n) as offers"), F.expr("100 * sum(n) / max(total) as percent"))


@job
def feed_a_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the aggregator's offers: salaries, contract mix, salary by contract and top companies.

    The flattened offers are exported as CSV and JSON, and the summary as JSON.
    """
    report_dir = f"{resolve_output_folder(spark, 'reports', out_dir)}/feed_a"
    valid_records = get_valid_records(
        feed_a.validate_arrivals(load(spark, data_dir, "feed_a", spread=True))
    )
    offers = checkpoint_frame(
        get_latest_arrivals(feed_a.flatten_records(valid_records))
    )
    summary, _, _ = run_concurrently(
        spark,
        [
            lambda: checkpoint_frame(summarize_market(offers)),
            lambda: export_csv(offers, f"{report_dir}/offers_csv"),
            lambda: export_json(offers, f"{report_dir}/offers_json"),
        ],
    )
    export_json(summary, f"{report_dir}/summary")
    return summary


@job
def feed_b_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the employment service's offer counts by contract, experience, department and region.

    The tables are written along with the total offer count and the salary statistics by contract.
    """
    report_dir = f"{resolve_output_folder(spark, 'reports', out_dir)}/feed_b"
    required_cols = [
        "arrival_id",
        "id",
        "type_contrat_libelle",
        "experience_libelle",
        "lieu_travail",
        "salaire",
    ]
    offers = checkpoint_frame(
        get_latest_arrivals(load(spark, data_dir, "feed_b").select(*required_cols))
    )
    report_table, _, _ = run_concurrently(
        spark,
        [
            lambda: Table(spark, f"{report_dir}/tables").replace(
                build_report_tables(offers, load(spark, data_dir, "dim_lieu"))
            ),
            lambda: Table(spark, f"{report_dir}/salary_by_contract").replace(
                compute_salary_statistics(offers)
            ),
            lambda: Table(spark, f"{report_dir}/total").replace(
                offers.selectExpr("count(*) as offers")
            ),
        ],
    )
    return report_table.read()


@job
def parse_salary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the employment service's salary labels into pay period, amounts, months paid and annual salary."""
    salary_labels = (
        load(spark, data_dir, "feed_b")
        .select("arrival_id", "salaire.libelle")
        .dropna()
        .distinct()
    )
    label = F.col("libelle")
    amount_min, amount_max = salary.parse_range_strict(label)
    return salary_labels.select(
        "arrival_id",
        salary.extract_pay_period(label).alias("period"),
        amount_min.alias("amount_min"),
        amount_max.alias("amount_max"),
        salary.extract_months_paid(label).alias("months"),
        salary.parse_annual_salary(label).alias("annual_salary"),
    )


@job
def salary_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the employment service's annual salaries per contract label, including outliers."""
    return compute_salary_statistics(
        get_latest_arrivals(load(spark, data_dir, "feed_b"))
    )


@job
def salary_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the employment service's annual salaries per contract label.

    Whiskers extend to the most extreme values within 1.5 * IQR of the box; values beyond are ``outliers``.
    """
    offers = checkpoint_frame(
        get_annual_salaries_by_contract(
            get_latest_arrivals(load(spark, data_dir, "feed_b"))
        )
    )
    group_cols = ["type_contrat", *QUARTILES]
    quartiles = measured(
        summarize(offers, ["type_contrat"], F.col("pay"), QUARTILES).select(*group_cols)
    )
    salary_counts = salted_join(
        offers.groupBy("type_contrat", "pay").count(),
        quartiles,
        ["type_contrat"],
        "inner",
        "pay",
    )
    is_inlier = "pay between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1)"
    return salary_counts.groupBy(*group_cols).agg(
        F.expr(f"min(pay) filter (where {is_inlier}) as lower_whisker"),
        F.expr(f"max(pay) filter (where {is_inlier}) as upper_whisker"),
        F.expr("sum(count) as offers"),
        F.expr(f"sum(if({is_inlier}, 0, count)) as outliers"),
    )
