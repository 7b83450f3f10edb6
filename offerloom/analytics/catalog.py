"""Aggregate counts of published offers for dashboards and exploratory analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.ranking import top_per_key
from offerloom.operators.statistics import (
    count_and_rank_labels,
    stack_columns,
    is_within_rank_limit,
)
from offerloom.registry import job
from offerloom.sources.inputs import load

UNLABELLED = "Non étiqueté"
TITLE_LABEL_LENGTH = 50

# Maps each counted column to the number of most frequent values to show (None shows all).
CHART_TOP_N = {
    "type_contrat": None,
    "type_seniorite": None,
    "nom_entreprise": 5,
    "nom_domaine": 10,
    "ville": 10,
    "competences": 20,
}
EXPLORATION_TOP_N = {
    "mois_nom_creation": 5,
    "region": None,
    "categorie_entreprise": None,
    "nom_domaine": 15,
    "nom_entreprise": 15,
    "nom_metier": 15,
}
CROSSTAB_AXES = ("nom_domaine", "nom_entreprise")


def title_label() -> Column:
    """Truncate an offer's job titles for use as an axis label."""
    return F.concat(F.substring("nom_metier", 1, TITLE_LABEL_LENGTH), F.lit("..."))


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count nulls per column in a single pass and rank the columns by null count."""
    negated_null_counts = (
        F.struct(
            (F.count(df[index]) - F.count("*")).alias("deficit"),
            F.lit(name).alias("name"),
        )
        for index, name in enumerate(df.columns)
    )
    profile = df.agg(
        F.expr("count(*) as total"),
        F.sort_array(F.array(*negated_null_counts)).alias("columns"),
    )
    return profile.selectExpr("total", "posexplode(columns)").selectExpr(
        "col.name as column_name",
        "-col.deficit as missing",
        "try_divide(-100 * col.deficit, total) as percent",
        "pos + 1 as rank",
    )


@job
def dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published offers for the six dashboard charts; missing values get their own label."""
    labels = {name: F.coalesce(name, F.lit(UNLABELLED)) for name in CHART_TOP_N}
    label_arrays = {name: F.array(label) for name, label in labels.items()}
    label_arrays["competences"] = F.split(F.trim(labels["competences"]), " *, *")
    chart_labels = load(spark, data_dir, "offer_catalog").select(
        stack_columns(label_arrays, "section", "labels")
    )
    counts = count_and_rank_labels(
        chart_labels.selectExpr("section", "explode(labels) as label")
    )
    return counts.filter(is_within_rank_limit(CHART_TOP_N)).selectExpr(
        "section as chart", "label", "n", "int(rank) as rank"
    )


@job
def catalog_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months, regions, domains, companies, company sizes and job titles by offer count."""
    labels = {name: F.col(name) for name in EXPLORATION_TOP_N} | {
        "nom_metier": title_label()
    }
    counts = count_and_rank_labels(
        load(spark, data_dir, "offer_catalog").select(
            stack_columns(labels, "section", "label")
        )
    )
    return counts.filter(is_within_rank_limit(EXPLORATION_TOP_N)).selectExpr(
        "section as dimension",
        "label",
        "n as offers",
        "100 * n / total as percent",
        "int(rank) as rank",
    )


@job
def title_crosstabs(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Cross-tabulate the ``top`` most frequent job titles by the top domains and companies, including zero counts."""
    offers = load(spark, data_dir, "offer_catalog").select(
        title_label().alias("job_title"), *CROSSTAB_AXES
    )
    unpivoted = offers.select(
        stack_columns({name: F.col(name) for name in offers.columns}, "axis", "label")
    ).dropna()
    top_labels = top_per_key(
        unpivoted.groupBy("axis", "label").count(),
        ["axis"],
        [F.desc("count"), "label"],
        top,
    ).collect()
    top_label_cols = {
        name: F.when(
            F.col(name).isin([row.label for row in top_labels if row.axis == name]),
            F.col(name),
        )
        for name in offers.columns
    }
    pairs = offers.select(
        top_label_cols.pop("job_title").alias("job_title"),
        stack_columns(top_label_cols, "axis", "label"),
    ).dropna()
    # Each crosstab has at most top * top cells, so it can be aggregated into one row to fill in the zeros.
    crosstabs = (
        pairs.groupBy("axis", "job_title", "label")
        .count()
        .groupBy("axis")
        .agg(
            F.expr("collect_set(job_title) as titles"),
            F.expr("collect_set(label) as labels"),
            F.expr(
                "map_from_entries(collect_list(struct(array(job_title, label), count))) as cells"
            ),
        )
    )
    return (
        crosstabs.selectExpr("*", "explode(titles) as job_title")
        .selectExpr("*", "explode(labels) as label")
        .selectExpr(
            "axis",
            "job_title",
            "label",
            "coalesce(cells[array(job_title, label)], 0) as offers",
        )
    )


@job
def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the published offers and rank the columns by null count."""
    return count_missing_values(load(spark, data_dir, "offer_catalog"))
