"""Monthly trends per activity domain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions import salary
from offerloom.matching.domain import score_domains
from offerloom.matching.keys import with_date_keys
from offerloom.matching.place import best_places
from offerloom.matching.skills import skills_between_spaces
from offerloom.operators.joins import salted_join
from offerloom.operators.ranking import first_per_key, top_per_key
from offerloom.operators.statistics import summarize
from offerloom.registry import job
from offerloom.session import run_concurrently, measured
from offerloom.sources.inputs import entries, load
from offerloom.warehouse.calendar import UNKNOWN_DATE, Calendar
from offerloom.warehouse.fact import (
    SKILL_LINK_COLUMNS,
    read_if_up_to_date,
    stage_offer_versions,
)
from offerloom.warehouse.versions import get_latest_extracted_versions

DOMAIN_MONTH_KEY = ["id_domaine", "month"]


def compute_domain_trends(
    fact: DataFrame,
    skill_links: DataFrame,
    bronze_offers: DataFrame,
    places: DataFrame,
    ref_lists: DataFrame,
    skills: int,
) -> DataFrame:
    """Compute offer counts, median annual salary, top region and top ``skills`` per domain and creation month.

    Offers with no domain or an unknown creation date are excluded. Salaries come from ``bronze_offers``.
    """
    valid_facts = fact.filter(
        F.col("id_domaine").isNotNull()
        & (F.col("id_date_creation") != F.lit(UNKNOWN_DATE))
    )
    fact_keys = valid_facts.withColumn("month", F.trunc("id_date_creation", "month"))
    fact_keys = fact_keys.select("id_local", "id_offre", "id_lieu", *DOMAIN_MONTH_KEY)
    offers = measured(
        fact_keys.join(
            bronze_offers.select("id_offre", salary.annualized_midpoint().alias("pay")),
            "id_offre",
        )
    )

    offers_with_region = salted_join(
        offers,
        places.select("id_lieu", "region").dropna(),
        ["id_lieu"],
        "inner",
        "id_offre",
    )
    top_regions = first_per_key(
        offers_with_region.groupBy(*DOMAIN_MONTH_KEY, "region").count(),
        DOMAIN_MONTH_KEY,
        [F.desc("count"), "region"],
    )
    skill_counts = (
        offers.join(skill_links, "id_local")
        .groupBy(*DOMAIN_MONTH_KEY, "id_competence")
        .count()
    )
    grouped_top_skills = top_per_key(
        skill_counts, DOMAIN_MONTH_KEY, [F.desc("count"), "id_competence"], skills
    ).groupBy(*DOMAIN_MONTH_KEY)
    top_skill_ids = grouped_top_skills.agg(
        F.expr(
            "sort_array(collect_list(struct(rank, id_competence))).id_competence as skill_ids"
        )
    )
    domain_lookup = entries(ref_lists, "domaine").selectExpr(
        "entry_id as id_domaine", "label as nom_domaine"
    )

    window_sql = "over (partition by id_domaine order by month)"
    return (
        summarize(offers, DOMAIN_MONTH_KEY, F.col("pay"))
        .join(top_regions, DOMAIN_MONTH_KEY, "left")
        .join(top_skill_ids, DOMAIN_MONTH_KEY, "left")
        .join(domain_lookup, "id_domaine", "left")
        .selectExpr(
            *DOMAIN_MONTH_KEY,
            "nom_domaine",
            "rows as offers",
            f"if(lag(month) {window_sql} = add_months(month, -1), lag(rows) {window_sql}, 0) as previous_offers",
            "n as salaried",
            "median as median_salary",
            "region as top_region",
            "coalesce(skill_ids, array()) as top_skill_ids",
        )
    )


def _build_fact_and_skill_links(
    bronze_offers: DataFrame, places: DataFrame, ref_lists: DataFrame
) -> list[DataFrame]:
    """Build the fact table's date, place and domain keys and the skill links directly from bronze offers."""

    def build_fact_keys() -> DataFrame:
        offers = with_date_keys(
            stage_offer_versions(get_latest_extracted_versions(bronze_offers)),
            Calendar.covering(bronze_offers),
        )
        offers_with_place = best_places(
            offers, places, keep=["id_local", "id_date_creation"]
        )
        return offers_with_place.join(score_domains(offers, ref_lists), "id_offre")

    def build_skill_links() -> DataFrame:
        return measured(
            skills_between_spaces(bronze_offers, ref_lists)
            .select(*SKILL_LINK_COLUMNS)
            .distinct()
        )

    return run_concurrently(
        bronze_offers.sparkSession, [build_fact_keys, build_skill_links]
    )


@job
def market_trends_by_domain(
    spark: SparkSession, data_dir: str, skills: int = 5
) -> DataFrame:
    """Report monthly offer counts, median annual salary, top region and top skills per activity domain.

    Reads the star schema maintained by the daily refresh in ``data_dir`` if it is up to date.
    """
    tables = [
        load(spark, data_dir, name) for name in ("raw_offre", "dim_lieu", "ref_lists")
    ]
    return compute_domain_trends(
        *(read_if_up_to_date(spark, data_dir) or _build_fact_and_skill_links(*tables)),
        *tables,
        skills,
    )
