"""Incremental loads of the offer fact table and the offer-to-skill link table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.dates import Days, to_utc_date
from offerloom.matching import rules
from offerloom.matching.company import preferred_companies, resolve_companies
from offerloom.matching.domain import score_domains
from offerloom.matching.keys import with_date_keys, with_job_code
from offerloom.matching.place import best_places
from offerloom.matching.skills import skills_between_spaces
from offerloom.registry import job
from offerloom.session import (
    checkpoint_frame,
    run_concurrently,
    measured,
    resolve_output_folder,
)
from offerloom.sources.inputs import load, load_days, get_stored_table
from offerloom.sources.tables import Table
from offerloom.warehouse.calendar import Calendar
from offerloom.warehouse.versions import get_latest_extracted_versions

OFFER_COLUMNS = ["id_local", "id_offre", "title", "description"]
MATCHED_COLUMNS = """
    location_name latitude longitude contract_type contract_duration date_created date_updated
    company_name experience_required sector code_rome
""".split()
DIMENSION_KEYS = """
    id_lieu id_contrat id_date_creation id_date_modification id_entreprise id_seniorite
    id_teletravail id_domaine id_rome
""".split()
SKILL_LINK_COLUMNS = ["id_local", "id_competence"]
FACT_FOLDER = "gold/build_offer_fact"
SKILL_LINK_FOLDER = "gold/link_offer_skills"


@dataclass(frozen=True)
class Dimensions:
    """Lookup data for resolving the offers' dimension keys, prepared once and reused across runs."""

    ref_lists: DataFrame
    places: DataFrame
    calendar: Calendar
    preferred_companies: Sequence[DataFrame]

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, offers: DataFrame | None = None
    ) -> "Dimensions":
        """Load the dimensions from ``data_dir``. The calendar covers ``offers``, or the folder's offers by default."""
        company_tasks = [
            partial(measured, lookup)
            for lookup in preferred_companies(load(spark, data_dir, "dim_entreprise"))
        ]
        calendar_task = partial(
            Calendar.covering,
            load(spark, data_dir, "raw_offre") if offers is None else offers,
        )
        calendar, *companies = run_concurrently(spark, [calendar_task, *company_tasks])
        return cls(
            load(spark, data_dir, "ref_lists"),
            load(spark, data_dir, "dim_lieu"),
            calendar,
            companies,
        )


def _join_matched_keys(offers: DataFrame, matches: Iterable[DataFrame]) -> DataFrame:
    for match in matches:
        key_columns = [column for column in match.columns if column in DIMENSION_KEYS]
        offers = offers.join(match.select("id_offre", *key_columns), "id_offre", "left")
    return offers


def assemble_fact(offers: DataFrame, matches: Iterable[DataFrame]) -> DataFrame:
    """Join offers to their match results. All joins are on the unique ``id_offre`` and share one shuffle."""
    return _join_matched_keys(offers, matches).select(
        *OFFER_COLUMNS, *DIMENSION_KEYS, "recency"
    )


def fact_of_lines(lines: DataFrame, *matches: DataFrame) -> DataFrame:
    """Join each offer's latest bronze row to its match results.

    Only ids are joined to the matches, so the large text columns are shuffled once, by ``id_local``.
    """
    latest_ids = get_latest_extracted_versions(lines).select("id_local", "id_offre")
    dimension_keys = _join_matched_keys(latest_ids, matches).drop("id_offre")
    return (
        get_latest_extracted_versions(lines)
        .join(dimension_keys, "id_local")
        .select(*OFFER_COLUMNS, *DIMENSION_KEYS, "recency")
    )


def _add_shuffle_free_keys(offers: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the six dimension keys that can be resolved without a shuffle."""
    with_keys = with_job_code(
        with_date_keys(offers, dimensions.calendar), dimensions.ref_lists
    )
    for rule_set in (rules.CONTRACT, rules.SENIORITY, rules.REMOTE_WORK):
        with_keys = rules.with_best_entry(with_keys, dimensions.ref_lists, rule_set)
    return with_keys


def stage_offer_versions(offers: DataFrame) -> DataFrame:
    """Materialize the selected offer versions once for reuse by all matchers."""
    return measured(offers.select(*OFFER_COLUMNS, *MATCHED_COLUMNS, "recency"))


def resolved(offers: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build fact rows by resolving dimension keys for the output of ``stage_offer_versions``.

    Place, company and domain are resolved on only the columns they need, so that the large text
    columns are shuffled only for the final join.
    """
    with_keys, *matches = run_concurrently(
        offers.sparkSession,
        [
            lambda: _add_shuffle_free_keys(offers, dimensions),
            lambda: best_places(offers, dimensions.places, keep=()),
            lambda: resolve_companies(offers, dimensions.preferred_companies),
            lambda: checkpoint_frame(score_domains(offers, dimensions.ref_lists)),
        ],
    )
    return assemble_fact(with_keys, matches)


def filter_stale_versions(offers: DataFrame, fact: Table) -> DataFrame:
    """Return the latest version of each offer, unless the fact table already has a newer one."""
    latest_versions = get_latest_extracted_versions(offers)
    if not fact.exists():
        return latest_versions
    # With a known size, a small batch's ids can be broadcast to filter the fact table without shuffling it.
    batch_ids = measured(offers.select("id_local").distinct())
    stored_versions = (
        fact.read()
        .join(batch_ids, "id_local", "left_semi")
        .selectExpr("id_local", "recency as stored_recency")
    )
    joined = latest_versions.join(stored_versions, "id_local", "left")
    return joined.filter("stored_recency is null or recency >= stored_recency").drop(
        "stored_recency"
    )


def upsert_fact(
    fact: Table, offers: DataFrame, dimensions: Dimensions, progress: dict | None = None
) -> None:
    """Resolve dimension keys for a batch of bronze rows and upsert it by ``id_local``.

    The table stores each row's ``recency``, so batches can safely arrive out of order or be replayed.
    """
    fact_rows = resolved(
        stage_offer_versions(filter_stale_versions(offers, fact)), dimensions
    )
    fact.upsert(fact_rows, ["id_local"], "append_new_columns", progress)


def read_fact(fact: Table) -> DataFrame:
    """Read the fact table without its internal ``recency`` column."""
    return fact.read().drop("recency")


def upsert_skill_links(links: Table, matched_skills: DataFrame) -> None:
    """Insert the offer-skill pairs missing from the link table; existing links are never deleted."""
    links.append_new(
        matched_skills.select(*SKILL_LINK_COLUMNS).distinct(), SKILL_LINK_COLUMNS
    )


def load_incremental(
    warehouse_dir: str, bronze: Table, dimensions: Dimensions
) -> Table:
    """Load unprocessed bronze rows into the skill link and fact tables, and return the fact table."""
    fact, links = (
        Table(bronze.spark, f"{warehouse_dir}/{folder}")
        for folder in (FACT_FOLDER, SKILL_LINK_FOLDER)
    )
    last_processed_id = fact.progress().get("last_id")
    offers = (
        bronze.read()
        if last_processed_id is None
        else bronze.read().filter(F.col("id_offre") > last_processed_id)
    )
    upsert_skill_links(links, skills_between_spaces(offers, dimensions.ref_lists))
    upsert_fact(fact, offers, dimensions, {"last_id": bronze.progress()["last_id"]})
    return fact


def read_if_up_to_date(
    spark: SparkSession, warehouse_dir: str
) -> tuple[DataFrame, DataFrame] | None:
    """Return the stored fact and skill link tables if they are up to date with bronze, otherwise ``None``."""
    fact = Table(spark, f"{warehouse_dir}/{FACT_FOLDER}")
    last_processed_id = fact.progress().get("last_id")
    if last_processed_id is None or last_processed_id != get_stored_table(
        spark, warehouse_dir, "raw_offre"
    ).progress().get("last_id"):
        return None
    return fact.read(), Table(spark, f"{warehouse_dir}/{SKILL_LINK_FOLDER}").read()


def plan_backfill_runs(offers: DataFrame) -> list[list[date]]:
    """Plan the backfill of an empty table: one run for all earlier extraction days, then one for the latest."""
    min_date, max_date = offers.agg(
        to_utc_date(F.min("date_extraction")), to_utc_date(F.max("date_extraction"))
    ).first()
    if min_date is None:
        return [[]]
    return [
        [min_date + timedelta(offset) for offset in range((max_date - min_date).days)],
        [max_date],
    ]


@job
def build_offer_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: Sequence[Days] | None = None,
) -> DataFrame:
    """Resolve offers against all dimensions and upsert them into the fact table, one run at a time.

    Each item in ``runs`` is an extraction day or a list of days; by default they cover all days.
    """
    dimensions = Dimensions.from_folder(spark, data_dir)
    fact = Table(
        spark, f"{resolve_output_folder(spark, 'warehouse', out_dir)}/{FACT_FOLDER}"
    )
    for days in runs or plan_backfill_runs(load(spark, data_dir, "raw_offre")):
        upsert_fact(fact, load_days(spark, data_dir, days), dimensions)
    return read_fact(fact)


@job
def link_offer_skills(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: Sequence[Days] | None = None,
) -> DataFrame:
    """Upsert the skills found in each run's offers into the offer-to-skill link table.

    Each item in ``runs`` is an extraction day or a list of days; by default they cover all days.
    """
    ref_lists = load(spark, data_dir, "ref_lists")
    links = Table(
        spark,
        f"{resolve_output_folder(spark, 'warehouse', out_dir)}/{SKILL_LINK_FOLDER}",
    )
    for days in runs or plan_backfill_runs(load(spark, data_dir, "raw_offre")):
        upsert_skill_links(
            links,
            skills_between_spaces(
                load_days(spark, data_dir, days, spread=True), ref_lists
            ),
        )
    return links.read()
