"""The warehouse build: materialize the bronze, silver and gold models in dependency order."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.matching import rules
from offerloom.matching.company import best_companies
from offerloom.matching.domain import best_domains
from offerloom.matching.keys import build_date_keys, known_job_codes
from offerloom.matching.place import best_places
from offerloom.matching.skills import skills_between_spaces
from offerloom.registry import job
from offerloom.session import run_concurrently, measured, resolve_output_folder
from offerloom.sources.files import export_csv
from offerloom.sources.inputs import load, create_local_frame, get_stored_table
from offerloom.sources.tables import Table
from offerloom.warehouse.calendar import Calendar
from offerloom.warehouse.fact import (
    SKILL_LINK_COLUMNS,
    Dimensions,
    read_if_up_to_date,
    fact_of_lines,
    resolved,
    stage_offer_versions,
    upsert_skill_links,
)
from offerloom.warehouse.nomenclature import softskill_links, title_links
from offerloom.warehouse.versions import last_created, get_latest_extracted_versions
from offerloom.warehouse.wide import TEXT_COLUMNS, wide_offers

log = logging.getLogger(__name__)

SOURCES = (
    "raw_offre",
    "ref_lists",
    "dim_lieu",
    "dim_entreprise",
    "rome_tree",
    "raw_softskill",
)


@dataclass(frozen=True)
class Model:
    """A materialized table, built from the sources and models named in ``inputs``.

    ``matched_id`` is the column that is null for unmatched offers.
    """

    name: str
    layer: str
    inputs: Sequence[str]
    build: Callable[..., DataFrame]
    matched_id: str | None = None
    store: Callable[[Table, DataFrame], object] = Table.replace


class BuildFailed(RuntimeError):
    """Raised when models ``failed`` or were ``skipped`` for missing inputs. All other models are materialized."""

    def __init__(self, failed: Mapping[str, Exception], skipped: Sequence[str]):
        super().__init__(f"failed: {sorted(failed)}; skipped: {sorted(skipped)}")
        self.failed = dict(failed)
        self.skipped = list(skipped)


def _rule_model(name: str, rule_set: rules.RuleSet) -> Model:
    return Model(
        name,
        "silver",
        ["raw_offre", "ref_lists"],
        partial(rules.best_entries, rules=rule_set),
        rule_set.result,
    )


FACT_MATCHES = [
    Model("match_place", "silver", ["raw_offre", "dim_lieu"], best_places, "id_lieu"),
    Model(
        "match_domain", "silver", ["raw_offre", "ref_lists"], best_domains, "id_domaine"
    ),
    Model(
        "match_company",
        "silver",
        ["raw_offre", "dim_entreprise"],
        best_companies,
        "id_entreprise",
    ),
    _rule_model("match_contract", rules.CONTRACT),
    _rule_model("match_seniority", rules.SENIORITY),
    _rule_model("match_remote_work", rules.REMOTE_WORK),
    Model(
        "match_dates",
        "silver",
        ["raw_offre"],
        lambda offers: build_date_keys(offers, Calendar.covering(offers)),
    ),
    Model("match_job_code", "silver", ["raw_offre", "ref_lists"], known_job_codes),
]
LINKS = [
    Model(
        "link_offer_skills",
        "gold",
        ["match_skills"],
        lambda matched: matched,
        store=upsert_skill_links,
    ),
    Model("link_code_titles", "gold", ["rome_tree", "ref_lists"], title_links),
    Model(
        "link_code_softskills", "gold", ["raw_softskill", "ref_lists"], softskill_links
    ),
]
MODELS = [
    *FACT_MATCHES,
    Model("bronze_latest_offers", "bronze", ["raw_offre"], last_created),
    Model("match_skills", "silver", ["raw_offre", "ref_lists"], skills_between_spaces),
    *LINKS,
    Model(
        "build_offer_fact",
        "gold",
        ["raw_offre", *(model.name for model in FACT_MATCHES)],
        fact_of_lines,
        store=partial(
            Table.upsert, key=["id_local"], on_schema_change="append_new_columns"
        ),
    ),
    Model(
        "one_big_table",
        "gold",
        [
            "build_offer_fact",
            *(model.name for model in LINKS),
            "ref_lists",
            "dim_lieu",
            "dim_entreprise",
        ],
        wide_offers,
    ),
]


def build_models(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: str,
    models: Sequence[Model] = MODELS,
) -> dict[str, DataFrame]:
    """Materialize the models in dependency order, running independent ones concurrently, and return them by name."""
    available, failed = dict(sources), {}

    def materialize(model: Model) -> None:
        table = Table(spark, f"{warehouse}/{model.layer}/{model.name}")
        try:
            model.store(table, model.build(*(available[name] for name in model.inputs)))
            available[model.name] = table.read()
        except Exception as error:
            log.exception("model %s failed", model.name)
            failed[model.name] = error

    pending = list(models)
    while ready := [
        model for model in pending if all(name in available for name in model.inputs)
    ]:
        run_concurrently(spark, [partial(materialize, model) for model in ready])
        pending = [model for model in pending if model not in ready]
    if failed or pending:
        raise BuildFailed(failed, [model.name for model in pending]) from next(
            iter(failed.values()), None
        )
    return {model.name: available[model.name] for model in models}


def build_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    models: Sequence[Model] = MODELS,
) -> DataFrame:
    """Count the rows, distinct offers and unmatched offers of each materialized model in one aggregation."""
    model_dfs, metadata_rows = [], []
    for model in models:
        has_offers = "id_local" in tables[model.name].columns
        metadata_rows.append(
            (model.name, model.layer, has_offers, model.matched_id is not None)
        )
        offer_id_sql = "id_local" if has_offers else "string(null) id_local"
        is_unmatched = f"{model.matched_id} is null" if model.matched_id else "false"
        model_dfs.append(
            tables[model.name].selectExpr(
                f"'{model.name}' as model",
                offer_id_sql,
                f"{is_unmatched} as is_unmatched",
            )
        )
    counts = (
        reduce(DataFrame.union, model_dfs)
        .groupBy("model")
        .agg(
            F.expr("count(*) as row_count"),
            F.expr("count(distinct id_local) as offers"),
            F.expr("count_if(is_unmatched) as unmatched"),
        )
    )
    metadata = create_local_frame(
        spark,
        metadata_rows,
        "model string, layer string, has_offers boolean, is_matcher boolean",
    )
    return (
        metadata.join(counts, "model", "left")
        .fillna(0)
        .selectExpr(
            "model",
            "layer",
            "row_count",
            "if(has_offers, offers, null) as offers",
            "if(is_matcher, unmatched, null) as unmatched",
        )
    )


@job
def warehouse_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the whole warehouse from bronze to gold, and report on each materialized model."""
    sources = {name: load(spark, data_dir, name) for name in SOURCES}
    return build_report(
        spark,
        build_models(
            spark, sources, resolve_output_folder(spark, "warehouse", out_dir)
        ),
    )


@job
def one_big_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and export a denormalized table with one row and id per offer, for search, dashboards and models.

    Uses the fact table maintained by the daily refresh in ``data_dir`` if it is up to date, and otherwise
    builds directly from the sources. Overwrites the previously published offers, including any edits.
    """
    sources = {name: load(spark, data_dir, name) for name in SOURCES}
    ref_lists = sources["ref_lists"]
    current_tables = read_if_up_to_date(spark, data_dir)

    def get_keys_and_texts() -> tuple[DataFrame, DataFrame]:
        if current_tables:
            return current_tables[0], current_tables[0]
        staging_tasks = [
            lambda: stage_offer_versions(
                get_latest_extracted_versions(sources["raw_offre"])
            ),
            lambda: Dimensions.from_folder(spark, data_dir),
        ]
        offers, dimensions = run_concurrently(spark, staging_tasks)
        return measured(resolved(offers, dimensions).drop(*TEXT_COLUMNS)), offers

    def get_skill_links() -> DataFrame:
        if current_tables:
            return current_tables[1]
        offers = load(spark, data_dir, "raw_offre", spread=True)
        return measured(
            skills_between_spaces(offers, ref_lists).select(*SKILL_LINK_COLUMNS)
        )

    tasks = [
        get_keys_and_texts,
        get_skill_links,
        lambda: measured(title_links(sources["rome_tree"], ref_lists)),
        lambda: measured(softskill_links(sources["raw_softskill"], ref_lists)),
    ]
    (keys, texts), *links = run_concurrently(spark, tasks)
    wide = wide_offers(
        keys, *links, ref_lists, sources["dim_lieu"], sources["dim_entreprise"], texts
    )
    warehouse = resolve_output_folder(spark, "warehouse", out_dir)
    catalog = get_stored_table(spark, warehouse, "offer_catalog").replace(wide).read()
    export_csv(catalog, f"{warehouse}/exports/one_big_table", gzip=True)
    return catalog
