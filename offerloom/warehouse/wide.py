"""Denormalize the star schema into a wide table with one sequentially numbered row per offer."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerloom.operators.joins import salted_join, with_lookups
from offerloom.operators.ranking import with_new_ids
from offerloom.session import run_concurrently, measured
from offerloom.sources import schemas
from offerloom.sources.inputs import entries
from offerloom.warehouse.calendar import UNKNOWN_DATE, build_date_attributes

TEXT_COLUMNS = ("title", "description")


def _aggregate_linked_values(
    links: DataFrame,
    group_key: str,
    list_name: str,
    ref_lists: DataFrame,
    agg_specs: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Concatenate the sorted, distinct values of the linked entries into one row per ``group_key``.

    ``agg_specs`` maps each output column to its source column and separator. The size of each
    collected set is bounded by the size of its dimension.
    """
    dimension = entries(ref_lists, list_name).withColumnRenamed(
        "entry_id", f"id_{list_name}"
    )
    agg_exprs = (
        F.concat_ws(separator, F.sort_array(F.collect_set(column))).alias(name)
        for name, (column, separator) in agg_specs.items()
    )
    return (
        salted_join(links, dimension, [f"id_{list_name}"], "inner", group_key)
        .groupBy(group_key)
        .agg(*agg_exprs)
    )


def wide_offers(
    fact: DataFrame,
    skill_links: DataFrame,
    title_links: DataFrame,
    softskill_links: DataFrame,
    ref_lists: DataFrame,
    places: DataFrame,
    companies: DataFrame,
    texts: DataFrame | None = None,
) -> DataFrame:
    """The fact with its dimensions' values, numbered from 1 by ``id_local``.

    Each link table is reduced to one row per key before it is joined, so an offer is never
    multiplied by its skills, soft skills and titles. All joins move only keys and labels: title and
    description are attached last, from ``texts`` or else from the fact.
    """
    skill_specs = {
        "competences": ("label", ", "),
        "types_competences": ("detail", ", "),
    }
    softskill_specs = {
        "softskills_summary": ("label", ", "),
        "softskills_details": ("detail", " | "),
    }
    title_specs = {"nom_metier": ("label", ", ")}
    lookups = [
        entries(ref_lists, "contrat").selectExpr(
            "entry_id as id_contrat", "label as type_contrat"
        ),
        entries(ref_lists, "teletravail").selectExpr(
            "entry_id as id_teletravail", "label as type_teletravail"
        ),
        entries(ref_lists, "seniorite").selectExpr(
            "entry_id as id_seniorite", "label as type_seniorite"
        ),
        entries(ref_lists, "domaine").selectExpr(
            "entry_id as id_domaine", "code as code_domaine", "label as nom_domaine"
        ),
        entries(ref_lists, "romecode").selectExpr(
            "entry_id as id_rome", "code as code_rome"
        ),
        places,
        companies.withColumnRenamed("siren", "id_entreprise"),
    ]
    rome_lookup = _aggregate_linked_values(
        softskill_links, "id_rome", "softskill", ref_lists, softskill_specs
    ).join(
        _aggregate_linked_values(
            title_links, "id_rome", "metier", ref_lists, title_specs
        ),
        "id_rome",
        "full",
    )

    assign_ids = partial(
        with_new_ids, fact.select("id_local"), "id", order=["id_local"]
    )
    (ids, _), rome_lookup = run_concurrently(
        fact.sparkSession, [assign_ids, partial(measured, rome_lookup)]
    )
    skills = _aggregate_linked_values(
        skill_links, "id_local", "competence", ref_lists, skill_specs
    )
    wide = with_lookups(fact.drop(*TEXT_COLUMNS), [*lookups, rome_lookup], "id_local")
    wide = wide.join(ids, "id_local").join(skills, "id_local", "left")
    wide = wide.join(
        (fact if texts is None else texts).select("id_local", *TEXT_COLUMNS),
        "id_local",
        "left",
    )
    for event in ("creation", "modification"):
        date_key = F.nullif(F.col(f"id_date_{event}"), F.lit(UNKNOWN_DATE))
        wide = wide.withColumns(
            {
                f"{name}_{event}": value
                for name, value in build_date_attributes(date_key).items()
            }
        )
    filled = wide.fillna("", [*skill_specs, *softskill_specs, *title_specs])
    return filled.select(*StructType.fromDDL(schemas.OFFER_CATALOG).names)
