"""Publish the star schema as catalog tables, bucketed for repeated joins on the offer id."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.ingest.loading import LIST_NAMES
from offerloom.matching.skills import skills_between_spaces
from offerloom.operators.joins import estimate_size_bytes
from offerloom.registry import job
from offerloom.session import run_concurrently, resolve_output_folder
from offerloom.sources.inputs import entries, load, create_local_frame
from offerloom.sources.named import BucketSpec, NamedTables, PublishResult
from offerloom.warehouse.calendar import date_dimension
from offerloom.warehouse.fact import (
    SKILL_LINK_COLUMNS,
    Dimensions,
    read_if_up_to_date,
    resolved,
    stage_offer_versions,
)
from offerloom.warehouse.versions import get_latest_extracted_versions

FACT = "offer_fact"
SKILL_LINKS = "offer_skills"
DETAILS = "offer_details"
TARGET_BUCKET_BYTES = 256 << 20


def open_star_schema(
    spark: SparkSession, warehouse_dir: str, database: str | None = None
) -> NamedTables:
    """Open the catalog tables in a warehouse folder, optionally under a custom ``database`` name."""
    return NamedTables(spark, f"{warehouse_dir}/named", database)


def _choose_buckets(offers: DataFrame) -> BucketSpec:
    """Choose a bucket count from data size and parallelism; use a power of two so that counts divide evenly."""
    min_buckets = max(
        estimate_size_bytes(offers) // TARGET_BUCKET_BYTES,
        offers.sparkSession.sparkContext.defaultParallelism,
    )
    return BucketSpec("id_local", 1 << (min_buckets - 1).bit_length())


def publish_star_schema(
    tables: NamedTables, data_dir: str, replace: bool = False
) -> list[PublishResult]:
    """Publish missing or empty tables, or overwrite all tables if ``replace`` is set.

    ``offer_fact``, ``offer_skills`` and ``offer_details`` (the remaining text and salary columns of each offer's
    latest version) are bucketed identically by ``id_local``. The fact and link tables that the daily refresh
    maintains in ``data_dir`` are reused if up to date. Dimension table names are prefixed with ``dim_``.
    """
    spark = tables.spark
    offers = load(spark, data_dir, "raw_offre")
    ref_lists = load(spark, data_dir, "ref_lists")
    stored_tables = read_if_up_to_date(spark, data_dir)

    def build_fact() -> DataFrame:
        if stored_tables:
            return stored_tables[0].drop("recency")
        versions = stage_offer_versions(get_latest_extracted_versions(offers))
        return resolved(versions, Dimensions.from_folder(spark, data_dir)).drop(
            "recency"
        )

    def build_skill_links() -> DataFrame:
        if stored_tables:
            return stored_tables[1]
        matched_skills = skills_between_spaces(
            load(spark, data_dir, "raw_offre", spread=True), ref_lists
        )
        return matched_skills.select(*SKILL_LINK_COLUMNS).distinct()

    bucketed_builders = {
        FACT: build_fact,
        SKILL_LINKS: build_skill_links,
        DETAILS: lambda: get_latest_extracted_versions(
            offers.drop("title", "description")
        ).drop("recency", "id_offre"),
    }
    dimension_builders = {
        "dim_date": partial(date_dimension, spark, data_dir),
        **{
            name: partial(load, spark, data_dir, name)
            for name in ("dim_lieu", "dim_entreprise")
        },
        **{f"dim_{name}": partial(entries, ref_lists, name) for name in LIST_NAMES},
    }
    existing_specs = (
        [] if replace else filter(None, map(tables.buckets, bucketed_builders))
    )
    bucket_spec = next(iter(existing_specs), _choose_buckets(offers))
    return run_concurrently(
        spark,
        [
            *(
                partial(tables.publish, name, builder, bucket_spec, replace)
                for name, builder in bucketed_builders.items()
            ),
            *(
                partial(tables.publish, name, builder, None, replace)
                for name, builder in dimension_builders.items()
            ),
        ],
    )


@job
def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish the star schema as SQL catalog tables and return each table's status and row count.

    Non-empty tables are skipped unless ``replace`` is set.
    """
    results = publish_star_schema(
        open_star_schema(spark, resolve_output_folder(spark, "warehouse", out_dir)),
        data_dir,
        replace,
    )
    return create_local_frame(
        spark, map(astuple, results), "table_name string, status string, rows bigint"
    )
