"""Reload one past day of the warehouse from a corrected delivery, leaving other days unchanged."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.dates import DAY_MICROS
from offerloom.ingest.loading import conform_to_bronze_schema, last_id
from offerloom.matching.skills import skills_between_spaces
from offerloom.registry import job
from offerloom.session import measured
from offerloom.sources import schemas
from offerloom.sources.files import read_file
from offerloom.sources.inputs import EXTRACTION_DAY, get_stored_table
from offerloom.sources.outputs import VersionedOutput
from offerloom.sources.tables import Table
from offerloom.warehouse.fact import (
    DIMENSION_KEYS,
    FACT_FOLDER,
    SKILL_LINK_COLUMNS,
    SKILL_LINK_FOLDER,
    Dimensions,
    resolved,
    stage_offer_versions,
)
from offerloom.warehouse.versions import get_latest_extracted_versions


def _validate_and_get_max_id(incoming: DataFrame, day: date) -> int:
    """Validate that all rows were extracted on ``day`` and have valid ids, and return the maximum ``id_offre``."""
    row_count, day_row_count, distinct_id_count, local_id_count, max_id = incoming.agg(
        F.count("*"),
        F.count_if(F.col(EXTRACTION_DAY) == day),
        F.count_distinct("id_offre"),
        F.count("id_local"),
        F.max("id_offre"),
    ).first()
    if day_row_count < row_count:
        raise ValueError(
            f"{row_count - day_row_count} of the delivery's {row_count} lines weren't extracted on {day}"
        )
    if min(distinct_id_count, local_id_count) < row_count:
        raise ValueError(
            "every line of the delivery needs an id_local, and an id_offre of its own"
        )
    return max_id or 0


def _get_offer_lines(offers: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter ``rows`` to the given offer ids. Skips the scan when ``offers`` is empty, which is the usual case."""
    return (
        rows.limit(0)
        if offers.isEmpty()
        else rows.join(offers, "id_local", "left_semi")
    )


def _merge_links(
    links: Table,
    incoming: DataFrame,
    existing: DataFrame,
    day: date,
    ref_lists: DataFrame,
) -> None:
    """Upsert the skill links of the ``incoming`` rows, and delete those found only in the day's ``existing`` rows."""

    def extract_links(offers: DataFrame) -> DataFrame:
        return (
            skills_between_spaces(offers, ref_lists)
            .select(*SKILL_LINK_COLUMNS)
            .distinct()
        )

    new_links = measured(extract_links(incoming))
    delete_candidates = measured(
        extract_links(existing.filter(F.col(EXTRACTION_DAY) == day)).join(
            new_links, SKILL_LINK_COLUMNS, "left_anti"
        )
    )
    other_day_links = extract_links(
        _get_offer_lines(
            delete_candidates, existing.filter(F.col(EXTRACTION_DAY) != day)
        )
    )
    links.upsert(
        new_links,
        SKILL_LINK_COLUMNS,
        deleted=delete_candidates.join(
            other_day_links, SKILL_LINK_COLUMNS, "left_anti"
        ),
    )


def _compute_fact_changes(
    fact: DataFrame,
    incoming: DataFrame,
    existing: DataFrame,
    day: date,
    dimensions: Dimensions,
) -> tuple[DataFrame, DataFrame]:
    """Return the fact rows to upsert for the day's ``incoming`` rows, and the offers to delete.

    Offers whose fact row is from a later day are skipped before matching. An offer whose fact row is from
    this day but that is missing from the delivery reverts to its latest earlier version, or is deleted if it has none.
    """
    current = fact.selectExpr("id_local", "recency.extraction_day as day")
    incoming_ids = measured(incoming.select("id_local").distinct())
    superseded = current.filter(F.col("day") > day).join(
        incoming_ids, "id_local", "left_semi"
    )
    removed_ids = measured(
        current.filter(F.col("day") == day)
        .join(incoming_ids, "id_local", "left_anti")
        .drop("day")
    )
    prior_versions = _get_offer_lines(
        removed_ids, existing.filter(F.col(EXTRACTION_DAY) < day)
    )
    versions = stage_offer_versions(
        get_latest_extracted_versions(
            incoming.join(superseded, "id_local", "left_anti").unionByName(
                prior_versions
            )
        )
    )
    return resolved(versions, dimensions), removed_ids.join(
        versions, "id_local", "left_anti"
    )


def _build_audit(
    bronze: Table, fact_before: DataFrame, fact_after: DataFrame
) -> DataFrame:
    latest_version = VersionedOutput(bronze.spark, bronze.path).latest().name
    is_rewritten = (
        F.input_file_name().rlike(f"/{latest_version}/[^/]+/[^/]+$").alias("rewritten")
    )
    bronze_rows = bronze.read().select(
        "id_offre", "id_local", "source", EXTRACTION_DAY, is_rewritten
    )
    before = fact_before.selectExpr("id_offre", "true as was_current")
    after = fact_after.selectExpr(
        "id_offre", "true as is_current", "title", *DIMENSION_KEYS
    )
    audit = bronze_rows.join(before, "id_offre", "left").join(after, "id_offre", "left")
    return audit.fillna(False, ["was_current", "is_current"])


def reload_day(
    warehouse: str, day: date, delivery: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Overwrite the bronze partition for ``day`` with ``delivery``, and update the fact table and any skill links.

    Rows keep their ``id_offre``, and an empty delivery removes the day. Each table is updated atomically.
    If the job fails between tables, a rerun completes it; further reruns change no rows.

    Returns a lazily evaluated audit with one row per bronze row: whether it was just ``rewritten``,
    whether it was in the fact table before and after the reload, and its dimension keys there.
    """
    spark = delivery.sparkSession
    bronze = get_stored_table(spark, warehouse, "raw_offre")
    fact, links = (
        Table(spark, f"{warehouse}/{folder}")
        for folder in (FACT_FOLDER, SKILL_LINK_FOLDER)
    )
    existing = bronze.read()
    fact_before = fact.read()
    incoming = measured(conform_to_bronze_schema(delivery, bronze))
    high_water_mark = last_id(bronze, "id_offre")
    progress = {
        "last_id": max(high_water_mark, _validate_and_get_max_id(incoming, day))
    }

    # Update the links first: the bronze rows about to be overwritten are needed to identify stale links.
    if links.exists():
        _merge_links(links, incoming, existing, day, dimensions.ref_lists)
    bronze.overwrite_partitions(incoming, [day], progress)
    upserts, deletes = _compute_fact_changes(
        fact_before, incoming, existing, day, dimensions
    )
    was_up_to_date = fact.progress().get("last_id") == high_water_mark
    fact.upsert(
        upserts,
        ["id_local"],
        "append_new_columns",
        progress if was_up_to_date else None,
        deletes,
    )
    return _build_audit(bronze, fact_before, fact.read())


@job
def reload_offer_day(
    spark: SparkSession, data_dir: str, day: date | None = None, delivery: str = ""
) -> DataFrame:
    """Replace one day of the warehouse in ``data_dir`` with a corrected CSV or Parquet ``delivery`` of bronze rows.

    Returns the day's new rows, plus rows from other days that were added to or removed from the fact table.
    """
    if day is None or not delivery:
        raise ValueError("name the day to reload and its delivery")
    incoming = read_file(spark, delivery, schemas.RAW_OFFRE)
    # Derive the calendar from bronze's partition values to avoid reading data columns of other days.
    day_start_sql = f"timestamp_micros(unix_date({EXTRACTION_DAY}) * {DAY_MICROS}) as date_extraction"
    stored_days = (
        get_stored_table(spark, data_dir, "raw_offre").read().selectExpr(day_start_sql)
    )
    dimensions = Dimensions.from_folder(
        spark, data_dir, stored_days.union(incoming.select("date_extraction"))
    )
    return reload_day(data_dir, day, incoming, dimensions).filter(
        "rewritten or was_current != is_current"
    )
