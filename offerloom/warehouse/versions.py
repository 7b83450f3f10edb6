"""Strategies for deduplicating bronze, which holds every loaded row, to one version per offer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.dates import to_utc_date
from offerloom.operators.ranking import first_per_key
from offerloom.registry import job
from offerloom.session import resolve_output_folder
from offerloom.sources.inputs import load
from offerloom.sources.tables import Table


def last_created(offers: DataFrame) -> DataFrame:
    """Return the most recently created version of each offer, breaking ties by the latest load."""
    return first_per_key(
        offers, ["id_local"], [F.desc_nulls_last("date_created"), F.desc("id_offre")]
    )


def get_latest_loaded_versions(offers: DataFrame) -> DataFrame:
    """Return the version of each offer with the highest load sequence number (``id_offre``)."""
    return first_per_key(offers, ["id_local"], [F.desc("id_offre")])


def recency() -> Column:
    """Build a sort key that orders versions by extraction day, then creation date, then load sequence number."""
    return F.struct(
        to_utc_date("date_extraction").alias("extraction_day"),
        "date_created",
        "id_offre",
    )


def get_latest_extracted_versions(offers: DataFrame) -> DataFrame:
    """Add a ``recency`` column and keep each offer's latest version by it, matching the result of daily runs."""
    return first_per_key(
        offers.withColumn("recency", recency()), ["id_local"], [F.desc("recency")]
    )


@job
def bronze_latest_offers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored bronze table with the most recently created version of each offer."""
    table = Table(
        spark,
        f"{resolve_output_folder(spark, 'warehouse', out_dir)}/bronze/bronze_latest_offers",
    )
    return table.replace(last_created(load(spark, data_dir, "raw_offre"))).read()
