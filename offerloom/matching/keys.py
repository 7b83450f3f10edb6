"""Derive date and job code dimension keys directly from offer columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.joins import salted_join
from offerloom.registry import job
from offerloom.sources.inputs import entries, load
from offerloom.warehouse.calendar import Calendar

DATE_KEYS = {"id_date_creation": "date_created", "id_date_modification": "date_updated"}


def with_date_keys(offers: DataFrame, calendar: Calendar) -> DataFrame:
    """Add date dimension keys for each offer's creation and last update."""
    return offers.withColumns(
        {
            key: calendar.key_of(timestamp_col)
            for key, timestamp_col in DATE_KEYS.items()
        }
    )


def build_date_keys(offers: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each offer's ids and its two date dimension keys."""
    return with_date_keys(offers, calendar).select("id_offre", "id_local", *DATE_KEYS)


def with_job_code(offers: DataFrame, ref_lists: DataFrame) -> DataFrame:
    """Add ``id_rome``: the lowest entry id matching the offer's job code case-insensitively, or null if unmatched."""
    code_lookup = (
        entries(ref_lists, "romecode")
        .groupBy(F.lower("code").alias("_code"))
        .agg(F.expr("min(entry_id) as id_rome"))
    )
    keyed_offers = offers.withColumn("_code", F.lower("code_rome"))
    return salted_join(keyed_offers, code_lookup, ["_code"], "left", "id_offre").drop(
        "_code"
    )


def known_job_codes(offers: DataFrame, ref_lists: DataFrame) -> DataFrame:
    """Return the offer ids and ``id_rome`` for offers whose job code is in the reference list."""
    return (
        with_job_code(offers, ref_lists)
        .filter("id_rome is not null")
        .select("id_offre", "id_local", "id_rome")
    )


@job
def match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each offer its creation and update date keys; unknown dates map to 1900-01-01."""
    offers = load(spark, data_dir, "raw_offre")
    return build_date_keys(offers, Calendar.covering(offers))


@job
def match_job_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each offer's job code to its dimension id, ignoring case; offers with unknown codes are dropped."""
    return known_job_codes(
        load(spark, data_dir, "raw_offre"), load(spark, data_dir, "ref_lists")
    )
