"""The daily pipeline: load both raw feeds into file exports, the bronze table and the star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.analytics.runs import nest_run_statistics, compute_run_statistics
from offerloom.functions.dates import Days, normalize_days, is_on_days
from offerloom.ingest import feed_a, feed_b
from offerloom.ingest.loading import append_lines, get_bronze_table
from offerloom.ingest.normalize import (
    clean_and_deduplicate_offers,
    get_rejected_records,
    union_feeds,
)
from offerloom.registry import job
from offerloom.session import run_concurrently, measured, resolve_output_folder
from offerloom.sources import schemas
from offerloom.sources.files import conform_to_schema, export_csv, export_json
from offerloom.sources.inputs import FEEDS, load, load_days
from offerloom.sources.tables import Table
from offerloom.warehouse.fact import Dimensions, load_incremental, read_fact


def ingest(arrivals_a: DataFrame, arrivals_b: DataFrame, folder: str) -> Table:
    """Ingest the complete arrivals of any number of days and return the bronze table.

    Under ``folder``, writes the ``rejected`` records, the offers as gzip CSV partitioned by run (``runs``)
    and by run and source (``by_source``), and the run ``statistics`` as JSON. Bronze is written last, so
    it only receives offers once every export has been written and its row count verified. Each day's
    partition is overwritten, so reruns are safe, even after late-arriving data.
    """
    spark = arrivals_a.sparkSession
    records_a = feed_a.validate_arrivals(arrivals_a)
    records_b = feed_b.validated(arrivals_b)
    offers = measured(clean_and_deduplicate_offers(union_feeds(records_a, records_b)))

    def write_rejected_records(records: DataFrame, source: str) -> None:
        Table(spark, f"{folder}/rejected/{source}").append_new(
            get_rejected_records(records), ["arrival_id"]
        )

    # Partition by copies of the columns so that each exported file still contains the originals.
    by_run = offers.withColumn("run", F.col("run_date"))
    by_source = by_run.withColumn("feed", F.col("source"))
    export = partial(export_csv, expected_rows=offers.count(), gzip=True)
    run_concurrently(
        spark,
        [
            lambda: export_json(
                nest_run_statistics(compute_run_statistics(offers)),
                f"{folder}/statistics",
            ),
            lambda: export(by_run, f"{folder}/runs", partition_by=["run"]),
            lambda: export(
                by_source, f"{folder}/by_source", partition_by=["run", "feed"]
            ),
            lambda: write_rejected_records(records_a, feed_a.SOURCE),
            lambda: write_rejected_records(records_b, feed_b.SOURCE),
        ],
    )
    return Table(
        spark, f"{folder}/bronze/offers", partition_by=["run_date"]
    ).overwrite_partitions(offers)


def find_unloaded_lines(incoming: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not already in ``loaded``.

    Identical rows share an extraction timestamp, so history outside the incoming time range isn't shuffled.
    """
    extraction_ts = F.unix_micros("date_extraction")
    min_ts, max_ts = map(
        F.lit, incoming.agg(F.min(extraction_ts), F.max(extraction_ts)).first()
    )
    return incoming.subtract(
        loaded.filter(extraction_ts.between(min_ts, max_ts) | extraction_ts.isNull())
    )


@job
def daily_offer_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: Days | None = None,
) -> DataFrame:
    """Clean and deduplicate the offers both feeds fetched on ``run_date``, and write them to files and bronze.

    ``run_date`` is a UTC day or a list of days; by default all days are processed in one pass.
    """
    date_filter = is_on_days("fetched_at", run_date)
    arrivals = (
        load(spark, data_dir, feed, spread=True).filter(date_filter) for feed in FEEDS
    )
    return ingest(*arrivals, resolve_output_folder(spark, "ingest", out_dir)).read()


@job
def daily_warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: Days | None = None,
) -> DataFrame:
    """Run the daily pipeline: ingest both feeds, assign ids to new rows, and upsert the fact table and skill links.

    The first run also backfills history from ``raw_offre``, if provided. Returns the fact table.
    """
    warehouse = resolve_output_folder(spark, "warehouse", out_dir)
    ingested = daily_offer_ingest(spark, data_dir, warehouse, run_date)
    if run_date is not None:
        ingested = ingested.filter(F.col("run_date").isin(normalize_days(run_date)))
    rounded_salaries = {
        column: F.round(column).try_cast("bigint")
        for column in ("salary_min", "salary_max")
    }
    incoming = ingested.withColumnRenamed("id", "id_local").withColumns(
        rounded_salaries
    )

    bronze = get_bronze_table(spark, warehouse, data_dir)
    if bronze.exists():
        incoming = conform_to_schema(
            incoming.withColumn("id_offre", F.lit(None)), schemas.RAW_OFFRE
        ).drop("id_offre")
        incoming = find_unloaded_lines(
            incoming, load_days(spark, warehouse, run_date).drop("id_offre")
        )
    append_lines(bronze, incoming)
    return read_fact(
        load_incremental(
            warehouse, bronze, Dimensions.from_folder(spark, data_dir, bronze.read())
        )
    )
