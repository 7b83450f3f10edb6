"""Streaming writers for offers: bronze ingestion, deduplication, daily counts and fact upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from offerloom.functions.dates import DAY_MICROS, micros_between, to_utc_date
from offerloom.operators.ranking import first_per_key
from offerloom.session import measured
from offerloom.sources.tables import Table
from offerloom.streaming.batches import build_idempotent_writer
from offerloom.warehouse.fact import Dimensions, upsert_fact

LATE_AFTER_DAYS = 1
STALE_AFTER_DAYS = 30


def append_to_bronze(
    offers: DataFrame, bronze: Table, checkpoint: str
) -> DataStreamWriter:
    """Append each incoming row to bronze exactly once, adding the ``extraction_day`` partition column."""
    return build_idempotent_writer(
        offers.withColumn("extraction_day", to_utc_date("date_extraction")),
        bronze,
        checkpoint,
        bronze.append,
    )


def pass_first_arrivals(
    arrivals: DataFrame, output: Table, checkpoint: str
) -> DataStreamWriter:
    """Deduplicate by ``id`` into ``output``, keeping the lowest ``arrival_id`` from each id's first batch.

    Only the ids are stored as Spark state in the checkpoint. The watermark is omitted on purpose:
    ids are never evicted, so the state is unbounded and should use the RocksDB state store.
    """
    valid_arrivals = arrivals.filter("id is not null")
    new_ids = (
        valid_arrivals.select("id")
        .dropDuplicates(["id"])
        .withColumn("_is_new_id", F.lit(True))
    )

    def process_batch(batch: DataFrame, progress: dict) -> None:
        combined = measured(batch, output.spark)
        first_arrivals = first_per_key(
            combined.filter("_is_new_id is null").drop("_is_new_id"),
            ["id"],
            ["arrival_id"],
        )
        output.append(
            first_arrivals.join(
                combined.filter("_is_new_id").select("id"), "id", "left_semi"
            ),
            progress,
        )

    return build_idempotent_writer(
        valid_arrivals.unionByName(new_ids, allowMissingColumns=True),
        output,
        checkpoint,
        process_batch,
    )


def keep_daily_counts(
    offers: DataFrame, counts: Table, checkpoint: str
) -> DataStreamWriter:
    """Upsert total, late and stale offer counts and mean salary per creation day and source into ``counts``.

    The state is only one row per day and source, so late data never has to be dropped. Offers
    without a creation date, or created after their extraction, are ignored.
    """
    with_delay = offers.withColumn(
        "delay", micros_between("date_created", "date_extraction")
    ).filter("delay >= 0")
    daily_totals = with_delay.groupBy(
        to_utc_date("date_created").alias("day"), "source"
    ).agg(
        F.expr("count(*) as offers"),
        F.expr(f"count_if(delay > {LATE_AFTER_DAYS * DAY_MICROS}) as late"),
        F.expr(f"count_if(delay > {STALE_AFTER_DAYS * DAY_MICROS}) as stale"),
        F.expr(
            "avg(if(salary_period = 'annuel', salary_min, null)) as mean_salary_min"
        ),
    )

    def process_batch(batch: DataFrame, progress: dict) -> None:
        counts.upsert(batch, ["day", "source"], progress=progress)

    return build_idempotent_writer(
        daily_totals, counts, checkpoint, process_batch
    ).outputMode("update")


def keep_fact_current(
    offers: DataFrame, fact: Table, checkpoint: str, dimensions: Dimensions
) -> DataStreamWriter:
    """Resolve each batch's dimension keys and upsert it into ``fact``; older versions never overwrite newer ones."""
    return build_idempotent_writer(
        offers,
        fact,
        checkpoint,
        lambda batch, progress: upsert_fact(fact, batch, dimensions, progress),
    )
