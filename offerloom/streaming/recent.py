"""Streaming deduplication of offers, with state bounded by a retention period in days.

The watermark (stored as ``horizon``) is the latest creation time seen so far minus the retention period.
Spark evicts an offer from the state once the watermark reaches it. An arrival behind the watermark is
marked late, because it can no longer be checked for duplicates.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from offerloom.functions.dates import DAY_MICROS, to_utc_date
from offerloom.operators.ranking import first_per_key
from offerloom.session import measured
from offerloom.sources.tables import Table
from offerloom.streaming.batches import build_idempotent_writer

OFFER_KEY = ["id", "date_creation"]
IS_VALID = "coalesce(id is not null and date_creation <= fetched_at, false)"
STATUSES = ("new", "duplicate", "late", "invalid")

# Spark's initial watermark is the Unix epoch, so it would drop pre-1970 offers even in the first batch.
# Shift event times forward by 2,000 years to avoid this.
SHIFT_MICROS = 730_485 * DAY_MICROS
TO_EVENT_TIME = (
    f"timestamp_micros(unix_micros(date_creation) + {SHIFT_MICROS}) as event_time"
)
FROM_EVENT_TIME = (
    f"timestamp_micros(unix_micros(event_time) - {SHIFT_MICROS}) as date_creation"
)


def _deduplicate_offers(arrivals: DataFrame, memory_days: int) -> DataFrame:
    """Emit each ``OFFER_KEY`` once, in its first batch. Only the two key columns are shuffled and kept as state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    offer_keys = arrivals.filter(IS_VALID).selectExpr("id", TO_EVENT_TIME)
    # Streaming deduplication has no map-side aggregation, so deduplicate locally to shrink hot keys before the shuffle.
    watermarked = offer_keys.mapInArrow(
        deduplicate_batches, offer_keys.schema
    ).withWatermark("event_time", f"{memory_days:d} days")
    return watermarked.dropDuplicates().selectExpr("id", FROM_EVENT_TIME)


def _with_status(
    arrivals: DataFrame, new_keys: DataFrame, watermark: int | None
) -> DataFrame:
    first_arrivals = (
        arrivals.filter(IS_VALID)
        .groupBy(*OFFER_KEY)
        .agg(F.min("arrival_id").alias("arrival_id"))
    )
    new_arrivals = first_arrivals.join(new_keys, OFFER_KEY, "left_semi").selectExpr(
        "arrival_id", "'new' as status"
    )
    is_late = F.unix_micros("date_creation") <= F.lit(watermark)
    status = (
        F.when(~F.expr(IS_VALID), "invalid")
        .when(is_late, "late")
        .otherwise(F.col("status"))
    )
    joined = arrivals.dropDuplicates(["arrival_id"]).join(
        new_arrivals, "arrival_id", "left"
    )
    return joined.withColumn("status", F.coalesce(status, F.lit("duplicate")))


def pass_recent_offers(
    arrivals: DataFrame, record: Table, checkpoint: str, memory_days: int = 30
) -> DataStreamWriter:
    """Append every arrival to ``record`` with its ``batch`` number and the first matching ``status``.

    An arrival is ``invalid`` if it has no id or creation time, or was created after it was fetched; ``late`` if
    created at or before the watermark from earlier batches; a ``duplicate`` if the same id and creation
    time appeared in an earlier batch, or in this one with a lower ``arrival_id``; and otherwise ``new``.

    Partitioning ``record`` by status puts new and rejected offers in separate files while still writing
    them in a single commit. The table's progress metadata holds the watermark (``horizon``) and ``counts`` per status.
    """

    def process_batch(batch: DataFrame, progress: dict) -> None:
        combined = measured(batch, record.spark)
        previous_progress = record.progress()
        if previous_progress and combined.isEmpty():
            return
        batch_arrivals = combined.filter("_is_unseen is null").drop("_is_unseen")
        watermark = previous_progress.get("horizon")
        classified = measured(
            _with_status(batch_arrivals, combined.filter("_is_unseen"), watermark)
        )
        counts = dict.fromkeys(STATUSES, 0) | previous_progress.get("counts", {})
        status_totals = classified.groupBy("status").agg(
            F.count("*"), F.max(F.unix_millis("date_creation"))
        )
        for status, count, latest_millis in status_totals.collect():
            counts[status] += count
            if status != "invalid":
                candidate_watermark = latest_millis * 1000 - memory_days * DAY_MICROS
                watermark = (
                    candidate_watermark
                    if watermark is None
                    else max(watermark, candidate_watermark)
                )
        batch_number = previous_progress.get("stored_batches", 0)
        progress = progress | {
            "horizon": watermark,
            "counts": counts,
            "stored_batches": batch_number + 1,
        }
        record.append(classified.withColumn("batch", F.lit(batch_number)), progress)

    new_keys = _deduplicate_offers(arrivals, memory_days).withColumn(
        "_is_unseen", F.lit(True)
    )
    return build_idempotent_writer(
        arrivals.unionByName(new_keys, allowMissingColumns=True),
        record,
        checkpoint,
        process_batch,
    )


def read_offer_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the offer keys in the checkpoint's state store as of the last batch."""
    return measured(
        spark.read.format("statestore")
        .load(checkpoint)
        .select("key.*")
        .selectExpr("id", FROM_EVENT_TIME)
    )


def build_arrival_report(record: Table, checkpoint: str) -> DataFrame:
    """Report each arrival's first status; ``remembered`` flags new offers that are still in the state store."""
    first_records = first_per_key(record.read(), ["arrival_id"], ["batch"])
    batch_day = to_utc_date("fetched_at").alias("batch_day")
    report = first_records.select(
        "arrival_id", batch_day, "id", "intitule", "date_creation", "status"
    )
    offers_in_state = (
        record.read()
        .filter("status = 'new'")
        .join(read_offer_state(record.spark, checkpoint), OFFER_KEY, "left_semi")
    )
    flagged = report.join(
        offers_in_state.selectExpr("arrival_id", "true as remembered"),
        "arrival_id",
        "left",
    )
    return flagged.fillna(False, ["remembered"])
