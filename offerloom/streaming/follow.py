"""Entry point for running any streaming job on a folder of incoming Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.registry import job
from offerloom.session import resolve_output_folder
from offerloom.sources import schemas
from offerloom.sources.inputs import load
from offerloom.sources.tables import Table
from offerloom.streaming.batches import read_file_stream, run_available
from offerloom.streaming.changes import keep_offers_current
from offerloom.streaming.matches import answer_candidates
from offerloom.streaming.offers import (
    append_to_bronze,
    keep_daily_counts,
    keep_fact_current,
    pass_first_arrivals,
)
from offerloom.streaming.recent import pass_recent_offers
from offerloom.warehouse.fact import Dimensions

# Stream name -> (writer factory, source table).
STREAMS = {
    "bronze": (append_to_bronze, "raw_offre"),
    "daily_counts": (keep_daily_counts, "raw_offre"),
    "fact": (keep_fact_current, "raw_offre"),
    "first_arrivals": (pass_first_arrivals, "feed_b"),
    "recent_offers": (pass_recent_offers, "feed_b"),
    "offer_changes": (keep_offers_current, "api_requests"),
    "candidate_matches": (answer_candidates, "text_vectors"),
}
PARTITIONS = {"bronze": ["extraction_day"], "recent_offers": ["status"]}


def _load_static_inputs(
    spark: SparkSession, data_dir: str, stream: str, stream_dir: str
) -> dict:
    match stream:
        case "fact":
            return {"dimensions": Dimensions.from_folder(spark, data_dir)}
        case "offer_changes":
            return {
                "catalog": load(spark, data_dir, "offer_catalog"),
                "refusals": Table(spark, f"{stream_dir}/refused"),
            }
        case "candidate_matches":
            return {"vectors": load(spark, data_dir, "text_vectors")}
    return {}


@job
def follow_inbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stream: str = "bronze",
    every_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run a streaming job on new files in ``data_dir/inbox/<table>`` and return its target table.

    ``stream`` is bronze, daily_counts, fact, first_arrivals, recent_offers, offer_changes or candidate_matches.
    The job resumes from its checkpoint in ``out_dir``, processes the available files and stops.
    If ``every_seconds`` is set, it keeps running with that trigger interval.
    """
    if stream not in STREAMS:
        raise ValueError(f"stream must be one of {', '.join(STREAMS)}")
    build_writer, source = STREAMS[stream]
    stream_dir = (
        f"{resolve_output_folder(spark, 'warehouse', out_dir)}/streams/{stream}"
    )
    table = Table(spark, f"{stream_dir}/table", PARTITIONS.get(stream, []))
    stream_df = read_file_stream(
        spark, f"{data_dir}/inbox/{source}", schemas.BY_TABLE[source], files_per_batch
    )
    writer = build_writer(
        stream_df,
        table,
        f"{stream_dir}/checkpoint",
        **_load_static_inputs(spark, data_dir, stream, stream_dir),
    )
    if every_seconds:
        writer.trigger(
            processingTime=f"{every_seconds} seconds"
        ).start().awaitTermination()
    else:
        run_available(writer)
    return table.read()
