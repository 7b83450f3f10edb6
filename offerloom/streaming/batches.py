"""File stream sources and exactly-once micro-batch writes to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from offerloom.session import passing_stages
from offerloom.sources.tables import Table


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def build_idempotent_writer(
    stream_df: DataFrame,
    table: Table,
    checkpoint: str,
    process_batch: Callable[[DataFrame, dict], object],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(batch_df, progress)`` once per micro-batch, even across restarts.

    ``process_batch`` must include ``progress`` in its single commit to ``table``. If the job fails between
    that commit and Spark's checkpoint commit, the replayed batch is detected and skipped.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Like batch ids, the query id persists across restarts but resets with a new checkpoint.
        query_id = (
            table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            or checkpoint
        )
        last_batch_ids = table.progress().get("batches", {})
        if batch_id > last_batch_ids.get(query_id, -1):
            with passing_stages(table.spark):
                process_batch(
                    batch_df, {"batches": {**last_batch_ids, query_id: batch_id}}
                )
        else:
            # A stateful query commits its state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint
    )


def run_available(writer: DataStreamWriter) -> None:
    """Process all data available since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
