"""Apply a stream of create, update, patch and delete requests to the published offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from offerloom.operators.ranking import get_max_id
from offerloom.serving.changes import IS_CHANGE, compute_change_set
from offerloom.session import measured
from offerloom.sources.tables import Table
from offerloom.streaming.batches import build_idempotent_writer


def keep_offers_current(
    requests: DataFrame,
    offers: Table,
    checkpoint: str,
    catalog: DataFrame,
    refusals: Table,
) -> DataStreamWriter:
    """Apply each change request exactly once to ``offers``, which is initialized from ``catalog``.

    Each batch writes only the affected offers. The last assigned id is committed with them, so the
    sequence continues across batches and restarts, and the id of a deleted offer is never reused.
    As in the batch job, only offers originally in ``catalog`` can be edited.
    """
    if not offers.exists():
        last_id = get_max_id(catalog)
        offers.replace(catalog, {"last_original_id": last_id, "last_id": last_id})

    def process_batch(batch_df: DataFrame, progress: dict) -> None:
        id_state = offers.progress()
        editable_df = offers.read().filter(F.col("id") <= id_state["last_original_id"])
        change_set = compute_change_set(
            measured(batch_df, offers.spark), editable_df, id_state["last_id"]
        )
        refusals.upsert(change_set.refused, ["request_id"])
        offers.upsert(
            change_set.written,
            ["id"],
            progress={**progress, "last_id": change_set.last_id},
            deleted=change_set.deleted,
        )

    changes_df = requests.filter(IS_CHANGE).select(
        "request_id", "requested_at", "verb", "offer_id", "body"
    )
    return build_idempotent_writer(
        changes_df.dropDuplicates(["request_id"]), offers, checkpoint, process_batch
    )
