"""Apply a change log of creates, updates, patches and deletes to the published offers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.joins import salted_join
from offerloom.operators.ranking import get_max_id, with_new_ids
from offerloom.registry import job
from offerloom.serving.ledger import IS_COMPLETE, Backlog
from offerloom.session import run_concurrently, measured, resolve_output_folder
from offerloom.sources.inputs import load
from offerloom.sources.tables import Table

IS_CHANGE = "verb in ('POST', 'PUT', 'PATCH', 'DELETE')"


@dataclass(frozen=True)
class ChangeSet:
    """The result of applying a change log: created and updated offers, deleted ids and rejected requests."""

    written: DataFrame
    deleted: DataFrame
    refused: DataFrame
    last_id: int


def _validate_changes(requests: DataFrame) -> DataFrame:
    return requests.filter(IS_CHANGE).selectExpr(
        "request_id",
        "verb",
        "offer_id as id",
        "body",
        "struct(requested_at, request_id) as turn",
        f"case verb when 'DELETE' then true when 'PATCH' then body is not null else {IS_COMPLETE} end as is_valid",
    )


def _apply_edits(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the final state of offers targeted by valid changes, with ``deleted_at`` marking their first DELETE.

    Each field takes its value from the last request that sets it. As an aggregate, this lets a frequently
    edited offer's history be partially aggregated in every task instead of replayed in a single one.
    """
    fields = changes.select("body.*").columns
    latest_value_exprs = (
        f"max_by(body.{name}, if(verb = 'PUT' or body.{name} is not null, turn, null)) as new_{name}"
        for name in fields
    )
    net_changes = (
        changes.filter("is_valid and verb != 'POST'")
        .groupBy("id")
        .agg(
            F.expr("min(turn) filter (where verb = 'DELETE') as deleted_at"),
            F.expr("bool_or(verb = 'PUT') as is_replaced"),
            *map(F.expr, latest_value_exprs),
        )
    )
    merge_exprs = {
        name: f"if(is_replaced, new_{name}, coalesce(new_{name}, {name})) as {name}"
        for name in fields
    }
    return catalog.join(net_changes, "id").selectExpr(
        *(merge_exprs.get(name, name) for name in catalog.columns), "deleted_at"
    )


def compute_change_set(
    requests: DataFrame, catalog: DataFrame, last_id: int
) -> ChangeSet:
    """Compute the result of applying each request to the catalog once, in timestamp order.

    A POST creates an offer with the next id after ``last_id``. A PUT sets all editable fields, a PATCH only
    those provided. POST and PUT require a complete body. Requests for a deleted offer are rejected.
    """
    changes = _validate_changes(requests)
    posts = (
        changes.filter("is_valid and verb = 'POST'").select("turn", "body.*").distinct()
    )
    edited, (created, created_count) = run_concurrently(
        requests.sparkSession,
        [
            lambda: measured(_apply_edits(catalog, changes)),
            lambda: with_new_ids(posts, "id", last_id, ["turn"]),
        ],
    )
    matched_offers = edited.selectExpr("id", "deleted_at", "true as is_known")
    rejected = (
        salted_join(changes, matched_offers, ["id"], "left", "request_id")
        .filter(
            "not is_valid or (verb != 'POST' and (is_known is null or turn > deleted_at))"
        )
        .selectExpr(
            "request_id",
            "turn.requested_at",
            "verb",
            "id as offer_id",
            "if(is_valid, 'not found', 'invalid') as reason",
        )
        .distinct()
    )
    upserts = (
        edited.filter("deleted_at is null")
        .unionByName(created, allowMissingColumns=True)
        .select(*catalog.columns)
    )
    return ChangeSet(
        upserts,
        edited.filter("deleted_at is not null").select("id"),
        rejected,
        last_id + created_count,
    )


@job
def apply_offer_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the logged creates, updates, patches and deletes to a stored copy of the published offers.

    Jobs that read ``out_dir`` then serve that copy, and later runs on it apply only unprocessed requests.
    Changes that are invalid, target an unknown offer, or arrive late and would overwrite a newer
    edit are written to ``refused_changes`` with the rejection reason.
    """
    folder = resolve_output_folder(spark, "catalog", out_dir)
    catalog = load(spark, data_dir, "offer_catalog")
    backlog = Backlog.of(
        load(spark, data_dir, "api_requests").filter(IS_CHANGE), data_dir, folder
    )

    def process_requests() -> ChangeSet:
        change_set = compute_change_set(backlog.requests, catalog, get_max_id(catalog))
        late_requests = backlog.overtaken.withColumn("reason", F.lit("late")).select(
            *change_set.refused.columns
        )
        Table(spark, f"{folder}/refused_changes").upsert(
            change_set.refused.union(late_requests), ["request_id"]
        )
        return change_set

    change_set, progress = run_concurrently(spark, [process_requests, backlog.enter])
    return backlog.store(catalog, change_set.written, change_set.deleted, progress)
