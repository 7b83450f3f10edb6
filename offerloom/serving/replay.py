"""Batch processing of a request log, with the same results as sequential execution.

Requests are not executed one by one. Each gets a sequence number, ``turn``, and changes become *versions*: an
offer's values valid over ``[turn, until)``. Lookups and searches then use a point-in-time join against those
versions. Requests, versions and matches all grow with the input, so none is broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.joins import merge_join, salted_merge_join
from offerloom.operators.ranking import get_max_id, with_new_ids
from offerloom.operators.timelines import SegmentTree, forward_fill
from offerloom.registry import job
from offerloom.serving.ledger import IS_COMPLETE, Backlog, has_any_field_sql
from offerloom.serving.lookups import ANSWER_COLUMNS
from offerloom.serving.search import (
    match_facet_values,
    matches,
    get_valid_searches,
    with_rarest_facet,
)
from offerloom.session import (
    checkpoint_frame,
    run_concurrently,
    measured,
    resolve_output_folder,
)
from offerloom.sources.inputs import load

BITS_PER_STEP = 7


@dataclass(frozen=True)
class ReplayResult:
    """The response to each request, and the final state: upserted offers, deleted ids and unchanged offers."""

    answers: DataFrame
    written: DataFrame
    deleted: DataFrame
    untouched: DataFrame


def _with_validity(requests: DataFrame) -> DataFrame:
    """Add an ``is_valid`` flag. SEARCH requests are validated separately."""
    return requests.selectExpr(
        "*",
        f"""case when verb in ('POST', 'PUT') then {IS_COMPLETE} when verb = 'PATCH' then {has_any_field_sql(requests)}
                 else verb in ('GET', 'DELETE') end as is_valid""",
    )


def _build_version_history(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Build all offer versions, each valid over ``[turn, until)``. A deletion is an ``is_gone`` tombstone."""
    posts = log.filter("is_valid and verb = 'POST'").select("turn", "body.*")
    created, _ = with_new_ids(posts, "id", get_max_id(catalog), ["turn"])
    initial_versions = catalog.selectExpr("*", "0L as turn").unionByName(
        created, allowMissingColumns=True
    )

    edits = log.filter("is_valid and verb in ('PUT', 'PATCH', 'DELETE')")
    edits = edits.selectExpr("offer_id as id", "turn", "verb", "body")
    creations = initial_versions.selectExpr("id", "turn as born")
    edits = measured(
        salted_merge_join(edits, creations, ["id"], "turn").filter("turn > born")
    )
    edited_ids = edits.groupBy("id").agg(
        F.expr("min(turn) filter (where verb = 'DELETE') as deleted")
    )
    applied = salted_merge_join(edits, edited_ids, ["id"], "turn").filter(
        "deleted is null or turn <= deleted"
    )
    flagged = measured(
        merge_join(
            initial_versions,
            edited_ids.selectExpr("id", "true as is_touched"),
            "id",
            "left",
        )
    )

    # Wrap assigned values in an array to distinguish an explicit null from an unchanged field.
    fields = catalog.drop("id").columns
    editable = log.select("body.*").columns
    updates = (
        f"if(verb = 'PUT' or body.{name} is not null, array(body.{name}), null) as {name}"
        for name in editable
    )
    initial_events = flagged.filter("is_touched").selectExpr(
        "id",
        "turn",
        "false as is_gone",
        *(f"array({name}) as {name}" for name in fields),
    )
    events = initial_events.unionByName(
        applied.selectExpr("id", "turn", "verb = 'DELETE' as is_gone", *updates), True
    )
    edited = forward_fill(events, "id", fields).withColumns(
        {name: F.col(name)[0] for name in fields}
    )
    unchanged = (
        flagged.filter("is_touched is null")
        .drop("is_touched")
        .withColumn("is_gone", F.lit(False))
    )
    return measured(edited).unionByName(unchanged, allowMissingColumns=True)


def _resolve_lookups(
    versions: DataFrame, log: DataFrame, tree: SegmentTree
) -> DataFrame:
    """Resolve each successful GET to an offer version, identified by ``id`` and ``turn``."""
    keys_sql = "explode(array(struct(id as col1, null as col2), struct(null as col1, id_local as col2))) as key"
    index = versions.selectExpr("id", "turn", "until", keys_sql).select(
        "*", tree.tiles("turn", "until")
    )
    latest_versions = index.groupBy("key", "node").agg(
        F.expr("max(struct(id, turn)) as version")
    )
    lookups = log.filter(
        "verb = 'GET' and (offer_id is not null or id_local is not null)"
    ).select(
        "request_id",
        F.expr(
            "struct(offer_id as col1, if(offer_id is null, id_local, null) as col2) as key"
        ),
        tree.path("turn"),
    )
    by_request = salted_merge_join(
        lookups, latest_versions, ["key", "node"], "request_id"
    ).groupBy("request_id")
    return by_request.agg(F.expr("max(version) as version")).select(
        "request_id", "version.*"
    )


def _compute_block_deltas(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each ``change`` in a block's match count, effective from request number ``since``.

    Changes to a block between consecutive requests for the same search are summed into one row, or dropped if zero.
    """
    bounds = hits.selectExpr(
        "search_id", "block", "stack(2, turn, 1, until, -1) as (turn, change)"
    ).dropna(subset="turn")
    net_change = F.expr("sum(change) as change")
    deltas = measured(
        bounds.groupBy("search_id", "block", "turn")
        .agg(net_change)
        .filter("change != 0")
    )
    events = deltas.filter("turn > 0").unionByName(
        requests.select("search_id", "turn", "number"), True
    )
    filled = forward_fill(events, "search_id", ["number"]).filter("change is not null")
    combined = filled.unionByName(deltas.filter("turn = 0"), True).withColumn(
        "since", F.expr("coalesce(number + 1, 0)")
    )
    return measured(
        combined.groupBy("search_id", "block", "since")
        .agg(net_change)
        .filter("change != 0")
    )


def _narrow_ranges(
    ranges: DataFrame, deltas: DataFrame, shift: int, is_root: bool, tree: SegmentTree
) -> DataFrame:
    """Split each request's block ranges into subranges that share the prefix ``block >> shift``.

    Each output ``range`` has its match count as of the request (``size``) and its offset in the results (``before``).
    """
    parent_sql = "0L" if is_root else f"shiftright(block, {shift + BITS_PER_STEP})"
    subranges = deltas.selectExpr(
        "*", f"{parent_sql} as range", f"shiftright(block, {shift}) as part"
    )
    subranges = subranges.select("*", tree.tiles("since", "null"))
    join_keys = ["search_id", "range", "node"]
    sizes = F.expr("collect_list(struct(part, count)) as sizes")
    # A range has few subranges, so pack them into one row for the join and explode after repartitioning by request.
    counts = (
        subranges.groupBy(*join_keys, "part")
        .agg(F.expr("sum(change) as count"))
        .groupBy(*join_keys)
        .agg(sizes)
    )
    joined = salted_merge_join(
        ranges.select("*", tree.path("number")), counts, join_keys, "request_id"
    )
    joined = joined.repartition("request_id").selectExpr(
        *ranges.columns, "inline(sizes)"
    )
    return (
        joined.groupBy(*ranges.columns, "part")
        .agg(F.expr("sum(count) as size"))
        .filter("size > 0")
        .selectExpr(
            *ranges.drop("range", "before").columns,
            "part as range",
            "before + sum(size) over (partition by request_id, range order by part) - size as before",
            "size",
        )
    )


def _get_page_ids(blocks: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the ``ids`` on each request's page, using the hits in the ``blocks`` that the page overlaps."""
    joined = salted_merge_join(
        blocks,
        hits.withColumnRenamed("turn", "start"),
        ["search_id", "block"],
        "request_id",
    )
    ranked = joined.filter(
        "start <= turn and (until is null or turn < until)"
    ).selectExpr(
        "*",
        "before + row_number() over (partition by request_id, block order by id) as rank",
    )
    page_hits = ranked.filter("skipped < rank and rank <= skipped + page_size")
    return page_hits.groupBy("request_id").agg(
        F.expr("sort_array(collect_set(id)) as ids")
    )


def _resolve_searches(versions: DataFrame, log: DataFrame) -> DataFrame:
    """Return the ``total`` and the requested page of ``offer_ids`` for each valid search request.

    Each distinct search is matched once against all versions, and its hits are split by id into equal-sized
    blocks. Each request uses the counts per block range to narrow down to the blocks that its page overlaps,
    and joins only the hits in those blocks.
    """
    requests = merge_join(
        get_valid_searches(log), log.select("request_id", "turn"), "request_id"
    )
    requests, request_count = with_new_ids(
        requests, "number", order=["search_id", "turn"]
    )
    searches = requests.select("search_id", "wanted").distinct()
    offer_facets = match_facet_values(
        versions.withColumn("id", F.struct("id", "turn", "until")), searches
    )
    pairs = measured(
        matches(offer_facets, with_rarest_facet(searches, offer_facets)).select(
            "search_id", "id.*"
        )
    )
    hits, hit_count = with_new_ids(pairs, "place", order=["search_id", "id", "turn"])
    hits = hits.selectExpr(
        *pairs.columns, f"shiftright(place, {BITS_PER_STEP}) as block"
    )
    deltas = _compute_block_deltas(hits, requests)
    tree = SegmentTree(request_count)

    block_bits = max(hit_count >> BITS_PER_STEP, 1).bit_length()
    ranges = requests.selectExpr(
        "*", "(page - 1L) * page_size as skipped", "0L as range", "0L as before"
    )
    ranges, levels = ranges.drop("wanted", "page"), []
    for shift in reversed(range(0, block_bits, BITS_PER_STEP)):
        levels.append(measured(_narrow_ranges(ranges, deltas, shift, not levels, tree)))
        ranges = (
            levels[-1]
            .filter("before < skipped + page_size and skipped < before + size")
            .drop("size")
        )
    totals = levels[0].groupBy("request_id").agg(F.expr("sum(size) as total"))
    pages = _get_page_ids(ranges.withColumnRenamed("range", "block"), hits)
    return merge_join(
        merge_join(requests, totals, "request_id", "left"), pages, "request_id", "left"
    ).selectExpr(
        "request_id",
        "coalesce(total, 0) as total",
        "coalesce(ids, array()) as offer_ids",
    )


def replayed(catalog: DataFrame, requests: DataFrame) -> ReplayResult:
    """Deduplicate requests and process them in timestamp order, so each sees all earlier changes.

    ``status`` is ``invalid``, ``not_found`` or ``ok``. A response contains the offer's state right after
    the request, only its id for a DELETE, or the total and page for a search.
    """
    log, count = with_new_ids(
        requests.dropDuplicates(["request_id"]),
        "turn",
        order=["requested_at", "request_id"],
    )
    log, tree = _with_validity(log), SegmentTree(count)
    versions = _build_version_history(catalog, log)
    live = versions.filter("not is_gone")
    lookup_results, search_results = run_concurrently(
        catalog.sparkSession,
        [
            lambda: measured(_resolve_lookups(live, log, tree)),
            lambda: _resolve_searches(live, log),
        ],
    )

    payloads = versions.selectExpr(
        "id",
        "turn",
        *(f"if(is_gone, null, {name}) as {name}" for name in ANSWER_COLUMNS[1:]),
    )
    write_results = merge_join(
        log.select("request_id", "turn"), payloads.filter("turn > 0"), "turn"
    )
    offer_results = salted_merge_join(
        lookup_results, payloads, ["id", "turn"], "request_id"
    ).unionByName(write_results)
    responses = merge_join(
        log.select("request_id", "verb", "is_valid"),
        offer_results,
        "request_id",
        "left",
    )
    status = "case when id is not null or total is not null then 'ok' when is_valid then 'not_found' else 'invalid' end"
    responses = merge_join(responses, search_results, "request_id", "left").selectExpr(
        "request_id",
        "verb",
        f"{status} as status",
        *ANSWER_COLUMNS,
        "total",
        "offer_ids",
    )
    latest = versions.filter("turn > 0 and until is null")
    upserts = latest.filter("not is_gone").select(*catalog.columns)
    deletes = latest.filter("is_gone").select("id")
    return ReplayResult(
        responses,
        upserts,
        deletes,
        versions.filter("turn = 0 and until is null").select(*catalog.columns),
    )


@job
def replay_request_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the whole request log so that every lookup and search sees all earlier changes.

    Changed offers are persisted and served by jobs that read ``out_dir``. A later run on that folder
    processes all unseen requests; an edit that would overwrite a newer one gets the status ``late``.
    """
    catalog = load(spark, data_dir, "offer_catalog")
    backlog = Backlog.of(
        load(spark, data_dir, "api_requests"),
        data_dir,
        resolve_output_folder(spark, "catalog", out_dir),
    )
    replay, progress = run_concurrently(
        spark, [lambda: replayed(catalog, backlog.requests), backlog.enter]
    )
    backlog.store(catalog, replay.written, replay.deleted, progress, replay.untouched)
    late_responses = backlog.overtaken.selectExpr(
        "request_id", "verb", "'late' as status"
    )
    return replay.answers.unionByName(late_responses, allowMissingColumns=True)
