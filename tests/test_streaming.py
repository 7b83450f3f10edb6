"""Tests that streaming jobs match batch results across restarts and micro-batch replays."""

import random
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from offerloom.definitions import load_definition
from offerloom.sources import schemas
from offerloom.sources.inputs import load
from offerloom.sources.tables import Table
from offerloom.streaming import offers as streams
from offerloom.streaming.batches import read_file_stream, run_available
from offerloom.streaming.changes import keep_offers_current
from offerloom.streaming.follow import follow_inbox
from offerloom.streaming.matches import answer_candidates
from offerloom.streaming.recent import (
    build_arrival_report,
    pass_recent_offers,
    read_offer_state,
)
from offerloom.warehouse.fact import Dimensions, read_fact
from tests.odd_rows import make_edge_case_tables
from tests.replay import replay_requests
from tests.support import assert_same_rows, make_input_df, records, run_sql, parse_utc


class CrashingTable(Table):
    """Table that fails once, after writing the second micro-batch but before Spark commits it."""

    has_crashed = False

    def _write(self, *args) -> Table:
        super()._write(*args)
        if not self.has_crashed and any(self.progress().get("batches", {}).values()):
            self.has_crashed = True
            raise ConnectionError("lost the cluster")
        return self


@pytest.fixture
def stream(spark, tmp_path) -> Callable[..., Table]:
    """Return a runner that writes input batches in order, restarting the job per batch and after the injected crash."""

    def run(
        source: str,
        batches: Sequence[list[dict]],
        stream_job: Callable,
        *partition_by: str,
    ) -> Table:
        table = CrashingTable(spark, f"{tmp_path}/table", partition_by)

        def restart_query() -> None:
            stream_df = read_file_stream(
                spark, f"{tmp_path}/inbox", schemas.BY_TABLE[source]
            )
            run_available(stream_job(stream_df, table, f"{tmp_path}/checkpoint"))

        for batch_id, rows in enumerate(batches):
            make_input_df(spark, source, rows).coalesce(2).write.parquet(
                f"{tmp_path}/inbox/{batch_id}"
            )
            if batch_id == 1:
                with pytest.raises(StreamingQueryException, match="lost the cluster"):
                    restart_query()
            restart_query()
        return table

    return run


def test_bronze_ingests_every_row_exactly_once(odd_folder, stream):
    offers = make_edge_case_tables()["raw_offre"]
    bronze_table = stream(
        "raw_offre",
        [offers[0::3], offers[1::3], offers[2::3]],
        streams.append_to_bronze,
    )
    assert_same_rows(
        bronze_table.read(),
        run_sql(
            "select *, date_extraction::date as extraction_day from raw_offre",
            odd_folder,
        ),
    )


def test_deduplication_keeps_first_arrival_per_id(stream):
    batches = [
        [(2, "a"), (1, "a"), (1, "a"), (3, None)],
        [(4, "a"), (5, "b"), (6, "A")],
        [(1, "a"), (7, "b"), (8, "c")],
    ]
    rows = [
        [{"arrival_id": arrival_id, "id": offer_id} for arrival_id, offer_id in batch]
        for batch in batches
    ]
    deduplicated_df = stream("feed_b", rows, streams.pass_first_arrivals).read()
    assert sorted(deduplicated_df.select("arrival_id", "id").collect()) == [
        (1, "a"),
        (5, "b"),
        (6, "A"),
        (8, "c"),
    ]


def test_daily_counts_include_late_arriving_offers(stream):
    def make_offer(
        created_at: str | None, extracted_at: str, salary: int, period: str = "annuel"
    ) -> dict:
        timestamps = {
            "date_created": created_at and parse_utc(created_at),
            "date_extraction": parse_utc(extracted_at),
        }
        return {
            "source": "feed_a",
            "salary_min": salary,
            "salary_period": period,
            **timestamps,
        }

    batches = [
        [
            make_offer("2025-06-01", "2025-06-01", 1, "horaire"),
            make_offer("2025-01-01", "2025-01-02", 10),
        ],
        [
            make_offer("2025-01-01", "2025-01-31", 20),
            make_offer(None, "2025-01-02", 5),
            make_offer("2025-01-03", "2025-01-02", 5),
        ],
        [make_offer("2025-01-01T01:00", "2025-06-30", 60)],
    ]
    counts = records(
        stream("raw_offre", batches, streams.keep_daily_counts).read(), "day"
    )
    assert [list(row.values())[2:] for row in counts] == [
        [3, 2, 1, 30.0],
        [1, 0, 0, None],
    ]


def test_streaming_fact_table_matches_batch_result(spark, odd_folder, stream):
    offers = make_edge_case_tables()["raw_offre"]
    stream_job = partial(
        streams.keep_fact_current, dimensions=Dimensions.from_folder(spark, odd_folder)
    )
    fact_table = stream("raw_offre", [offers[::2], offers[1::2]], stream_job)
    assert_same_rows(
        read_fact(fact_table), run_sql(load_definition("build_offer_fact"), odd_folder)
    )


def test_redelivered_change_requests_are_applied_once(
    spark, odd_folder, tmp_path, stream
):
    requests = sorted(
        make_edge_case_tables()["api_requests"],
        key=lambda row: (row["requested_at"], row["request_id"]),
    )
    rejections_table = Table(spark, f"{tmp_path}/refused")
    stream_job = partial(
        keep_offers_current,
        catalog=load(spark, odd_folder, "offer_catalog"),
        refusals=rejections_table,
    )
    offers_table = stream(
        "api_requests",
        [requests[:100], requests[100:220], requests[220:] + requests[:150]],
        stream_job,
    )
    expected_offers, expected_rejections = replay_requests(make_edge_case_tables())
    assert_same_rows(
        offers_table.read(), make_input_df(spark, "offer_catalog", expected_offers)
    )
    assert sorted(
        rejections_table.read().select("request_id", "reason").collect()
    ) == sorted(expected_rejections.items())


def test_emits_best_match_once_per_candidate(spark, odd_folder, stream):
    vectors = make_edge_case_tables()["text_vectors"]
    stream_job = partial(
        answer_candidates, vectors=load(spark, odd_folder, "text_vectors")
    )
    matches_df = stream(
        "text_vectors", [vectors[::2], vectors[1::2]], stream_job
    ).read()
    ranked_sql = load_definition("ranked_similarities")
    best_match_sql = f"select * exclude rank, similarity >= 0.75 as is_match from ({ranked_sql}) where rank = 1"
    assert_same_rows(matches_df, run_sql(best_match_sql, odd_folder))


def test_follow_inbox_resumes_from_checkpoint(spark, tmp_path):
    offers = make_edge_case_tables()["raw_offre"]
    for total_rows in (10, 20):
        make_input_df(
            spark, "raw_offre", offers[total_rows - 10 : total_rows]
        ).write.parquet(f"{tmp_path}/inbox/raw_offre/{total_rows}")
        assert follow_inbox(spark, str(tmp_path), str(tmp_path)).count() == total_rows


def test_watermark_evicts_expired_state_and_flags_late_offers(spark, tmp_path, stream):
    batches = {
        "2025-07-01": [
            (2, "a", "2025-06-01", "duplicate"),
            (1, "a", "2025-06-01", "new"),
            (1, "a", "2025-06-01", "new"),
            (3, "a", "1969-01-01", "new"),
            (4, "b", "2025-06-20T00:00:00.000999", "new"),
            (5, None, "2025-06-30", "invalid"),
            (6, "c", None, "invalid"),
            (7, "c", "2099-01-01", "invalid"),
        ],
        "2025-07-02": [
            (8, "d", "2025-05-21", "late"),
            (9, "d", "2025-05-21T00:00:00.000001", "new"),
            (10, "a", "2025-06-01", "duplicate"),
            (11, "e", "2025-07-01", "new"),
        ],
        "2025-07-03": [
            (12, "a", "2025-06-01", "late"),
            (13, "b", "2025-06-20T00:00:00.000999", "duplicate"),
        ],
    }
    rows = [
        [
            {
                "arrival_id": n,
                "id": key,
                "date_creation": ts and parse_utc(ts),
                "fetched_at": parse_utc(day),
            }
            for n, key, ts, _ in batch
        ]
        for day, batch in batches.items()
    ]
    arrivals_table = stream("feed_b", rows, pass_recent_offers, "status")
    expected = {
        arrival_id: status
        for batch in batches.values()
        for arrival_id, *_, status in batch
    }
    report_rows = records(
        build_arrival_report(arrivals_table, f"{tmp_path}/checkpoint"), "arrival_id"
    )
    assert [(row["arrival_id"], row["status"]) for row in report_rows] == sorted(
        expected.items()
    )
    assert [row["arrival_id"] for row in report_rows if row["remembered"]] == [4, 11]
    assert arrivals_table.progress()["counts"] == Counter(expected.values())
    assert sorted(
        row.id for row in read_offer_state(spark, f"{tmp_path}/checkpoint").collect()
    ) == ["b", "e"]


def test_consecutive_batches_match_python_reference_with_bounded_state(spark, tmp_path):
    rng, watermark, seen, expected = (
        random.Random(1),
        parse_utc("1900-01-01"),
        set(),
        {},
    )
    for batch_id in range(5):
        fetched_at = parse_utc("2025-01-01") + timedelta(20 * batch_id)
        rows = []
        for arrival_id in range(60 * batch_id, 60 * batch_id + 60):
            key = rng.choice("ab"), fetched_at - timedelta(rng.randrange(0, 70, 5))
            rows.append(
                {
                    "arrival_id": arrival_id,
                    "fetched_at": fetched_at,
                    "id": key[0],
                    "date_creation": key[1],
                }
            )
            expected[arrival_id] = (
                "late" if key[1] <= watermark else "duplicate" if key in seen else "new"
            )
            seen.add(key)
        watermark = max(created_at for _, created_at in seen) - timedelta(30)
        make_input_df(spark, "feed_b", rows).coalesce(1).write.parquet(
            f"{tmp_path}/inbox/feed_b/{batch_id}"
        )
    arrivals_df = follow_inbox(
        spark, str(tmp_path), str(tmp_path), "recent_offers", files_per_batch=1
    )
    assert dict(arrivals_df.select("arrival_id", "status").collect()) == expected
    state = records(
        read_offer_state(spark, f"{tmp_path}/streams/recent_offers/checkpoint"),
        "id",
        "date_creation",
    )
    assert [tuple(row.values()) for row in state] == sorted(
        key for key in seen if key[1] > watermark
    )
    assert len(state) < len(seen) / 3
