"""Test search, pagination and updates for the published offer catalog."""

from decimal import Decimal
from random import Random

import pyarrow.parquet as pq
import pytest

from offerloom.serving import replay
from offerloom.serving.changes import apply_offer_changes
from offerloom.serving.ledger import Backlog
from offerloom.serving.nearby import offers_near_candidates
from offerloom.serving.paging import browse_list, get_page_after
from offerloom.serving.replay import replay_request_log
from offerloom.serving.search import answer_searches, filter_offers_by_facets
from offerloom.sources.inputs import load, get_stored_table
from offerloom.sources.tables import Table
from tests.odd_rows import make_edge_case_tables
from tests.replay import replay_responses, replay_requests
from tests.support import (
    assert_same_rows,
    make_input_df,
    records,
    get_sample_dir,
    traffic,
    parse_utc,
    write_tables,
)


def test_batch_changes_match_sequential_replay(spark, odd_folder, tmp_path):
    offers, rejections = replay_requests(make_edge_case_tables())
    assert_same_rows(
        apply_offer_changes(spark, odd_folder, str(tmp_path)),
        make_input_df(spark, "offer_catalog", offers),
    )
    rejected_df = (
        Table(spark, f"{tmp_path}/refused_changes")
        .read()
        .select("request_id", "reason")
    )
    assert sorted(rejected_df.collect()) == sorted(rejections.items())


@pytest.mark.parametrize(
    ("facets", "found"),
    [
        ({"terms": ["%"]}, [1]),
        ({"terms": ["a_b", "L'ÉTÉ"]}, [2]),
        ({"terms": ["' or 1=1 --"]}, []),
        ({"terms": [""], "contrat": [None]}, [1, 2]),
        ({"terms": [""], "contrat": ["cd"]}, [2]),
        ({"contrat": ["cd"]}, []),
    ],
)
def test_search_values_are_treated_as_literals(spark, facets, found):
    offers = [
        {"id": 1, "title": "100% axb"},
        {"id": 2, "description": "Pour l'été", "type_contrat": "CDD"},
        {"id": 3},
    ]
    assert (
        sorted(
            row.id
            for row in filter_offers_by_facets(
                make_input_df(spark, "offer_catalog", offers), facets
            ).collect()
        )
        == found
    )


def test_keyset_pagination_returns_all_rows_in_order(spark, odd_folder):
    catalog_df = load(spark, odd_folder, "offer_catalog")
    seen_ids = []
    while page := get_page_after(
        catalog_df, "id", seen_ids[-1] if seen_ids else None, 25
    ).collect():
        seen_ids += [row.id for row in page]
    assert seen_ids == sorted(row.id for row in catalog_df.collect())


def test_browse_list_handles_last_and_out_of_range_pages(spark, odd_folder):
    last_page_df = browse_list(spark, odd_folder, "lieu", 3, 4).select(
        "id_lieu", "total", "pages", "has_next", "has_prev"
    )
    assert last_page_df.collect() == [(9, 9, 3, False, True)]
    assert browse_list(spark, odd_folder, "dim_teletravail", 2).isEmpty()
    with pytest.raises(ValueError, match="numbered from 1"):
        browse_list(spark, odd_folder, page=0)


def test_unpaginated_list_is_sorted_by_id(spark, odd_folder):
    assert [
        row.id_lieu for row in browse_list(spark, odd_folder, "lieu", None).collect()
    ] == list(range(1, 10))


@pytest.mark.parametrize("data", ["odd", "sample"])
def test_log_replay_matches_sequential_processing(
    shuffling, spark, odd_folder, tmp_path, data
):
    session, input_dir = (
        (shuffling, odd_folder) if data == "odd" else (spark, get_sample_dir("sf0.01"))
    )
    tables = {
        name: pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()
        for name in ("offer_catalog", "api_requests")
    }
    expected, offers = replay_responses(tables)
    rows = records(replay_request_log(session, input_dir, str(tmp_path)).drop("verb"))
    assert len(rows) == len(expected)
    assert {
        row.pop("request_id"): {
            name: value for name, value in row.items() if value is not None
        }
        for row in rows
    } == expected
    assert_same_rows(
        load(spark, str(tmp_path), "offer_catalog"),
        make_input_df(spark, "offer_catalog", offers),
    )


def test_replay_driver_result_size_does_not_scale_with_catalog(spark):
    empty_df = make_input_df(spark, "offer_catalog", [])
    request = {
        "request_id": 1,
        "requested_at": parse_utc("2025-07-01"),
        "verb": "GET",
        "id_local": "7",
    }

    def measure_driver_bytes(num_offers: int) -> int:
        offers_df = spark.range(num_offers).selectExpr(
            "id", "string(id) as id_local", "'Foreur' as title"
        )
        catalog_df = empty_df.unionByName(offers_df, allowMissingColumns=True)
        with traffic(spark) as metrics:
            (response,) = replay.replayed(
                catalog_df, make_input_df(spark, "api_requests", [request])
            ).answers.collect()
        assert (response.id, response.title) == (7, "Foreur")
        return metrics["to_driver"]

    assert measure_driver_bytes(80_000) - measure_driver_bytes(1_000) < 1_500_000


def make_request_log(requests: list[dict]) -> list[dict]:
    """Build a request log with sequential IDs in the given order."""
    return [
        {"request_id": n, "requested_at": parse_utc("2025-07-01"), **request}
        for n, request in enumerate(requests)
    ]


def search(term: str, page: int, page_size: int) -> dict:
    """Build a search request for one page of offers matching a term."""
    return {
        "verb": "SEARCH",
        "criteria": {"terms": [term]},
        "page": page,
        "page_size": page_size,
    }


def test_replay_shuffles_unchanged_offer_text_only_once(spark, tmp_path):
    rng = Random(1)
    offers = [
        {"id": n, "description": rng.randbytes(2_000).hex()} for n in range(1, 501)
    ]
    requests = make_request_log(
        [{"verb": "PATCH", "offer_id": 1, "body": {"title": "Foreur"}}]
    )
    input_dir = write_tables(tmp_path, offer_catalog=offers, api_requests=requests)
    with traffic(spark) as metrics:
        assert [
            row.title for row in replay_request_log(spark, input_dir).collect()
        ] == ["Foreur"]
    assert metrics["shuffled"] < 1.5 * sum(
        len(offer["description"]) for offer in offers
    )


def test_replay_pagination_is_exact_across_blocks_with_frequently_updated_offer(
    shuffling,
):
    rng, job_titles = Random(2), ["foreur", "soudeur"]
    titles_by_id = {(n - 50) * 10**9: job_titles[n % 9 == 0] for n in range(18_000)}
    catalog_df = make_input_df(
        shuffling,
        "offer_catalog",
        [{"id": offer_id, "title": title} for offer_id, title in titles_by_id.items()],
    )
    ids = list(titles_by_id)
    requests = []
    expected = {}
    for request_id in range(1_500):
        target_id, job_title = (
            0 if request_id % 2 else rng.choice(ids[:3_000])
        ), rng.choice(job_titles)
        if request_id % 10 == 0:
            page = rng.choice([1, 2, 19, 160, 400])
            page_size = rng.choice([7, 100])
            matching_ids = [
                offer_id
                for offer_id, title in titles_by_id.items()
                if title == job_title
            ]
            requests.append(search(job_title, page, page_size))
            expected[request_id] = (
                len(matching_ids),
                matching_ids[(page - 1) * page_size : page * page_size],
            )
        elif target_id and request_id % 4 == 0:
            requests.append({"verb": "DELETE", "offer_id": target_id})
            titles_by_id.pop(target_id, None)
        else:
            requests.append(
                {"verb": "PATCH", "offer_id": target_id, "body": {"title": job_title}}
            )
            titles_by_id |= {target_id: job_title} if target_id in titles_by_id else {}
    responses_df = replay.replayed(
        catalog_df, make_input_df(shuffling, "api_requests", make_request_log(requests))
    ).answers
    assert {
        row.request_id: (row.total, row.offer_ids)
        for row in responses_df.collect()
        if row.verb == "SEARCH"
    } == expected


def test_replay_counts_and_preserves_offers_with_duplicate_or_null_ids(spark, tmp_path):
    offers = [
        *({"id": offer_id, "title": "Foreur"} for offer_id in (None, 1, 1, 2, 3)),
        {"id": 4},
    ]
    searches = [
        search("foreur", 1, 2),
        search("foreur", 2, 2),
        search("foreur", 1, 10),
        search("soudeur", 1, 10),
    ]
    requests = make_request_log(
        [*searches, {"verb": "DELETE", "offer_id": 2}, {"verb": "DELETE"}, searches[1]]
    )
    input_dir = write_tables(tmp_path, offer_catalog=offers, api_requests=requests)
    responses = records(
        replay_request_log(spark, input_dir, f"{input_dir}/out").filter(
            "verb = 'SEARCH'"
        ),
        "request_id",
    )
    expected = [(5, [1]), (5, [1, 2]), (5, [1, 2, 3]), (0, []), (4, [1, 3])]
    assert [(row["total"], row["offer_ids"]) for row in responses] == expected
    assert [
        row["id"]
        for row in records(load(spark, f"{input_dir}/out", "offer_catalog"), "id")
    ] == [None, 1, 1, 3, 4]


def test_apply_offer_changes_is_idempotent(spark, tmp_path):
    lake_dir = write_tables(tmp_path, **make_edge_case_tables())
    assert_same_rows(
        *(apply_offer_changes(spark, lake_dir, lake_dir) for _ in range(2))
    )


def test_search_handles_term_matching_all_offers(shuffling):
    offers = [
        {"id": n, "title": "Poste", "type_contrat": "CDD" if n % 100 == 0 else "CDI"}
        for n in range(1, 501)
    ]
    searches = [
        ({}, 50),
        ({"contrat": ["cdd"]}, 1),
        ({"contrat": ["cdd", "cd"]}, 2),
        ({"contrat": ["stage"]}, 1),
    ]
    requests = [
        {
            "request_id": n,
            "verb": "SEARCH",
            "criteria": {"terms": ["poste"], **facets},
            "page": page,
            "page_size": 3,
        }
        for n, (facets, page) in enumerate(searches)
    ]
    responses_df = answer_searches(
        make_input_df(shuffling, "offer_catalog", offers),
        make_input_df(shuffling, "api_requests", requests),
    )
    assert [
        (row["total"], row["offer_ids"]) for row in records(responses_df, "request_id")
    ] == [
        (500, [148, 149, 150]),
        (5, [100, 200, 300]),
        (500, [4, 5, 6]),
        (0, []),
    ]


def test_offer_near_multiple_preferred_locations_is_counted_once(spark, tmp_path):
    # 200 locations along a meridian from 45° north, 111 metres apart; 0.1 degrees of latitude is 11.1 km.
    places = [
        {"id_lieu": n, "latitude": 45 + Decimal(n) / 1000, "longitude": Decimal(1)}
        for n in range(200)
    ]
    latitudes = [44.95, 45.05, 45.05, 45.25, 46.0]
    offers = [
        {"id": n, "latitude": latitude, "longitude": 1.0}
        for n, latitude in enumerate(latitudes)
    ]
    preferences = [[0], [0, 1, 100], [0, 199], list(range(200)), []]
    candidates = [
        {"id_candidat": index, "id_lieu": place_ids}
        for index, place_ids in enumerate(preferences)
    ]
    input_dir = write_tables(
        tmp_path, dim_lieu=places, offer_catalog=offers, raw_candidat=candidates
    )
    rows = records(offers_near_candidates(spark, input_dir), "id_candidat")
    assert [row["offers"] for row in rows] == [3, 3, 4, 4, 0]
    assert (rows[3]["nearest_id"], rows[3]["distance_km"]) == (1, 0)


@pytest.mark.parametrize("run", [apply_offer_changes, replay_request_log])
def test_late_requests_are_applied_unless_they_overwrite_newer_update(
    shuffling, tmp_path, run
):
    def make_request(
        request_id: int, hour: int, verb: str, offer_id: int, **body
    ) -> dict:
        timestamp = parse_utc(f"2025-07-01T{hour:02}:00")
        return {
            "request_id": request_id,
            "requested_at": timestamp,
            "verb": verb,
            "offer_id": offer_id,
            "body": body or None,
        }

    offers = [{"id": offer_id, "title": "first"} for offer_id in range(1, 6)]
    requests = [
        make_request(1, 10, "PATCH", 1, title="newer"),
        make_request(2, 11, "PATCH", 2, title="newer"),
    ]
    requests.append(make_request(3, 12, "PUT", 3, title="incomplete"))
    lake_dir = write_tables(tmp_path, offer_catalog=offers, api_requests=requests)
    run(shuffling, lake_dir, lake_dir)
    files_before = set(load(shuffling, lake_dir, "offer_catalog").inputFiles())

    late_requests = [
        make_request(4, 9, "DELETE", 1),
        *(
            make_request(3 + offer_id, 9, "PATCH", offer_id, title="late")
            for offer_id in (2, 3)
        ),
    ]
    write_tables(
        tmp_path,
        offer_catalog=offers,
        api_requests=[*requests, *late_requests, *late_requests],
    )
    result_df = run(shuffling, lake_dir, lake_dir)
    catalog_df = load(shuffling, lake_dir, "offer_catalog")
    assert dict(catalog_df.select("id", "title").collect()) == {
        2: "newer",
        3: "late",
        4: "first",
        5: "first",
    }
    assert files_before < set(catalog_df.inputFiles())
    if run is replay_request_log:
        assert sorted(result_df.select("request_id", "status").collect()) == [
            (4, "ok"),
            (5, "late"),
            (6, "ok"),
        ]
    else:
        rejected_df = Table(shuffling, f"{lake_dir}/refused_changes").read()
        assert sorted(rejected_df.select("request_id", "reason").collect()) == [
            (3, "invalid"),
            (5, "late"),
        ]


def test_requests_are_marked_processed_only_after_offers_are_written(
    spark, odd_folder, tmp_path, monkeypatch
):
    tables = make_edge_case_tables()
    requests = sorted(
        tables["api_requests"], key=lambda row: (row["requested_at"], row["request_id"])
    )
    lake_dir = write_tables(
        tmp_path, offer_catalog=tables["offer_catalog"], api_requests=requests[:1]
    )
    apply_offer_changes(spark, lake_dir, lake_dir)
    write_tables(tmp_path, api_requests=requests)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Backlog, "store", lambda *_: 1 / 0)
        apply_offer_changes(spark, lake_dir, lake_dir)
    expected_df = apply_offer_changes(spark, odd_folder)
    assert_same_rows(apply_offer_changes(spark, lake_dir, lake_dir), expected_df)

    copy_dir = write_tables(tmp_path / "copy", api_requests=requests)
    apply_offer_changes(spark, lake_dir, copy_dir)
    assert_same_rows(apply_offer_changes(spark, copy_dir, copy_dir), expected_df)


@pytest.mark.parametrize(
    ("latitude", "is_rewritten"), [(45.5, False), (45.123456789, True)]
)
def test_stored_decimal_coordinates_are_widened_only_when_required(
    spark, tmp_path, latitude, is_rewritten
):
    patch_request = {
        "request_id": 1,
        "requested_at": parse_utc("2025-07-01"),
        "verb": "PATCH",
        "offer_id": 1,
    }
    lake_dir = write_tables(
        tmp_path, api_requests=[{**patch_request, "body": {"latitude": latitude}}]
    )
    offers_df = make_input_df(
        spark, "offer_catalog", [{"id": 1}, {"id": 2, "latitude": 1.25}]
    )
    table = get_stored_table(spark, lake_dir, "offer_catalog")
    table.replace(
        offers_df.withColumn("latitude", offers_df.latitude.cast("decimal(9, 6)"))
    )
    assert dict(
        apply_offer_changes(spark, lake_dir, lake_dir)
        .select("id", "latitude")
        .collect()
    ) == {1: latitude, 2: 1.25}
    assert bool(table.obsolete_folders()) == is_rewritten
