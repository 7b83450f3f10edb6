"""Tests for warehouse table storage, rebuilds and exports."""

import json
from datetime import date

import pytest

from offerloom.analytics.trends import market_trends_by_domain
from offerloom.definitions import load_definition
from offerloom.ingest.loading import LIST_NAMES, NULL_TOKEN, initialise_warehouse
from offerloom.plans.daily import daily_warehouse_refresh
from offerloom.plans.warehouse import (
    MODELS,
    BuildFailed,
    Model,
    build_models,
    one_big_table,
    warehouse_build,
)
from offerloom.serving.changes import apply_offer_changes
from offerloom.serving.lookups import lookup_dimensions, lookup_offers
from offerloom.serving.search import search_offers
from offerloom.session import checkpoint_frame
from offerloom.sources.files import write_csv
from offerloom.sources.inputs import entries, load
from offerloom.sources.tables import Table
from offerloom.warehouse import nomenclature
from offerloom.warehouse.fact import DIMENSION_KEYS, build_offer_fact, link_offer_skills
from tests.odd_rows import EXTRACTION_TIMESTAMPS, make_edge_case_tables
from tests.support import (
    assert_same_rows,
    read_csv_records,
    make_input_df,
    latest,
    records,
    run_sql,
    traffic,
    parse_utc,
    write_tables,
)

EXTRACTION_DATES = [timestamp.date() for timestamp in EXTRACTION_TIMESTAMPS]


def test_incremental_runs_load_only_requested_dates_in_any_order(
    spark, odd_folder, tmp_path
):
    fact_df = build_offer_fact(
        spark, odd_folder, str(tmp_path), runs=[date(2025, 4, 1)]
    )
    expected_ids = run_sql(
        "select distinct id_local from raw_offre where date_extraction::date = '2025-04-01'",
        odd_folder,
    )
    assert_same_rows(fact_df.select("id_local"), expected_ids)
    fact_df = build_offer_fact(
        spark,
        odd_folder,
        str(tmp_path),
        runs=[[*EXTRACTION_DATES[:3], EXTRACTION_DATES[4]]],
    )
    assert_same_rows(fact_df, run_sql(load_definition("build_offer_fact"), odd_folder))


def test_skill_link_upserts_are_idempotent(spark, odd_folder):
    links_df = link_offer_skills(
        spark,
        odd_folder,
        runs=[EXTRACTION_DATES[2:], EXTRACTION_DATES[:3], EXTRACTION_DATES[0]],
    )
    assert_same_rows(
        links_df, run_sql(load_definition("link_offer_skills"), odd_folder)
    )


def test_stored_models_match_sql_definitions_after_rebuild(spark, odd_folder, tmp_path):
    for _ in range(2):
        warehouse_build(spark, odd_folder, str(tmp_path))
    for model in MODELS:
        stored_df = Table(spark, f"{tmp_path}/{model.layer}/{model.name}").read()
        assert_same_rows(
            stored_df.drop("recency"), run_sql(load_definition(model.name), odd_folder)
        )


def test_fact_model_shuffles_descriptions_once(shuffling):
    description_expr = "array_join(transform(sequence(1, 16), part -> sha2(id || '-' || part, 512)), '') as description"
    timestamp_exprs = (
        f"timestamp_seconds(0) as {name}"
        for name in ("date_extraction", "date_created")
    )
    offers_df = shuffling.range(1000).selectExpr(
        "id as id_offre",
        "string(id % 999) id_local",
        "'' title",
        description_expr,
        *timestamp_exprs,
    )
    offers_df = checkpoint_frame(offers_df)
    matches_df = shuffling.range(1000).selectExpr(
        "id as id_offre", *(f"id as {key}" for key in DIMENSION_KEYS)
    )
    (model,) = (model for model in MODELS if model.name == "build_offer_fact")
    with traffic(shuffling) as metrics:
        fact_rows = model.build(offers_df, matches_df).collect()
    assert sorted((row.id_offre, row.id_lieu) for row in fact_rows) == [
        (i, i) for i in range(1, 1000)
    ]
    assert metrics["shuffled"] < 1.5 * sum(len(row.description) for row in fact_rows)


def test_end_to_end_from_feeds_to_search_in_single_folder(spark, tmp_path):
    tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name not in ("raw_offre", "offer_catalog")
    }
    lake = str(tmp_path)
    for name, rows in tables.items():
        make_input_df(spark, name, rows).coalesce(1).write.parquet(
            f"{lake}/{name}.parquet"
        )
    daily_warehouse_refresh(spark, lake, lake, date(2025, 7, 1))
    fact_df = daily_warehouse_refresh(spark, lake, lake)

    raw_offers = records(load(spark, lake, "raw_offre"), "id_offre")
    input_folder = write_tables(tmp_path / "delivered", **tables, raw_offre=raw_offers)
    expected_offers = run_sql(load_definition("daily_offer_ingest"), input_folder)
    assert [offer["id_offre"] for offer in raw_offers] == list(
        range(1, expected_offers.num_rows + 1)
    )
    assert_same_rows(
        fact_df, run_sql(load_definition("build_offer_fact"), input_folder)
    )

    published_df = one_big_table(spark, lake, lake)
    assert (
        len(read_csv_records(latest(spark, tmp_path / "exports/one_big_table")))
        == fact_df.count()
    )
    results_df = search_offers(spark, lake, ["TÉLÉTRAVAIL"], (), (), location=None)
    assert (
        results_df.count()
        == published_df.filter("description like '%télétravail%'").count()
        > 0
    )


def test_queries_reflect_initial_load_history_refresh_and_api_update(
    spark, odd_folder, tmp_path
):
    lake = f"{tmp_path}/lake"
    inbox = f"{tmp_path}/inbox"
    reference_dfs = {
        f"dim_{name}": entries(load(spark, odd_folder, "ref_lists"), name)
        for name in LIST_NAMES
    }
    table_names = ("raw_candidat", "raw_softskill", "rome_tree", "dim_lieu")
    source_dfs = {name: load(spark, odd_folder, name) for name in table_names}
    for name, df in (reference_dfs | source_dfs).items():
        write_csv(df, f"{inbox}/{name}.csv", null=NULL_TOKEN)
    load(spark, odd_folder, "dim_entreprise").write.parquet(
        f"{inbox}/dim_entreprise.parquet"
    )
    assert {
        row.status for row in initialise_warehouse(spark, inbox, lake).collect()
    } == {"loaded"}

    def append_rows(table: str, *rows: dict) -> None:
        make_input_df(spark, table, rows).write.parquet(
            f"{lake}/{table}.parquet", mode="append"
        )

    historical_offer = {
        "id_offre": 7,
        "id_local": "old",
        "title": "Foreur",
        "sector": "forage",
        "date_created": parse_utc("2025-05-02"),
    }
    append_rows(
        "raw_offre", {**historical_offer, "date_extraction": parse_utc("2025-05-03")}
    )
    append_rows("feed_b")
    for arrival_id, title in enumerate(["Relieur", "Relieur d'art"]):
        payload = json.dumps(
            {"id": "new", "title": title, "contract_type": "permanent"}
        )
        append_rows(
            "feed_a",
            {
                "arrival_id": arrival_id,
                "fetched_at": parse_utc("2025-07-01T08:00"),
                "payload": payload,
            },
        )
        daily_warehouse_refresh(spark, lake, lake, date(2025, 7, 1))
    published_df = one_big_table(spark, lake, lake).select(
        "id", "id_local", "title", "type_contrat"
    )
    assert sorted(published_df.collect()) == [
        (1, "new", "Relieur d'art", "CDI"),
        (2, "old", "Foreur", None),
    ]
    assert market_trends_by_domain(spark, lake).select("month", "offers").collect() == [
        (date(2025, 5, 1), 1)
    ]

    request = {"requested_at": parse_utc("2025-07-02"), "offer_id": 2}
    append_rows(
        "api_requests",
        {
            **request,
            "request_id": 1,
            "verb": "PATCH",
            "body": {"title": "Foreur et relieur"},
        },
    )
    append_rows("api_requests", {**request, "request_id": 2, "verb": "GET"})
    apply_offer_changes(spark, lake, lake)
    assert lookup_offers(spark, lake).first().title == "Foreur et relieur"
    assert search_offers(spark, lake, ["relieur"], (), (), location=None).count() == 2
    results_df = lookup_dimensions(
        spark, lake, [("lieu", 1), ("lieu", 999), ("contrat", 1), ("romecode", 1)]
    )
    assert sorted(row[:2] for row in results_df.collect() if row.found) == [
        ("contrat", 1),
        ("lieu", 1),
    ]


def test_model_is_skipped_when_upstream_model_fails(spark, tmp_path):
    models = [
        Model("after_broken", "gold", ["broken"], lambda df: df),
        Model("after_sound", "gold", ["sound"], lambda df: df),
        Model("broken", "silver", ["source"], lambda df: df.select("no_such_column")),
        Model("sound", "silver", ["source"], lambda df: df),
    ]
    with pytest.raises(BuildFailed) as exc_info:
        build_models(spark, {"source": spark.range(2)}, str(tmp_path), models)
    assert (list(exc_info.value.failed), exc_info.value.skipped) == (
        ["broken"],
        ["after_broken"],
    )
    assert [
        Table(spark, f"{tmp_path}/{model.layer}/{model.name}").exists()
        for model in models
    ] == [
        False,
        True,
        False,
        True,
    ]


def test_job_codes_are_exported_with_consecutive_ids(spark, odd_folder, tmp_path):
    titles = nomenclature.build_job_titles(spark, odd_folder, str(tmp_path)).collect()
    assert {title.libelle_search for title in titles} == {
        "Monteur en cycles / motos",
        "Foreur",
    }
    codes = sorted(
        (int(row["id_rome"]), row["code_rome"])
        for row in read_csv_records(latest(spark, tmp_path / "dim_romecode"))
    )
    assert codes == list(enumerate(sorted({title.code_rome for title in titles}), 1))
