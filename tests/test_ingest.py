"""Tests for ingest job outputs, rejected input and restart behaviour."""

import csv
import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from offerloom.ingest import collection, exports, loading, normalize
from offerloom.ingest.semistructured import load_json_records
from offerloom.plans import daily
from offerloom.sources.files import read_csv
from offerloom.sources.inputs import create_local_frame
from offerloom.sources.tables import Table
from tests.support import (
    assert_same_rows,
    read_csv_records,
    make_input_df,
    read_json_records,
    latest,
    records,
    parse_utc,
    write_tables,
)


def test_every_input_record_is_normalised_or_rejected(spark, odd_folder, tmp_path):
    for feed, normalize_feed in (
        ("feed_a", normalize.normalize_feed_a),
        ("feed_b", normalize.normalize_feed_b),
    ):
        offers_df = normalize_feed(spark, odd_folder, str(tmp_path))
        rejected_df = Table(spark, f"{tmp_path}/rejected/{feed}").read()
        raw_df = spark.read.parquet(f"{odd_folder}/{feed}.parquet").distinct()
        assert_same_rows(
            rejected_df.drop("rejection"),
            raw_df.join(offers_df, "arrival_id", "left_anti"),
        )
        assert rejected_df.select("rejection").distinct().count() >= 3


def test_daily_ingest_is_incremental_and_idempotent(spark, odd_folder, tmp_path):
    first_date = date(2025, 7, 1)
    second_date = date(2025, 7, 4)
    for run_date in (second_date, first_date, first_date):
        bronze_df = daily.daily_offer_ingest(spark, odd_folder, str(tmp_path), run_date)
    assert_same_rows(bronze_df, daily.daily_offer_ingest(spark, odd_folder))

    offers = records(bronze_df.filter(bronze_df.run_date == first_date), "source", "id")
    for export in ("runs", "by_source"):
        exported_rows = read_csv_records(latest(spark, tmp_path / export))
        assert sorted(
            (row["source"], row["id"], row["title"]) for row in exported_rows
        ) == [(offer["source"], offer["id"], offer["title"] or "") for offer in offers]
    assert {
        row["source"]
        for row in read_csv_records(
            latest(spark, tmp_path / "by_source") / "run=2025-07-01/feed=feed_a"
        )
    } == {"feed_a"}
    (statistics,) = read_json_records(latest(spark, tmp_path / "statistics"))
    assert (statistics["run_date"], statistics["total"]) == (
        "2025-07-01",
        {"offers": len(offers)},
    )


def test_bronze_is_not_written_when_export_fails(
    spark, odd_folder, tmp_path, monkeypatch
):
    def raise_disk_full(*args):
        raise OSError("disk full")

    monkeypatch.setattr(daily, "export_json", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        daily.daily_offer_ingest(spark, odd_folder, str(tmp_path))
    assert not Table(spark, f"{tmp_path}/bronze/offers").exists()


def test_restarted_feed_a_backfill_writes_each_offer_once(spark, odd_folder, tmp_path):
    backfill = collection.Backfill(spark, f"{tmp_path}/feed_a")
    for periods, expected_steps in ((1, 1), (12, 3), (12, 3)):
        offers_df = collection.collect_feed_a_history(
            spark, odd_folder, str(tmp_path), periods=periods
        )
        assert len(backfill.csv_folders()) == expected_steps
    assert backfill.checkpoint.progress()["total"] == offers_df.count()
    assert_same_rows(
        read_csv(spark, backfill.csv_folders(), offers_df.schema),
        offers_df.replace("", None),
    )


def test_restarted_feed_b_backfill_skips_completed_partitions(
    spark, odd_folder, tmp_path
):
    for periods in (1, 12, 12):
        offers_df = collection.collect_feed_b_history(
            spark, odd_folder, str(tmp_path), periods=periods
        )
    backfill = collection.Backfill(spark, f"{tmp_path}/feed_b")
    assert backfill.checkpoint.read().count() == 4 * 12
    actual = [
        (partition_dir.parent.name, partition_dir.name, int(row["arrival_id"]))
        for csv_dir in backfill.csv_folders()
        for partition_dir in Path(csv_dir).glob("*/period_start=*")
        for row in read_csv_records(partition_dir)
    ]
    expected = [
        (
            f"rome_code={row.rome_code}",
            f"period_start={row.period_start}",
            row.arrival_id,
        )
        for row in offers_df.collect()
    ]
    assert sorted(actual) == sorted(expected)


def test_json_export_matches_csv_export(spark, odd_folder, tmp_path):
    expected = records(
        exports.export_feed_b(spark, odd_folder, str(tmp_path)), "arrival_id"
    )
    json_rows = sorted(
        read_json_records(latest(spark, tmp_path / "feed_b/json")),
        key=lambda row: row["arrival_id"],
    )
    for row in json_rows:
        row.update(
            {
                name: row[name] and parse_utc(row[name].removesuffix("Z"))
                for name in ("date_creation", "date_actualisation")
            }
        )
    assert json_rows == expected


def test_combine_outputs_unions_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,title\n007," two\nlines "\n007,\n')
    (tmp_path / "b.csv").write_text('intitule,id\n"say ""oui""",8\n')
    combined_df = exports.combine_outputs(
        spark, [f"{tmp_path}/a.csv", f"{tmp_path}/b.csv"], f"{tmp_path}/all"
    )
    assert [tuple(row.values()) for row in records(combined_df, "id", "title")] == [
        ("007", None, None),
        ("007", " two\nlines ", None),
        ("8", None, 'say "oui"'),
    ]


def test_file_loads_are_idempotent_and_fail_independently(spark, tmp_path):
    files = {
        "good.csv": 'code,ids\n007,"[1,null]"\n"",\\N\n',
        "short.csv": "code,ids\n1\n",
        "other.xls": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    schema = "code string, ids array<bigint>"
    deliveries = [
        loading.Delivery(f"{tmp_path}/{name}", Path(name).stem, ["raw"], schema)
        for name in [*files, "absent.pq"]
    ]
    deliveries.append(
        loading.Delivery(
            f"{tmp_path}/short.csv", "lenient", ["silver", "gold"], schema, lenient=True
        )
    )

    first_run, second_run = (
        loading.load_deliveries(spark, deliveries, str(tmp_path)) for _ in range(2)
    )
    assert [(result.status, result.rows) for result in first_run] == [
        ("loaded", 2),
        *[("failed", 0)] * 3,
        *[("loaded", 1)] * 2,
    ]
    assert [result.status for result in second_run] == [
        "skipped",
        *["failed"] * 3,
        "skipped",
        "skipped",
    ]
    assert sorted(Table(spark, f"{tmp_path}/raw/good").read().collect()) == [
        ("", None),
        ("007", [1, None]),
    ]
    assert not Table(spark, f"{tmp_path}/raw/short").exists()


def write_gzip_csv(path: Path, rows: list[dict], columns: list[str]) -> None:
    path.parent.mkdir(exist_ok=True)
    with gzip.open(path, "wt", newline="") as file:
        writer = csv.DictWriter(file, columns, lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)


def test_appends_only_latest_delivery_exactly_once(spark, tmp_path):
    bronze_table = Table(spark, f"{tmp_path}/bronze").replace(
        make_input_df(spark, "raw_offre", [{"id_offre": 40, "id_local": "old"}])
    )
    landing_dir = tmp_path / "inbox"
    columns = bronze_table.read().columns[1:]
    with pytest.raises(FileNotFoundError):
        loading.append_latest_delivery(spark, str(landing_dir), bronze_table)

    row = {
        "id_local": "007",
        "title": ' a "b"\r\n\\ ',
        "salary_min": 5,
        "date_created": parse_utc("2025-07-02T01:02:03.000004"),
    }
    write_gzip_csv(landing_dir / "offers_20250702_080000.csv.gz", [row, row], columns)
    write_gzip_csv(
        landing_dir / "offers_20250701_230000.csv.gz",
        [{"id_local": "earlier"}],
        columns,
    )
    assert [
        loading.append_latest_delivery(spark, str(landing_dir), bronze_table)
        for _ in range(2)
    ] == [2, 0]
    expected_df = make_input_df(
        spark,
        "raw_offre",
        [
            {"id_offre": 40, "id_local": "old"},
            {"id_offre": 41, **row},
            {"id_offre": 42, **row},
        ],
    )
    assert_same_rows(bronze_table.read(), expected_df)

    write_gzip_csv(
        landing_dir / "offers_20250703_080000.csv.gz",
        [row, {"salary_min": "beaucoup"}],
        columns,
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        loading.append_latest_delivery(spark, str(landing_dir), bronze_table)
    assert_same_rows(bronze_table.read(), expected_df)


def test_single_gzip_input_is_written_by_multiple_tasks(spark, tmp_path):
    rows = [{"id_local": str(i)} for i in range(200)]
    write_gzip_csv(
        tmp_path / "offers_2025-07-01.csv.gz",
        rows,
        make_input_df(spark, "raw_offre", []).columns[1:],
    )
    unpartitioned_table = Table(spark, f"{tmp_path}/bronze")
    loading.append_latest_delivery(spark, str(tmp_path), unpartitioned_table)
    bronze_df = unpartitioned_table.read()
    assert len(bronze_df.inputFiles()) > 1
    assert sorted(row.id_offre for row in bronze_df.collect()) == list(range(1, 201))


def test_company_ids_are_stable_across_runs(shuffling, odd_folder, tmp_path):
    first_df, second_df = (
        loading.load_companies_and_offers(shuffling, odd_folder, str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(first_df, second_df)
    offers = first_df.collect()
    existing_names = {
        row.nom_entreprise
        for row in shuffling.read.parquet(
            f"{odd_folder}/dim_entreprise.parquet"
        ).collect()
    }
    assert (
        len(offers) == shuffling.read.parquet(f"{odd_folder}/raw_offre.parquet").count()
    )
    pairs = {(offer.company_name, offer.id_entreprise) for offer in offers}
    assert (
        len(pairs)
        == len({name for name, _ in pairs})
        == len({company_id for _, company_id in pairs})
    )
    for offer in offers:
        assert (offer.id_entreprise is None) == (offer.company_name is None)
        assert offer.is_new_company == (
            None
            if offer.company_name is None
            else offer.company_name not in existing_names
        )


def test_json_keys_are_inferred_as_typed_columns(spark, tmp_path):
    payloads = [
        '{"id": 1, "ID": "x", "a.b": true, "pay": 1, "mixed": 1, "deep": {"k": [1]}}',
        "[1]",
    ]
    payloads += ['{"id": 2, "pay": 2.5, "mixed": "un", "a.b": null}']
    payloads_df = create_local_frame(spark, zip(payloads), "payload string")
    table = Table(spark, str(tmp_path))
    load_json_records(payloads_df, table)
    assert [dtype for _, dtype in table.read().dtypes] == [
        "string",
        "boolean",
        "string",
        "bigint",
        "string",
        "double",
    ]
    assert [tuple(row.values()) for row in records(table.read(), "pay")] == [
        ("x", True, '{"k":[1]}', 1, "1", 1.0),
        (None, None, None, 2, "un", 2.5),
    ]
    with pytest.raises(ValueError, match="more than 4 different keys"):
        load_json_records(payloads_df, table, max_columns=4)


def test_wide_json_record_loads_one_column_per_key(spark, tmp_path):
    record = {f"key {i}": i for i in range(1001)}
    table = Table(spark, str(tmp_path))
    load_json_records(
        create_local_frame(spark, [(json.dumps(record),)], "payload string"), table
    )
    assert records(table.read()) == [record]


def test_rejects_payloads_that_escape_json_wrapper(spark, tmp_path):
    valid_payload = '{"id":"1","title":"t"}'
    payloads = [
        valid_payload,
        *(valid_payload + suffix for suffix in ('],"x":[1', "]} ", ",{}]}", ",null")),
    ]
    data_dir = write_tables(
        tmp_path,
        feed_a=[{"arrival_id": n, "payload": text} for n, text in enumerate(payloads)],
    )
    assert [
        row.arrival_id for row in normalize.normalize_feed_a(spark, data_dir).collect()
    ] == [0]


def test_file_load_jobs_populate_warehouse(spark, tmp_path):
    warehouse_dir = f"{tmp_path}/warehouse"
    (tmp_path / "dim_contrat.csv").write_text(
        "entry_id,code,label,detail\n1,\\N,CDI,\\N\n"
    )
    report_df = loading.initialise_warehouse(
        spark, str(tmp_path), warehouse_dir, ["contrat"]
    )
    loaded_df = report_df.filter("status = 'loaded'").select(
        "layer", "table_name", "rows"
    )
    assert sorted(loaded_df.collect()) == [
        ("gold", "dim_contrat", 1),
        ("silver", "dim_contrat", 1),
    ]

    write_gzip_csv(
        tmp_path / "offers_2025-07-01.csv.gz",
        [{"id_local": "a"}],
        make_input_df(spark, "raw_offre", []).columns[1:],
    )
    bronze_df = loading.load_newest_offers(spark, str(tmp_path), warehouse_dir)
    assert bronze_df.select("id_offre", "id_local").collect() == [(1, "a")]
