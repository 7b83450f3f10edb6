"""Test partition overwrites and compare single-day warehouse reloads with a full rebuild."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offerloom.definitions import load_definition
from offerloom.ingest.loading import get_bronze_table
from offerloom.plans import reload
from offerloom.sources import tables
from offerloom.sources.inputs import (
    load,
    load_days,
    create_local_frame,
    get_stored_table,
)
from offerloom.sources.tables import Table
from offerloom.warehouse.fact import Dimensions, load_incremental, read_if_up_to_date
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_input_df,
    latest,
    get_physical_plan,
    run_sql,
    get_parquet_mtimes,
    parse_utc,
    write_tables,
)

RELOAD_DATE = date(2025, 3, 2)
DIMENSIONS = {
    name: make_edge_case_tables()[name] for name in ("dim_lieu", "dim_entreprise")
} | {
    "ref_lists": [
        {"entry_id": n, "list_name": "competence", "label": label}
        for n, label in enumerate(["sql", "c"])
    ]
}


def line(row_id: int, local_id: str, day: int, skill: str = "") -> dict:
    extracted_at = parse_utc(f"2025-03-{day:02}T01:00")
    return {
        "id_offre": row_id,
        "id_local": local_id,
        "date_extraction": extracted_at,
        "description": f"du {skill} ici",
    }


OTHER_DAY_ROWS = [
    line(1, "edited", 1),
    line(2, "falls back", 1, "c"),
    line(3, "overtaken", 3),
    line(4, "apart", 3, "c"),
]
FAULTY_ROWS = [
    line(5, "falls back", 2, "sql c"),
    line(6, "phantom", 2, "sql"),
    *[line(9, "corrected", 2, "c")] * 2,
]
RELOAD_ROWS = [
    line(7, "corrected", 2, "sql"),
    line(10, "edited", 2),
    line(11, "overtaken", 2, "sql"),
    line(12, "new", 2),
]


def days(spark, *rows: tuple):
    return create_local_frame(
        spark,
        [(day and date(2025, 1, day), value) for day, value in rows],
        "day date, value int",
    )


@pytest.fixture
def lake(spark, tmp_path) -> str:
    """Build a warehouse that includes the faulty day's rows and return its path."""
    lake_dir = write_tables(
        tmp_path / "lake", raw_offre=OTHER_DAY_ROWS + FAULTY_ROWS, **DIMENSIONS
    )
    load_incremental(
        lake_dir,
        get_bronze_table(spark, lake_dir, lake_dir),
        Dimensions.from_folder(spark, lake_dir),
    )
    return lake_dir


def assert_built_from(spark, lake_dir: str, raw_rows: list[dict]) -> None:
    reference_dir = write_tables(
        Path(lake_dir).parent / "sound", raw_offre=raw_rows, **DIMENSIONS
    )
    fact_df, links_df = read_if_up_to_date(spark, lake_dir)
    assert_same_rows(
        load(spark, lake_dir, "raw_offre"), make_input_df(spark, "raw_offre", raw_rows)
    )
    assert_same_rows(
        fact_df.drop("recency"),
        run_sql(load_definition("build_offer_fact"), reference_dir),
    )
    assert_same_rows(
        links_df, run_sql(load_definition("link_offer_skills"), reference_dir)
    )


def test_overwrites_only_incoming_or_explicitly_listed_partitions(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), ["day"]).overwrite_partitions(
        days(spark, (1, 1), (2, 2), (3, 3), (None, 4))
    )
    snapshot_df = table.append(days(spark, (2, 5))).read()
    table.overwrite_partitions(days(spark, (2, 6), (None, 7)), also=[date(2025, 1, 3)])
    assert_same_rows(
        Table(spark, str(tmp_path)).read(), days(spark, (1, 1), (2, 6), (None, 7))
    )
    assert table.obsolete_folders() == [f"{tmp_path}/stored_version=2"]
    assert snapshot_df.count() == 5

    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 2)
    table.overwrite_partitions(days(spark), also=[date(2025, 1, 2)]).append(
        days(spark, (3, 8))
    )
    assert_same_rows(table.read(), days(spark, (1, 1), (3, 8), (None, 7)))


def test_failed_or_incompatible_write_leaves_table_unchanged(spark, tmp_path):
    df = days(spark, (1, 1), (2, 2))
    table = Table(spark, str(tmp_path), ["day"]).replace(df)
    with pytest.raises(PySparkException, match="lost the disk"):
        table.overwrite_partitions(
            table.read().withColumn(
                "value", F.expr("int(raise_error('lost the disk'))")
            )
        )
    with pytest.raises(ValueError, match="doesn't fit"):
        table.overwrite_partitions(df.drop("value"))
    with pytest.raises(ValueError, match="is partitioned by"):
        Table(spark, str(tmp_path)).append(df)
    assert_same_rows(table.read(), df)


def test_day_reload_matches_full_rebuild_from_corrected_data(spark, lake, tmp_path):
    make_input_df(spark, "raw_offre", RELOAD_ROWS).write.parquet(
        f"{tmp_path}/delivery.parquet"
    )
    mtimes_before = get_parquet_mtimes(Path(lake, "bronze"))
    audit_df = reload.reload_offer_day(
        spark, lake, RELOAD_DATE, f"{tmp_path}/delivery.parquet"
    )
    assert sorted(
        audit_df.select("id_offre", "rewritten", "was_current", "is_current").collect()
    ) == [
        (1, False, True, False),
        (2, False, False, True),
        (7, True, False, True),
        (10, True, False, True),
        (11, True, False, False),
        (12, True, False, True),
    ]
    assert_built_from(spark, lake, OTHER_DAY_ROWS + RELOAD_ROWS)
    changed_files = (
        mtimes_before.items() ^ get_parquet_mtimes(Path(lake, "bronze")).items()
    )
    assert {path.parent.name for path, _ in changed_files} == {
        f"extraction_day={RELOAD_DATE}"
    }
    merged_df = spark.read.parquet(
        str(latest(spark, Path(lake, "gold/build_offer_fact")))
    )
    assert sorted(row.id_local for row in merged_df.collect()) == [
        "corrected",
        "edited",
        "falls back",
        "new",
        "phantom",
    ]
    assert get_stored_table(spark, lake, "raw_offre").progress() == {"last_id": 12}

    (filters,) = (
        text
        for text in get_physical_plan(load_days(spark, lake, RELOAD_DATE)).splitlines()
        if "PartitionFilters" in text
    )
    assert "extraction_day" in filters and f"= {RELOAD_DATE}" in filters

    reload.reload_offer_day(spark, lake, RELOAD_DATE, f"{tmp_path}/delivery.parquet")
    assert_built_from(spark, lake, OTHER_DAY_ROWS + RELOAD_ROWS)


def test_reload_rejects_invalid_batches_and_completes_interrupted_delete(
    shuffling, lake, monkeypatch
):
    dimensions = Dimensions.from_folder(shuffling, lake)
    mtimes_before = get_parquet_mtimes(Path(lake))

    def run_reload(*rows: dict) -> None:
        reload.reload_day(
            lake, RELOAD_DATE, make_input_df(shuffling, "raw_offre", rows), dimensions
        )

    with pytest.raises(ValueError, match="1 of the delivery's 5 lines"):
        run_reload(*RELOAD_ROWS, line(13, "stray", 3))
    with pytest.raises(ValueError, match="of its own"):
        run_reload(*FAULTY_ROWS)
    assert get_parquet_mtimes(Path(lake)) == mtimes_before

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(reload, "resolved", lambda *_: 1 / 0)
        run_reload()
    run_reload()
    assert_built_from(shuffling, lake, OTHER_DAY_ROWS)
