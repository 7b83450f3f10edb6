"""Tests for table storage, exports and file I/O."""

import re
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from offerloom.session import (
    run_concurrently,
    measured,
    resolve_output_folder,
    passing_stages,
    get_shared_root,
)
from offerloom.sources import tables
from offerloom.sources.files import (
    RowCountMismatch,
    export_csv,
    read_csv,
    read_file,
    write_csv,
)
from offerloom.sources.inputs import create_local_frame
from offerloom.sources.outputs import VersionedOutput
from offerloom.sources.tables import Table
from tests.support import assert_same_rows, parse_utc


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table")).replace(
        create_local_frame(spark, [(1, "a"), (2, "b")], "id int, name string")
    )


def batch(table, *rows, schema="id int, name string"):
    return create_local_frame(table.spark, rows, schema)


def content(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()), key=lambda row: row[0])


def test_writes_apply_in_order_and_earlier_snapshots_stay_valid(table):
    snapshot_df = table.read()
    table.append(batch(table, (3, "c")))
    table.upsert(batch(table, (2, None), (4, "d")), ["id"])
    table.upsert(batch(table, (4, "e")), ["id"], deleted=batch(table, (1, "a")))
    table.append_new(batch(table, (3, "ignored"), (5, "f")), ["id"])
    assert content(table) == [(2, None), (3, "c"), (4, "e"), (5, "f")]
    assert sorted(snapshot_df.collect()) == [(1, "a"), (2, "b")]


def test_failed_upsert_leaves_rows_and_progress_unchanged(table):
    table.append(batch(table), {"step": 1})
    failing_df = table.spark.range(5).selectExpr(
        "int(id) as id", "if(id = 4, string(raise_error('lost')), 'x') as name"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(failing_df, ["id"], progress={"step": 2})
    assert (content(table), table.progress()) == ([(1, "a"), (2, "b")], {"step": 1})
    assert content(table.upsert(batch(table, (1, "z")), ["id"])) == [(1, "z"), (2, "b")]


def test_repeated_upserts_trigger_compaction(table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 2)
    table.upsert(batch(table, (1, "x")), ["id"])
    assert table.obsolete_folders() == []
    table.upsert(batch(table, (3, "y")), ["id"], progress={"step": 2})
    assert len(table.obsolete_folders()) == 3
    assert (content(table), table.progress()) == (
        [(1, "x"), (2, "b"), (3, "y")],
        {"step": 2},
    )


def list_active_folders(table) -> set[str]:
    return {path.name for path in Path(table.path).iterdir()} - {
        Path(path).name for path in table.obsolete_folders()
    }


def test_active_folder_count_stays_bounded_across_appends(table):
    for row_id in range(3, 53):
        table.append(batch(table, (row_id, "x")), {"step": row_id})
    assert len(list_active_folders(table)) <= tables.MAX_LIVE_FOLDERS
    assert ([row[0] for row in content(table)], table.progress()) == (
        list(range(1, 53)),
        {"step": 52},
    )


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 2)
    large_df = spark.range(9999).selectExpr("int(id) as id", "md5(string(id)) as name")
    table = Table(spark, str(tmp_path)).replace(large_df)
    table.upsert(batch(table, (1, "x")), ["id"], deleted=batch(table, (0, None)))
    table.upsert(batch(table, (1, "y")), ["id"]).upsert(batch(table, (2, "z")), ["id"])
    assert list_active_folders(table) == {"stored_version=1", "stored_version=6"}
    assert content(table)[:2] == [(1, "y"), (2, "z")]


@pytest.mark.parametrize(
    ("threshold", "is_filtered_in_place"), [("20k", True), ("-1", False)]
)
def test_only_small_batches_use_broadcast_semi_join(
    spark, tmp_path, capsys, threshold, is_filtered_in_place
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    large_df = session.range(50_000).selectExpr(
        "int(id) as id", "md5(string(id)) as name"
    )
    table = Table(session, str(tmp_path)).replace(large_df)
    table.append = lambda df: df
    new_rows_df = table.append_new(batch(table, (7, "stored"), (-1, "new")), ["id"])
    new_rows_df.explain()
    assert (
        bool(re.search("BroadcastHashJoin .* LeftSemi", capsys.readouterr().out))
        == is_filtered_in_place
    )
    assert new_rows_df.collect() == [(-1, "new")]


def test_cleanup_removes_only_temporary_staged_data(spark):
    persistent_df = measured(spark.range(3))
    with passing_stages(spark):
        (temporary_df,) = run_concurrently(spark, [lambda: measured(spark.range(2))])
    assert persistent_df.count() == 3
    assert not Path(temporary_df.inputFiles()[0].removeprefix("file:")).exists()


def test_schema_evolution_adds_new_columns_and_preserves_omitted_values(table):
    table.upsert(
        batch(table, (2, 20), (3, 30), schema="id int, pay int"),
        ["id"],
        "append_new_columns",
    )
    assert content(table) == [(1, "a", None), (2, "b", 20), (3, None, 30)]


def test_re_adding_dropped_column_does_not_restore_old_values(table):
    table.upsert(
        batch(table, (2, 20), schema="id int, pay int"), ["id"], "sync_all_columns"
    )
    assert content(table) == [(1, None), (2, 20)]
    table.upsert(batch(table, (3, "c")), ["id"], "append_new_columns")
    assert content(table) == [(1, None, None), (2, 20, None), (3, None, "c")]


def test_rejects_batch_with_incompatible_schema(table):
    with pytest.raises(ValueError, match=r"added \['pay'\]"):
        table.append(batch(table, (2, 20), schema="id int, pay int"))
    with pytest.raises(ValueError, match=r"retyped \['name'\]"):
        table.upsert(
            batch(table, (2, 20), schema="id int, name int"), ["id"], "sync_all_columns"
        )


def test_rejects_changed_upsert_key(table):
    table.upsert(batch(table, (2, "c")), ["id"])
    with pytest.raises(ValueError, match="upserted by"):
        table.upsert(batch(table, (3, "c")), ["name"])


def test_partitioned_table_accepts_empty_batches(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["id"])
    assert content(table.append(batch(table))) == []
    assert content(table.append(batch(table, (1, "a"))).append(batch(table))) == [
        (1, "a")
    ]


@settings(max_examples=6)
@given(
    st.lists(
        st.text("a0N #,;\"'\\\r\n\t\x00\x1a\ufeffé🚀", max_size=8),
        min_size=60,
        max_size=100,
    ),
    st.booleans(),
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts, gzip):
    texts = [None, "", "\r\n", '"', "\\", "007", "\\N", "\\\\N", *texts]
    df = create_local_frame(
        spark, zip(texts, reversed(texts), strict=True), "first string, last string"
    )
    path = str(tmp_path_factory.mktemp("csv") / "rows")
    write_csv(df, path, separator=";", gzip=gzip, null="\\N")
    assert_same_rows(read_csv(spark, path, df.schema, separator=";", null="\\N"), df)


def test_csv_round_trip_preserves_typed_values(spark, tmp_path):
    schema = "at timestamp, ids array<bigint>, score decimal(18,17), ratio double, flag boolean"
    rows = [
        (
            parse_utc("2025-03-09T10:30:00.000001"),
            [1, None],
            Decimal("1E-17"),
            1e-7,
            False,
        ),
        (None, [], None, None, None),
    ]
    df = create_local_frame(spark, [*rows, (None,) * 5], schema)
    write_csv(df, f"{tmp_path}/rows.csv")
    assert_same_rows(read_file(spark, f"{tmp_path}/rows.csv", schema), df)


def test_export_with_row_count_mismatch_is_not_published(spark, tmp_path):
    published_path = export_csv(spark.range(3), str(tmp_path), expected_rows=3)
    with pytest.raises(RowCountMismatch):
        export_csv(spark.range(2), str(tmp_path), expected_rows=3)
    assert VersionedOutput(spark, str(tmp_path)).latest().path == published_path


def test_output_folder_defaults_to_shared_root(spark):
    assert Path(resolve_output_folder(spark, "job")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
