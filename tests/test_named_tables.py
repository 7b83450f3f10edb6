"""Tests for publishing the star schema as bucketed catalog tables and querying it with parameterised SQL."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from offerloom.definitions import load_definition
from offerloom.serving.statements import (
    OFFERS_BY_SKILL,
    Statement,
    query_named_tables,
    run_statement,
)
from offerloom.sources.named import BucketSpec, NamedTables
from offerloom.warehouse.published import publish_star_schema, open_star_schema
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    run_sql,
    get_parquet_mtimes,
    parse_utc,
    write_tables,
)

JOIN_QUERY = """
    select id_local, title, salary_min, count(id_competence) as skills
    from offer_fact join offer_details using (id_local) left join offer_skills using (id_local) group by all
"""


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> str:
    """Publish three offers with special characters in their skills, two in a region with a quote in its name."""
    skills = ["SQL", "MySQL", "100%", "a_b", "d'un", ":region", "équipe"]
    offers = [
        ("a", "sql mysql 100%", "Ys", "2025-04-01"),
        ("b", "a_b d'un sql", "Ys", "2025-03-31"),
    ]
    offers.append(("c", ":region équipe sql", None, "2025-05-01"))
    lake_dir = write_tables(
        tmp_path_factory.mktemp("lake"),
        ref_lists=[
            {"entry_id": n, "list_name": "competence", "label": label}
            for n, label in enumerate(skills, 1)
        ],
        dim_lieu=[{"id_lieu": 1, "ville": "Ys", "region": "Val-d'Or"}],
        raw_offre=[
            {
                "id_offre": n,
                "id_local": local_id,
                "description": f" {text} ",
                "location_name": town,
            }
            | {
                "date_created": parse_utc(created),
                "date_extraction": parse_utc("2025-06-01"),
                "salary_min": 1000 * n,
            }
            for n, (local_id, text, town, created) in enumerate(offers, 1)
        ],
    )
    publish_star_schema(open_star_schema(spark, lake_dir), lake_dir)
    return lake_dir


def test_quotes_wildcards_colons_and_nulls_are_bound_as_literals(spark, lake):
    calls = [
        (["Sql", "sql"], None, None),
        (["%"], None, None),
        (["_"], None, None),
        (["D'UN", "sql"], "Val-d'Or", date(2025, 4, 1)),
        ([None, ":region", "equipe"], None, None),
        (["sql"], "x' OR '1'='1", None),
        ([], None, None),
        (None, None, None),
    ]
    result_df = query_named_tables(spark, lake, lake, calls).select(
        "call_id", "id_local", "region", "skill_ids"
    )
    assert sorted(result_df.collect()) == [
        (1, "a", "Val-d'Or", [1, 2]),
        (1, "b", "Val-d'Or", [1]),
        (1, "c", None, [1]),
        (2, "a", "Val-d'Or", [3]),
        (3, "b", "Val-d'Or", [4]),
        (4, "a", "Val-d'Or", [1, 2]),
        (5, "c", None, [6]),
    ]


def test_bound_parameters_round_trip_values_and_types(spark, lake):
    parameters = [
        ("text", "string", "\\' or 1=1 -- ${env:HOME} :day \x00 😀"),
        ("day", "date", None),
        ("instant", "timestamp", parse_utc("2025-11-02T09:30")),
        ("number", "bigint", 1),
        ("amount", "decimal(9,2)", Decimal("1.50")),
        ("flag", "boolean", False),
        ("days", "array<date>", [None, date(2025, 1, 1)]),
        ("none", "array<bigint>", []),
    ]
    result_df = run_statement(
        spark,
        lake,
        f"select {', '.join(f':{name} {name}' for name, *_ in parameters)}",
        parameters,
    )
    assert records(result_df) == [{name: value for name, _, value in parameters}]
    assert result_df.dtypes == [(name, dtype) for name, dtype, _ in parameters]


def test_statement_validates_parameter_names_and_types(spark, lake):
    tables = open_star_schema(spark, lake)
    statement = Statement("select :ids", {"ids": "array<bigint>"})
    for invalid_ids in ("12", 12, ["12"]):
        with pytest.raises(TypeError):
            statement.run(tables, ids=invalid_ids)
    with pytest.raises(ValueError, match="takes"):
        statement.run(tables, id=[1])
    with pytest.raises(PySparkException, match="no_such_table"):
        tables.sql("from no_such_table select *")
    assert spark.catalog.currentDatabase() == "default"


def test_bound_filters_are_pushed_down_to_scans(spark, lake):
    plan = get_physical_plan(
        OFFERS_BY_SKILL.run(
            open_star_schema(spark, lake),
            skills=["sql"],
            region="Ys",
            since=date(2025, 4, 1),
        )
    )
    assert (
        "EqualTo(region,Ys)" in plan
        and "GreaterThanOrEqual(id_date_creation,2025-04-01)" in plan
    )
    assert "description" not in plan


def test_bucketed_join_avoids_shuffle_after_tables_are_reregistered(shuffling, lake):
    tables = open_star_schema(shuffling, lake)
    for table in shuffling.sql(f"show tables in {tables.database}").collect():
        shuffling.sql(f"drop table {tables.full_name(table.tableName)}")
    joined_df = run_statement(shuffling, lake, JOIN_QUERY)
    assert "Exchange" not in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" in get_physical_plan(joined_df)
    assert sorted(joined_df.collect()) == [
        ("a", None, 1000, 3),
        ("b", None, 2000, 3),
        ("c", None, 3000, 3),
    ]


def test_publish_star_schema_is_idempotent(spark, lake):
    tables = open_star_schema(spark, lake, "shop")
    mtimes_before = get_parquet_mtimes(Path(lake, "named/offer_fact"))
    results = {
        result.table_name: result for result in publish_star_schema(tables, lake)
    }
    assert results["offer_fact"].status == "skipped" and not any(
        result.rows for result in results.values()
    )
    assert get_parquet_mtimes(Path(lake, "named/offer_fact")) == mtimes_before
    assert_same_rows(
        spark.sql("select * from shop.offer_fact"),
        run_sql(load_definition("build_offer_fact"), lake),
    )


def test_publish_populates_empty_table_and_replaces_atomically_on_request(
    spark, tmp_path
):
    tables = NamedTables(spark, f"{tmp_path}/it's 100% here")
    bucket_spec = BucketSpec("id", 4)
    results = [
        tables.publish("numbers", lambda: spark.range(row_count), bucket_spec)
        for row_count in (0, 100, 7)
    ]
    assert [(result.status, result.rows) for result in results] == [
        ("created", 0),
        ("replaced", 100),
        ("skipped", 0),
    ]
    assert len(tables.read("numbers").inputFiles()) == 4

    with pytest.raises(PySparkException, match="lost the disk"):
        tables.publish(
            "numbers",
            lambda: spark.range(3).filter("raise_error('lost the disk') is null"),
            replace=True,
        )
    assert tables.read("numbers").count() == 100
    tables.publish(
        "numbers",
        lambda: tables.read("numbers").filter("id < 2").selectExpr("id as n"),
        replace=True,
    )
    assert sorted(tables.sql("select n from numbers").collect()) == [(0,), (1,)]
    with pytest.raises(ValueError, match="isn't a name"):
        tables.read("numbers; drop table numbers")


def test_table_name_conflict_raises_and_preserves_existing_table(spark, lake):
    spark.sql("create database theirs")
    spark.range(3).write.saveAsTable("theirs.dim_competence")
    with pytest.raises(ValueError, match="theirs.dim_competence is taken"):
        open_star_schema(spark, lake, "theirs")
    assert spark.table("theirs.dim_competence").count() == 3
