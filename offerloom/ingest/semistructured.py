"""Load semi-structured JSON records with schema inference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.columns import (
    parse_json_object,
    evaluate_once,
    sql_string_literal,
)
from offerloom.operators.joins import collect_if_within_limit
from offerloom.registry import job
from offerloom.session import checkpoint_frame, resolve_output_folder
from offerloom.sources.inputs import load_arrivals
from offerloom.sources.tables import Table

MAX_COLUMNS = 20_000


def count_key_types(records: DataFrame) -> DataFrame:
    """Count the entries of the ``record`` maps by key and JSON value type."""
    fields = records.selectExpr("explode(record) as (column_name, value)")
    variant_types = fields.selectExpr(
        "column_name", "regexp_extract(schema_of_variant(value), '^[A-Z]+', 0) as kind"
    )
    type_counts = (
        variant_types.groupBy("column_name", "kind")
        .count()
        .selectExpr(
            "*",
            """case when kind in ('STRING', 'BOOLEAN', 'ARRAY', 'OBJECT') then lower(kind)
                when kind in ('BIGINT', 'DECIMAL', 'DOUBLE') then 'number'
                else 'null'
           end as json_type""",
        )
    )
    return type_counts.groupBy("column_name", "json_type").agg(
        F.expr("sum(count) as records"), F.expr("bool_and(kind = 'BIGINT') as is_whole")
    )


def infer_column_types(type_counts: DataFrame, max_columns: int) -> dict[str, str]:
    """Infer the Spark type of each key. Nested and mixed-type values remain JSON strings."""
    inferred_types = type_counts.groupBy("column_name").agg(
        F.expr("""case when count_if(json_type != 'null') != 1 then 'string'
                    when bool_or(json_type = 'boolean') then 'boolean'
                    when bool_or(is_whole) then 'bigint'
                    when bool_or(json_type = 'number') then 'double'
                    else 'string'
               end as type"""),
    )
    type_rows = collect_if_within_limit(inferred_types, max_columns)
    if type_rows is None:
        raise ValueError(
            f"the records have more than {max_columns} different keys; raise max_columns to load them"
        )
    return dict(type_rows)


def project_columns(records: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Project each key to a typed column, adding a numeric suffix on case-insensitive name collisions.

    A table needs at least one column, so if there are no keys the records are kept as JSON strings.
    """
    select_exprs, names, used_names = [], [], {""}
    for key, spark_type in sorted(column_types.items()):
        name = key
        while name.lower() in used_names:
            name = f"{name}_{len(used_names)}"
        used_names.add(name.lower())
        names.append(name)
        select_exprs.append(
            f"cast(try_element_at(record, {sql_string_literal(key)}) as {spark_type})"
        )
    return (
        records.selectExpr(*select_exprs).toDF(*names)
        if column_types
        else records.selectExpr("to_json(record) as record")
    )


def load_json_records(
    payloads: DataFrame, table: Table, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Write each well-formed ``payload`` to ``table`` with one column per key, and return counts by key and type.

    More than ``max_columns`` keys usually means data values are used as keys, so the load fails without writing.
    """
    parsed = payloads.select(
        evaluate_once(parse_json_object("payload", "map<string, variant>")).alias(
            "record"
        )
    )
    records = checkpoint_frame(parsed.filter("record is not null"))
    type_counts = checkpoint_frame(count_key_types(records))
    table.replace(
        project_columns(records, infer_column_types(type_counts, max_columns))
    )
    return type_counts.drop("is_whole")


@job
def load_semistructured_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Infer the schema of the aggregator's JSON and store the records with one column per key."""
    table = Table(
        spark, f"{resolve_output_folder(spark, 'records', out_dir)}/raw/feed_a"
    )
    return load_json_records(
        load_arrivals(spark, data_dir, "feed_a"), table, max_columns
    )
