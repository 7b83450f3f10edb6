"""SQL queries with named, typed parameters over the published star schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.registry import job
from offerloom.session import resolve_output_folder
from offerloom.sources.named import NamedTables
from offerloom.warehouse.published import publish_star_schema, open_star_schema


def _typed_literal(
    spark: SparkSession, name: str, value: object, sql_type: str
) -> Column:
    """Convert ``value`` to a literal of ``sql_type``, raising ``TypeError`` on a type mismatch.

    Spark binds only literals, and can't infer one for a null or for a list containing a null. The
    value is therefore cast to its type, and the cast is constant-folded into a literal.
    """
    spark.createDataFrame([(value,)], f"{name} {sql_type}")
    plan = (
        spark.range(1)
        .select(F.lit(value).cast(sql_type).alias(name))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    as_column = getattr(
        spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils"
    ).column
    return Column(as_column(plan.expressions().head().child()))


@dataclass(frozen=True)
class Statement:
    """A parameterised query: SQL ``text`` with ``:name`` placeholders, and the SQL type of each parameter."""

    text: str
    types: Mapping[str, str]

    def run(self, tables: NamedTables, /, **values: object) -> DataFrame:
        """Execute the statement. Values may be ``None`` and are bound by Spark, never interpolated into the SQL."""
        if values.keys() != self.types.keys():
            raise ValueError(
                f"the statement takes {sorted(self.types)}, but got {sorted(values)}"
            )
        bindings = {
            name: _typed_literal(tables.spark, name, value, self.types[name])
            for name, value in values.items()
        }
        return tables.sql(self.text, bindings)


OFFERS_BY_SKILL = Statement(
    """
    with wanted as (
        select entry_id as id_competence from dim_competence
        where exists(:skills, skill -> contains(lower(label), lower(skill)))
    ), linked as (
        select id_local, sort_array(collect_set(id_competence)) as skill_ids
        from offer_skills left semi join wanted using (id_competence)
        group by id_local
    )
    select id_local, title, id_date_creation, ville, region, skill_ids
    from offer_fact join linked using (id_local) left join dim_lieu using (id_lieu)
    where (:region is null or region = :region) and (:since is null or id_date_creation >= :since)
    """,
    {"skills": "array<string>", "region": "string", "since": "date"},
)

# Example (skills, region, since) parameter sets. Quotes, wildcards, colons and nulls are treated as literal data.
EXAMPLE_CALLS = (
    (["Python", "sql"], None, None),
    (["%", "_"], None, date(2025, 4, 1)),
    (["d'un", "c++"], "Côte-d'Ambrel", None),
    ([None, ":region", "java"], None, date(2025, 1, 1)),
    (["sql"], "x' OR '1'='1", None),
    ([], None, None),
)


def execute_calls(
    statement: Statement, tables: NamedTables, calls: Sequence[Sequence]
) -> DataFrame:
    """The rows of each call, numbered from 1 as ``call_id``. A call lists its values in the order of their types."""
    if not calls:
        raise ValueError("there is no call to answer")
    results = (
        statement.run(tables, **dict(zip(statement.types, call, strict=True)))
        for call in calls
    )
    tagged_results = (
        df.select(F.lit(call_id).alias("call_id"), "*")
        for call_id, df in enumerate(results, 1)
    )
    return reduce(DataFrame.union, tagged_results)


@job
def query_named_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calls: Sequence[Sequence] = EXAMPLE_CALLS,
) -> DataFrame:
    """Find offers by skill, region and creation date, with one SQL statement over the published star schema.

    Each call lists case-insensitive skill label substrings, then a region and a start date (null disables either).
    Missing tables are published first, and a second pass verifies that no rows remain to be added.
    """
    tables = open_star_schema(spark, resolve_output_folder(spark, "warehouse", out_dir))
    publish_star_schema(tables, data_dir)
    if changed_tables := [
        result.table_name
        for result in publish_star_schema(tables, data_dir)
        if result.rows
    ]:
        raise RuntimeError(
            f"the input of {changed_tables} changed while the star schema was being published"
        )
    return execute_calls(OFFERS_BY_SKILL, tables, calls)


@job
def run_statement(
    spark: SparkSession,
    data_dir: str,
    sql: str = "show tables",
    parameters: Sequence[Sequence] = (),
) -> DataFrame:
    """Run arbitrary SQL over the named tables published in ``data_dir``. Parameters are ``(name, type, value)``."""
    statement = Statement(sql, {name: sql_type for name, sql_type, _ in parameters})
    return statement.run(
        open_star_schema(spark, data_dir),
        **{name: value for name, _, value in parameters},
    )
