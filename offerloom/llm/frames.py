"""Corpus table schemas and DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerloom.operators.ranking import first_per_key
from offerloom.session import measured

# Aliases defined with a type statement can't be serialized with a task, so those used in tasks are plain assignments.
Batches = Iterator[pa.RecordBatch]

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}
MAX_SKEWED_KEYS = 4096
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir``, keeping only the columns in its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Return one row per id, for operators that require unique ids.

    Rows with a null id are dropped. Among duplicates, the row whose ``content_column`` sorts first
    (nulls last) is kept. If the ids are already unique, only the id column is shuffled to check that.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    return first_per_key(
        df, [key], [F.asc_nulls_last(content_column), F.struct("*").cast("string")]
    )


def pack_passthrough_columns(df: DataFrame, output_columns: Iterable[str]) -> Column:
    """Pack passthrough columns into an ``other`` struct to avoid name collisions with intermediate columns.

    Input columns named in ``output_columns`` are excluded, so the operator's output replaces them.
    """
    output_columns = set(output_columns)
    quoted_names = (
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in output_columns
    )
    return F.struct(*quoted_names).alias("other")


def build_passthrough_schema(
    df: DataFrame, result_types: Mapping[str, str]
) -> StructType:
    """Build an output schema from the ``other`` struct of ``df`` and the columns in ``result_types``."""
    return df.select(
        "other",
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in result_types.items()),
    ).schema


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and let Spark clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return measured(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to rows that contain full texts.

    Spark's default batch size is meant for narrow rows, so it is set to 2 MB unless the session configures one.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, "2m")
    return df.mapInArrow(func, schema)


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], count_column: str
) -> DataFrame:
    """Inner join to a ``lookup`` with one narrow row per key, where ``count_column`` holds the key's row count.

    The ``MAX_SKEWED_KEYS`` most frequent keys use a broadcast join, and their rows are spread across partitions
    in the shuffle join for the remaining keys. No remaining key can exceed 1 / ``MAX_SKEWED_KEYS`` of the rows.
    """
    on = list(on)
    values = F.struct(*lookup.drop(*on).columns)
    skewed_lookup = (
        lookup.orderBy(F.desc(count_column), *on)
        .limit(MAX_SKEWED_KEYS)
        .select(*on, values.alias("_heavy"))
    )
    salt = F.when(F.isnull("_heavy"), F.hash(*on)).otherwise(F.hash(*df.columns))
    salted_df = df.join(F.broadcast(skewed_lookup), on, "left").withColumn(
        "_route", salt
    )
    salted_lookup = lookup.select(
        *on, F.hash(*on).alias("_route"), values.alias("_light")
    )
    joined_df = salted_df.join(salted_lookup, [*on, "_route"], "left").withColumn(
        "_found", F.coalesce("_heavy", "_light")
    )
    return joined_df.filter("_found is not null").select(*df.columns, "_found.*")
