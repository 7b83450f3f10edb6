"""Loaders for the input tables, each stored as one Parquet file or folder in a data folder."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom.functions.dates import Days, normalize_days, is_on_days
from offerloom.operators.joins import estimate_size_bytes
from offerloom.sources import schemas
from offerloom.sources.files import conform_to_schema
from offerloom.sources.folders import Folder
from offerloom.sources.tables import Table

ROW_GROUP_BYTES = 128 << 20
SPREAD_TASK_BYTES = 128 << 10
FEEDS = ("feed_a", "feed_b")
EXTRACTION_DAY = "extraction_day"

# Warehouse-relative paths of the input tables that the library can also produce.
PRODUCED_TABLE_PATHS = {
    "raw_offre": "bronze/raw_offre",
    "offer_catalog": "gold/one_big_table",
    "text_vectors": "gold/text_vectors",
    "dim_entreprise": "gold/dim_entreprise",
    "dim_lieu": "gold/dim_lieu",
    "raw_candidat": "raw/raw_candidat",
    "raw_softskill": "raw/raw_softskill",
    "rome_tree": "raw/rome_tree",
}


def get_stored_table(spark: SparkSession, warehouse_dir: str, table: str) -> Table:
    """Return a warehouse table listed in ``PRODUCED_TABLE_PATHS``. The bronze table is partitioned by day."""
    return Table(
        spark,
        f"{warehouse_dir}/{PRODUCED_TABLE_PATHS[table]}",
        [EXTRACTION_DAY] if table == "raw_offre" else [],
    )


def _load_stored_lists(spark: SparkSession, warehouse_dir: str) -> list[DataFrame]:
    """Read the small dimensions stored as separate tables, adding a ``list_name`` column to each."""
    dim_names = [
        name
        for name in Folder(spark, f"{warehouse_dir}/gold").names()
        if name.startswith("dim_")
    ]
    tables = {
        name: Table(spark, f"{warehouse_dir}/gold/{name}")
        for name in dim_names
        if name not in PRODUCED_TABLE_PATHS
    }
    return [
        table.read().withColumn("list_name", F.lit(name.removeprefix("dim_")))
        for name, table in tables.items()
        if table.exists()
    ]


def load(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema from the warehouse, falling back to ``<table>.parquet``.

    Set ``spread`` for jobs with expensive per-row work. It repartitions a Parquet input that has too few
    row groups to use the cluster's parallelism; large inputs are never shuffled for this.
    """
    schema = schemas.BY_TABLE[table]
    if (
        table in PRODUCED_TABLE_PATHS
        and (stored_table := get_stored_table(spark, data_dir, table)).exists()
    ):
        return conform_to_schema(stored_table.read(), schema)
    if table == "ref_lists" and (dim_dfs := _load_stored_lists(spark, data_dir)):
        return conform_to_schema(reduce(DataFrame.unionByName, dim_dfs), schema)
    df = spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
    if not spread:
        return df
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // SPREAD_TASK_BYTES
    )
    if (
        size_bytes // ROW_GROUP_BYTES > num_partitions / 2
        or len(df.inputFiles()) > num_partitions / 2
    ):
        return df
    # Feed ids can repeat without limit, so use round-robin to avoid skew. Other tables have unique ids.
    return (
        df.repartition(num_partitions)
        if table in FEEDS
        else df.repartition(num_partitions, df.columns[0])
    )


def load_days(
    spark: SparkSession, data_dir: str, days: Days | None, spread: bool = False
) -> DataFrame:
    """Read raw offers extracted on the given UTC days (all if None), pruning partitions of a stored bronze table."""
    bronze = get_stored_table(spark, data_dir, "raw_offre")
    if days is None or not bronze.exists():
        return load(spark, data_dir, "raw_offre", spread).where(
            is_on_days("date_extraction", days)
        )
    return conform_to_schema(
        bronze.read().where(F.col(EXTRACTION_DAY).isin(normalize_days(days))),
        schemas.RAW_OFFRE,
    )


def load_arrivals(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed, deduplicated by ``arrival_id``."""
    return load(spark, data_dir, feed).dropDuplicates(["arrival_id"])


def entries(ref_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the rows of one small dimension from the combined ``ref_lists`` table."""
    return ref_lists.where(F.col("list_name") == list_name).drop("list_name")


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results as a local relation, so the planner knows its size."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
