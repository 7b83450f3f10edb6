"""Helpers for building small tables and comparing results."""

import csv
import gzip
import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom.sources import schemas
from offerloom.sources.outputs import VersionedOutput


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schemas.BY_TABLE[table]))
    )


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema; columns missing from a row are null."""
    return spark.createDataFrame(_make_arrow_table(table, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``data_dir`` as Parquet; tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in schemas.BY_TABLE:
        pq.write_table(
            _make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def records(df: DataFrame, *order: str) -> list[dict]:
    """Collect a DataFrame as dictionaries with UTC timestamps, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: [_sort_key(row[name]) for name in order],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan with untruncated scan filters."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Measure shuffle write bytes (``shuffled``) and result bytes (``to_driver``) for the block's Spark jobs.

    The yielded counter is populated only after the block exits.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = store.lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteBytes(), to_driver=stage.resultSize()
            )


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet part file under a directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*.parquet")}


def latest(spark: SparkSession, output_dir: Path) -> Path:
    """Return the directory of an output's latest version."""
    return Path(VersionedOutput(spark, str(output_dir)).latest().path)


def read_csv_records(directory: Path, separator: str = ",") -> list[dict]:
    """Read all CSV part files under a directory without Spark."""
    rows = []
    for path in directory.rglob("part-*.csv*"):
        with (gzip.open if path.suffix == ".gz" else open)(
            path, "rt", encoding="utf-8", newline=""
        ) as file:
            rows += csv.DictReader(file, delimiter=separator)
    return rows


def read_json_records(directory: Path) -> list[dict]:
    """Read all JSON Lines part files under a directory without Spark."""
    return [
        json.loads(line)
        for path in directory.rglob("part-*.json")
        for line in path.read_bytes().splitlines()
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("set timezone = 'UTC'")
        for table in schemas.BY_TABLE:
            conn.sql(
                f"create view {table} as select * from '{data_dir}/{table}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def _sort_key(value: object) -> tuple:
    return (
        (0, 0)
        if value is None
        else (1, str(value) if isinstance(value, list | dict) else value)
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name
        for field in sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual_rows, expected_rows = (
        sorted(
            table.to_pylist(),
            key=lambda row: [_sort_key(row[name]) for name in sort_columns],
        )
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=True):
        differences = {
            name: (left[name], right[name])
            for name in left
            if not _values_equal(left[name], right[name])
        }
        assert (
            not differences
        ), f"{differences} in the row starting {list(left.values())[:3]}"
