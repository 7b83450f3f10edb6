"""Readers and writers for CSV, JSON and Parquet, with a CSV dialect that round-trips any string."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from offerloom.sources.outputs import VersionedOutput

TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip and multiline CSV files aren't splittable, so cap the file size.
ROWS_PER_FILE = 500_000


class RowCountMismatch(RuntimeError):
    """Raised when an export's row count differs from the expected count."""


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | MapType | StructType)


def _null_token_escapes(
    schema: StructType, null: str, writing: bool
) -> dict[str, Column]:
    """Build expressions that backslash-escape literal null tokens on write and unescape them on read."""
    token_lookahead = rf"(?=\\*{re.escape(null)}\z)"
    pattern, replacement = (
        (rf"\A{token_lookahead}", r"\\") if writing else (rf"\A\\{token_lookahead}", "")
    )
    string_columns = [
        field.name
        for field in schema
        if null and isinstance(field.dataType, StringType)
    ]
    return {
        name: F.regexp_replace(name, pattern, replacement) for name in string_columns
    }


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    separator: str = ",",
    gzip: bool = False,
    null: str = "",
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV to a new folder with a header, all fields quoted and nested columns serialized as JSON."""
    json_exprs = {
        field.name: F.to_json(field.name) for field in rows.schema if _is_nested(field)
    }
    rows = rows.withColumns(
        json_exprs | _null_token_escapes(rows.schema, null, writing=True)
    )
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.options(
        **{**CSV_DIALECT, **TIMESTAMP_OPTIONS}, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(
        path,
        sep=separator,
        quoteAll=True,
        nullValue=null,
        compression="gzip" if gzip else "none",
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | StructType | None = None,
    *,
    separator: str = ",",
    null: str = "",
    strict: bool = True,
) -> DataFrame:
    """Read all CSV files under ``path``, matching columns to ``schema`` by position.

    Without a schema, column names come from the header and all columns are strings. With ``strict``,
    a wrong field count or unparseable value fails the read (FAILFAST); otherwise it yields nulls (PERMISSIVE).
    """
    mode = "FAILFAST" if strict else "PERMISSIVE"
    reader = spark.read.options(
        **CSV_DIALECT,
        multiLine=True,
        recursiveFileLookup=True,
        sep=separator,
        nullValue=null,
        mode=mode,
    )
    # With this option's default value, the parser drops NUL characters.
    reader = reader.option("charToEscapeQuoteEscaping", '"')
    if schema is None:
        return reader.csv(path, enforceSchema=False)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    csv_schema = StructType()
    parse_exprs = _null_token_escapes(schema, null, writing=False)
    for field in schema:
        csv_schema.add(field.name, "string" if _is_nested(field) else field.dataType)
        if _is_nested(field):
            parse_exprs[field.name] = F.from_json(
                field.name, field.dataType, {"mode": mode}
            )
    return reader.schema(csv_schema).csv(path).withColumns(parse_exprs)


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema`` by name and cast them to the declared types."""
    source_types = {field.name: field.dataType for field in rows.schema}
    target_schema = StructType.fromDDL(schema)
    casts = {
        f.name: F.col(f.name).cast(f.dataType)
        for f in target_schema
        if source_types.get(f.name) != f.dataType
    }
    return rows.withColumns(casts).select(*target_schema.names)


def read_file(spark: SparkSession, path: str, schema: str, **csv_options) -> DataFrame:
    """Read an input file with ``schema``, choosing the reader by file extension."""
    if path.lower().endswith((".csv", ".csv.gz")):
        return read_csv(spark, path, schema, **csv_options)
    if path.lower().endswith((".parquet", ".pq")):
        return conform_to_schema(spark.read.parquet(path), schema)
    raise ValueError(f"no reader for the extension of {path}")


def export_csv(
    rows: DataFrame, path: str, *, expected_rows: int | None = None, **options
) -> str:
    """Publish ``rows`` as the next version of a CSV export and return its path.

    If ``expected_rows`` is set, the files are read back and published only if the row count matches.
    """
    spark = rows.sparkSession
    with VersionedOutput(spark, path).publishing(format="csv") as version:
        write_csv(rows, version.path, **options)
        if expected_rows is not None:
            schema = rows.drop(*options.get("partition_by", ())).schema
            row_count = read_csv(
                spark, version.path, schema, separator=options.get("separator", ",")
            ).count()
            if row_count != expected_rows:
                raise RowCountMismatch(
                    f"{version.path} holds {row_count} rows instead of {expected_rows}"
                )
            version.notes["rows"] = row_count
    return version.path


def export_json(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Publish ``rows`` as JSON Lines with ISO 8601 UTC timestamps and return the version's path."""
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    with VersionedOutput(rows.sparkSession, path).publishing(format="json") as version:
        rows.write.options(**TIMESTAMP_OPTIONS, ignoreNullFields=False).partitionBy(
            *partition_by
        ).json(version.path)
    return version.path
