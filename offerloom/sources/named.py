"""Tables registered in the Spark catalog, so SQL can query them by name without a metastore server."""

import hashlib
import re
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from offerloom.sources.folders import Folder
from offerloom.sources.outputs import VersionedOutput

# By default Spark substitutes parameters into the SQL text, so a null array loses its type and a
# timestamp in the DST fall-back hour loses its offset. This setting binds them in the parsed plan.
BIND_IN_PLAN = "spark.sql.legacy.parameterSubstitution.constantsOnly"

_SESSION_LOCK = threading.Lock()


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``key``. Tables with the same spec can be joined and grouped on it without a shuffle."""

    key: str
    count: int


@dataclass(frozen=True)
class PublishResult:
    """The publish status (``created``, ``replaced``, or ``skipped`` if already populated) and written row count."""

    table_name: str
    status: str
    rows: int


def _validate_identifier(name: str) -> str:
    if not re.fullmatch("[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} isn't a name of lower-case letters, digits and underscores"
        )
    return name


def _quote_path(path: str) -> str:
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", path) + "'"


class NamedTables:
    """A folder of tables exposed as a database in the Spark catalog.

    An in-memory catalog is lost when the application ends, so each table's definition is stored with
    its files and all tables are registered again on initialization.
    The tables are external, so catalog operations never delete data files.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.database = _validate_identifier(
            database
            or f"offers_{hashlib.sha256(self._folder.uri().encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"create database if not exists {self.database} location {_quote_path(self._folder.qualified())}"
        )
        for name in self._folder.names():
            self._attach(name)

    def _output(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self._folder.qualified()}/{name}")

    def _attached(self, name: str) -> str | None:
        """Return the registered version's path, if any. Reject unrelated tables, as dropping them may delete data."""
        if not self.spark.catalog.tableExists(self.full_name(name)):
            return None
        table = self.spark.catalog.getTable(self.full_name(name))
        if table.tableType != "EXTERNAL" or not (table.description or "").startswith(
            f"{self._folder.qualified()}/"
        ):
            raise ValueError(
                f"{self.full_name(name)} is taken by a table that isn't from {self._folder.path}"
            )
        return table.description

    def _attach(self, name: str) -> None:
        """Register the table's latest published version in the catalog, if there is one."""
        version = next(self._output(name).history(), None)
        if version is None or version.path == self._attached(name):
            return
        table, bucket_clause = self.full_name(name), ""
        if buckets := self.buckets(name):
            bucket_clause = f"clustered by ({buckets.key}) sorted by ({buckets.key}) into {buckets.count:d} buckets"
        columns = version.notes["columns"]
        path = _quote_path(version.path)
        self.spark.sql(f"drop table if exists {table}")
        self.spark.sql(
            f"create table {table} ({columns}) using parquet {bucket_clause} location {path} comment {path}"
        )

    def full_name(self, name: str) -> str:
        """Return the database-qualified table name, usable in any SQL in this application."""
        return f"{self.database}.{_validate_identifier(name)}"

    def exists(self, name: str) -> bool:
        """Return whether the table has been published, even if it is empty."""
        return self._attached(name) is not None

    def read(self, name: str) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self.full_name(name))

    def buckets(self, name: str) -> BucketSpec | None:
        """Return the table's bucket spec, if any."""
        stored_spec = next(
            (version.notes["buckets"] for version in self._output(name).history()), None
        )
        return stored_spec and BucketSpec(**stored_spec)

    def publish(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        buckets: BucketSpec | None = None,
        replace: bool = False,
    ) -> PublishResult:
        """Write the table if it is missing or empty, or if ``replace`` is set. Otherwise ``build_df`` isn't called.

        The catalog points to the new files only once they are complete, so a failed write leaves the table unchanged.
        """
        existed = self.exists(name)
        if existed and not replace and not self.read(name).isEmpty():
            return PublishResult(name, "skipped", 0)
        df = build_df()
        staging_table = self.full_name(f"{name}__draft")
        writer = df.write
        if buckets:
            # Use one task per bucket to write one file per bucket, rather than one per task per bucket.
            writer = df.repartition(
                buckets.count, _validate_identifier(buckets.key)
            ).write
            writer = writer.bucketBy(buckets.count, buckets.key).sortBy(buckets.key)
        with self._output(name).publishing(
            buckets=buckets and vars(buckets)
        ) as version:
            writer.saveAsTable(staging_table, "parquet", path=version.path)
            version.notes["columns"] = self.spark.table(staging_table).schema.toDDL()
            self.spark.sql(f"drop table {staging_table}")
        self._attach(name)
        return PublishResult(
            name, "replaced" if existed else "created", self.read(name).count()
        )

    def sql(self, query: str, args: Mapping[str, Column] | None = None) -> DataFrame:
        """Run SQL with unqualified table names resolved in this database, then restore the session settings."""
        with _SESSION_LOCK:
            prev_database = self.spark.catalog.currentDatabase()
            prev_binding = self.spark.conf.get(BIND_IN_PLAN)
            try:
                self.spark.catalog.setCurrentDatabase(self.database)
                self.spark.conf.set(BIND_IN_PLAN, True)
                return self.spark.sql(query, dict(args or {}))
            finally:
                self.spark.conf.set(BIND_IN_PLAN, prev_binding)
                self.spark.catalog.setCurrentDatabase(prev_database)
