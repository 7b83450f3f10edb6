"""Versioned Parquet tables that support full overwrite, partition overwrite, append and upsert."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerloom.operators.joins import fits_broadcast
from offerloom.operators.ranking import first_per_key
from offerloom.session import measured
from offerloom.sources.folders import Folder
from offerloom.sources.outputs import VERSION_COLUMN, VersionedOutput

MAX_LIVE_FOLDERS = 16
TOMBSTONE_COLUMN = "stored_tombstone"
SCHEMA_CHANGES = ("fail", "append_new_columns", "sync_all_columns")


class Table:
    """A merge-on-read table in which each commit publishes one folder of Parquet files.

    A commit writes only its own rows, and a failed commit leaves the table unchanged. The commit
    marker lists the live folders: base folders (``settled``) and delta folders (``upserted``), whose
    rows take precedence by key. Partitions listed in ``overwritten`` are excluded. ``progress`` is a
    small dictionary committed with the rows, such as a stream's last batch id, so that a restarted
    job can tell what it has already processed.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._output = VersionedOutput(spark, path)

    def _state(self) -> dict:
        empty_state = {
            "settled": [],
            "upserted": [],
            "overwritten": {},
            "key": [],
            "progress": {},
        }
        return empty_state | next(
            (version.notes for version in self._output.history()), {}
        )

    def _partitions(self, folder: str) -> set[str]:
        return {
            name
            for name in Folder(self.spark, f"{self.path}/{folder}").names()
            if "=" in name
        }

    def _scan(self, folders: Sequence[str], state: dict) -> DataFrame:
        paths = [folder for folder in folders if folder not in state["overwritten"]]
        for folder in state["overwritten"].keys() & folders:
            paths += [
                f"{folder}/{name}"
                for name in self._partitions(folder).difference(
                    state["overwritten"][folder]
                )
            ]
        schema = (
            StructType.fromJson(state["schema"])
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(VERSION_COLUMN, "long")
        )
        return self.spark.read.schema(schema).load(
            [f"{self.path}/{p}" for p in paths], "parquet", basePath=self.path
        )

    def _without(self, partitions: set[str], state: dict) -> dict:
        """Return the state updates that mark ``partitions`` as overwritten, dropping fully overwritten folders."""
        base_folders, overwritten = [], {}
        for folder in state["settled"]:
            folder_partitions = self._partitions(folder)
            stale_partitions = folder_partitions & partitions.union(
                state["overwritten"].get(folder, [])
            )
            if stale_partitions != folder_partitions:
                base_folders.append(folder)
                overwritten |= (
                    {folder: sorted(stale_partitions)} if stale_partitions else {}
                )
        return {"settled": base_folders, "overwritten": overwritten}

    def _write(
        self,
        df: DataFrame,
        state: dict,
        progress: Mapping | None,
        replaced_partitions: set[str] | None = None,
    ) -> "Table":
        """Commit ``df`` as a new folder on top of ``state``: a delta folder if it has a key, else a base folder.

        If ``replaced_partitions`` is given, mark those and the newly written partitions as overwritten in older folders.
        """
        if (
            state["settled"]
            and state.get("partition_by", self.partition_by) != self.partition_by
        ):
            raise ValueError(
                f"the table is partitioned by {state['partition_by']}, not by {self.partition_by}"
            )
        metadata = state | {
            "schema": df.drop(TOMBSTONE_COLUMN).schema.jsonValue(),
            "partition_by": self.partition_by,
            "progress": {**state["progress"], **(progress or {})},
        }
        with self._output.publishing(**metadata) as version:
            if self.partition_by:
                df = df.hint("rebalance", *self.partition_by)
            df.write.parquet(version.path, partitionBy=self.partition_by)
            if replaced_partitions is not None:
                version.notes.update(
                    self._without(
                        replaced_partitions | self._partitions(version.name), state
                    )
                )
            kind = "upserted" if state["key"] else "settled"
            version.notes[kind] = [*version.notes[kind], version.name]
        return self

    def _compacted(self) -> "Table":
        """Compact the newest folders once there are more than ``MAX_LIVE_FOLDERS``.

        An older folder is included only if it is at most twice the combined size of the newer ones.
        This limits write amplification: a small commit never rewrites a large table, and a row is
        rewritten only as the table doubles.
        """
        state = self._state()
        live_folders = [*state["settled"], *state["upserted"]]
        if len(live_folders) <= MAX_LIVE_FOLDERS:
            return self
        sizes, start = (
            list(map(self._output.folder.size_of, live_folders)),
            len(live_folders) - 2,
        )
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if state["key"] and start < len(state["settled"]):
            return self.replace(self.read())
        df = self._scan(live_folders[start:], state)
        if state["key"]:
            df = first_per_key(df, state["key"], [F.desc(VERSION_COLUMN)])
        retained = {
            kind: [name for name in state[kind] if name in live_folders[:start]]
            for kind in ("settled", "upserted")
        }
        return self._write(
            df.select(*_column_names(state), TOMBSTONE_COLUMN), state | retained, None
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self._state()["settled"])

    def progress(self) -> dict:
        """Return the progress metadata committed by writers."""
        return self._state()["progress"]

    def obsolete_folders(self) -> list[str]:
        """Return the version paths that the current snapshot no longer references, for use by a retention policy."""
        state = self._state()
        live_folders = {*state["settled"], *state["upserted"]}
        return [
            version.path
            for version in self._output.history()
            if version.name not in live_folders
        ]

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays valid and unchanged after later commits."""
        state = self._state()
        if not state["settled"]:
            raise FileNotFoundError(f"no table has been stored in {self.path}")
        df = self._scan(state["settled"], state)
        if state["upserted"]:
            delta_df = self._scan(state["upserted"], state)
            latest_df = first_per_key(
                delta_df, state["key"], [F.desc(VERSION_COLUMN)]
            ).filter(F.isnull(TOMBSTONE_COLUMN))
            df = df.join(
                delta_df.select(*state["key"]), state["key"], "left_anti"
            ).unionByName(latest_df)
        return df.select(*_column_names(state))

    def replace(self, df: DataFrame, progress: Mapping | None = None) -> "Table":
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        reset_state = {"settled": [], "upserted": [], "overwritten": {}, "key": []}
        return self._write(df, self._state() | reset_state, progress)

    def overwrite_partitions(
        self, df: DataFrame, also: Iterable = (), progress: Mapping | None = None
    ) -> "Table":
        """Overwrite the partitions present in ``df``, matched on the first partition column.

        Partitions whose date or number is in ``also`` are cleared if ``df`` has no rows for them. Other partitions
        aren't read or written. Works like Spark's dynamic partition overwrite, but is atomic and deletes no files.
        """
        state = self._state()
        if state["key"] or not self.partition_by:
            raise ValueError(
                "only a partitioned table that isn't upserted into can be overwritten in part"
            )
        if state["settled"]:
            _changed_columns(StructType.fromJson(state["schema"]), df.schema, "fail")
        return self._write(
            df, state, progress, {f"{self.partition_by[0]}={value}" for value in also}
        )

    def append(self, df: DataFrame, progress: Mapping | None = None) -> "Table":
        """Append ``df``, which must match the table schema. If the table also receives upserts, keys must be new."""
        state = self._state()
        if state["settled"]:
            _changed_columns(StructType.fromJson(state["schema"]), df.schema, "fail")
        return self._write(df, state, progress)._compacted()

    def append_new(self, df: DataFrame, key: Sequence[str]) -> "Table":
        """Idempotently append the rows whose key isn't already in the table.

        If the incoming keys fit the broadcast threshold, a semi join prefilters the table to avoid shuffling it.
        """
        if not self.exists():
            return self.append(df)
        df, key = measured(df), list(key)
        existing_keys = self.read().select(*key)
        incoming_keys = df.select(*key)
        if fits_broadcast(incoming_keys):
            existing_keys = existing_keys.join(incoming_keys, key, "left_semi")
        return self.append(df.join(existing_keys, key, "left_anti").select(*df.columns))

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        on_schema_change: str = "fail",
        progress: Mapping | None = None,
        deleted: DataFrame | None = None,
    ) -> "Table":
        """Upsert ``df`` by ``key``, which must be unique and non-null.

        If the schemas differ, ``append_new_columns`` adds new columns and keeps the existing values
        of columns missing from ``df``; ``sync_all_columns`` drops the missing columns instead.
        Keys in ``deleted`` are removed in the same commit.
        """
        if on_schema_change not in SCHEMA_CHANGES:
            raise ValueError(f"on_schema_change must be one of {SCHEMA_CHANGES}")
        key, state = list(key), self._state()
        if not state["settled"]:
            return self.replace(df, progress)
        if state["key"] not in ([], key):
            raise ValueError(f"the table is upserted by {state['key']}, not by {key}")
        existing_df = self.read()
        added, missing = _changed_columns(
            existing_df.schema, df.schema, on_schema_change
        )
        tombstones = (df.limit(0) if deleted is None else deleted).select(*key)
        if missing and on_schema_change == "sync_all_columns":
            # Rewrite the whole table so stale values can't reappear if a dropped column is added again.
            unchanged_df = existing_df.drop(*missing).join(
                df.select(*key).union(tombstones), key, "left_anti"
            )
            return self.replace(
                unchanged_df.unionByName(df, allowMissingColumns=True), progress
            )
        if missing:
            df = df.join(existing_df.select(*key, *missing), key, "left")
        df = df.unionByName(
            tombstones.withColumn(TOMBSTONE_COLUMN, F.lit(True)),
            allowMissingColumns=True,
        )
        return self._write(
            df.select(*existing_df.columns, *added, TOMBSTONE_COLUMN),
            state | {"key": key},
            progress,
        )._compacted()


def _column_names(state: dict) -> list[str]:
    return [
        "`" + field["name"].replace("`", "``") + "`"
        for field in state["schema"]["fields"]
    ]


def _changed_columns(
    table_schema: StructType, batch_schema: StructType, on_schema_change: str
) -> tuple[list[str], list[str]]:
    """Validate a batch's schema and return its added and missing columns. Type changes are always rejected."""
    table_types = {field.name: field.dataType.simpleString() for field in table_schema}
    batch_types = {field.name: field.dataType.simpleString() for field in batch_schema}
    added = [name for name in batch_types if name not in table_types]
    missing = [name for name in table_types if name not in batch_types]
    type_mismatches = [
        name
        for name in batch_types
        if table_types.get(name, batch_types[name]) != batch_types[name]
    ]
    if type_mismatches or (on_schema_change == "fail" and (added or missing)):
        raise ValueError(
            f"the batch doesn't fit the table: added {added}, missing {missing}, retyped {type_mismatches}"
        )
    return added, missing
