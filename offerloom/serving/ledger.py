"""Track the requests processed for a folder's offer catalog, so each is handled exactly once even if it arrives late."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.joins import salted_join
from offerloom.session import measured
from offerloom.sources.files import conform_to_schema
from offerloom.sources.folders import Folder
from offerloom.sources.inputs import get_stored_table
from offerloom.sources.tables import Table

LEDGER_FOLDER = "gold/handled_requests"
REQUIRED_FIELDS = "id_local title description ville departement region pays code_rome nom_metier".split()
IS_COMPLETE = " and ".join(f"body.{field} is not null" for field in REQUIRED_FIELDS)
REQUEST_ORDER = "struct(requested_at, request_id)"


def has_any_field_sql(requests: DataFrame) -> str:
    """Return a SQL predicate that is true when the request body has at least one non-null field."""
    return " or ".join(
        f"body.{field} is not null" for field in requests.select("body.*").columns
    )


def _edited_offer_id_sql(requests: DataFrame) -> str:
    return f"if(verb = 'PUT' and {IS_COMPLETE} or verb = 'PATCH' and ({has_any_field_sql(requests)}), offer_id, null)"


def _read_committed_requests(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the ledger rows of committed runs, ignoring runs that failed before writing the catalog."""
    runs = (
        get_stored_table(spark, folder, "offer_catalog").progress().get("request_runs")
    )
    return (
        Table(spark, f"{folder}/{LEDGER_FOLDER}")
        .read()
        .filter(F.col("run").isin(runs))
        .drop("run")
        if runs
        else None
    )


def _can_cast_losslessly(rows: DataFrame, target: DataFrame) -> bool:
    """Check whether ``rows`` can be cast without loss to the column types of ``target``, such as decimal coordinates."""
    target_types = dict(target.dtypes)
    round_trip_checks = (
        F.col(name).try_cast(target_types[name]).cast(dtype).eqNullSafe(F.col(name))
        for name, dtype in rows.dtypes
    )
    return (
        dict(rows.dtypes) == target_types
        or rows.filter(~F.array_min(F.array(*round_trip_checks))).isEmpty()
    )


@dataclass(frozen=True)
class Backlog:
    """Requests not yet processed for the ``source`` catalog, whose results are written to the ``target`` catalog.

    A request may be older than ones already processed. It is then applied to the current offers, unless
    it is superseded (``overtaken``): a PUT or PATCH that would overwrite a later edit of the same offer.
    """

    source: str
    target: str
    requests: DataFrame
    overtaken: DataFrame

    @classmethod
    def of(cls, request_log: DataFrame, source: str, target: str) -> "Backlog":
        """Build a backlog from the logged requests not yet processed for the ``source`` catalog."""
        processed = _read_committed_requests(request_log.sparkSession, source)
        if processed is None:
            return cls(source, target, request_log, request_log.limit(0))
        pending = request_log.dropDuplicates(["request_id"]).join(
            processed, "request_id", "left_anti"
        )
        pending = measured(
            pending.withColumn("edited", F.expr(_edited_offer_id_sql(request_log)))
        )
        last_edits = (
            processed.dropna(subset="edited")
            .groupBy("edited")
            .agg(F.expr(f"max({REQUEST_ORDER}) as last_edit"))
        )
        joined = salted_join(
            pending, measured(last_edits), ["edited"], "left", "request_id"
        )
        is_superseded = F.expr(f"coalesce({REQUEST_ORDER} < last_edit, false)")
        return cls(
            source,
            target,
            *(
                joined.filter(condition).select(*request_log.columns)
                for condition in (~is_superseded, is_superseded)
            ),
        )

    def _is_in_place(self) -> bool:
        return (
            len(
                {
                    Folder(self.requests.sparkSession, folder).uri()
                    for folder in (self.source, self.target)
                }
            )
            == 1
        )

    def enter(self) -> dict:
        """Append the requests to the target's ledger. Storing the returned progress with the catalog commits them."""
        spark = self.requests.sparkSession
        requests = self.requests.union(self.overtaken)
        rows = requests.selectExpr(
            "request_id", "requested_at", f"{_edited_offer_id_sql(requests)} as edited"
        )
        committed_runs = []
        if self._is_in_place():
            committed_runs = (
                get_stored_table(spark, self.target, "offer_catalog")
                .progress()
                .get("request_runs", [])
            )
        elif (processed := _read_committed_requests(spark, self.source)) is not None:
            rows = rows.union(processed)
        ledger = Table(spark, f"{self.target}/{LEDGER_FOLDER}")
        run_id = ledger.progress().get("runs", 0) + 1
        ledger.append(rows.withColumn("run", F.lit(run_id)), {"runs": run_id})
        return {"request_runs": [*committed_runs, run_id]}

    def store(
        self,
        catalog: DataFrame,
        upserts: DataFrame,
        deletes: DataFrame,
        progress: dict,
        unchanged: DataFrame | None = None,
    ) -> DataFrame:
        """Write and return the updated catalog, upserting only the changed rows when it can be updated in place.

        Pass the catalog's ``unchanged`` offers, if already available, to skip the anti-join that finds them.
        """
        offers = get_stored_table(catalog.sparkSession, self.target, "offer_catalog")
        if (
            self._is_in_place()
            and offers.exists()
            and _can_cast_losslessly(upserts, offers.read())
        ):
            offers.upsert(
                conform_to_schema(upserts, offers.read().schema.toDDL()),
                ["id"],
                progress=progress,
                deleted=deletes,
            )
        else:
            if unchanged is None:
                unchanged = catalog.join(
                    upserts.select("id").union(deletes), "id", "left_anti"
                )
            offers.replace(unchanged.unionByName(upserts), progress)
        return conform_to_schema(offers.read(), catalog.schema.toDDL())
