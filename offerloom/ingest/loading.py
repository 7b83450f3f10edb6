"""Load delivered files and offers into warehouse tables."""

import logging
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerloom.functions.dates import to_utc_date
from offerloom.operators.joins import estimate_size_bytes, salted_join
from offerloom.operators.ranking import get_max_id, with_new_ids
from offerloom.registry import job
from offerloom.session import run_concurrently, resolve_output_folder
from offerloom.sources import schemas
from offerloom.sources.files import conform_to_schema, read_csv, read_file
from offerloom.sources.folders import Folder
from offerloom.sources.inputs import (
    EXTRACTION_DAY,
    load,
    create_local_frame,
    get_stored_table,
)
from offerloom.sources.tables import Table

log = logging.getLogger(__name__)

NULL_TOKEN = "\\N"
LIST_NAMES = """
    competence contrat domaine lemma metier romecode seniorite softskill stopword teletravail type_entreprise
""".split()
GZIP_BYTES_PER_TASK = 16 << 20
DELIVERY_TIMESTAMP_PATTERN = re.compile(r"\d{4}-?\d{2}-?\d{2}(?:[T_-]?\d{6})?")


@dataclass(frozen=True)
class Delivery:
    """A source file with its target table, target layers and schema.

    If ``lenient`` is set, rows may have too few or too many fields, and empty strings are loaded as null.
    """

    path: str
    table_name: str
    layers: Sequence[str]
    schema: str
    lenient: bool = False


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a table load: ``loaded``, ``skipped`` (already populated) or ``failed``."""

    layer: str
    table_name: str
    status: str
    rows: int = 0
    error: str | None = None


def get_standard_deliveries(folder: str, list_names: Sequence[str]) -> list[Delivery]:
    """Return the files for the initial warehouse load: raw lists, and dimensions for silver and gold."""
    raw_layers = ["raw"]
    dim_layers = ["silver", "gold"]
    return [
        Delivery(
            f"{folder}/raw_candidat.csv",
            "raw_candidat",
            raw_layers,
            schemas.RAW_CANDIDAT,
            lenient=True,
        ),
        Delivery(
            f"{folder}/raw_softskill.csv",
            "raw_softskill",
            raw_layers,
            schemas.RAW_SOFTSKILL,
        ),
        Delivery(f"{folder}/rome_tree.csv", "rome_tree", raw_layers, schemas.ROME_TREE),
        Delivery(f"{folder}/dim_lieu.csv", "dim_lieu", dim_layers, schemas.DIM_LIEU),
        Delivery(
            f"{folder}/dim_entreprise.parquet",
            "dim_entreprise",
            dim_layers,
            schemas.DIM_ENTREPRISE,
        ),
        *(
            Delivery(
                f"{folder}/dim_{name}.csv",
                f"dim_{name}",
                dim_layers,
                schemas.LIST_ENTRIES,
            )
            for name in list_names
        ),
    ]


def _load_if_empty(
    spark: SparkSession, delivery: Delivery, layer: str, warehouse: str
) -> LoadResult:
    table = Table(spark, f"{warehouse}/{layer}/{delivery.table_name}")
    try:
        if table.exists() and not table.read().isEmpty():
            return LoadResult(layer, delivery.table_name, "skipped")
        df = read_file(
            spark,
            delivery.path,
            delivery.schema,
            null=NULL_TOKEN,
            strict=not delivery.lenient,
        )
        if delivery.lenient:
            df = df.replace("", None)
        observation = Observation()
        table.append(df.observe(observation, F.expr("count(*) as rows")))
        return LoadResult(layer, delivery.table_name, "loaded", observation.get["rows"])
    except (ValueError, PySparkException, Py4JJavaError) as error:
        log.error("could not load %s into %s: %s", delivery.path, table.path, error)
        return LoadResult(layer, delivery.table_name, "failed", error=str(error))


def load_deliveries(
    spark: SparkSession, deliveries: Sequence[Delivery], warehouse: str
) -> list[LoadResult]:
    """Load each file into its target layers, skipping tables that are already populated.

    A failed load leaves its table unchanged and doesn't stop the other loads.
    """
    load_tasks = [
        partial(_load_if_empty, spark, delivery, layer, warehouse)
        for delivery in deliveries
        for layer in delivery.layers
    ]
    return run_concurrently(spark, load_tasks)


def find_latest_delivery(spark: SparkSession, landing_dir: str) -> str:
    """Return the file or folder in ``landing_dir`` with the latest date (and optional time) in its name."""
    candidates = [
        (re.sub(r"\D", "", timestamp_match[0]), name)
        for name in Folder(spark, landing_dir).names()
        if not name.startswith(("_", "."))
        and (timestamp_match := DELIVERY_TIMESTAMP_PATTERN.search(name))
        if name.endswith(".csv.gz") or "." not in name
    ]
    if not candidates:
        raise FileNotFoundError(f"no offer delivery in {landing_dir}")
    return f"{landing_dir}/{max(candidates)[1]}"


def last_id(table: Table, id_col: str) -> int:
    """Return the highest id assigned in a table, using its progress metadata when available to avoid a scan."""
    stored_id = table.progress().get("last_id")
    return (
        get_max_id(table.read(), id_col)
        if stored_id is None and table.exists()
        else stored_id or 0
    )


def conform_to_bronze_schema(offers: DataFrame, bronze: Table) -> DataFrame:
    """Offer lines in their declared types, with their extraction day if the table is partitioned by it."""
    offers = conform_to_schema(offers, schemas.RAW_OFFRE)
    return (
        offers.withColumn(EXTRACTION_DAY, to_utc_date("date_extraction"))
        if bronze.partition_by
        else offers
    )


def get_bronze_table(spark: SparkSession, warehouse: str, data_dir: str) -> Table:
    """Return the bronze offers table, seeding it from any history in ``data_dir`` if it doesn't exist yet."""
    bronze = get_stored_table(spark, warehouse, "raw_offre")
    has_history_file = Folder(spark, data_dir).holds("raw_offre.parquet")
    if not bronze.exists() and (
        has_history_file or get_stored_table(spark, data_dir, "raw_offre").exists()
    ):
        history = load(spark, data_dir, "raw_offre")
        bronze.replace(
            conform_to_bronze_schema(history, bronze),
            {"last_id": get_max_id(history, "id_offre")},
        )
    return bronze


def append_lines(bronze: Table, offers: DataFrame, progress: dict | None = None) -> int:
    """Append offers to bronze with new sequential ids and return the row count."""
    previous_max_id = last_id(bronze, "id_offre")
    offers_with_ids, count = with_new_ids(offers, "id_offre", previous_max_id)
    bronze.append(
        conform_to_bronze_schema(offers_with_ids, bronze),
        {**(progress or {}), "last_id": previous_max_id + count},
    )
    return count


def append_latest_delivery(spark: SparkSession, landing_dir: str, bronze: Table) -> int:
    """Append the latest gzip CSV delivery to bronze with new ids and return its row count.

    Columns are matched by position. The delivery is skipped if it was the last one loaded.
    A malformed row fails the load and leaves the table unchanged.
    """
    delivery = find_latest_delivery(spark, landing_dir)
    if bronze.progress().get("delivery") == delivery:
        return 0
    offers = read_csv(spark, delivery, StructType.fromDDL(schemas.RAW_OFFRE)[1:])
    # Gzip isn't splittable, so a single task reads the file. Repartition to parallelize downstream work.
    num_partitions = max(
        estimate_size_bytes(offers) // GZIP_BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    count = append_lines(
        bronze,
        offers.repartition(num_partitions, F.monotonically_increasing_id()),
        {"delivery": delivery},
    )
    log.info("loaded %d rows from %s", count, delivery)
    return count


def add_companies(companies: Table, company_names: DataFrame, is_new: bool) -> int:
    """Insert names missing from the company table with new ids and return the number inserted."""
    company_names = company_names.toDF("company_name").dropna().distinct()
    if companies.exists():
        company_names = company_names.join(
            companies.read(), "company_name", "left_anti"
        )
    previous_max_id = last_id(companies, "id_entreprise")
    new_companies, count = with_new_ids(company_names, "id_entreprise", previous_max_id)
    if count or not companies.exists():
        companies.append(
            new_companies.withColumn("is_new_company", F.lit(is_new)),
            {"last_id": previous_max_id + count},
        )
    return count


@job
def initialise_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    list_names: Sequence[str] = LIST_NAMES,
) -> DataFrame:
    """Load the raw list and dimension files in ``data_dir`` and return each table's load status."""
    results = load_deliveries(
        spark,
        get_standard_deliveries(data_dir, list_names),
        resolve_output_folder(spark, "warehouse", out_dir),
    )
    return create_local_frame(
        spark,
        map(astuple, results),
        "layer string, table_name string, status string, rows bigint, error string",
    )


@job
def load_newest_offers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the latest offer delivery in ``data_dir`` to the bronze table and return that table."""
    warehouse = resolve_output_folder(spark, "warehouse", out_dir)
    bronze = get_bronze_table(spark, warehouse, warehouse)
    append_latest_delivery(spark, data_dir, bronze)
    return bronze.read()


@job
def load_companies_and_offers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert employers missing from the company table, then write each offer with its company id."""
    folder = resolve_output_folder(spark, "companies", out_dir)
    offers = load(spark, data_dir, "raw_offre").selectExpr(
        "id_offre",
        "id_local",
        "company_name",
        "date_created as date_publication",
        "salary_min as salaire",
    )
    companies = Table(spark, f"{folder}/companies")
    add_companies(
        companies,
        load(spark, data_dir, "dim_entreprise").select("nom_entreprise"),
        is_new=False,
    )
    add_companies(companies, offers.select("company_name"), is_new=True)
    enriched_offers = salted_join(
        offers, companies.read(), ["company_name"], "left", "id_offre"
    )
    enriched_offers = enriched_offers.select(
        *offers.columns, "is_new_company", "id_entreprise"
    )
    return Table(spark, f"{folder}/offers").replace(enriched_offers).read()
