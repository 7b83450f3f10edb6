"""Direct lookups: offers and dimension rows by id, and soft skills by job code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.joins import salted_join
from offerloom.registry import job
from offerloom.sources.inputs import entries, load, create_local_frame
from offerloom.warehouse.candidates import wishes
from offerloom.warehouse.nomenclature import softskill_links

ANSWER_COLUMNS = [
    "id",
    "id_local",
    "title",
    "type_contrat",
    "ville",
    "code_rome",
    "nom_entreprise",
]


def answer_lookups(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the offer for each GET request by id or, if no id is given, the latest offer with its source id."""
    lookups = (
        requests.filter("verb = 'GET'")
        .select("request_id", "offer_id", "id_local")
        .distinct()
    )
    latest_ids = catalog.groupBy("id_local").agg(F.expr("max(id) as newest_id"))
    resolved = salted_join(lookups, latest_ids, ["id_local"], "left", "request_id")
    resolved = resolved.selectExpr(
        "request_id", "coalesce(offer_id, newest_id) as wanted_id"
    )
    offers = catalog.selectExpr("id as wanted_id", *ANSWER_COLUMNS)
    results = salted_join(resolved, offers, ["wanted_id"], "left", "request_id")
    return results.selectExpr("request_id", "id is not null as found", *ANSWER_COLUMNS)


def lookup_dimension_rows(
    lookups: DataFrame, ref_lists: DataFrame, places: DataFrame
) -> DataFrame:
    """Look up each row's ``dimension`` and ``id``, adding a ``found`` flag and the dimension attributes.

    A dimension is ``lieu`` or the name of a reference list, such as ``romecode``. The first column of
    ``lookups`` salts the join to mitigate skew from frequently requested ids.
    """
    reference_rows = ref_lists.filter("list_name != 'lieu'").withColumnsRenamed(
        {"list_name": "dimension", "entry_id": "id"}
    )
    place_rows = places.withColumnRenamed("id_lieu", "id").withColumn(
        "dimension", F.lit("lieu")
    )
    dimension_rows = reference_rows.unionByName(place_rows, allowMissingColumns=True)
    results = salted_join(
        lookups,
        dimension_rows.withColumn("found", F.lit(True)),
        ["dimension", "id"],
        "left",
        lookups.columns[0],
    )
    return results.selectExpr(
        *lookups.columns,
        "found is not null as found",
        *dimension_rows.drop("dimension", "id").columns
    )


def lookup_softskills(
    codes: DataFrame, links: DataFrame, ref_lists: DataFrame
) -> DataFrame:
    """Return the soft skills linked to each ``code_rome`` in ``codes`` that exists in the reference list."""
    reference_codes = entries(ref_lists, "romecode").selectExpr(
        "entry_id as id_rome", "code as code_rome"
    )
    skills = entries(ref_lists, "softskill").selectExpr(
        "entry_id as id_softskill", "label as summary", "detail as details"
    )
    matched_codes = reference_codes.join(
        codes.select("code_rome").distinct(), "code_rome"
    )
    code_skills = matched_codes.join(links, "id_rome").join(skills, "id_softskill")
    return code_skills.select(
        "code_rome", "id_softskill", "summary", "details"
    ).distinct()


@job
def lookup_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all logged offer lookups by id or by source id."""
    return answer_lookups(
        load(spark, data_dir, "offer_catalog"), load(spark, data_dir, "api_requests")
    )


@job
def lookup_dimensions(
    spark: SparkSession, data_dir: str, ids: Sequence[tuple[str, int]] | None = None
) -> DataFrame:
    """Look up the given (dimension, id) pairs, defaulting to all candidate preferences."""
    if ids is None:
        lookups = wishes(load(spark, data_dir, "raw_candidat")).toDF(
            "id_candidat", "dimension", "id"
        )
    else:
        lookups = create_local_frame(
            spark, ids, "dimension string, id bigint"
        ).distinct()
    return lookup_dimension_rows(
        lookups, load(spark, data_dir, "ref_lists"), load(spark, data_dir, "dim_lieu")
    )


@job
def softskills_of_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the soft skills of every job code that published offers use."""
    ref_lists = load(spark, data_dir, "ref_lists")
    links = softskill_links(load(spark, data_dir, "raw_softskill"), ref_lists)
    return lookup_softskills(load(spark, data_dir, "offer_catalog"), links, ref_lists)
