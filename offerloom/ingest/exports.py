"""Flat-file exports of the feeds: the spreadsheet export, code lists and combined outputs."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.text import spreadsheet_cell
from offerloom.ingest import feed_b
from offerloom.registry import job
from offerloom.session import checkpoint_frame, run_concurrently, resolve_output_folder
from offerloom.sources.files import export_csv, export_json, read_csv
from offerloom.sources.inputs import load

EXPORTED_FIELDS = """
    arrival_id id intitule description date_creation date_actualisation rome_code rome_libelle
    type_contrat type_contrat_libelle experience_libelle nombre_postes accessible_th alternance
    secteur_activite_libelle duree_travail_libelle lieu_travail.libelle lieu_travail.latitude
    lieu_travail.longitude lieu_travail.code_postal entreprise.nom entreprise.description
    salaire.libelle salaire.commentaire competences langues
""".split()


def to_spreadsheet_rows(arrivals: DataFrame) -> DataFrame:
    """Return one flat row per arrival, with spreadsheet-safe strings and timestamps truncated to seconds."""
    flat_df = feed_b.flattened(
        arrivals.dropDuplicates(["arrival_id"]), EXPORTED_FIELDS, spreadsheet_cell
    )
    return flat_df.withColumns(
        {
            name: F.date_trunc("second", name)
            for name in ("date_creation", "date_actualisation")
        }
    )


def code_lists(arrivals: DataFrame) -> DataFrame:
    """Count distinct arrivals per code and label for job codes, contract types and skills."""
    code_labels = arrivals.selectExpr(
        "arrival_id",
        """inline(concat(
            array(
                struct('metiers' as list_name, rome_code as code, rome_libelle as libelle),
                struct('types_contrats' as list_name, type_contrat as code, type_contrat_libelle as libelle)),
            transform(
                coalesce(competences, array()),
                skill -> struct('competences' as list_name, skill.code as code, skill.libelle as libelle))))""",
    )
    return (
        code_labels.dropna()
        .groupBy("list_name", "code", "libelle")
        .agg(F.expr("count(distinct arrival_id) as arrivals"))
    )


def combine_outputs(
    spark: SparkSession, paths: Sequence[str], output_path: str
) -> DataFrame:
    """Union the collectors' CSV outputs by column name and export the result.

    Missing columns are filled with null. All columns are read as strings to preserve leading
    zeros, and rows are not deduplicated.
    """
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined = reduce(union_by_name, (read_csv(spark, path) for path in paths))
    return read_csv(spark, export_csv(combined, output_path), combined.schema)


@job
def export_feed_b(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the employment service's offers as spreadsheet-safe CSV and as JSON.

    Returns the rows read back from the CSV, with null strings replaced by empty strings.
    """
    folder = f"{resolve_output_folder(spark, 'exports', out_dir)}/feed_b"
    export_df = checkpoint_frame(to_spreadsheet_rows(load(spark, data_dir, "feed_b")))
    export_tasks = [
        partial(export_csv, export_df, f"{folder}/csv"),
        partial(export_json, export_df, f"{folder}/json"),
    ]
    csv_folder, _ = run_concurrently(spark, export_tasks)
    return read_csv(spark, csv_folder, export_df.schema).fillna("")


@job
def extract_reference_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the codes and labels in the employment service's offers as CSV, partitioned by list name."""
    ref_lists = checkpoint_frame(code_lists(load(spark, data_dir, "feed_b")))
    export_csv(
        ref_lists,
        f"{resolve_output_folder(spark, 'exports', out_dir)}/code_lists",
        partition_by=["list_name"],
    )
    return ref_lists
