"""The ROME job nomenclature: job titles, and the link tables from job codes to titles and soft skills."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.ranking import with_new_ids
from offerloom.registry import job
from offerloom.session import checkpoint_frame, run_concurrently, resolve_output_folder
from offerloom.sources.files import export_csv
from offerloom.sources.inputs import entries, load
from offerloom.sources.tables import Table

# Matches the masculine and feminine forms of a title, as in "Monteur / Monteuse en cycles".
GENDER_PAIR_PATTERN = r"([^\s/]+) / [^\s/]+"


def extract_domain_code() -> Column:
    """Extract the activity domain code, the first three characters of ``code_rome``."""
    return F.substring("code_rome", 1, 3)


def get_job_code_rows(tree: DataFrame) -> DataFrame:
    """Return the distinct nomenclature rows with a complete job code, which excludes headings."""
    complete_rows = tree.filter(
        " and ".join(f"trim({column}) != ''" for column in tree.columns)
    )
    return complete_rows.selectExpr(
        "famille || domaine || fiche as code_rome", "libelle"
    ).distinct()


def job_titles(tree: DataFrame, ref_lists: DataFrame) -> DataFrame:
    """Return the rows that match a reference job title, with their title code, domain code and search label."""
    ref_titles = (
        entries(ref_lists, "metier")
        .selectExpr("label as libelle", "code as code_appellation")
        .dropna()
        .distinct()
    )
    return (
        get_job_code_rows(tree)
        .join(ref_titles, "libelle")
        .select(
            "code_rome",
            "libelle",
            "code_appellation",
            extract_domain_code().alias("code_domaine"),
            F.regexp_replace("libelle", f"(?s){GENDER_PAIR_PATTERN}(.*)", "$1$2").alias(
                "libelle_search"
            ),
        )
    )


def _resolve_link_ids(
    pairs: DataFrame, ref_lists: DataFrame, list_name: str, join_col: str
) -> DataFrame:
    """Resolve (job code, value) pairs to their reference entry ids using case-insensitive joins."""
    pairs = (
        pairs.toDF("job_code", "value")
        .selectExpr("lower(job_code) as job_code", "lower(value) as value")
        .distinct()
    )
    code_lookup = entries(ref_lists, "romecode").selectExpr(
        "entry_id as id_rome", "lower(code) as job_code"
    )
    value_lookup = entries(ref_lists, list_name).selectExpr(
        f"entry_id as id_{list_name}", f"lower({join_col}) as value"
    )
    return (
        pairs.join(code_lookup, "job_code")
        .join(value_lookup, "value")
        .select("id_rome", f"id_{list_name}")
    )


def title_links(tree: DataFrame, ref_lists: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``id_rome`` and ``id_metier``."""
    return _resolve_link_ids(
        job_titles(tree, ref_lists).select("code_rome", "code_appellation"),
        ref_lists,
        "metier",
        "code",
    )


def softskill_links(softskills: DataFrame, ref_lists: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``id_rome`` and ``id_softskill``."""
    return _resolve_link_ids(
        softskills.select("code_rome", "summary"), ref_lists, "softskill", "label"
    )


def _write_silver_and_gold(
    links: DataFrame, table_name: str, out_dir: str | None
) -> DataFrame:
    spark = links.sparkSession
    warehouse_dir = resolve_output_folder(spark, "warehouse", out_dir)
    silver = Table(spark, f"{warehouse_dir}/silver/{table_name}").replace(links)
    return (
        Table(spark, f"{warehouse_dir}/gold/{table_name}").replace(silver.read()).read()
    )


@job
def build_job_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the job titles from the nomenclature and export them to CSV, along with the job code dimension."""
    export_dir = resolve_output_folder(spark, "nomenclature", out_dir)
    titles = checkpoint_frame(
        job_titles(
            load(spark, data_dir, "rome_tree"), load(spark, data_dir, "ref_lists")
        )
    )
    codes, _ = with_new_ids(
        titles.select("code_rome").distinct(), "id_rome", order=["code_rome"]
    )
    exports = {
        "job_titles": titles,
        "dim_romecode": codes.select("id_rome", "code_rome"),
    }
    run_concurrently(
        spark,
        [
            partial(export_csv, df, f"{export_dir}/{name}")
            for name, df in exports.items()
        ],
    )
    return titles


@job
def link_code_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the link table between job codes and job titles in the silver and gold layers."""
    links = title_links(
        load(spark, data_dir, "rome_tree"), load(spark, data_dir, "ref_lists")
    )
    return _write_silver_and_gold(links, "link_code_titles", out_dir)


@job
def link_code_softskills(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the link table between job codes and soft skills in the silver and gold layers."""
    links = softskill_links(
        load(spark, data_dir, "raw_softskill"), load(spark, data_dir, "ref_lists")
    )
    return _write_silver_and_gold(links, "link_code_softskills", out_dir)
