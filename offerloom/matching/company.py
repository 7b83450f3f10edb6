"""Resolve employers against the company register."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.columns import null_if_empty
from offerloom.operators.joins import with_lookups
from offerloom.operators.ranking import first_per_key
from offerloom.registry import job
from offerloom.sources.inputs import load

# Company size classes, ordered from most to least likely to be the intended employer.
SIZE_CLASSES = ["GE", "ETI", "PME"]


def _name_keys(name_col: str) -> list[Column]:
    lowercase_name = F.lower(name_col)
    first_word = null_if_empty(F.substring_index(F.trim(lowercase_name), " ", 1))
    return [lowercase_name.alias("whole_name"), first_word.alias("first_word")]


def preferred_companies(register: DataFrame) -> list[DataFrame]:
    """Build two lookup tables from the register: the top-ranked company per full name and per first word.

    First words such as "SARL" are heavily skewed join keys in both the register and the offers.
    After deduplication, each offer joins to at most two rows.
    """
    size_rank = F.nullif(
        F.array_position(F.lit(SIZE_CLASSES), F.col("categorie_entreprise")), F.lit(0)
    )
    companies = register.select(
        *_name_keys("nom_entreprise"),
        size_rank.alias("size_rank"),
        "siren",
        "nom_entreprise",
    ).filter("first_word is not null")
    order_by = [F.asc_nulls_last("size_rank"), "siren"]
    return [
        first_per_key(companies, [key], order_by).selectExpr(
            key, f"struct(siren, nom_entreprise) as by_{key}"
        )
        for key in ("whole_name", "first_word")
    ]


def resolve_companies(offers: DataFrame, lookups: Sequence[DataFrame]) -> DataFrame:
    """Match each offer to a company in ``lookups`` by full name, falling back to the first word."""
    keyed_offers = offers.select("id_offre", "id_local", *_name_keys("company_name"))
    return with_lookups(keyed_offers, lookups, "id_offre").selectExpr(
        "id_offre",
        "id_local",
        "coalesce(by_whole_name, by_first_word).siren as id_entreprise",
        "coalesce(by_whole_name, by_first_word).nom_entreprise as nom_entreprise",
        "by_whole_name is not null as is_exact",
    )


def best_companies(offers: DataFrame, register: DataFrame) -> DataFrame:
    """Return the best-matching company in the register for each offer."""
    return resolve_companies(offers, preferred_companies(register))


@job
def match_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each offer's employer in the register by full name or first word, larger companies first."""
    return best_companies(
        load(spark, data_dir, "raw_offre"), load(spark, data_dir, "dim_entreprise")
    )
