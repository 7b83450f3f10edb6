"""Validate and flatten the employment service's records, and map them to the common offer schema."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from offerloom.functions import salary
from offerloom.functions.columns import decoded, null_if_empty

SOURCE = "feed_b"
REQUIRED_FIELDS = ("id", "intitule", "date_creation", "date_actualisation")

# Map the employment service's contract type and experience codes to warehouse labels.
CONTRACT_TYPES = {
    "MIS": "Mission intérimaire",
    "SAI": "Travail saisonnier",
    "LIB": "Profession libérale",
}
EXPERIENCE_LABELS = {
    "D": "Débutant accepté",
    "S": "Expérience souhaitée",
    "E": "Expérience exigée",
}


def validated(arrivals: DataFrame) -> DataFrame:
    """Add a ``rejection`` reason, which is null for valid offers."""
    when_clauses = " ".join(
        f"when {name} is null then 'no {name}'" for name in REQUIRED_FIELDS
    )
    return arrivals.selectExpr("*", f"case {when_clauses} end as rejection")


def _extract_labels(array_col: str) -> Column:
    labels = F.array_compact(f"{array_col}.libelle")
    return F.when(F.size(labels) > 0, labels)


def normalized(records: DataFrame) -> DataFrame:
    """Map validated arrivals to the common offer schema, keeping the ``rejection`` column."""
    salary_text = F.col("salaire.libelle")
    salary_min, salary_max = salary.parse_range_lenient(salary_text)
    contract_type = decoded(null_if_empty("type_contrat"), CONTRACT_TYPES)
    experience = decoded(
        "experience_exige", EXPERIENCE_LABELS, otherwise=F.col("experience_libelle")
    )
    return records.select(
        "arrival_id",
        "id",
        F.lit(SOURCE).alias("source"),
        F.expr("intitule as title"),
        "description",
        F.expr("entreprise.nom as company_name"),
        F.expr("lieu_travail.libelle as location_name"),
        "lieu_travail.latitude",
        "lieu_travail.longitude",
        F.expr("date_creation as date_created"),
        F.expr("date_actualisation as date_updated"),
        contract_type.alias("contract_type"),
        F.nullif("type_contrat_libelle", contract_type).alias("contract_duration"),
        null_if_empty("duree_travail_libelle_converti").alias("working_hours"),
        salary_min.alias("salary_min"),
        salary_max.alias("salary_max"),
        F.lit("EUR").alias("salary_currency"),
        F.lower(salary.extract_pay_period(salary_text, salary.STORED_PERIODS)).alias(
            "salary_period"
        ),
        F.when(F.col("experience_exige") != "", experience).alias(
            "experience_required"
        ),
        F.expr("rome_libelle as category"),
        F.expr("secteur_activite_libelle as sector"),
        null_if_empty("contact.url_postulation").alias("application_url"),
        null_if_empty("origine_offre.url_origine").alias("source_url"),
        _extract_labels("competences").alias("skills"),
        F.expr("accessible_th as is_handicap_accessible"),
        F.expr("rome_code as code_rome"),
        _extract_labels("langues").alias("langues"),
        F.expr("fetched_at as date_extraction"),
        "rejection",
    )


def flattened(
    records: DataFrame,
    fields: Sequence[str],
    clean_text: Callable[[Column | str], Column],
) -> DataFrame:
    """Flatten ``fields``: rename ``a.b`` to ``a_b``, serialize arrays to JSON and apply ``clean_text`` to all strings."""
    flat_df = records.selectExpr(
        *(f"{field} {field.replace('.', '_')}" for field in fields)
    )
    cleaned_columns = {}
    for field in flat_df.schema:
        if isinstance(field.dataType, ArrayType):
            cleaned_columns[field.name] = clean_text(
                F.to_json(field.name, {"ignoreNullFields": "false"})
            )
        elif isinstance(field.dataType, StringType):
            cleaned_columns[field.name] = clean_text(field.name)
    return flat_df.withColumns(cleaned_columns)
