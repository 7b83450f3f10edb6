"""Match offer text against the reference list of skills."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.columns import explode_once
from offerloom.operators.joins import salted_join
from offerloom.operators.phrases import with_phrases
from offerloom.registry import job
from offerloom.sources.inputs import entries, load


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def skills_between_spaces(offers: DataFrame, ref_lists: DataFrame) -> DataFrame:
    """Return one row per offer and skill found, with a space on each side, in ``description`` or ``skills``."""
    skills = entries(ref_lists, "competence").select(
        F.expr("entry_id as id_competence"),
        F.expr("label as skill"),
        _pad_with_spaces(F.lower("label")).alias("phrase"),
    )
    search_columns = {
        "in_description": F.lower("description"),
        "in_skills": F.lower("skills"),
    }
    phrase_matches = with_phrases(
        offers, "id_offre", search_columns, skills.select("phrase")
    )
    mentions = phrase_matches.select(
        "id_offre",
        "id_local",
        F.explode(F.array_union(*search_columns)).alias("phrase"),
    )
    matched = salted_join(mentions, skills, ["phrase"], "inner", "id_offre")
    return matched.select("id_offre", "id_competence", "id_local", "skill")


def _mark_word_boundaries(column: str) -> Column:
    """Lowercase the text and add a space at both ends and around every non-word character.

    Substring matching between two strings in this form is equivalent to whole-word matching.
    """
    return _pad_with_spaces(
        F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}_]", " $0 ")
    )


def match_whole_word_skills(offers: DataFrame, ref_lists: DataFrame) -> DataFrame:
    """Return one row per offer and lowercase ``skill`` with a whole-word match in the description.

    For example, "java" does not match "javascript", but both "c" and "c++" match "c++,".
    """
    labels = (
        entries(ref_lists, "competence")
        .filter("label != ''")
        .selectExpr("lower(label) as skill")
        .distinct()
    )
    skills = labels.withColumn("phrase", _mark_word_boundaries("skill"))
    phrase_matches = with_phrases(
        offers,
        "id_offre",
        {"phrases": _mark_word_boundaries("description")},
        skills.select("phrase"),
    )
    mentions = phrase_matches.select(
        *offers.drop("description").columns, explode_once("phrases").alias("phrase")
    )
    return salted_join(mentions, skills, ["phrase"], "inner", "id_offre").drop("phrase")


@job
def match_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all single-word and multi-word reference skills in each offer's description or skills text."""
    return skills_between_spaces(
        load(spark, data_dir, "raw_offre", spread=True),
        load(spark, data_dir, "ref_lists"),
    )
