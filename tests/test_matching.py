"""Tests for matcher precedence rules, using offers with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from offerloom.matching import rules
from offerloom.matching.company import best_companies
from offerloom.matching.domain import best_domains
from offerloom.matching.place import _index_by_match_key, _build_gazetteer, best_places
from offerloom.matching.skills import match_whole_word_skills, skills_between_spaces
from offerloom.sources.inputs import load
from tests.support import assert_same_rows, make_input_df, records


@pytest.fixture
def ref_lists(spark, odd_folder):
    return load(spark, odd_folder, "ref_lists")


def make_offers_df(spark, *rows: dict):
    return make_input_df(
        spark,
        "raw_offre",
        [{"id_offre": offer_id, **row} for offer_id, row in enumerate(rows)],
    )


def column(df, name: str) -> list:
    return [row[name] for row in records(df, "id_offre")]


def test_labels_outrank_keywords_and_lower_priority_rules_break_ties(spark, ref_lists):
    offers_df = make_offers_df(
        spark,
        {"contract_type": "CDD", "description": "en alternance"},
        {"description": "stagiaire en apprentissage"},
        {"contract_type": "CDD ou CDI"},
        {"contract_duration": "Franchise"},
        {"description": "rien"},
    )
    labels = {row.entry_id: row.label for row in ref_lists.collect()}
    matched_ids = column(
        rules.best_entries(offers_df, ref_lists, rules.CONTRACT), "id_contrat"
    )
    assert [labels.get(entry_id) for entry_id in matched_ids] == [
        "CDD",
        "Alternance",
        "CDI",
        "Freelance",
        None,
    ]


@pytest.mark.parametrize(
    "rule_set",
    [rules.CONTRACT, rules.SENIORITY, rules.REMOTE_WORK],
    ids=lambda x: x.list_name,
)
def test_join_and_inline_matching_return_same_rows(shuffling, odd_folder, rule_set):
    offers_df = load(shuffling, odd_folder, "raw_offre")
    ref_lists_df = load(shuffling, odd_folder, "ref_lists")
    joined_df = rules.with_best_entry(offers_df, ref_lists_df, rule_set, inline_limit=0)
    assert_same_rows(
        joined_df, rules.with_best_entry(offers_df, ref_lists_df, rule_set)
    )


def test_full_name_match_outranks_company_size(spark):
    companies = [
        ("3", "SARL Un", None),
        ("2", " sarl deux", "GE"),
        ("1", "SARL Trois", "PME"),
        ("0", " ", "GE"),
    ]
    columns = ("siren", "nom_entreprise", "categorie_entreprise")
    companies_df = make_input_df(
        spark,
        "dim_entreprise",
        [dict(zip(columns, company, strict=True)) for company in companies],
    )
    offers_df = make_offers_df(
        spark,
        *(
            {"company_name": name}
            for name in ("sarl un", "SARL Un ", "Autre", " ", None)
        ),
    )
    assert column(best_companies(offers_df, companies_df), "id_entreprise") == [
        "3",
        "2",
        None,
        None,
        None,
    ]


def test_places_are_ranked_by_distance_then_name_then_population(spark, odd_folder):
    cases = [
        (("Rive", "45", "1"), 1),
        (("02 - Montval", "45", "1"), 3),
        (("Valdorie", "0", "0"), 5),
        (("Valdorie", None, None), 6),
        (("Sans", "0", "0"), 6),
        (("Amont, Basse-Quervane", "45,0", "1,0"), 1),
        ((None, "-16.5", "-179.999"), 7),
        (("Nulle part", "0", "0"), None),
    ]
    columns = ("location_name", "latitude", "longitude")
    offers_df = make_offers_df(
        spark, *(dict(zip(columns, location, strict=True)) for location, _ in cases)
    )
    assert column(
        best_places(offers_df, load(spark, odd_folder, "dim_lieu")), "id_lieu"
    ) == [place_id for _, place_id in cases]


def test_country_match_key_does_not_skew_partitions(shuffling):
    string_exprs = (
        f"'{name}' as {name}"
        for name in ("code_postal", "ville", "departement", "region", "pays")
    )
    numeric_exprs = (
        "id as id_lieu",
        "id as population",
        "45 as latitude",
        "1 as longitude",
    )
    match_keys_df = _index_by_match_key(
        _build_gazetteer(
            shuffling.range(0, 4000, 1, 4).selectExpr(*numeric_exprs, *string_exprs)
        )
    )
    assert "Partial" in match_keys_df._jdf.queryExecution().executedPlan().toString()
    country_df = match_keys_df.withColumn("task", F.spark_partition_id()).filter(
        "clue = 'name:pays'"
    )
    assert (
        max(row_count for _, row_count in country_df.groupBy("task").count().collect())
        == 1000
    )
    assert country_df.filter("is_largest").select("id_lieu").collect() == [(3999,)]


def test_sector_and_description_are_scored_for_the_same_domain(spark, ref_lists):
    offers_df = make_offers_df(
        spark,
        {
            "sector": "Python-divers",
            "description": "les batteries, traduction, forage et divers",
        },
        {},
    )
    assert column(best_domains(offers_df, ref_lists), "score") == [
        pytest.approx(0.6 * 50 + 0.4 * 25),
        None,
    ]


def test_space_delimited_and_whole_word_skill_matching(spark, ref_lists):
    offers_df = make_offers_df(
        spark, {"description": "SQL ou javascript, C++, asp.net et norme X 40 Pro fin"}
    )
    assert sorted(column(skills_between_spaces(offers_df, ref_lists), "skill")) == [
        "norme X 40",
        "norme X 40 Pro",
    ]
    assert sorted(column(match_whole_word_skills(offers_df, ref_lists), "skill")) == [
        "c",
        "c++",
        "norme x 40",
        "norme x 40 pro",
        "sql",
    ]
