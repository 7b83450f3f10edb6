"""Test reports on small inputs against hand-computed results."""

import math

import pytest

from offerloom.analytics.catalog import title_crosstabs
from offerloom.analytics.demand import demand_features
from offerloom.analytics.feeds import feed_b_report, salary_boxplots, salary_by_contract
from offerloom.ingest.collection import collection_quota
from offerloom.text.terms import tfidf_weights
from tests.support import records, parse_utc, write_tables


def bronze(*rows: dict) -> list[dict]:
    """Build bronze rows for one day in load order, each with a unique `id_local` unless overridden."""
    defaults = {"date_extraction": parse_utc("2025-06-30")}
    return [
        {"id_offre": index, "id_local": str(index), **defaults, **row}
        for index, row in enumerate(rows)
    ]


def test_salary_by_contract_uses_latest_record_per_offer(spark, tmp_path):
    arrivals = [
        ("a", "CDI", "Annuel de 1.00 Euros"),
        ("a", "CDI", "Mensuel de 2000,00 Euros sur 13 mois"),
        ("b", "CDI", "Journalier de 100.00 à 150.00 Euros"),
        ("c", "CDI", "Annuel de 32000.00 Euros"),
        ("d", "CDD", "Horaire de 10.00 Euros"),
        ("e", "CDD", "Selon profil"),
        ("f", None, "Annuel de 5.00 Euros"),
        (None, "CDD", "Annuel de 5.00 Euros"),
    ]
    feed_rows = [
        {
            "arrival_id": index,
            "id": offer_id,
            "type_contrat_libelle": contract,
            "salaire": {"libelle": salary},
        }
        for index, (offer_id, contract, salary) in enumerate(arrivals)
    ]
    assert sorted(
        salary_by_contract(spark, write_tables(tmp_path, feed_b=feed_rows)).collect()
    ) == [
        ("CDD", 1, 18_200, 18_200, 18_200, 18_200, None),
        ("CDI", 3, 28_000, 26_000, 26_000, 32_000, 3464.1016),
    ]


def test_tfidf_includes_empty_offers_in_document_count(spark, tmp_path):
    offers = [
        {"id": n, "description": text}
        for n, text in enumerate(["Les Étés, été à puits", "puits", None])
    ]
    stop_word = {"entry_id": 1, "list_name": "stopword", "label": "les"}
    weights_df = tfidf_weights(
        spark, write_tables(tmp_path, offer_catalog=offers, ref_lists=[stop_word])
    )
    rare_idf = math.log(4 / 2) + 1
    common_idf = math.log(4 / 3) + 1
    l2_norm = math.hypot(rare_idf, rare_idf, common_idf)
    assert sorted(weights_df.collect()) == [
        (0, "ete", 1, 1, pytest.approx(rare_idf / l2_norm)),
        (0, "etes", 1, 1, pytest.approx(rare_idf / l2_norm)),
        (0, "puits", 1, 2, pytest.approx(common_idf / l2_norm)),
        (1, "puits", 1, 2, pytest.approx(1)),
    ]


def test_collection_quota_is_split_across_terms_per_code_then_capped(spark, tmp_path):
    searches = (
        [("A", "un")] * 8 + [("A", "deux")] * 8 + [("A", "trois")] + [("B", "un")] * 9
    )
    arrivals = [
        {
            "arrival_id": index,
            "fetched_at": parse_utc("2025-07-01"),
            "code_rome": code,
            "search_term": term,
        }
        for index, (code, term) in enumerate(searches)
    ]
    input_dir = write_tables(tmp_path, feed_a=arrivals * 2)
    selected_rows = records(
        collection_quota(spark, input_dir).filter("max_results = 20"), "arrival_id"
    )
    assert [row["arrival_id"] for row in selected_rows] == [
        *range(6),
        *range(8, 14),
        *range(16, 26),
    ]
    assert [row["term_quota"] for row in selected_rows] == [6] * 13 + [20] * 9
    assert [row["within_cap"] for row in selected_rows] == [True] * 20 + [False] * 2


def test_crosstab_includes_zero_count_cells(spark, tmp_path):
    pairs = [
        ("Foreur", "Mines"),
        ("Foreur", "Mines"),
        ("Relieur", "Arts"),
        ("Voilier", None),
        (None, "Mer"),
    ]
    offers = [
        {"id": n, "nom_metier": title, "nom_domaine": domain}
        for n, (title, domain) in enumerate(pairs)
    ]
    assert sorted(
        title_crosstabs(spark, write_tables(tmp_path, offer_catalog=offers))
        .drop("axis")
        .collect()
    ) == [
        ("Foreur...", "Arts", 0),
        ("Foreur...", "Mines", 2),
        ("Relieur...", "Arts", 1),
        ("Relieur...", "Mines", 0),
    ]


def test_feed_b_report_counts_latest_records_and_groups_rare_contracts(spark, tmp_path):
    offers = [
        {
            "arrival_id": n,
            "id": str(max(n, 1)),
            "type_contrat_libelle": contract,
            "lieu_travail": {"code_postal": code},
        }
        for n, (contract, code) in enumerate(
            zip("ZAABCDEFGHIJ", ["01000"] * 4 + ["2A004"] * 7 + ["02100"])
        )
    ]
    places = [
        {"id_lieu": 1, "code_postal": "01999", "departement": "Amont", "region": "Nord"}
    ]
    rows = feed_b_report(
        spark, write_tables(tmp_path, feed_b=offers, dim_lieu=places)
    ).collect()
    assert sorted(
        row for row in rows if row.section != "contract" or row.rank in (1, 9)
    ) == [
        ("contract", 1, "A", 2, 200 / 11),
        ("contract", 9, "Autres", 2, 200 / 11),
        ("department", 1, "01", 3, 75),
        ("department", 2, "02", 1, 25),
        ("region", 1, "Amont (Nord)", 3, 100),
    ]


def test_boxplot_whiskers_exclude_outliers(spark, tmp_path):
    offers = [
        {"arrival_id": salary, "id": str(salary), "type_contrat_libelle": "CDI"}
        | {"salaire": {"libelle": f"Annuel de {salary}.00 Euros"}}
        for salary in (10, 20, 30, 40, 1000)
    ]
    boxplots_df = salary_boxplots(spark, write_tables(tmp_path, feed_b=offers))
    assert boxplots_df.collect() == [("CDI", 20, 30, 40, 10, 40, 5, 1)]


def test_demand_features_handle_short_time_series(spark, tmp_path):
    extracts = [
        ("a", "03-07"),
        ("a", "03-07"),
        ("a", "03-09"),
        ("b", "03-09"),
        ("c", "03-09"),
    ]
    offers = [
        {
            "id_local": local_id,
            "code_rome": "x",
            "date_extraction": parse_utc(f"2025-{day}"),
        }
        for local_id, day in extracts
    ]
    rows = records(
        demand_features(spark, write_tables(tmp_path, raw_offre=offers)), "day"
    )
    feature_cols = (
        "demand",
        "lag_1",
        "lag_7",
        "ma_7",
        "volatility",
        "month_sin",
        "weekend_trend",
    )
    assert [tuple(row[column] for column in feature_cols) for row in rows] == [
        (1, 1, None, 1, pytest.approx(math.sqrt(2)), 1, 0),
        (3, 1, None, 2, pytest.approx(math.sqrt(2)), 1, 2),
    ]
