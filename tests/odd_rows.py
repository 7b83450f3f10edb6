"""Small input tables of edge-case values.

All data is synthetic, including the people and the deliberately malformed JSON.
Each column is sampled from a short list, so that ties, duplicates and nulls occur in many combinations.
"""

import json
import random
from collections.abc import Sequence
from decimal import Decimal

from tests.support import parse_utc

DESCRIPTIONS = [
    None,
    "",
    " ",
    "Poste en CDI, télétravail. Outils : Python SQL c++ et 100% a_b ici",
    "Python en tête, puis java, javascript et C++, .net enfin Python",
    'STAGE puis alternance ; "expert" confirmé \\N sur site, hybride\r\nligne\rfin\n\tdu texte\\',
    "De\u0301veloppeur Python backend,\u00a0œuvre 🚀 débutant - mission de forage, traduction",
    "Développeur python Backend  norme X 40  Pro norme X 40 fin ; 2 à 3 jours au bureau",
    "#forage,les-dossiers.et'batteries mesures faire 2024 x1 \x01\x7f\u2028\x85 intérim à distance ",
    "Senior en cdd. " + "les dossiers et mesures du forage " * 1100 + " SQL fin",
]
COMPANIES = [
    None,
    "",
    "  ",
    "SARL Un",
    "sarl un",
    " SARL Un",
    "SARL Autre",
    "Été",
    "ÉTÉ Sud",
    "Seule",
    "SARL\tUn",
]
CODES = [None, "A1101", "A1101", "a1101", "A1102", "B1201", "Z9999", "A1101 ", ""]
TIMESTAMPS = [
    None,
    parse_utc("1970-01-01T00:00:00"),
    parse_utc("1969-12-31T23:59:59.5"),
    parse_utc("2023-12-31T23:59:59"),
    parse_utc("2024-01-01T00:00:00"),
    parse_utc("2025-03-09T10:30:00.123456"),
    parse_utc("2025-05-31T23:30:00"),
    parse_utc("2025-06-04T00:00:00"),
    parse_utc("2025-06-20T05:00:00"),
    parse_utc("2025-06-20T05:00:00"),
    parse_utc("2025-07-04T12:00:00"),
    parse_utc("2099-12-31T00:00:00"),
]
EXTRACTION_TIMESTAMPS = [
    parse_utc(f"2025-{day}")
    for day in (
        "01-01T00:00",
        "03-09T23:59",
        "03-10T01:00",
        "04-01T00:00",
        "06-30T23:30",
    )
]
FETCH_TIMESTAMPS = [
    parse_utc("2025-07-01T00:00:00"),
    parse_utc("2025-07-01T23:59:59"),
    parse_utc("2025-07-04T00:00:00"),
]
SALARY_TEXTS = [
    None,
    "",
    "À convenir",
    "Mensuel de 1800,50 Euros à 2000,00 Euros sur 13 mois",
    "Mensuel de 1800.00 à 2100.00 Euros sur 12.5 mois",
    "Horaire Annuel de 30000.00 a 35000.00 Euros",
    "Horaire de 12 Euros",
    "Journalier de 100.00 Euros",
    "Hebdomadaire de 500.00 Euros sur 6 mois",
    "mensuel : 1500. € brut",
]

REF_LISTS = {
    "contrat": [
        (None, label, None)
        for label in (
            "CDD",
            "CDI",
            "cdi",
            "Intérim",
            "Stage",
            "Alternance",
            "Freelance",
            None,
        )
    ],
    "seniorite": [
        (None, label, None) for label in ("Junior", "Confirmé", "Senior", "Poste", None)
    ],
    "teletravail": [
        (None, label, None) for label in ("Hybride", "Sur site", "À distance")
    ],
    "type_entreprise": [(None, "PME", "12 299"), (None, "GE", None)],
    "domaine": [
        ("A11", "Forage, traduction et batteries", None),
        ("B12", "Forage-python", None),
        ("C13", None, None),
    ],
    "romecode": [
        ("A1101", "Un", None),
        ("a1101", "Bis", None),
        ("A1102", None, None),
        ("B1201", "Deux", None),
        (None, "x", None),
    ],
    "metier": [
        ("7a", "Monteur / Monteuse en cycles / motos", None),
        ("7A", "Autre", None),
        ("8", "Foreur", None),
        (None, "Foreur", None),
    ],
    "competence": [
        (None, label, detail)
        for label, detail in [
            *[
                ("Python", "Langage"),
                ("python", "langage"),
                ("SQL", None),
                ("SQL", "Base"),
                ("C", "Langage"),
            ],
            *[
                ("C++", "Langage"),
                ("Java", "Langage"),
                (".NET", "Outil"),
                ("100% a_b", "Outil"),
                ("1_0%", "Outil"),
            ],
            *[
                ("norme X 40", "Norme"),
                ("norme X 40 Pro", "Norme"),
                ("", "Vide"),
                (None, "Rien"),
            ],
        ]
    ],
    "softskill": [
        (None, "Clarté", "Dire, puis faire"),
        (None, "CLARTÉ", "Crier"),
        (None, "Calme", None),
    ],
    "stopword": [
        (None, word, None) for word in ("les", "les", "et", "en", "puis", "du", None)
    ],
    "lemma": [
        *[
            ("mesures", None, None),
            ("mesures", "mesure", None),
            ("mesures", "autre", None),
        ],
        *[
            ("mesure", "mesurer", None),
            ("les", "le", None),
            ("outils", "action", None),
            (None, "rien", None),
        ],
    ],
}

LOCATIONS = [
    (
        "01000",
        "Mont",
        "Aval",
        "Basse-Quervane",
        "Valdorie",
        "45.000000",
        "1.000000",
        100,
    ),
    (
        "01200",
        "Mont",
        "Aval",
        "Basse-Quervane",
        "Valdorie",
        "45.000000",
        "1.000000",
        100,
    ),
    (
        "02000",
        "Montval",
        "Amont",
        "Basse-Quervane",
        "Valdorie",
        "45.000000",
        "1.000000",
        None,
    ),
    ("02100", "Rive", "Amont", "Haute", "Valdorie", "45.060000", "1.050000", 900),
    ("2A004", "Mont", "Île", None, "Valdorie", "41.900000", "-0.250000", 50),
    ("03000", "Sans", "Aval", "Haute", "Valdorie", None, "2.000000", 5000),
    ("98800", "Est", "Loin", "Océan", "Valdorie", "-16.500000", "179.990000", 7),
    ("98810", "Ouest", "Loin", "Océan", None, "-16.500000", "-179.980000", 7),
    (None, None, None, None, "Glace", "89.970000", "120.000000", 0),
]
COORDINATES = [
    *[
        ("45.0", "1.0"),
        ("45", "1"),
        ("45.05", "1.04"),
        ("44.2", "0.3"),
        ("0", "0"),
        ("-16.5", "180"),
        ("89.99", "-60"),
    ],
    *[
        ("45,0", "1,0"),
        ("n/a", "1"),
        ("999", "999"),
        ("NaN", "Infinity"),
        ("", ""),
        (None, None),
        ("45", None),
    ],
]
LOCATION_LABELS = [
    None,
    "",
    "MONT",
    "02 - Montval",
    "Rive, Aval",
    "Valdorie",
    "Haute",
    "Glace",
    "à 98810",
    "2A - Sans",
    "Île 1 2",
]


def _sample_fields(rng: random.Random, **choices: Sequence) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _generate_offers(rng: random.Random) -> list[dict]:
    return [
        {
            "id_offre": 3 * i - 20,
            **dict(
                zip(("latitude", "longitude"), rng.choice(COORDINATES), strict=True)
            ),
            **_sample_fields(
                rng,
                id_local=["hot"] * 40
                + [f"k{index}" for index in range(80)]
                + ["K1", "é", "～", "🚀", ""],
                source=["feed_a", "feed_b", "feed_b"],
                title=[None, "", " Titre "],
                description=DESCRIPTIONS[:-1] if i % 30 else DESCRIPTIONS[-1:],
                company_name=COMPANIES,
                location_name=LOCATION_LABELS,
                date_created=TIMESTAMPS,
                date_updated=TIMESTAMPS,
                contract_type=[
                    None,
                    "CDI",
                    "cdd ou CDI",
                    "Mission intérimaire",
                    "Profession libérale",
                    "",
                ],
                contract_duration=[None, "Contrat à durée déterminée", "Franchise"],
                working_hours=[None, "Temps plein"],
                salary_min=[None, -5, 0, 20_000, 20_000, 30_001, 2_000_000],
                salary_max=[None, 10, 25_000, 40_000],
                salary_period=[
                    None,
                    "annuel",
                    "annuel",
                    "mensuel",
                    "horaire",
                    "Annuel",
                ],
                experience_required=[
                    None,
                    "Expérience exigée",
                    "Débutant accepté",
                    "experience souhaitee",
                    "Senior",
                ],
                category=[None, *"abcdefghijkl"],
                sector=[None, "Forage", "Traduction et Python", "les"],
                skills=[None, "Python; SQL ; Java", " C "],
                is_handicap_accessible=[None, True, False],
                code_rome=CODES,
                date_extraction=EXTRACTION_TIMESTAMPS,
            ),
        }
        for i in range(240)
    ]


def _generate_feed_a(rng: random.Random) -> list[dict]:
    malformed = [
        "",
        "[]",
        "null",
        "<html>",
        '{"id": "1", "title": "cut',
        '{"id": "1", "title": "t"} junk',
        "{'id': '1', 'title': 't'}",
    ]
    malformed += [
        '[{"id": "1", "title": "t"}]',
        '{"id": "1", "title": "t"}{}',
        '{"id": "1", "title": "raw\ttab"}',
    ]
    rows = []
    for i in range(140):
        record = _sample_fields(
            rng,
            id=[None, "", 7, *map(str, range(40))],
            title=[None, "", " Un\ttitre\u00a0", 'Dire "oui"', "Titre", "Titre"],
            description=DESCRIPTIONS[:-1],
            created=[
                *[
                    None,
                    "",
                    "hier",
                    "2025-02-30T00:00:00Z",
                    "2025-07-04T00:00:00Z",
                    "2025-07-04T00:00:01Z",
                ],
                *[
                    "2025-06-04T02:00:00+02:00",
                    "2025-06-03 23:59:59",
                    "2024-07-09T00:00:00Z",
                    "2025-03-09T02:30:00.25",
                ],
            ],
            redirect_url=[None, "", "https://annonces.example/1"],
            contract_type=[None, "", "permanent", "Permanent", "contract"],
            contract_time=[None, "", "full_time", "part_time"],
            salary_min=[None, "à voir", "25000", -1.0, 30000, 2e6],
            salary_max=[None, "", 41000.5, 5e6, [1]],
            salary_is_predicted=[None, True, False],
            latitude=[None, "n/a", "45.5", 44.25],
            location=[
                None,
                "ici",
                {},
                {"area": [], "display_name": ""},
                {"area": list("abcdefghi"), "display_name": "Mont"},
            ],
            category=[None, {"tag": "t", "label": ""}, {"label": " Emplois  x"}],
            company=[
                None,
                {},
                *({"display_name": name, "count": 2} for name in COMPANIES),
            ],
            **{"Title": [1], "odd key.x": [None, [], "y"]},
        )
        payload = json.dumps(
            {key: value for key, value in record.items() if rng.random() > 0.05}
        )
        rows.append(
            {
                "arrival_id": 500 - i,
                "payload": malformed[i] if i < len(malformed) else payload,
                **_sample_fields(
                    rng,
                    fetched_at=FETCH_TIMESTAMPS,
                    code_rome=["A1101", "A1101", "a1101"],
                    search_term=[*"aaaaaaabcdefg"],
                ),
            }
        )
    return rows + rows[::9]


def _generate_feed_b(rng: random.Random) -> list[dict]:
    skills = [
        {"code": "1", "libelle": " Python\n"},
        None,
        {"code": None, "libelle": " "},
        {"code": "2", "libelle": None},
    ]
    rows = [
        {
            "arrival_id": 500 - i,
            **_sample_fields(
                rng,
                fetched_at=FETCH_TIMESTAMPS,
                id=[None, "hot", "hot", "k1", "007", *map(str, range(60))],
                intitule=[None, "", "Titre\tlong", "Titre", "Titre"],
                description=DESCRIPTIONS,
                date_creation=TIMESTAMPS,
                date_actualisation=TIMESTAMPS,
                lieu_travail=[
                    None,
                    {},
                    *(
                        {"libelle": " Mont", "latitude": 1e-7, "code_postal": code}
                        for code in (
                            "01000",
                            "02",
                            "2A004",
                            "",
                            "9",
                            "77000",
                            "01000\n",
                        )
                    ),
                ],
                rome_code=CODES,
                rome_libelle=[None, "Un", "un", ""],
                entreprise=[
                    None,
                    *({"nom": name, "description": "a,b\\"} for name in COMPANIES),
                ],
                type_contrat=[None, "", "CDI", "MIS", "SAI", "LIB", "mis"],
                type_contrat_libelle=[
                    None,
                    "",
                    "CDI",
                    "CDI",
                    "Mission intérimaire",
                    "Autres",
                    *"abcdefg",
                ],
                experience_exige=[None, "", "D", "S", "E", "X"],
                experience_libelle=[None, "", "2 ans"],
                langues=[None, [], [None], [{"libelle": "Ostrelin", "exigence": "E"}]],
                competences=[None, [], skills, skills[:1] * 2],
                salaire=[
                    None,
                    *({"libelle": salary_text} for salary_text in SALARY_TEXTS),
                ],
                duree_travail_libelle_converti=[None, "", "Temps  plein"],
                alternance=[None, True],
                contact=[
                    None,
                    {"url_postulation": ""},
                    {"url_postulation": "https://candidature.example/1"},
                ],
                nombre_postes=[None, 1],
                accessible_th=[None, False],
                secteur_activite_libelle=[None, "\u3000", "Forage"],
            ),
        }
        for i in range(140)
    ]
    return rows + rows[::9]


def _generate_editable_fields(rng: random.Random, complete: bool) -> dict:
    location = rng.choice(LOCATIONS[:4] if complete else LOCATIONS)
    return {
        **dict(
            zip(
                ("code_postal", "ville", "departement", "region", "pays"),
                location,
                strict=False,
            )
        ),
        **_sample_fields(
            rng,
            id_local=["hot", "hot", "k1", "k2", "K2"],
            title=[
                "Analyste",
                "Ingénieur senior",
                "a_b",
                *([] if complete else [None]),
            ],
            description=DESCRIPTIONS[complete:-1],
            type_contrat=[None, "CDI", "cdi", "CDD", "Autre"],
            nom_domaine=[None, "", "Forage", "Non étiqueté"],
            latitude=[None, 45.0, 45.0, 45.03, 45.11, float("nan")],
            longitude=[1.0, 1.02, 1.02, float("inf")],
            type_seniorite=[None, "Senior", "Confirmé"],
            code_rome=CODES[complete:],
            nom_entreprise=COMPANIES,
            competences=[None, "", "Python, SQL,SQL , ,", " C++"],
            nom_metier=[
                "Foreur",
                "Monteur / Monteuse en cycles / motos, Autre" + "🚀" * 20,
                *([] if complete else [None]),
            ],
        ),
    }


def _generate_requests(rng: random.Random) -> list[dict]:
    facet_values = [None, [], [None], ["senior", "CDI"], ["forage"], [""]]
    terms = [
        None,
        [],
        [None],
        [""],
        ["PYTHON", "sql", "python"],
        ["a_b"],
        ["%"],
        ["é", None],
        ["01000"],
        ["développeur python"],
    ]
    rows = [
        {
            "request_id": 900 - i,
            "body": rng.choice(
                [
                    None,
                    {},
                    _generate_editable_fields(rng, True),
                    _generate_editable_fields(rng, True),
                    _generate_editable_fields(rng, False),
                ]
            ),
            "criteria": _sample_fields(
                rng,
                terms=terms,
                seniorite=facet_values,
                contrat=facet_values,
                domaine=facet_values,
                location=[None, None, "", "MONT, 01"],
            ),
            **_sample_fields(
                rng,
                requested_at=FETCH_TIMESTAMPS,
                verb=["GET"] * 3
                + ["SEARCH"] * 8
                + ["POST", "PUT", "PATCH"] * 3
                + ["DELETE", "put"],
                offer_id=[None, 1, 5, 5, 5, 295, 296, 297, *range(10, 100, 5)],
                id_local=[None, "hot", "K2", "unknown"],
                page=[None, 1, 1, 2, 3, 0, 2**31 - 1],
                page_size=[None, 1, 4, 4, 100, 101, 0],
            ),
        }
        for i in range(300)
    ]
    return rows + rows[::7]


def _vectors(rng: random.Random) -> list[dict]:
    centroids = [[rng.gauss(0, 1) for _ in range(127)] for _ in range(3)]
    invalid_vectors = [None, [], [1.0] * 64, [0.0] * 128, [-0.0] * 128, [1.0] * 129]
    invalid_vectors += [
        [value] + [1.0] * 127
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    rows = []
    for i in range(90):
        noise_std, scale = rng.choice([0, 0, 0.1, 0.3, 0.8]), rng.choice([1, 1, 4])
        vector = [
            scale * (value + rng.gauss(0, noise_std)) for value in rng.choice(centroids)
        ] + [0.0]
        kind = rng.choice(["offer", "offer", "offer", "candidate", "other"])
        foreign_key = (
            _sample_fields(rng, offer_id=[None, 1, *range(0, 300, 5)])
            if kind == "offer"
            else _sample_fields(rng, id_candidat=[None, 1, 2])
        )
        rows.append(
            {
                "vector_id": 200 - i,
                "kind": kind,
                "embedding": (invalid_vectors[i:] or [vector])[0],
                **foreign_key,
            }
        )
    return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(1)
    ref_entries = [
        (name, *entry) for name, entries in REF_LISTS.items() for entry in entries
    ]
    ref_lists = [
        dict(
            zip(
                ("entry_id", "list_name", "code", "label", "detail"),
                (entry_id, *entry),
                strict=True,
            )
        )
        for entry_id, entry in enumerate(ref_entries, 1)
    ]
    preference_ids = {
        name: [row["entry_id"] for row in ref_lists if row["list_name"] == name]
        for name in REF_LISTS
    }
    preference_ids["lieu"] = list(range(1, len(LOCATIONS) + 1))
    location_columns = (
        "code_postal",
        "ville",
        "departement",
        "region",
        "pays",
        "latitude",
        "longitude",
        "population",
    )
    locations = [
        {"id_lieu": i, **dict(zip(location_columns, location, strict=True))}
        for i, location in enumerate(LOCATIONS, 1)
    ]
    return {
        "ref_lists": ref_lists[::-1],
        "dim_lieu": [
            location
            | {
                axis: location[axis] and Decimal(location[axis])
                for axis in ("latitude", "longitude")
            }
            for location in locations
        ],
        "raw_offre": _generate_offers(rng),
        "feed_a": _generate_feed_a(rng),
        "feed_b": _generate_feed_b(rng),
        "offer_catalog": [
            {
                "id": 5 * i,
                **_generate_editable_fields(rng, False),
                **_sample_fields(
                    rng, mois_nom_creation=[None, *"abcdefg"], mois_creation=[1]
                ),
            }
            for i in range(60)
        ],
        "api_requests": _generate_requests(rng),
        "raw_candidat": [
            {
                "id_candidat": i,
                **_sample_fields(
                    rng,
                    nom=[None, "", "Nom"],
                    adresse=['1, rue "A"\n01000 Mont'],
                    tel=["007"],
                    salaire_min=[None, 1],
                ),
                **{
                    f"id_{name}": rng.choice(
                        [
                            None,
                            [],
                            *(
                                rng.choices([*ids, None, 1, 999], k=size)
                                for size in (1, 2, 3)
                            ),
                        ]
                    )
                    for name, ids in preference_ids.items()
                    if i
                },
            }
            for i in range(40)
        ],
        "text_vectors": _vectors(rng),
        "dim_entreprise": [
            {
                "siren": f"{97 - i:09}",
                **_sample_fields(
                    rng,
                    nom_entreprise=COMPANIES[:-2],
                    categorie_entreprise=[None, "", "GE", "ge", "ETI", "PME"],
                ),
            }
            for i in range(16)
        ],
        "rome_tree": [
            _sample_fields(
                rng,
                famille=["A", "A", "a", None],
                domaine=["11", "11", " "],
                fiche=["01", "02", ""],
                libelle=[
                    "Monteur / Monteuse en cycles / motos",
                    "Foreur",
                    "Foreur ",
                    None,
                ],
            )
            for _ in range(80)
        ],
        "raw_softskill": [
            _sample_fields(
                rng,
                code_rome=CODES,
                summary=[None, "clarté", "Clarte", "Calme", "Calme "],
                score=[None, Decimal("1E-17")],
                details=["", None],
            )
            for _ in range(40)
        ],
    }
