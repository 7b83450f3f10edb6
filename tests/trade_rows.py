"""Synthetic training data for four occupations, each with distinct keywords, salaries and demand.

The catalog offer or candidate with ID ``n`` belongs to occupation ``n % 4``.
"""

import random
from datetime import timedelta

from tests.support import parse_utc

OCCUPATION_KEYWORDS = {
    "A1101": ["forage", "puits", "roche", "sonde"],
    "B1201": ["reliure", "cuir", "cahier", "dorure"],
    "C1301": ["voilerie", "toile", "foc", "couture"],
    "D1401": ["brasserie", "malt", "houblon", "cuve"],
}
COMMON_WORDS = ["poste", "équipe", "dossier", "semaine"]


def make_occupation_tables() -> dict[str, list[dict]]:
    """Generate input rows for the ML models, keyed by table name."""
    rng = random.Random(2)
    codes = list(OCCUPATION_KEYWORDS)

    def make_description(code: str) -> str:
        return " ".join(
            [
                "Les",
                *rng.sample(OCCUPATION_KEYWORDS[code], 3),
                *rng.sample(COMMON_WORDS, 2),
            ]
        )

    catalog = [
        {
            "id": offer_id,
            "code_rome": code,
            "description": make_description(code),
            "nom_metier": OCCUPATION_KEYWORDS[code][0],
        }
        for offer_id, code in enumerate(codes * 40)
    ]
    vectors = [
        {
            "vector_id": offer_id,
            "kind": "offer",
            "offer_id": offer_id,
            "embedding": [
                rng.gauss(dim % 4 == offer_id % 4, 0.2) for dim in range(128)
            ],
        }
        for offer_id in range(120)
    ]
    offers = []
    for day in (
        parse_utc("2025-01-06T22:00") + timedelta(offset) for offset in range(70)
    ):
        for level, code in enumerate(codes, 1):
            for _ in range(
                max(round(rng.gauss(4 * level if day.weekday() < 5 else level, 1)), 1)
            ):
                contract = rng.choice(
                    [None, "CDI", "CDD", *(["Nouveau"] if day.month == 3 else [])]
                )
                salary = (
                    20_000
                    + 3_000 * level
                    + 4_000 * (contract == "CDI")
                    + rng.randrange(2_000)
                )
                offers.append(
                    {
                        "id_offre": len(offers),
                        "id_local": str(len(offers)),
                        "date_extraction": day,
                        "code_rome": rng.choice([code] * 200 + [code.lower()]),
                        "description": (
                            make_description(code) if len(offers) % 50 else None
                        ),
                        "contract_type": contract,
                        "working_hours": rng.choice(["Temps plein", "Temps partiel"]),
                        "salary_period": "annuel",
                        "salary_min": salary,
                        "salary_max": salary + 1_000,
                    }
                )
    titles = [
        {
            "entry_id": entry_id,
            "list_name": "metier",
            "code": "1",
            "label": OCCUPATION_KEYWORDS[code][0],
        }
        for entry_id, code in enumerate(codes)
    ]
    return {
        "offer_catalog": catalog,
        "text_vectors": vectors,
        "raw_offre": offers,
        "ref_lists": [
            *titles,
            {"entry_id": 9, "list_name": "stopword", "label": "les"},
        ],
        "raw_candidat": [
            *(
                {"id_candidat": candidate_id, "id_metier": [candidate_id % 4]}
                for candidate_id in range(8)
            ),
            {"id_candidat": 99},
        ],
    }
