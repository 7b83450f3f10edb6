"""French keywords used to detect contract type, seniority level and work mode.

Each dictionary maps a lowercase reference label to the offer columns to search and the keywords
to match in each column. Labels are listed in descending order of priority.
"""

CONTRACT = {
    "alternance": {
        "description": [
            "alternance",
            "apprentissage",
            "contrat de professionnalisation",
        ]
    },
    "stage": {"description": ["stage", "internship", "stagiaire"]},
    "cdi": {
        "description": ["cdi", "durée indéterminée", "permanent", "embauche"],
        "contract_type": ["cdi"],
        "contract_duration": ["cdi", "contrat à durée indéterminée"],
    },
    "cdd": {
        "description": ["cdd", "durée déterminée", "mission de"],
        "contract_type": ["cdd"],
        "contract_duration": ["cdd", "contrat à durée déterminée"],
    },
    "intérim": {
        "description": ["intérim", "interim", "temporaire"],
        "contract_type": ["intérim", "interim"],
        "contract_duration": ["intérim"],
    },
    "freelance": {
        "description": [
            "libéral",
            "liberal",
            "indépendant",
            "independant",
            "auto-entrepreneur",
            "auto entrepreneur",
            "portage salarial",
        ],
        "contract_type": ["freelance", "libéral", "liberal"],
        "contract_duration": ["franchise"],
    },
}

SENIORITY = {
    "senior": {
        "description": [
            "senior",
            "expert",
            "5 ans minimum",
            "5 ans d'expérience",
            "5 ans d'experience",
            "plus de 5 ans",
        ],
        "experience_required": ["expérience exigée", "experience exigee"],
    },
    "confirmé": {
        "description": [
            "confirmé",
            "confirme",
            "expérimenté",
            "experimente",
            "2 à 5 ans",
            "2 a 5 ans",
            "2-5 ans",
        ],
        "experience_required": ["expérience souhaitée", "experience souhaitee"],
    },
    "junior": {
        "description": [
            "junior",
            "débutant",
            "debutant",
            "première expérience",
            "premiere experience",
            "premier emploi",
        ],
        "experience_required": [
            "expérience exigée",
            "experience exigee",
            "débutant accepté",
            "debutant accepte",
        ],
    },
}

REMOTE_WORK = {
    "à distance": {
        "description": [
            "télétravail",
            "teletravail",
            "remote",
            "à distance",
            "a distance",
            "travail en distanciel",
            "travail à domicile",
            "travail a domicile",
            "travail depuis chez vous",
            "travail depuis la maison",
            "travail depuis le domicile",
            "travail depuis partout",
            "travail depuis n'importe où",
            "travail depuis n'importe ou",
            "travail depuis votre domicile",
            "travail depuis votre lieu de vie",
            "travail depuis votre lieu de residence",
            "travail depuis votre residence",
            "travail depuis votre maison",
            "travail depuis votre foyer",
            "travail depuis votre chez vous",
        ]
    },
    "sur site": {
        "description": [
            "sur site",
            "présentiel",
            "presentiel",
            "au bureau",
            "dans nos locaux",
            "dans nos bureaux",
            "dans notre siège",
            "dans notre siege",
        ]
    },
    "hybride": {
        "description": [
            "hybride",
            "mixte",
            "flexible",
            "2-3 jours",
            "2/3 jours",
            "2 à 3 jours",
            "2 a 3 jours",
            "2 ou 3 jours",
        ]
    },
}
