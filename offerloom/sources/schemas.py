"""DDL schemas of the input tables. The first column of each table is its row identifier."""

RAW_OFFRE = """
    id_offre bigint, id_local string, source string, title string, description string,
    company_name string, location_name string, latitude string, longitude string,
    date_created timestamp, date_updated timestamp, contract_type string, contract_duration string,
    working_hours string, salary_min bigint, salary_max bigint, salary_currency string,
    salary_period string, experience_required string, category string, sector string,
    application_url string, source_url string, skills string, remote_work string,
    is_handicap_accessible boolean, code_rome string, langues string, date_extraction timestamp
"""

FEED_A = "arrival_id bigint, fetched_at timestamp, code_rome string, search_term string, payload string"

FEED_B = """
    arrival_id bigint, fetched_at timestamp, id string, intitule string, description string,
    date_creation timestamp, date_actualisation timestamp,
    lieu_travail struct<libelle: string, latitude: double, longitude: double, code_postal: string, commune: string>,
    rome_code string, rome_libelle string,
    entreprise struct<nom: string, description: string, entreprise_adaptee: boolean>,
    type_contrat string, type_contrat_libelle string, nature_contrat string,
    experience_exige string, experience_libelle string,
    langues array<struct<libelle: string, exigence: string>>,
    competences array<struct<code: string, libelle: string, exigence: string>>,
    salaire struct<libelle: string, commentaire: string, complement1: string, complement2: string>,
    duree_travail_libelle string, duree_travail_libelle_converti string, alternance boolean,
    contact struct<url_postulation: string>, origine_offre struct<url_origine: string>,
    nombre_postes int, accessible_th boolean, qualification_libelle string, secteur_activite_libelle string
"""

OFFER_CATALOG = """
    id bigint, id_local string, title string, description string, type_contrat string,
    code_domaine string, nom_domaine string, code_postal string, ville string, departement string,
    region string, pays string, latitude double, longitude double, population bigint,
    mois_creation int, jour_creation int, mois_nom_creation string, jour_semaine_creation string,
    week_end_creation boolean, mois_modification int, jour_modification int,
    mois_nom_modification string, jour_semaine_modification string, week_end_modification boolean,
    type_teletravail string, type_seniorite string, code_rome string, nom_entreprise string,
    categorie_entreprise string, date_creation_entreprise string, competences string,
    types_competences string, softskills_summary string, softskills_details string, nom_metier string
"""

API_REQUESTS = """
    request_id bigint, requested_at timestamp, verb string, offer_id bigint, id_local string,
    body struct<
        id_local: string, title: string, description: string, type_contrat: string,
        code_domaine: string, nom_domaine: string, code_postal: string, ville: string,
        departement: string, region: string, pays: string, latitude: double, longitude: double,
        population: bigint, type_teletravail: string, type_seniorite: string, code_rome: string,
        nom_entreprise: string, categorie_entreprise: string, competences: string,
        types_competences: string, softskills_summary: string, softskills_details: string,
        nom_metier: string>,
    criteria struct<
        terms: array<string>, seniorite: array<string>, contrat: array<string>,
        domaine: array<string>, location: string>,
    page int, page_size int
"""

RAW_CANDIDAT = """
    id_candidat bigint, nom string, prenom string, adresse string, email string, tel string,
    id_competence array<bigint>, id_softskill array<bigint>, id_metier array<bigint>,
    id_lieu array<bigint>, id_contrat array<bigint>, id_type_entreprise array<bigint>,
    id_seniorite array<bigint>, id_teletravail array<bigint>, id_domaine array<bigint>,
    salaire_min bigint
"""

TEXT_VECTORS = "vector_id bigint, kind string, offer_id bigint, id_candidat bigint, embedding array<float>"

DIM_ENTREPRISE = "siren string, nom_entreprise string, categorie_entreprise string, date_creation_entreprise string"

DIM_LIEU = """
    id_lieu bigint, code_postal string, ville string, departement string, region string, pays string,
    latitude decimal(9,6), longitude decimal(9,6), population bigint
"""

REF_LISTS = (
    "entry_id bigint, list_name string, code string, label string, detail string"
)

LIST_ENTRIES = "entry_id bigint, code string, label string, detail string"

ROME_TREE = "famille string, domaine string, fiche string, libelle string"

RAW_SOFTSKILL = """
    code_rome string, uuid string, created_at string, skill_id string, score decimal(18,17),
    summary string, details string
"""

BY_TABLE = {
    "raw_offre": RAW_OFFRE,
    "feed_a": FEED_A,
    "feed_b": FEED_B,
    "offer_catalog": OFFER_CATALOG,
    "api_requests": API_REQUESTS,
    "raw_candidat": RAW_CANDIDAT,
    "text_vectors": TEXT_VECTORS,
    "dim_entreprise": DIM_ENTREPRISE,
    "dim_lieu": DIM_LIEU,
    "ref_lists": REF_LISTS,
    "rome_tree": ROME_TREE,
    "raw_softskill": RAW_SOFTSKILL,
}
