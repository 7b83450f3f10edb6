select id, id_local, title, type_contrat, type_seniorite, nom_domaine, nom_entreprise, competences,
       ville || ', ' || code_postal || ', ' || departement || ', ' || region || ', ' || pays as location
from offer_catalog
where regexp_matches(lower(concat_ws('|', title, description, nom_metier, competences, ville, code_postal,
    nom_entreprise)),
                     'python|sql|java|ingénieur|analyste')
  and regexp_matches(lower(concat_ws('|', title, description, type_seniorite)), 'senior|confirmé')
  and regexp_matches(lower(concat_ws('|', title, description, type_contrat)), 'cdi|cdd')
  and contains(lower(location), 'quervane')
