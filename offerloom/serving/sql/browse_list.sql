select id, id_local, title, description, type_contrat, code_domaine, nom_domaine, code_postal, ville, departement,
       region,
       pays, latitude, longitude, population, columns('_creation$'), columns('_modification$'), type_teletravail,
       type_seniorite, code_rome, nom_entreprise, categorie_entreprise, date_creation_entreprise, competences,
       types_competences, softskills_summary, softskills_details, nom_metier,
       1 as page, count(*) over () as total, ceil(total / 10)::bigint as pages, pages > 1 as has_next, false as has_prev
from offer_catalog
order by id
limit 10
