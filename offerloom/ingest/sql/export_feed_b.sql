with flat as (
    select distinct arrival_id, id, intitule, description, date_creation, date_actualisation, rome_code, rome_libelle,
           type_contrat, type_contrat_libelle, experience_libelle, nombre_postes, accessible_th, alternance,
           secteur_activite_libelle, duree_travail_libelle, lieu_travail.libelle as lieu_travail_libelle,
           lieu_travail.latitude as lieu_travail_latitude, lieu_travail.longitude as lieu_travail_longitude,
           lieu_travail.code_postal as lieu_travail_code_postal, entreprise.nom as entreprise_nom,
           entreprise.description as entreprise_description, salaire.libelle as salaire_libelle,
           salaire.commentaire as salaire_commentaire,
           to_json(competences)::varchar as competences, to_json(langues)::varchar as langues
    from feed_b
)
select arrival_id,
       left(regexp_replace(coalesce(columns('^(id|intitule|description)$'), ''), '[\r\n\t]', ' ', 'g'), 32767),
       date_trunc('second', columns('^date_')),
       left(regexp_replace(coalesce(columns('^(rome|type|experience)_'), ''), '[\r\n\t]', ' ', 'g'), 32767),
       nombre_postes, accessible_th, alternance,
       left(regexp_replace(coalesce(columns('^(secteur|duree|lieu).*libelle'), ''), '[\r\n\t]', ' ', 'g'), 32767),
       lieu_travail_latitude, lieu_travail_longitude,
       left(regexp_replace(coalesce(columns('postal|^(entreprise|salaire|competences|langues)'), ''),
                           '[\r\n\t]', ' ', 'g'), 32767)
from flat
