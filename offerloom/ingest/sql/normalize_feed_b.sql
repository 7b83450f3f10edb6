with arrivals as (
    select distinct *,
           regexp_extract(salaire.libelle, 'de (\d+[.,]?\d*) .+ à (\d+[.,]?\d*)', ['low', 'high']) as ends,
           regexp_extract(salaire.libelle, '(\d+[.,]?\d*) (?:Euro|€)', 1) as single,
           case type_contrat when 'MIS' then 'Mission intérimaire' when 'SAI' then 'Travail saisonnier'
                when 'LIB' then 'Profession libérale' else nullif(type_contrat, '') end as contract_type
    from feed_b
    where id is not null and intitule is not null and date_creation is not null and date_actualisation is not null
)
select arrival_id, id, 'feed_b' as source, intitule as title, description, entreprise.nom as company_name,
       lieu_travail.libelle as location_name, lieu_travail.latitude as latitude, lieu_travail.longitude as longitude,
       date_creation as date_created, date_actualisation as date_updated, contract_type,
       nullif(type_contrat_libelle, contract_type) as contract_duration,
       nullif(duree_travail_libelle_converti, '') as working_hours,
       try_cast(replace(coalesce(nullif(ends.low, ''), single), ',', '.') as double) as salary_min,
       try_cast(replace(coalesce(nullif(ends.high, ''), single), ',', '.') as double) as salary_max,
       'EUR' as salary_currency,
       case when contains(salaire.libelle, 'Mensuel') then 'mensuel'
            when contains(salaire.libelle, 'Annuel') then 'annuel'
            when contains(salaire.libelle, 'Horaire') then 'horaire' end as salary_period,
       case coalesce(experience_exige, '') when '' then null when 'D' then 'Débutant accepté'
            when 'S' then 'Expérience souhaitée' when 'E' then 'Expérience exigée'
            else experience_libelle end as experience_required,
       rome_libelle as category, secteur_activite_libelle as sector,
       nullif(contact.url_postulation, '') as application_url, nullif(origine_offre.url_origine, '') as source_url,
       nullif([c.libelle for c in competences if c.libelle is not null], []) as skills,
       accessible_th as is_handicap_accessible, rome_code as code_rome,
       nullif([l.libelle for l in langues if l.libelle is not null], []) as langues, fetched_at as date_extraction
from arrivals
