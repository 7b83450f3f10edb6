with placed as (
    select distinct *, date '2025-07-04' - 30 * p::int as period_end, period_end - 30 as period_start,
           lieu_travail.libelle as lieu_travail_libelle, lieu_travail.code_postal as lieu_travail_code_postal,
           entreprise.nom as entreprise_nom, salaire.libelle as salaire_libelle
    from feed_b, range(12) periods(p)
    where id is not null and intitule is not null
      and rome_code in (select code from ref_lists where list_name = 'romecode')
      and (date_creation at time zone 'UTC')::date between period_start and period_end
)
select regexp_replace(rome_code, '[\r\n\t]', ' ', 'g') as rome_code, period_start, arrival_id, period_end,
       regexp_replace(coalesce(columns('^(id|intitule|description)$'), ''), '[\r\n\t]', ' ', 'g'),
       date_creation, date_actualisation,
       regexp_replace(coalesce(columns('^(type_contrat.*|experience_libelle)$'), ''), '[\r\n\t]', ' ', 'g'),
       nombre_postes,
       regexp_replace(coalesce(columns('^(lieu_travail|entreprise|salaire)_'), ''), '[\r\n\t]', ' ', 'g')
from placed
