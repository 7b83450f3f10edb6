with skills as (
    select id_local, string_agg(distinct label, ', ' order by label) as labels,
           string_agg(distinct detail, ', ' order by detail) as details
    from {{link_offer_skills}} join ref_lists on entry_id = id_competence group by all
), softskills as (
    select id_rome, string_agg(distinct label, ', ' order by label) as labels,
           string_agg(distinct detail, ' | ' order by detail) as details
    from {{link_code_softskills}} join ref_lists on entry_id = id_softskill group by all
), titles as (
    select id_rome, string_agg(distinct label, ', ' order by label) as labels
    from {{link_code_titles}} join ref_lists on entry_id = id_metier group by all
), calendar as {{date_dimension}}
select row_number() over (order by id_local) as id, id_local, title, description, contract.label as type_contrat,
       domain.code as code_domaine, domain.label as nom_domaine,
       code_postal, ville, departement, region, pays, latitude, longitude, population,
       c.mois as mois_creation, c.jour as jour_creation, c.mois_nom as mois_nom_creation,
       c.jour_semaine as jour_semaine_creation, c.week_end as week_end_creation,
       m.mois as mois_modification, m.jour as jour_modification, m.mois_nom as mois_nom_modification,
       m.jour_semaine as jour_semaine_modification, m.week_end as week_end_modification,
       work_mode.label as type_teletravail, seniority.label as type_seniorite, job.code as code_rome,
       nom_entreprise, categorie_entreprise, date_creation_entreprise,
       coalesce(skills.labels, '') as competences, coalesce(skills.details, '') as types_competences,
       coalesce(softskills.labels, '') as softskills_summary, coalesce(softskills.details, '') as softskills_details,
       coalesce(titles.labels, '') as nom_metier
from {{build_offer_fact}}
left join skills using (id_local)
left join softskills using (id_rome)
left join titles using (id_rome)
left join dim_lieu using (id_lieu)
left join dim_entreprise on siren = id_entreprise
left join ref_lists contract on contract.entry_id = id_contrat
left join ref_lists domain on domain.entry_id = id_domaine
left join ref_lists work_mode on work_mode.entry_id = id_teletravail
left join ref_lists seniority on seniority.entry_id = id_seniorite
left join ref_lists job on job.entry_id = id_rome
left join calendar c on c.id_date = id_date_creation
left join calendar m on m.id_date = id_date_modification
