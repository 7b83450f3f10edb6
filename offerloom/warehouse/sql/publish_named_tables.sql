with lists(name) as (
    values ('competence'), ('contrat'), ('domaine'), ('lemma'), ('metier'), ('romecode'), ('seniorite'), ('softskill'),
           ('stopword'), ('teletravail'), ('type_entreprise')
), sizes(table_name, size) as (
    select unnest(['offer_fact', 'offer_details']), count(distinct id_local) from raw_offre
    union all select 'offer_skills', count(*) from {{link_offer_skills}}
    union all select 'dim_date', count(*) from {{date_dimension}}
    union all select 'dim_lieu', count(*) from dim_lieu
    union all select 'dim_entreprise', count(*) from dim_entreprise
    union all select 'dim_' || name, count(entry_id) from lists left join ref_lists on list_name = name group by name
)
select table_name, 'created' as status, size as rows from sizes
