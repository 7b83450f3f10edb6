with phrases as (
    select list_name, entry_id,
           case when list_name in ('competence', 'softskill', 'type_entreprise') then label || ' ' || detail
                when list_name = 'metier' then code || ' ' || label
                when list_name = 'domaine' then label || ' ' || code
                else label end as phrase
    from ref_lists where list_name != 'lieu'
    union all
    select 'lieu', id_lieu, code_postal || ' ' || departement || ' ' || latitude || ' ' || longitude || ' ' || pays
                            || ' ' || population || ' ' || region || ' ' || ville
    from dim_lieu
), lists as (
    select id_candidat, nom, unnest(range(9)) as place,
           unnest(['competence', 'softskill', 'metier', 'lieu', 'contrat', 'type_entreprise', 'seniorite',
                   'teletravail', 'domaine']) as list_name,
           unnest([id_competence, id_softskill, id_metier, id_lieu, id_contrat, id_type_entreprise, id_seniorite,
                   id_teletravail, id_domaine]) as ids
    from raw_candidat
), sections as (
    select id_candidat, place, string_agg(distinct phrase, ' ' order by phrase) as section
    from (select *, unnest(ids) as entry_id from lists) join phrases using (list_name, entry_id)
    group by all
)
select id_candidat, nom, string_agg(coalesce(section, ''), ' ' order by place) as text
from lists left join sections using (id_candidat, place)
group by all
