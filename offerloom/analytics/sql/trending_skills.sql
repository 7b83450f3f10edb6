with recent as (
    select id_local, upper(code_rome) as code_rome, lower(description) as text
    from raw_offre, (select max(date_extraction) as latest from raw_offre)
    where code_rome is not null and date_created between latest - interval 720 hours and latest
), held as materialized (
    from recent, (select distinct lower(label) as skill from ref_lists where list_name = 'competence' and label != '')
    where contains(text, skill)
), edges as (
    select code_rome, skill, id_local,
           substring(' ' || text, place, 1) || substring(text, place + length(skill), 1) as neighbours
    from held, unnest([i for i in generate_series(1, length(text))
        if substring(text, i, length(skill)) = skill]) places(place)
)
select code_rome, skill, count(distinct id_local) as offers,
       (row_number() over (partition by code_rome order by offers desc, skill))::int as rank
from edges where not regexp_matches(neighbours, '[\pL\pN_]')
group by code_rome, skill
qualify rank <= 10
