with offers as (
    select type_contrat_libelle as contract, experience_libelle as experience,
           if(regexp_full_match(lieu_travail.code_postal, '[0-9]+'), left(lieu_travail.code_postal, 2), null)
               as department
    from feed_b where id is not null
    qualify row_number() over (partition by id order by arrival_id desc) = 1
), regions as (
    select left(code_postal, 2) as department, arg_min(departement || ' (' || region || ')', id_lieu) as region
    from dim_lieu group by all
), counts as (
    select section, label, count(*) as n, sum(n) over (partition by section) as total,
           row_number() over (partition by section order by n desc, label) as place
    from (from offers left join regions using (department))
    unpivot (label for section in (contract, experience, department, region))
    group by section, label
)
select section, if(section = 'contract', least(place, 9), place)::int as rank,
       if(section = 'contract' and place > 8, 'Autres', label) as label,
       sum(n)::bigint as offers, 100 * sum(n) / max(total) as "percent"
from counts
where not (section = 'department' and place > 10 or section = 'region' and place > 15)
group by all
