with calls(call_id, skills, wanted_region, since) as (
    values
        (1, ['Python', 'sql'], null, null),
        (2, ['%', '_'], null, date '2025-04-01'),
        (3, ['d''un', 'c++'], 'Côte-d''Ambrel', null),
        (4, [null, ':region', 'java'], null, date '2025-01-01'),
        (5, ['sql'], 'x'' OR ''1''=''1', null),
        (6, [], null, null)
)
select call_id, id_local, title, id_date_creation, ville, region, list_sort(list(distinct id_competence)) as skill_ids
from (select *, unnest(skills) as skill from calls)
join ref_lists on list_name = 'competence' and contains(lower(label), lower(skill))
join {{link_offer_skills}} on id_competence = entry_id
join {{build_offer_fact}} using (id_local)
left join dim_lieu using (id_lieu)
where (wanted_region is null or region = wanted_region) and (since is null or id_date_creation >= since)
group by all
