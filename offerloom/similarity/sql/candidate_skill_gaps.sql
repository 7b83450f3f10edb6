with whole as (
    select coalesce(list(lower(label) order by length(label) desc, lower(label) desc), []) as labels
    from ref_lists where list_name = 'competence' and label like '%,%'
), shielded as (
    select id, list_reduce(
        labels, lambda text, label: replace(text, ', ' || label || ',', ', ' || replace(label, ',', chr(0)) || ','),
        ', ' || lower(competences) || ','
    ) as listed
    from offer_catalog, whole
), asked as (
    select distinct id as offer_id, replace(trim(piece, ' '), chr(0), ',') as skill
    from shielded, unnest(string_split(listed, ',')) pieces(piece)
    where trim(piece, ' ') != ''
), held as (
    select distinct id_candidat, lower(label) as skill, true as is_held
    from (select id_candidat, unnest(id_competence) as entry_id from raw_candidat) join ref_lists using (entry_id)
    where list_name = 'competence'
)
select candidate_vector, rank, id_candidat, offer_id, count(is_held) / nullif(count(skill), 0) as skill_share,
       coalesce(list(skill order by skill) filter (skill is not null and is_held is null), []) as missing_skills
from {{ranked_similarities}}
left join asked using (offer_id)
left join held using (id_candidat, skill)
where rank <= 5
group by candidate_vector, rank, id_candidat, offer_id
