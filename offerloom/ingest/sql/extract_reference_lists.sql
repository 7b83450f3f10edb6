select list_name, code, libelle, count(distinct arrival_id) as arrivals
from (
    select arrival_id, 'metiers' as list_name, rome_code as code, rome_libelle as libelle from feed_b
    union all select arrival_id, 'types_contrats', type_contrat, type_contrat_libelle from feed_b
    union all select arrival_id, 'competences', c.code, c.libelle from feed_b, unnest(competences) skills(c)
)
where code is not null and libelle is not null
group by all
