with demand as (select id_competence, count(*) as n from {{link_offer_skills}} group by all),
supply as (
    select id as id_competence, count(distinct id_candidat) as n from raw_candidat,
           unnest(id_competence) ids(id) group by id
)
select id_competence, skill, coalesce(demand.n, 0) as offers, coalesce(supply.n, 0) as candidates,
       offers / supply.n as offers_per_candidate
from (select entry_id as id_competence, label as skill from ref_lists where list_name = 'competence')
left join demand using (id_competence)
left join supply using (id_competence)
