with cells as (
    from (select id, left(nom_metier, 50) || '...' as job_title, nom_domaine, nom_entreprise from offer_catalog)
    unpivot (label for axis in (job_title, nom_domaine, nom_entreprise))
), leaders as (
    select axis, label from cells group by axis, label
    qualify row_number() over (partition by axis order by count(*) desc, label) <= 15
), kept as (from cells join leaders using (axis, label)
), counts as (
    select other.axis, title.label as job_title, other.label, count(*) as offers
    from kept title join kept other using (id)
    where title.axis = 'job_title' and other.axis != 'job_title' group by all
)
select axis, job_title, label, coalesce(offers, 0) as offers
from (select distinct axis, job_title from counts)
join (select distinct axis, label from counts) using (axis)
left join counts using (axis, job_title, label)
