with offers as (
    select fact.id_local, id_domaine, date_trunc('month', id_date_creation)::date as month, region,
           (salary_min::double + salary_max) / 2
           * case salary_period when 'mensuel' then 12 when 'horaire' then 1820 else 1 end as pay
    from {{build_offer_fact}} fact join raw_offre using (id_offre) left join dim_lieu using (id_lieu)
    where id_domaine is not null and id_date_creation != date '1900-01-01'
), totals as (
    select id_domaine, month, count(*) as offers, count(pay) as salaried, median(pay) as median_salary
    from offers group by all
), regions as (
    select id_domaine, month, first(region order by n desc, region) as top_region
    from (select id_domaine, month, region, count(*) as n from offers where region is not null group by all)
    group by all
), skills as (
    select id_domaine, month, list(id_competence order by n desc, id_competence)[:5] as ids
    from (select id_domaine, month, id_competence, count(*) as n
          from offers join {{link_offer_skills}} using (id_local) group by all)
    group by all
), before as (
    select id_domaine, (month + interval 1 month)::date as month, offers as earlier from totals
)
select id_domaine, month, label as nom_domaine, offers, coalesce(earlier, 0) as previous_offers, salaried,
       median_salary, top_region, coalesce(ids, []) as top_skill_ids
from totals
left join before using (id_domaine, month)
left join regions using (id_domaine, month)
left join skills using (id_domaine, month)
left join ref_lists on entry_id = id_domaine
