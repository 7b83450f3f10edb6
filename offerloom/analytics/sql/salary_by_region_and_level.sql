with offers as (
    select id_offre, (salary_min::double + salary_max) / 2
                     * case salary_period when 'mensuel' then 12 when 'horaire' then 1820 else 1 end as pay
    from {{bronze_latest_offers}}
)
select coalesce(region, 'Non étiqueté') as region, coalesce(label, 'Non étiqueté') as type_seniorite,
       count(*) as offers, count(pay) as salaried, avg(pay) as mean_salary, median(pay) as median_salary
from offers
join {{match_place}} using (id_offre)
join {{match_seniority}} using (id_offre)
left join dim_lieu using (id_lieu)
left join ref_lists on entry_id = id_seniorite
group by all
