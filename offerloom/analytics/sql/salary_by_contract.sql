select type_contrat_libelle as type_contrat, count(*) as offers, avg(annual_salary) as mean,
       median(annual_salary) as median, min(annual_salary) as minimum, max(annual_salary) as maximum,
       round(stddev_samp(annual_salary), 4) as std
from (from feed_b where id is not null qualify row_number() over (partition by id order by arrival_id desc) = 1)
join {{parse_salary_labels}} using (arrival_id)
where type_contrat_libelle is not null and annual_salary is not null
group by type_contrat_libelle
