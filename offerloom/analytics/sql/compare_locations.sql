with offers as (
    select *, if(salary_period = 'annuel', (salary_min::double + salary_max) / 2, null) as pay
    from raw_offre qualify id_offre = max(id_offre) over (partition by id_local)
)
select location_name, count(*) as job_count, count(pay) as salary_count, avg(pay) as avg_salary,
       median(pay) as median_salary, min(salary_min) filter (pay is not null) as min_salary,
       max(salary_max) filter (pay is not null) as max_salary
from offers where location_name is not null
group by all
