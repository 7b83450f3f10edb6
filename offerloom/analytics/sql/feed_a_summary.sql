with offers as (
    select *, company_display_name as company, (salary_min + salary_max) / 2 as midpoint
    from {{feed_a_records}} where id is not null and title is not null
    qualify row_number() over (partition by id order by arrival_id desc) = 1
), counts as (
    select section, item, count(*)::double as value
    from offers unpivot (item for section in (contract_type, contract_time, company))
    group by section, item
    qualify section != 'company' or row_number() over (partition by section order by value desc, item) <= 10
), pay as (
    select count(*)::double as "count", avg(salary_min) as mean_min, avg(salary_max) as mean_max,
           avg(midpoint) as mean_avg,
           median(salary_min) as median_min, median(salary_max) as median_max, median(midpoint) as median_avg,
           min(salary_min) as "min", max(salary_max) as "max"
    from offers where midpoint is not null
)
from counts
union all select 'total', 'offers', count(*) from offers
union all select 'salary', item, value from pay unpivot include nulls (value for item in (columns(*)))
union all select 'contract_pay', contract_type, avg(midpoint) from offers
where midpoint is not null and contract_type is not null group by contract_type
