with latest as (
    from raw_offre qualify id_offre = max(id_offre) over (partition by id_local)
), named as (
    select *, upper(code_rome) as code, count(*) over (partition by company_name, upper(code_rome)) as uses
    from latest where company_name is not null
)
select company_name, count(*) as offers, 100 * offers / sum(offers) over () as "percent",
       first(code order by uses desc, code) filter (code is not null) as top_code,
       median((salary_min::double + salary_max) / 2) filter (salary_period = 'annuel') as median_salary,
       row_number() over (order by offers desc, company_name) as rank
from named group by company_name
