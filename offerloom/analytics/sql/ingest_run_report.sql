with offers as (
    select *, (date_extraction at time zone 'UTC')::date as run_date, count(*) over (partition by run_date) as day_rows,
           'offers' as total
    from raw_offre
), counts as (
    select run_date, section, item, count(*)::double as value
    from offers unpivot (item for section in (total, source, experience_required, contract_type, category, code_rome))
    group by run_date, section, item
    qualify row_number() over (partition by run_date, section order by value desc, item)
            <= case section when 'contract_type' then 5 when 'category' then 10 when 'code_rome' then 10 else 1e18 end
), profile as (
    select run_date, section, count(*)::double as "count", avg(amount) as mean, median(amount::double) as "median",
           min(amount)::double as "min", max(amount)::double as "max", 100 * count(*) / max(day_rows) as percent_filled
    from offers unpivot (amount for section in (salary_min, salary_max))
    group by all
)
from counts
union all
from profile unpivot (value for item in ("count", mean, "median", "min", "max", percent_filled))
