with numbers as (
    select source, column_name, if(isfinite(number), number, null) as value
    from (select source, try_cast(columns('^(salary_m|latitude|longitude)') as double) from raw_offre)
    unpivot include nulls (number for column_name in (salary_min, salary_max, latitude, longitude))
)
select source, column_name, count(value) as n, count(distinct value) as distinct_values, avg(value) as mean,
       stddev_samp(value) as std, min(value) as minimum, quantile_cont(value, 0.25) as q1, median(value) as median,
       quantile_cont(value, 0.75) as q3, max(value) as maximum
from numbers group by all
