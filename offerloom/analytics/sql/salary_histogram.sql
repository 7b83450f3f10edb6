with doubled as (
    select salary_period, salary_min::hugeint + salary_max as value
    from raw_offre where salary_period is not null and value is not null
), bins as (
    select *, unnest(range(20))::int as bin
    from (select salary_period, min(value) as low, max(value) as high from doubled group by all)
)
select salary_period, bin, (low + (high - low) * bin / 20) / 2 as lower_edge,
       (low + (high - low) * (bin + 1) / 20) / 2 as upper_edge,
       count(*) filter (20 * (value - low) >= bin * (high - low)
                        and (bin = 19 or 20 * (value - low) < (bin + 1) * (high - low))) as offers
from bins join doubled using (salary_period)
group by all
