with arrivals as (
    select distinct arrival_id, (fetched_at at time zone 'UTC')::date as run_date, code_rome, search_term from feed_a
), kept as (
    select max_results, arrivals.*, greatest(max_results // terms, 1) as term_quota
    from arrivals join (select code_rome, count(distinct search_term) as terms
        from feed_a group by all) using (code_rome),
         (values (20), (10000)) budgets(max_results)
    qualify row_number() over (partition by max_results, run_date, code_rome, search_term
        order by arrival_id) <= term_quota
)
select *, row_number() over (partition by max_results, run_date order by arrival_id) <= max_results as within_cap
from kept
