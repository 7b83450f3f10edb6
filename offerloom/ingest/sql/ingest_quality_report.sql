with fetched as (
    select (fetched_at at time zone 'UTC')::date as run_date, source,
           count(*) as received, count(distinct arrival_id) as arrivals
    from (select 'feed_a' as source, arrival_id, fetched_at from feed_a
          union all select 'feed_b', arrival_id, fetched_at from feed_b)
    group by all
), usable as (
    select (date_extraction at time zone 'UTC')::date as run_date, source, count(*) as accepted
    from (from {{normalize_feed_a}} union all by name from {{normalize_feed_b}}) group by all
)
select run_date, source, received, received - arrivals as replayed, arrivals - coalesce(accepted, 0) as rejected,
       coalesce(accepted, 0) - count(id) as superseded, count(id) as kept,
       count(id) - count(date_created) as missing_dates,
       count(*) filter (salary_min < 0) as negative_min, count(*) filter (salary_max < 0) as negative_max,
       count(*) filter (salary_min > 1e6) as extreme_min, count(*) filter (salary_max > 1e6) as extreme_max
from fetched left join usable using (run_date, source) left join {{kept_offers}} using (run_date, source)
group by run_date, source, received, arrivals, accepted
