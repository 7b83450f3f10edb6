-- The last accepted arrival of each offer in each run.
select *, (date_extraction at time zone 'UTC')::date as run_date
from (from {{normalize_feed_a}} union all by name from {{normalize_feed_b}})
qualify row_number() over (partition by (date_extraction at time zone 'UTC')::date, source, id
    order by arrival_id desc) = 1
