select id, p::int as period, * exclude (id, p, fetched_at, code_rome)
from {{feed_a_records}}, range(12) periods(p)
where id is not null and title is not null and description is not null
  and created between timestamptz '2025-07-04 00:00:00+00' - to_hours(720 * (p + 1))
                  and timestamptz '2025-07-04 00:00:00+00' - to_hours(720 * p)
qualify row_number() over (partition by id order by p, arrival_id) = 1
