select id, arrival_id, fetched_at, intitule, date_creation, rome_code
from feed_b
where id is not null and date_creation between fetched_at - interval 720 hours and fetched_at
  and id not in (select id_local from raw_offre where source = 'feed_b')
qualify row_number() over (partition by id order by arrival_id) = 1
