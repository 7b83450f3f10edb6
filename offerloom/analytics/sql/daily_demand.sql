-- The distinct offers per job code and extraction day.
select upper(code_rome) as code_rome, (date_extraction at time zone 'UTC')::date as day,
       count(distinct id_local) as demand
from raw_offre where code_rome is not null
group by all
