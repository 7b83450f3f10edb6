with objects as (select distinct arrival_id, try_cast(payload as json) as j from feed_a)
select key as column_name,
       case when type = 'VARCHAR' then 'string' when type in ('BIGINT', 'UBIGINT', 'DOUBLE') then 'number'
            else lower(type) end as json_type,
       count(*) as records
from (from objects where json_type(j) = 'OBJECT'), json_each(j)
group by all
