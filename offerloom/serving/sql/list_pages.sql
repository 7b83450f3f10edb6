with placed as (
    select *, (row_number() over (partition by list_name order by id) - 1) // 100 + 1 as page,
           count(*) over (partition by list_name) as total
    from (select 'offre' as list_name, id from offer_catalog
          union all select 'lieu', id_lieu from dim_lieu
          union all select 'dim_' || list_name, entry_id from ref_lists)
)
select list_name, page, count(*) as items, min(id) as first_id, max(id) as last_id, total,
       ceil(total / 100)::bigint as pages, page < pages as has_next, page > 1 as has_prev
from placed group by list_name, page, total
