-- The version of each offer that daily runs end up with.
select * from raw_offre
qualify row_number() over (
    partition by id_local
    order by (date_extraction at time zone 'UTC')::date desc, date_created desc nulls last, id_offre desc
) = 1
