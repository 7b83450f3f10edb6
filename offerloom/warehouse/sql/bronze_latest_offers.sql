select * from raw_offre
qualify row_number() over (partition by id_local order by date_created desc nulls last, id_offre desc) = 1
