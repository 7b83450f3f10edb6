select id_offre, id_local, min(entry_id) as id_rome
from raw_offre join ref_lists on list_name = 'romecode' and lower(code) = lower(code_rome)
group by all
