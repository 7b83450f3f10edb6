select distinct codes.entry_id as id_rome, titles.entry_id as id_metier
from {{build_job_titles}}
join ref_lists codes on codes.list_name = 'romecode' and lower(codes.code) = lower(code_rome)
join ref_lists titles on titles.list_name = 'metier' and lower(titles.code) = lower(code_appellation)
