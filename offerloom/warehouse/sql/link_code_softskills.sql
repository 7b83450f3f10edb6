select distinct codes.entry_id as id_rome, skills.entry_id as id_softskill
from raw_softskill
join ref_lists codes on codes.list_name = 'romecode' and lower(codes.code) = lower(code_rome)
join ref_lists skills on skills.list_name = 'softskill' and lower(skills.label) = lower(summary)
