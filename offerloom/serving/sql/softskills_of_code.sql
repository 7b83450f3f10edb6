select distinct codes.code as code_rome, skills.entry_id as id_softskill, skills.label as summary,
       skills.detail as details
from ref_lists codes
join raw_softskill delivered on lower(delivered.code_rome) = lower(codes.code)
join ref_lists skills on skills.list_name = 'softskill' and lower(skills.label) = lower(delivered.summary)
where codes.list_name = 'romecode' and codes.code in (select code_rome from offer_catalog)
