select id_offre, entry_id as id_competence, id_local, label as skill
from (select id_offre, id_local, lower(description) as description, lower(skills) as skills from raw_offre),
     (select entry_id, label, ' ' || lower(label) || ' ' as phrase from ref_lists where list_name = 'competence')
where contains(description, phrase) or contains(skills, phrase)
