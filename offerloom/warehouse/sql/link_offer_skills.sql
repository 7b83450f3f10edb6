select distinct id_local, id_competence from {{match_skills}}
