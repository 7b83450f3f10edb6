with tested as (
    select id_offre, entry_id, [coalesce(test, false) for test in [
        contains(asked, name), contains(text, name),
        name = 'senior' and (regexp_matches(text, 'senior|expert|5 ans minimum|5 ans d''exp[ée]rience|plus de 5 ans')
                             or regexp_matches(asked, 'expérience exigée|experience exigee')),
        name = 'confirmé' and (regexp_matches(text, 'confirm[ée]|expérimenté|experimente|2 [àa] 5 ans|2-5 ans')
                               or regexp_matches(asked, 'expérience souhaitée|experience souhaitee')),
        name = 'junior' and (regexp_matches(text,
            'junior|d[ée]butant|première expérience|premiere experience|premier emploi')
                             or regexp_matches(asked, 'expérience exigée|experience exigee|débutant accepté|debutant accepte'))
    ]] as tests
    from (select id_offre, lower(description) as text, lower(experience_required) as asked from raw_offre),
         (select entry_id, lower(label) as name from ref_lists where list_name = 'seniorite')
)
select id_offre, id_local, first(entry_id order by tests desc, entry_id) as id_seniorite
from raw_offre left join (from tested where list_contains(tests, true)) using (id_offre)
group by all
