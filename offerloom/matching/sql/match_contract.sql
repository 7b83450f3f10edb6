with tested as (
    select id_offre, entry_id, [coalesce(test, false) for test in [
        contains(kind, name), contains(text, name),
        name = 'alternance' and regexp_matches(text, 'alternance|apprentissage|contrat de professionnalisation'),
        name = 'stage' and regexp_matches(text, 'stage|internship|stagiaire'),
        name = 'cdi' and (regexp_matches(text, 'cdi|durée indéterminée|permanent|embauche') or contains(kind, 'cdi')
                          or regexp_matches(duration, 'cdi|contrat à durée indéterminée')),
        name = 'cdd' and (regexp_matches(text, 'cdd|durée déterminée|mission de') or contains(kind, 'cdd')
                          or regexp_matches(duration, 'cdd|contrat à durée déterminée')),
        name = 'intérim' and (regexp_matches(text, 'intérim|interim|temporaire')
                              or regexp_matches(kind, 'intérim|interim') or contains(duration, 'intérim')),
        name = 'freelance' and (regexp_matches(text, 'lib[ée]ral|ind[ée]pendant|auto[- ]entrepreneur|portage salarial')
                                or regexp_matches(kind, 'freelance|lib[ée]ral') or contains(duration, 'franchise'))
    ]] as tests
    from (select id_offre, lower(description) as text, lower(contract_type) as kind,
        lower(contract_duration) as duration
          from raw_offre),
         (select entry_id, lower(label) as name from ref_lists where list_name = 'contrat')
)
select id_offre, id_local, first(entry_id order by tests desc, entry_id) as id_contrat
from raw_offre left join (from tested where list_contains(tests, true)) using (id_offre)
group by all
