with tested as (
    select id_offre, entry_id, [coalesce(test, false) for test in [
        contains(text, name),
        name = 'à distance' and regexp_matches(text,
            'télétravail|teletravail|remote|[àa] distance|travail en distanciel|travail [àa] domicile'
            || '|travail depuis (chez vous|la maison|le domicile|partout|n''importe o[ùu])'
            || '|travail depuis votre (domicile|lieu de vie|lieu de residence|residence|maison|foyer|chez vous)'),
        name = 'sur site' and regexp_matches(text,
            'sur site|pr[ée]sentiel|au bureau|dans nos (locaux|bureaux)|dans notre si[èe]ge'),
        name = 'hybride' and regexp_matches(text, 'hybride|mixte|flexible|(2-3|2/3|2 [àa] 3|2 ou 3) jours')
    ]] as tests
    from (select id_offre, lower(description) as text from raw_offre),
         (select entry_id, lower(label) as name from ref_lists where list_name = 'teletravail')
)
select id_offre, id_local, first(entry_id order by tests desc, entry_id) as id_teletravail
from raw_offre left join (from tested where list_contains(tests, true)) using (id_offre)
group by all
