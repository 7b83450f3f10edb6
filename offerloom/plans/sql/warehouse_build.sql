select 'bronze_latest_offers' as model, 'bronze' as layer, count(*) as row_count, count(distinct id_local) as offers,
       null::bigint as unmatched
from {{bronze_latest_offers}}
union all select 'match_contract', 'silver', count(*), count(distinct id_local), count(*) - count(id_contrat)
from {{match_contract}}
union all select 'match_seniority', 'silver', count(*), count(distinct id_local), count(*) - count(id_seniorite)
from {{match_seniority}}
union all select 'match_remote_work', 'silver', count(*), count(distinct id_local), count(*) - count(id_teletravail)
from {{match_remote_work}}
union all select 'match_company', 'silver', count(*), count(distinct id_local), count(*) - count(id_entreprise)
from {{match_company}}
union all select 'match_place', 'silver', count(*), count(distinct id_local), count(*) - count(id_lieu)
from {{match_place}}
union all select 'match_domain', 'silver', count(*), count(distinct id_local), count(*) - count(id_domaine)
from {{match_domain}}
union all select 'match_dates', 'silver', count(*), count(distinct id_local), null from {{match_dates}}
union all select 'match_skills', 'silver', count(*), count(distinct id_local), null from {{match_skills}}
union all select 'match_job_code', 'silver', count(*), count(distinct id_local), null from {{match_job_code}}
union all select 'link_offer_skills', 'gold', count(*), count(distinct id_local), null from {{link_offer_skills}}
union all select 'link_code_titles', 'gold', count(*), null, null from {{link_code_titles}}
union all select 'link_code_softskills', 'gold', count(*), null, null from {{link_code_softskills}}
union all select unnest(['build_offer_fact', 'one_big_table']), 'gold', n, n, null
from (select count(distinct id_local) as n from raw_offre)
