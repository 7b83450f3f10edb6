with asked as (
    select distinct request_id, coalesce(page, 1) as page, coalesce(page_size, 10) as page_size, criteria
    from api_requests
    where verb = 'SEARCH' and coalesce(page, 1) >= 1 and coalesce(page_size, 10) between 1 and 100
), wanted as (
    select request_id, facet, lower(value) as value
    from (select request_id, unnest(['terms', 'seniorite', 'contrat', 'domaine', 'location']) as facet,
                 unnest([criteria.terms, criteria.seniorite, criteria.contrat, criteria.domaine, [criteria.location]])
                     as listed
          from asked), unnest(listed) given(value)
    where value is not null
), texts as (
    select id, facet, lower(unnest(listed)) as text
    from (select id, unnest(['terms', 'seniorite', 'contrat', 'domaine', 'location']) as facet, unnest([
              [title, description, nom_metier, competences, ville, code_postal, nom_entreprise],
              [title, description, type_seniorite], [title, description, type_contrat], [nom_domaine, description],
              [ville || ', ' || code_postal || ', ' || departement || ', ' || region || ', ' || pays]]) as listed
          from offer_catalog)
), needed as (
    select request_id, count(distinct facet) as facets from wanted group by all having bool_or(facet = 'terms')
), passed as (
    select request_id, id, count(distinct facet) as facets
    from wanted join texts using (facet) where contains(text, value) group by all
), found as (
    select request_id, list(id order by id) as ids from passed join needed using (request_id, facets) group by all
)
select request_id, page, page_size, coalesce(len(ids), 0) as total, ceil(total / page_size)::bigint as pages,
       page < pages as has_next, page > 1 as has_prev,
       coalesce(ids[(page::bigint - 1) * page_size + 1 : page::bigint * page_size], []) as offer_ids
from asked left join found using (request_id)
