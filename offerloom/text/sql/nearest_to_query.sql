with weights as {{tfidf_weights}},
query as (
    select distinct term, ln((1 + (select count(*) from offer_catalog)) / (1 + df)) + 1 as wanted
    from weights where term in ('developpeur', 'python', 'backend')
), scored as (
    select id, sum(weight * wanted) / (select sqrt(sum(wanted * wanted)) from query) as similarity
    from weights join query using (term) group by id
)
select (row_number() over (order by round(similarity, 6) desc, id))::int as rank, id, title, nom_entreprise, similarity
from scored join offer_catalog using (id)
qualify rank <= 5
