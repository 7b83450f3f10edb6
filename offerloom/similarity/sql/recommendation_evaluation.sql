with items as materialized (
    select vector_id, vector, code_rome as label
    from {{usable_vectors}} join offer_catalog on id = offer_id
    where kind = 'offer' and code_rome is not null
), recommended as (
    select a.label as actual, b.label as predicted, b.vector_id,
           list_cosine_similarity(a.vector, b.vector) as similarity,
           row_number() over (partition by a.vector_id order by round(similarity, 6) desc, b.vector_id) as rank
    from items a, items b where a.vector_id != b.vector_id
    qualify rank <= 5
), precisions as (
    select predicted as label, avg((actual = predicted)::int) as share from recommended where rank = 1 group by all
)
select (select count(*) from items) as items,
       nullif(count(distinct vector_id), 0) / (select count(*) from items) as diversity,
       avg(similarity) as avg_similarity,
       avg(coalesce(share, 0)) filter (rank = 1) as weighted_precision,
       avg((actual = predicted)::int) filter (rank = 1) as weighted_recall
from recommended left join precisions on label = actual
