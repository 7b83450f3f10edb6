with offers as materialized (from {{usable_vectors}} where kind = 'offer')
select a.vector_id as vector_a, b.vector_id as vector_b, a.offer_id as offer_a, b.offer_id as offer_b,
       list_cosine_similarity(a.vector, b.vector) as similarity
from offers a, offers b
where a.vector_id < b.vector_id and round(similarity, 6) >= 0.95
