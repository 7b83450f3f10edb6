-- Every candidate vector with every offer vector, ranked by cosine.
with vectors as materialized {{usable_vectors}}
select c.vector_id as candidate_vector, c.id_candidat, o.vector_id as offer_vector, o.offer_id,
       list_cosine_similarity(c.vector, o.vector) as similarity,
       (row_number() over (partition by c.vector_id order by round(similarity, 6) desc, o.vector_id))::int as rank
from vectors c, vectors o
where c.kind = 'candidate' and o.kind = 'offer'
