-- The vectors with exactly 128 finite values, not all zero.
select vector_id, kind, offer_id, id_candidat, embedding::double[] as vector
from text_vectors
where len(embedding) = 128 and len([x for x in embedding if isfinite(x)]) = 128
    and len([x for x in embedding if x != 0]) > 0
