select candidate_vector, rank, id_candidat, offer_vector, offer_id, similarity,
       if(similarity >= 0.75, round(similarity, 3), 0) as score,
       title, nom_entreprise as company, ville || ' (' || code_postal || ')' as location
from {{ranked_similarities}} left join offer_catalog on id = offer_id
where rank <= 5
