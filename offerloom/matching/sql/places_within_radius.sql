select id_offre, id_lieu, distance_km from {{offer_place_distances}} where distance_km < 10
