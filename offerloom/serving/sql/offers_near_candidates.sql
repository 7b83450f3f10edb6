with pairs as (
    select id_lieu, id, type_contrat,
           2 * 6371 * asin(sqrt(pow(sin(radians(places.latitude::double - offers.latitude) / 2), 2)
               + cos(radians(offers.latitude)) * cos(radians(places.latitude::double))
                 * pow(sin(radians(places.longitude::double - offers.longitude) / 2), 2))) as distance_km
    from (from offer_catalog where isfinite(latitude) and isfinite(longitude)) offers, dim_lieu places
), suitable as (
    select id_candidat, id, distance_km
    from (select id_candidat, id_contrat, unnest(id_lieu) as id_lieu from raw_candidat)
    join (from pairs where distance_km < 10) using (id_lieu)
    left join (from ref_lists where list_name = 'contrat') on label = type_contrat
    where coalesce(len(id_contrat), 0) = 0 or list_contains(id_contrat, entry_id)
)
select id_candidat, count(distinct id) as offers, first(id order by distance_km, id) as nearest_id,
       min(distance_km) as distance_km
from raw_candidat left join suitable using (id_candidat)
group by all
