select (row_number() over (order by count(*) desc, ville nulls last, places.latitude, places.longitude))::int as rank,
       ville, places.latitude, places.longitude, count(*) as offers
from {{last_extracted_offers}}
join {{match_place}} using (id_offre)
join dim_lieu places using (id_lieu)
where places.latitude is not null and places.longitude is not null
group by ville, places.latitude, places.longitude
qualify rank <= 5
