-- Every offer with every place, and the distance between them where both have coordinates.
with located as (
    select id_offre, lower(location_name) as label, nullif(regexp_extract(location_name, '[0-9]{2}'), '') as digits,
           try_cast(latitude as double) as y, try_cast(longitude as double) as x,
           if(abs(y) <= 90 and abs(x) <= 180, y, null) as lat, if(abs(x) <= 180, x, null) as lon
    from raw_offre
), places as (
    select id_lieu, population, code_postal, lower(columns('ville|departement|region|pays')),
           latitude::double as latitude, longitude::double as longitude
    from dim_lieu
)
select id_offre, label, digits, places.*,
       2 * 6371 * asin(sqrt(pow(sin(radians(latitude - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2))) as distance_km
from located, places
