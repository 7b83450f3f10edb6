with tested as (
    select id_offre, id_lieu, distance_km, population,
           if(contains(label, ville), 16, 0) + if(starts_with(code_postal, digits), 8, 0)
           + if(contains(label, departement), 4, 0) + if(contains(label, region), 2, 0)
           + if(contains(label, pays), 1, 0) as named
    from {{offer_place_distances}}
), best as (
    from tested where distance_km < 10 or named > 0
    qualify row_number() over (
        partition by id_offre order by distance_km nulls last, named desc, population desc nulls last, id_lieu) = 1
)
select id_offre, id_local, id_lieu, distance_km from raw_offre left join best using (id_offre)
