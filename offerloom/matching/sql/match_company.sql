select id_offre, id_local, siren as id_entreprise, nom_entreprise,
       coalesce(lower(company_name) = lower(nom_entreprise), false) as is_exact
from raw_offre
left join dim_entreprise
  on nullif(split_part(trim(lower(company_name), ' '), ' ', 1), '') = split_part(trim(lower(nom_entreprise), ' '), ' ',
      1)
qualify row_number() over (
    partition by id_offre
    order by is_exact desc, case categorie_entreprise when 'GE' then 1 when 'ETI' then 2 when 'PME' then 3 else 4 end,
    siren
) = 1
