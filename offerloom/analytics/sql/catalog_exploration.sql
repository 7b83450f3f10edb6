select dimension, label, count(*) as offers, 100 * offers / sum(offers) over (partition by dimension) as "percent",
       (row_number() over (partition by dimension order by offers desc, label))::int as rank
from (select * replace (left(nom_metier, 50) || '...' as nom_metier) from offer_catalog)
unpivot (label for dimension in (mois_nom_creation, region, categorie_entreprise, nom_domaine, nom_entreprise,
    nom_metier))
group by dimension, label
qualify dimension in ('region', 'categorie_entreprise') or rank <= if(dimension = 'mois_nom_creation', 5, 15)
