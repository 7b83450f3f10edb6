with asked as (
    select distinct id_candidat, dimension[4:] as dimension, id
    from (unpivot raw_candidat
          on id_competence, id_softskill, id_metier, id_lieu, id_contrat, id_type_entreprise, id_seniorite,
             id_teletravail, id_domaine
          into name dimension value ids), unnest(ids) wished(id)
    where id is not null
)
select id_candidat, dimension, id, coalesce(entry_id, id_lieu) is not null as found, code, label, detail,
       dim_lieu.* exclude (id_lieu)
from asked
left join ref_lists on entry_id = id and list_name = dimension and dimension != 'lieu'
left join dim_lieu on id_lieu = if(dimension = 'lieu', id, null)
