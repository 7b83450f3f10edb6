with changes as (
    select distinct requested_at, request_id, verb, offer_id, unnest(body) from api_requests
), valid as (
    select * exclude (requested_at, request_id), row_number() over (order by requested_at, request_id) as turn
    from changes
    where verb in ('PATCH', 'DELETE')
       or verb in ('POST', 'PUT') and id_local || title || description || ville || departement || region || pays
                                      || code_rome || nom_metier is not null
), history as (
    -- An offer's state comes from its last full version and the patches after it.
    from (select *, 0 as turn, 'PUT' as verb from offer_catalog
          union all by name
          select * rename (offer_id as id) from valid where verb in ('PUT', 'PATCH'))
    qualify turn >= max(if(verb = 'PUT', turn, 0)) over (partition by id)
), edited as (
    select id, arg_max(columns(lambda name: not regexp_matches(name, '^(id|turn|verb)$|_creation|_modification')), turn)
    from history group by id
)
select id, id_local, title, description, type_contrat, code_domaine, nom_domaine, code_postal, ville, departement,
       region,
       pays, latitude, longitude, population, columns('_creation$'), columns('_modification$'), type_teletravail,
       type_seniorite, code_rome, nom_entreprise, categorie_entreprise, date_creation_entreprise, competences,
       types_competences, softskills_summary, softskills_details, nom_metier
from edited join (select id, columns('_creation|_modification') from offer_catalog) using (id)
where id not in (select offer_id from valid where verb = 'DELETE' and offer_id is not null)
union all by name
select (select coalesce(max(id), 0) from offer_catalog) + row_number() over (order by turn) as id,
       * exclude (verb, offer_id, turn)
from valid where verb = 'POST'
