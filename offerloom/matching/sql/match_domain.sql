with texts as (
    select id_offre as id, 0.6::double as weight, sector as text from raw_offre
    union all select id_offre, 0.4, description from raw_offre
    union all select entry_id, null, label from ref_lists where list_name = 'domaine'
), tokens as (
    select *, count(*) over (partition by id, weight) as size
    from (select distinct id, weight, unnest(regexp_split_to_array(lower(text), '[-,. ''"]')) as token from texts)
    where length(token) > 2
      and token not in (select label from ref_lists where list_name = 'stopword' and label is not null)
), best as (
    select offer.id as id_offre, name.id as id_domaine, sum(100 * offer.weight / offer.size) as score
    from tokens offer join tokens name using (token)
    where offer.weight is not null and name.weight is null
    group by offer.id, name.id
    qualify row_number() over (partition by offer.id order by round(score, 9) desc, name.id) = 1
)
select id_offre, id_local, id_domaine, score from raw_offre left join best using (id_offre)
