select id_offre, token, count(*) as occurrences
from (select id_offre, unnest(regexp_split_to_array(lower(description), '[-,. ''"]')) as token from raw_offre)
where length(token) > 2 and token not
    in (select label from ref_lists where list_name = 'stopword' and label is not null)
group by all
