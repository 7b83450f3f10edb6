-- One row per occurrence of a word other than a stop word in a published description.
select id, word
from (select id, unnest(regexp_extract_all(strip_accents(lower(description)), '[a-z]{2,}')) as word from offer_catalog)
where word not in (select label from ref_lists where list_name = 'stopword' and label is not null)
