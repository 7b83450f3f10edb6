with texts as (
    select distinct arrival_id, coalesce(description, '') as text, strip_accents(lower(text)) as plain from feed_b
)
select arrival_id,
       regexp_replace(regexp_replace(text, '\r\n|\r|\n', ' ', 'g'), '[[:cntrl:]]', '', 'g') as one_line,
       trim(regexp_replace(lower(text), '[^a-zÀ-ÿ]+', ' ', 'g')) as letters,
       trim(regexp_replace(plain, '[^a-z0-9]+', ' ', 'g')) as ascii_text,
       trim(regexp_replace(plain, '[^a-z'']+', ' ', 'g')) as words
from texts
