with docs as {{document_words}},
placed as (
    select doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place from docs
),
windows as (
    select *, if(place + 49 <= n_words, md5(string_agg(word, ' ') over ahead), null) as passage
    from placed window ahead as (partition by doc_id order by place rows between current row and 49 following)
),
judged as (select *, passage is not null and doc_id > min(doc_id) over (partition by passage) as repeats from windows),
covered as (
    select *, bool_or(repeats) over (partition by doc_id order by place rows 49 preceding) as removed from judged
)
select doc_id, count(word) as n_words, count(*) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from (select doc_id from docs) left join covered using (doc_id)
group by doc_id
