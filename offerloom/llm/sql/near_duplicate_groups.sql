with recursive docs as (
    select doc_id,
        [translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') for word in words] as words
    from {{document_words}}
),
placed as (
    select doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place from docs
),
shingles as (
    select distinct doc_id, concat_ws(' ', word, lead(word) over onwards, lead(word, 2) over onwards) as shingle
    from placed window onwards as (partition by doc_id order by place) qualify place <= greatest(n_words - 2, 1)
),
sizes as (select doc_id, count(shingle) as n_shingles from docs left join shingles using (doc_id) group by doc_id),
overlap as (
    select x.doc_id as a, y.doc_id as b, count(*) as common from shingles x join shingles y using (shingle) group by all
),
links as (
    select a, b from overlap join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * common >= 90 * (x.n_shingles + y.n_shingles - common)
),
reached(doc_id, other) as (select doc_id, doc_id from docs union select doc_id, b from reached join links on a = other)
select doc_id, n_shingles, min(other) as component_id from sizes join reached using (doc_id) group by all
