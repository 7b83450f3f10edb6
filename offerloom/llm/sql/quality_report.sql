with docs as {{document_words}},
placed as (
    select doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place from docs
),
windows as (
    select doc_id, place, string_agg(word, ' ') over ahead as passage
    from placed window ahead as (partition by doc_id order by place rows between current row and 4 following)
    qualify place + 4 <= n_words
),
twice as (select doc_id, place from windows qualify count(*) over (partition by doc_id, passage) > 1),
repeats as (select doc_id, count(distinct place + step) as n from twice, range(5) steps(step) group by doc_id),
lines as (
    select *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') as normal
    from (select doc_id, source, unnest(string_split(text, chr(10))) as line from docs)
    where len(normal) > 0
),
judged as (
    select *, count(distinct doc_id) over (partition by source, normal)
        > greatest(10, 0.001 * count(distinct doc_id) over (partition by source)) as boilerplate
    from lines
),
by_line as (
    select doc_id, count(*) - count(distinct line) as n_dup, count(*) filter (boilerplate) as n_lines,
        sum(len(normal)) filter (boilerplate) as n_lost
    from judged group by doc_id
),
measures as (
    select doc_id, len(words) as n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols, coalesce(n_dup, 0) as n_dup_lines,
        coalesce(repeats.n, 0) as n_repeat_words, n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed,
        coalesce(n_lines, 0) as n_removed_lines, coalesce(n_lost, 0)::bigint as n_removed_words
    from docs left join by_line using (doc_id) left join repeats using (doc_id)
)
select * exclude (n_removed_lines, n_removed_words),
    not base_failed and n_words - n_removed_words >= greatest(10, n_words / 4) as kept, n_removed_lines, n_removed_words
from measures
